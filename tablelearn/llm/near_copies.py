"""Near duplicates: a Jaccard join on five-word shingles through a MinHash LSH forest.

A text has one path of ten MinHash values in each of 30 prefix tries.  A trie is
kept as its sorted paths, in which texts that share a long prefix are neighbours.  Neighbours are
candidates if they share enough levels: all ten at first, then fewer and fewer until the expected share of
similar pairs that meet reaches the target.  How similar the texts of this corpus
are decides how far that is.  Neighbours whose paths hardly agree otherwise met by chance and are dropped before candidates are gathered into
connected groups.  Inside a group every pair is verified on the exact shingle sets.  Equal texts are
one node from the start, and large groups are verified block by block, so neither
hot keys nor lists of all pairs arise.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.arrow_text import flat_bytes, mix64, slices, sums_by_row
from tablelearn.llm.selection import text_key, with_possible
from tablelearn.operators.components import components
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

SHINGLE_WORDS = 5
TREES = 30
FULL_DEPTH = 10
#: Text hashed at a time; a task needs about 100 times as much memory.
HASHED_BYTES = 1 << 20
#: Bits of a MinHash value kept in a path, so that ten fit one integer whose order is the trie's.
LEVEL_BITS = 6
TARGET_RECALL = 0.999
BLOCK_WEIGHT = 1 << 20
ROW_WEIGHT = 512
RADIX = 0x9E3779B97F4A7C15
LOWER = np.zeros(256, np.uint64)
LOWER[48:58] = np.arange(48, 58)
LOWER[65:91] = np.arange(97, 123)
LOWER[97:123] = np.arange(97, 123)
LOWER[128:] = np.arange(128, 256)
#: Scripts written without spaces between words, by the start of their characters' Unicode names.
UNSPACED = ("CJK ", "HIRAGANA ", "KATAKANA ", "HALFWIDTH KATAKANA ", "BOPOMOFO ", "YI ", "TANGUT ", "NUSHU ", "THAI ", "LAO ", "KHMER ", "MYANMAR ", "TAI ", "NEW TAI ", "JAVANESE ", "BALINESE ")
#: What a character is to a word: between words, a part, a word of its own, or a mark on such a word.
BETWEEN, PART, OWN, MARK = range(4)


def expected_recall(similarities: np.ndarray, weights: np.ndarray, depth: int, trees: int) -> float:
    """Share of pairs with these similarities that agree in the first ``depth`` levels of some tree."""
    return float(np.average(1 - (1 - similarities**depth) ** trees, weights=weights))


def prefix_depth(similarities: np.ndarray, weights: np.ndarray, trees: int, full_depth: int, target: float) -> int:
    """Levels that neighbours must share: shortened from the full depth until enough of these pairs meet."""
    depth = full_depth
    while depth > 1 and expected_recall(similarities, weights, depth, trees) < target:
        depth -= 1
    return depth


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the radix and of its inverse, modulo 2**64."""
    inverse = pow(RADIX, -1, 1 << 64)
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(size, base, np.uint64))]) for base in (RADIX, inverse))


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every non-ASCII character, by code point."""
    kinds = np.full(0x110000, PART, np.uint8)
    for code in range(128, 0x32400):
        char = chr(code)
        category = unicodedata.category(char)
        if category[0] in "PZ" or char in "\x85\u200b\ufeff":
            kinds[code] = BETWEEN
        elif category[0] in "LM" and unicodedata.name(char, "").startswith(UNSPACED):
            kinds[code] = MARK if category[0] == "M" else OWN
    return kinds


def mark_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes lie in a word, and which start one although the byte before lies in a word too."""
    inside, split = LOWER[data] > 0, np.zeros(len(data), bool)
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return inside, split
    first = data[lead].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kind = character_kinds()[code]
    for k in range(4):
        inside[lead[(kind == BETWEEN) & (size > k)] + k] = False
    split[lead[kind == OWN]] = True
    after = (lead + size)[kind >= OWN]
    after = after[after < len(data)]
    marks = np.zeros(len(data), bool)
    marks[lead[kind == MARK]] = True
    split[after[~marks[after]]] = True
    return inside, split


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and each text's first word (n + 1 offsets).

    Words are runs of letters and digits, with A-Z lower-cased, between spaces and
    punctuation of any script; other non-ASCII symbols count as letters.  In scripts
    without spaces, such as Chinese, Japanese or Thai, every letter is a word, with its marks.
    """
    data, starts = flat_bytes(texts)
    size = 1 << max(20, int(len(data)).bit_length())
    up, down = _powers(size)
    lower = LOWER[data]
    inside, split = mark_words(data)
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    first = inside & (~before | split)
    own = starts[:-1][starts[:-1] < len(data)]
    first[own] = inside[own]
    begin = np.flatnonzero(first)
    last = inside & ~np.concatenate([(inside & ~first)[1:], [False]]) if len(data) else inside
    ends = starts[1:][starts[1:] > 0] - 1
    last[ends] = inside[ends]
    end = np.flatnonzero(last) + 1
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(lower * up[: len(data)], dtype=np.uint64)])
    return mix64((total[end] - total[begin]) * down[begin]), np.searchsorted(begin, starts)


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed shingles of all texts, each text's first one (n + 1 offsets), and 16-byte prints of the word sequences.

    A text of fewer words has one shingle, all of them; a text without words has none.
    """
    hashes, starts = hash_words(texts)
    count = np.diff(starts)
    place = np.arange(len(hashes)) - np.repeat(starts[:-1], count)
    salted = [mix64(hashes + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(k)) for k in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
    prints = np.stack([sums_by_row(x, starts) for x in salted], axis=1)
    factors = [np.uint64(pow(0xFF51AFD7ED558CCD, k + 1, 1 << 64)) for k in range(words)]
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    every = sum(padded[k : k + len(hashes)] * factors[k] for k in range(words)) if len(hashes) else hashes
    keep = place + words <= np.repeat(count, count)
    short = np.flatnonzero((count > 0) & (count < words))
    every[starts[short]] = prints[short, 0]
    keep[starts[short]] = True
    sizes = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    return mix64(every[keep]), np.concatenate([[0], np.cumsum(sizes)]), prints


def _binary(prints: np.ndarray, valid: np.ndarray) -> pa.Array:
    raw = np.ascontiguousarray(prints).view("S16").ravel() if len(prints) else []
    return pa.array([x.ljust(16, b"\0") if ok else None for x, ok in zip(raw.tolist(), valid)] if len(prints) else [], pa.binary())


def _sign(batches: Iterator[pa.RecordBatch], trees: int, depth: int, seed: int) -> Iterator[pa.RecordBatch]:
    """A print of each text, and its path in each tree."""
    draws = np.random.default_rng(seed).integers(1 << 63, size=(trees, depth, 2), dtype=np.uint64)
    for batch in slices(batches, limit=HASHED_BYTES):
        shingles, starts, prints = shingle_sets(batch.column("text"))
        filled = np.flatnonzero(np.diff(starts))
        paths = np.zeros((len(filled), trees), np.uint64)
        for tree in range(trees if len(filled) else 0):
            for times, plus in draws[tree]:
                least = np.minimum.reduceat(shingles * (times * np.uint64(2) + np.uint64(1)) + plus, starts[filled])
                paths[:, tree] = paths[:, tree] << np.uint64(LEVEL_BITS) | mix64(least) >> np.uint64(64 - LEVEL_BITS)
        valid = np.diff(starts) > 0
        lists = np.concatenate([[0], np.cumsum(np.where(valid, trees, 0))]).astype(np.int32)
        signed = pa.ListArray.from_arrays(pa.array(lists), pa.array(paths.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), _binary(prints, valid), signed], names=["doc_id", "text_key", "print", "paths"])


def shared_levels(a: np.ndarray, b: np.ndarray, full_depth: int) -> np.ndarray:
    """How many levels, from the root down, two paths share."""
    return sum((a ^ b) >> np.int64(LEVEL_BITS * (full_depth - level)) == 0 for level in range(1, full_depth + 1))


def _neighbours(batches: Iterator[pa.RecordBatch], full_depth: int, least: int) -> Iterator[pa.RecordBatch]:
    """Pairs of neighbours in the sorted tries that share at least so many levels."""
    last = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        tree, path = (table.column(name).to_numpy() for name in ("tree", "path"))
        levels = np.where(tree[1:] == tree[:-1], shared_levels(path[1:], path[:-1], full_depth), 0)
        close = np.flatnonzero(levels >= least)
        prints = table.column("print").combine_chunks()
        yield pa.RecordBatch.from_arrays([prints.take(pa.array(close)), prints.take(pa.array(close + 1)), pa.array(levels[close].astype(np.int32))], names=["a", "b", "levels"])
        last = batch.slice(batch.num_rows - 1) if batch.num_rows else last


def forest_pairs(distinct: DataFrame, threshold: float, trees: int, full_depth: int, target: float) -> DataFrame:
    """Candidate pairs ``a``, ``b`` of texts, from their ``print`` and ``paths``.

    Tries are sorted across tasks by range, so a branch that holds many texts is spread over several.
    Where two ranges meet, a pair of neighbours is missed in that tree only.
    """
    least = prefix_depth(np.array([threshold]), np.ones(1), trees, full_depth, target)  # enough even if all pairs were barely similar
    paths = distinct.select("print", F.posexplode("paths").alias("tree", "path"))
    ordered = paths.repartitionByRange("tree", "path").sortWithinPartitions("tree", "path", "print")
    met = ordered.mapInArrow(lambda batches: _neighbours(batches, full_depth, least), "a binary, b binary, levels int")
    met = met.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("levels").alias("levels"))

    @F.pandas_udf("double")
    def agreement(a: pd.Series, b: pd.Series) -> pd.Series:
        """Estimated similarity: the share of equal values, less what chance makes equal."""
        differ = np.stack(a.to_numpy()) ^ np.stack(b.to_numpy())
        mask = np.int64((1 << LEVEL_BITS) - 1)
        equal = np.mean([((differ >> np.int64(LEVEL_BITS * level)) & mask) == 0 for level in range(full_depth)], axis=(0, 2))
        return pd.Series((equal - 2.0**-LEVEL_BITS) / (1 - 2.0**-LEVEL_BITS))

    side = lambda name: distinct.select(F.col("print").alias(name), F.col("paths").alias(f"paths_{name}"))
    judged = met.join(side("a"), "a").join(side("b"), "b").select("a", "b", "levels", agreement("paths_a", "paths_b").alias("similarity")).checkpoint()
    near = F.least(F.round("similarity", 2), F.lit(1.0)).alias("s")
    seen = judged.where(F.col("similarity") >= threshold).groupBy(near).agg(F.count(F.lit(1)).alias("n")).toPandas()
    depth = prefix_depth(seen["s"].to_numpy(), seen["n"].to_numpy(), trees, full_depth, target) if len(seen) else least
    return judged.where((F.col("levels") >= max(depth, least)) & (F.col("similarity") >= threshold / 2)).select("a", "b")


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's print and sorted set of shingles."""
    for batch in slices(batches, limit=HASHED_BYTES):
        shingles, starts, _ = shingle_sets(batch.column("text"))
        sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(starts[:-1], starts[1:])]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
        flat = np.concatenate(sets) if sets else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("print"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], names=["print", "shingles"])


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets have at least this Jaccard similarity; a set is not similar to itself."""
    sizes = np.array([len(x) for x in sets], float)
    n = len(sets)
    values, index = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(n), sizes.astype(int))
    shared = np.bincount(index, minlength=len(values)) > 1
    column = np.cumsum(shared) - 1
    owner, index = owner[shared[index]], column[index[shared[index]]]
    order = np.argsort(index, kind="stable")
    owner, index = owner[order], index[order]
    common = np.zeros((n, n), np.float32)
    width = max(64, (1 << 22) // n)
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(index, (low, low + width))
        has = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        has[owner[a:b], index[a:b] - low] = 1
        common += has @ has.T
    linked = common * (1 + threshold) >= threshold * (sizes[:, None] + sizes[None, :]) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _verify(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Links of every text in its block pair, counted with copies, and the smallest text it is joined to there."""
    for block in _runs(batches, ["root", "low", "high"]):
        prints = block.column("print").to_pylist()
        part = block.column("part").to_numpy()
        copies = block.column("copies").to_numpy()
        low, high = block.column("low")[0].as_py(), block.column("high")[0].as_py()
        flat, starts = block.column("shingles").values.to_numpy(), block.column("shingles").offsets.to_numpy()
        linked = similar_pairs([flat[a:b] for a, b in zip(starts[:-1], starts[1:])], threshold)
        if low != high:
            linked &= part[:, None] != part[None, :]
        label = np.arange(len(prints))
        while True:
            near = np.where(linked, label[None, :], len(label)).min(axis=1)
            new = np.minimum(label, near)
            new = new[new]
            if (new == label).all():
                break
            label = new
        yield pa.RecordBatch.from_arrays([pa.array(prints, pa.binary()), pa.array([prints[i] for i in label], pa.binary()), pa.array(linked @ copies)], names=["print", "joined", "links"])


def _runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Splits sorted batches into one batch for each run of equal keys, also where a run crosses batches."""
    held: list[pa.RecordBatch] = []
    current = None
    for batch in batches:
        values = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        start = 0
        for i in range(1, len(values) + 1):
            if i == len(values) or values[i] != values[start]:
                if held and values[start] != current:
                    yield _joined(held)
                    held = []
                held.append(batch.slice(start, i - start))
                current = values[start]
                start = i
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def near_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    trees: int = TREES,
    full_depth: int = FULL_DEPTH,
    target_recall: float = TARGET_RECALL,
    block_weight: int = BLOCK_WEIGHT,
    seed: int = 11,
) -> DataFrame:
    """Every document with its class of near duplicates and its number of links.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of ``threshold`` or more; classes are connected by links.  Columns:
    doc_id, class_id (the smallest doc_id of the class), links (other documents
    linked to this one), copies (documents with the same words, itself
    included), kept (true for one document of each class) and text_key (see ``selection``).  Texts that are null or have no words stand alone, with 0 links.  Words
    are compared by 64-bit hashes.  A document without doc_id takes part; its
    class_id is null if it stands alone.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text")
    signed = scratch_path(spark, "signatures")
    texts.mapInArrow(lambda b: _sign(b, trees, full_depth, seed), "doc_id bigint, text_key bigint, print binary, paths array<bigint>").write.parquet(signed)
    rows = spark.read.parquet(signed)
    nodes = scratch_path(spark, "distinct-texts")
    # the row that stands for its copies; one without doc_id only if all are
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    rows.where("print is not null").groupBy("print").agg(
        F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("copies"), F.min(row).alias("first"), F.min("paths").alias("paths")
    ).write.parquet(nodes)
    distinct = spark.read.parquet(nodes)

    candidates = components(forest_pairs(distinct, threshold, trees, full_depth, target_recall)).withColumnRenamed("node", "print").checkpoint()

    chosen = distinct.select("print", "copies", "first").join(candidates, "print").checkpoint()
    wanted = chosen.select("print", F.col("first.text_key").alias("text_key"), F.col("first.doc_id").alias("least"))
    wanted = wanted.withColumnRenamed("text_key", "first_key")
    possible = with_possible(texts, wanted.select(F.col("first_key").alias("text_key"))).where("possible")
    found = possible.join(wanted, [F.col("text_key") == F.col("first_key"), F.col("doc_id").eqNullSafe(F.col("least"))]).select("print", "text")
    sets = found.mapInArrow(_shingle, "print binary, shingles array<bigint>")
    members = sets.join(chosen.select("print", "copies", "root"), "print").dropDuplicates(["print"]).checkpoint()

    weights = members.groupBy("root").agg(F.ceil(F.sum(F.size("shingles") + ROW_WEIGHT) / block_weight).cast("int").alias("parts"))
    parted = members.join(weights, "root").withColumn("part", F.pmod(F.xxhash64("print"), F.col("parts")).cast("int"))
    other = parted.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = other.select("root", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "print", "copies", "shingles")
    sorted_blocks = blocks.repartition("root", "low", "high").sortWithinPartitions("root", "low", "high", "print")
    verified = sorted_blocks.mapInArrow(lambda b: _verify(b, threshold), "print binary, joined binary, links bigint").checkpoint()

    links = verified.groupBy("print").agg(F.sum("links").alias("links"))
    joined = components(verified.select(F.col("print").alias("a"), F.col("joined").alias("b")))
    classes = distinct.select("print", "least_id", "copies", "first").join(joined.withColumnRenamed("node", "print"), "print", "left").join(links, "print", "left")
    classes = classes.withColumn("root", F.coalesce("root", "print"))
    names = classes.groupBy("root").agg(F.min("least_id").alias("class_id"), F.min("first").alias("stays"))
    named = classes.join(names, "root").select("print", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), "copies", "stays")
    return rows.select("doc_id", "text_key", "print").join(named, "print", "left").select(
        "doc_id", F.when(F.col("print").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), F.coalesce("copies", F.lit(1)).cast("bigint").alias("copies"),
        (F.col("print").isNull() | row.eqNullSafe(F.col("stays"))).alias("kept"), "text_key",
    )


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """All documents in classes of near duplicates: five-word shingles, similarity 0.8 or more."""
    return near_groups(read_table(spark, base, "documents")).drop("text_key")
