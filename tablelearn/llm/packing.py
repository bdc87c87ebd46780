"""Packing token sequences by the linear grouping scheme.

Lengths above an eighth of a sequence are sorted into groups of about equal
cardinality and rounded up to the longest of their group.  For these few sizes the
best mix of configurations (which sizes share a sequence) is a small linear
program.  Actual documents then take the places of the rounded sizes, and
short ones go where they fit best.

All of this needs only the number of pieces of each length, so the plan is made
once from a histogram of fixed size, however large the corpus.  Each piece finds
its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.llm.arrow_text import slices
from tablelearn.llm.word_ids import text_encoder
from tablelearn.session import scratch_path
from tablelearn.tables import read_table

CAPACITY = 2048
GROUPS = 32
SMALL = 8
END = 0
TOKENIZER = "word_bpe_49k.json"


def best_configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Configurations (how many of each size share a sequence) and how often to use each, for the fewest sequences.

    The linear program starts with one size per configuration.  As long as a
    configuration is worth more than one sequence at the present prices of the sizes,
    it replaces one of the others.
    """
    used = np.diag(capacity // sizes).astype(float)  # one configuration per column
    for _ in range(10 * len(sizes)):
        amount, prices = np.linalg.solve(used, counts), np.linalg.solve(used.T, np.ones(len(sizes)))
        worth, choices = np.zeros(capacity + 1), []
        for _ in range(capacity // sizes.min()):  # the best value within each room, with one more item each time
            options = np.stack([np.concatenate([np.full(size, -1.0), worth[: capacity + 1 - size] + price]) for size, price in zip(sizes, prices)])
            options = np.concatenate([options, worth[None]])
            choices.append(options.argmax(axis=0))
            worth = options.max(axis=0)
        if worth[capacity] <= 1 + 1e-9:
            break
        entering, room = np.zeros(len(sizes)), capacity
        for choice in reversed(choices):
            if choice[room] < len(sizes):
                entering[choice[room]] += 1
                room -= sizes[choice[room]]
        change = np.linalg.solve(used, entering)
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        used[:, ratio.argmin()] = entering
    return used.T.round().astype(int), np.linalg.solve(used, counts)


class _Plan:
    """Places given so far: rows of length, number of the first piece, pieces, first sequence, pieces per sequence, offset."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left, self.next = counts.astype(np.int64), np.zeros(len(counts), np.int64)
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0

    def open(self, number: int) -> int:
        self.sequences += number
        return self.sequences - number

    def put(self, length: int, pieces: int, sequence: int, each: int, offset: int) -> None:
        self.places.append((length, int(self.next[length]), pieces, sequence, each, offset))
        self.next[length] += pieces
        self.left[length] -= pieces


def plan_places(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> pd.DataFrame:
    """Where pieces go, given how many there are of each length (``counts[length]``).

    Columns: length, first, pieces, sequence, each, offset.  The pieces of that length
    numbered from ``first`` fill sequences from ``sequence`` on, ``each`` to a sequence, from ``offset`` on.
    """
    plan = _Plan(counts)
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs of sequences (first, number)
    lengths = np.flatnonzero(plan.left[:capacity] * (np.arange(capacity) > capacity // SMALL))
    if len(lengths):
        pieces = plan.left[lengths]
        rank = np.cumsum(pieces) - (pieces + 1) // 2
        members = [lengths[rank * groups // pieces.sum() == g][::-1].tolist() for g in range(groups)]
        members = [group for group in members if group]
        demand = np.array([plan.left[group].sum() for group in members], float)
        for configuration, amount in zip(*best_configurations(np.array([group[0] for group in members]), demand, capacity)):
            number = int(amount + 1e-6)
            runs = [(plan.open(number), number, 0)] if number else []
            slots = np.repeat(np.arange(len(members)), configuration)
            for group in slots[:-1]:
                runs = [part for run in runs for part in _substitute(plan, members[group], *run)]
            shortest = members[slots[-1]][-1]  # the last place takes the longest piece that still fits, which leaves the least room
            runs = [part for run in runs for part in _substitute(plan, range(capacity - run[2], shortest - 1, -1), *run)]
            for first, number, offset in runs:
                free[capacity - offset].append((first, number))
    for length in range(capacity, 0, -1):
        for room in sorted(r for r in free if r >= length) if plan.left[length] else ():
            each, runs = room // length, free.pop(room)
            while runs and plan.left[length]:
                first, number = runs.pop()
                full = min(number, int(plan.left[length]) // each)
                if full:
                    plan.put(length, full * each, first, each, capacity - room)
                    free[room - each * length].append((first, full))
                rest = min(int(plan.left[length]), each) if full < number else 0
                if rest:
                    plan.put(length, rest, first + full, rest, capacity - room)
                    free[room - rest * length].append((first + full, 1))
                if full + (rest > 0) < number:
                    runs.append((first + full + (rest > 0), number - full - (rest > 0)))
            free[room] += runs
            if not plan.left[length]:
                break
        if plan.left[length]:
            each, pieces = capacity // length, int(plan.left[length])
            full, rest = divmod(pieces, each)
            first = plan.open(full + (rest > 0))
            if full:
                plan.put(length, full * each, first, each, 0)
                free[capacity - each * length].append((first, full))
            if rest:
                plan.put(length, rest, first + full, rest, 0)
                free[capacity - rest * length].append((first + full, 1))
    return pd.DataFrame(plan.places, columns=["length", "first", "pieces", "sequence", "each", "offset"], dtype=np.int64)


def _substitute(plan: _Plan, group: Sequence[int], first: int, number: int, offset: int) -> Iterator[tuple[int, int, int]]:
    """Gives each of these sequences one piece of these lengths, in their order; returns runs of equally full ones."""
    for length in group:
        taken = min(number, int(plan.left[length]))
        if taken:
            plan.put(length, taken, first, 1, offset)
            yield first, taken, offset + length
            first, number = first + taken, number - taken
    if number:
        yield first, number, offset


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    encoder = text_encoder(tokenizer)
    for batch in slices(batches):
        ids, starts = encoder.encode(batch.column("text"))
        ids = np.insert(ids, starts[1:], end).astype("<u4")
        starts = starts + np.arange(len(starts))
        pieces = -(-np.diff(starts) // capacity)
        row = np.repeat(np.arange(len(pieces)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(np.diff(starts)[row] - start, capacity)
        raw = pa.py_buffer(ids)
        # pieces follow each other without gaps, so their ids are one buffer
        ends = np.concatenate([[0], np.cumsum(length)]) * 4
        held = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(ends), raw]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held],
            names=["doc_id", "piece", "start", "length", "ids"],
        )


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Token ids of all documents, each followed by ``end``; only longer ones than ``capacity`` are cut.

    Columns: doc_id, piece (from 0), start (ids of the document before it), length
    and ids (little-endian unsigned 32-bit integers).  ``tokenizer`` is its JSON.
    A null or empty text has one piece, with ``end`` alone.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(lambda batches: _cut(batches, tokenizer, capacity, end), "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Adds to every piece its sequence_id and its offset there; sequences hold at most ``capacity`` tokens.

    ``pieces`` needs a column length, from 1 to ``capacity``; its rows are written once
    to shared storage.  Offsets leave no gaps.  Repeated rows each get a place, and an
    empty table gives an empty result.  One count per length reaches the Spark driver.
    """
    spark = pieces.sparkSession
    held = scratch_path(spark, "pieces")
    row = F.struct(*pieces.columns).alias("row")
    pieces.select(row, F.col("length").cast("bigint").alias("length"), F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")).write.parquet(held)
    rows = spark.read.parquet(held)
    here = rows.groupBy("length", "part").agg(F.count(F.lit(1)).alias("here"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, number in here.groupBy("length").agg(F.sum("here")).collect():
        if not 0 < length <= capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of 1 to {capacity}")
        counts[length] = number
    places = plan_places(counts, capacity, groups).sort_values(["length", "first"]).to_numpy()
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        own = places[np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1]
        index = number.to_numpy() - own[:, 1]
        return pd.DataFrame({"sequence_id": own[:, 3] + index // own[:, 4], "offset": own[:, 5] + index % own[:, 4] * own[:, 0]})

    # a piece's number: those of its length in earlier parts, then its rank in its own part
    before = F.sum("here").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = here.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("place"))
    numbered = rows.withColumn("rank", rank).join(offsets, ["length", "part"])
    return numbered.withColumn("at", place("length", F.col("before") + F.col("rank") - 1)).select("row.*", "at.*")


def token_sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length and ids, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), ids.alias("ids"))


def packed_documents(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048, with a checksum of each piece's ids.

    ``tokenizer`` is the path of a tokenizer's JSON; by default the one in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        pieces = token_pieces(read_table(spark, base, "documents"), file.read())
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
