"""Merkle manifests, packed sequences and fill-in-the-middle texts against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablelearn.llm import fill_middle, manifest, packing

COLUMNS = "doc_id bigint, source string, lang string, n_chars bigint, text string, row string, leaf string, length string, n string"


def odd_rows() -> list[tuple]:
    """Made up for the test: nulls in every column, empty and long texts, repeats, marks in the text, and columns named like results."""
    rng = random.Random(4)
    texts = [None, "", " \n", "Aé日😀b", "<P>odd", "a<S", "It's (3.14), <|endoftext|>x", "Word, " * 3000, "x" * 5000, *("Some Words, here " * rng.randrange(1, 200) for _ in range(60))]
    rows = [(i, f"s{i % 3}" if i % 7 else None, None if i % 5 == 0 else "en", i, text, *"abcd") for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, "s1", None, None, "No id", *"abcd"), (None, None, None, None, None, *[None] * 4), (900, "alone", "en", 1, "A", *"abcd")]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS).repartition(3).cache()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's siblings to the left and right at every level."""
    paths, level = [[] for _ in leaves], leaves
    owner = list(range(len(leaves)))
    while len(level) > 1:
        for leaf, i in enumerate(owner):
            first = i - i % fanout
            paths[leaf].append(("".join(level[first:i]), "".join(level[i + 1 : first + fanout])))
        level = [digest("".join(level[i : i + fanout])) for i in range(0, len(level), fanout)]
        owner = [i // fanout for i in owner]
    return level[0], paths


def plain_leaf(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row[:5]
    return digest("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)))


def plain_audit(rows: list[tuple], fanout: int) -> Counter:
    groups = defaultdict(list)
    for row in rows:
        found = (*row[:4], row[4].lower() if row[4] and row[0] is not None and row[0] % 2 else row[4])
        groups[row[1]].append(((row[0] is not None, row[0] or 0, plain_leaf(row)), row[0], plain_leaf(row), plain_leaf(found)))
    sources = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {source: plain_tree([x[2] for x in sorted(groups[source])], fanout) for source in sources}
    root, upper = plain_tree([trees[source][0] for source in sources], fanout)
    out = Counter()
    for source, above in zip(sources, upper):
        for (_, doc_id, leaf, found), path in zip(sorted(groups[source]), trees[source][1]):
            node = found
            for left, right in path + above:
                node = digest(left + node + right)
            out[doc_id, source, leaf, trees[source][0], root, digest("".join(a + b for a, b in path + above)), node, node == root] += 1
    return out


@pytest.mark.parametrize("fanout, levels", [(16, 2), (2, 1), (3, 1)])
def test_manifest_matches_a_plain_tree(odd_documents, monkeypatch, fanout, levels):
    monkeypatch.setattr(manifest.merkle_manifest, "__defaults__", (fanout, levels))
    monkeypatch.setattr(manifest, "JOINED_BLOCKS", 4)
    found = odd_documents.withColumn("found", F.when(F.col("doc_id") % 2 == 1, F.lower("text")).otherwise(F.col("text")))
    got = manifest.audit(found, "found").collect()
    assert Counter(map(tuple, got)) == plain_audit(odd_rows(), fanout)
    assert {r.verified for r in got} == {True, False}


def test_blocks_exchange_nodes_over_several_rounds(spark):
    sizes = {"a": 1, "b": 2, "c": 9, "d": 10, "e": 31}
    rows = [(tree, i, n, digest(f"{tree}{i}")) for tree, n in sizes.items() for i in range(n)]
    got = manifest.exchange(spark.createDataFrame(rows, "tree string, block bigint, blocks bigint, node string"), 3).collect()
    want = {tree: plain_tree([digest(f"{tree}{i}") for i in range(n)], 3) for tree, n in sizes.items()}
    assert len(got) == len(rows)
    assert all(r.top == want[r.tree][0] and [tuple(x) for x in r.path] == want[r.tree][1][r.block] for r in got)


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, packing.TOKENIZER), encoding="utf-8") as file:
        return file.read()


def test_pieces_are_the_tokenizer_s_ids(odd_documents, tokenizer):
    plain = Tokenizer.from_str(tokenizer)
    want = Counter()
    for row in odd_rows():
        ids = [*plain.encode(row[4] or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 500)):
            want[row[0], piece, start, len(ids[start : start + 500]), np.array(ids[start : start + 500], "<u4").tobytes()] += 1
    got = packing.token_pieces(odd_documents, tokenizer, capacity=500).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, bytes(r.ids)) for r in got) == want


def test_words_in_any_setting_have_the_tokenizer_s_ids(tokenizer):
    from tablelearn.llm.word_ids import TextEncoder, pa

    parts = [*"aAzZ09.,'’;:!?()[]<|-_\"\\/ \t\n\r\x0b\x0c\x00\x1c\x85\xa0éÉ̸́ßΣςİ日ก…‘😀", "'s", "'LL", "don't", "<|endoftext|>", "<|startoftext|>"]
    rng, encoder = random.Random(1), TextEncoder(tokenizer)
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(3000)]
    ids, starts = encoder.encode(pa.array(texts))
    assert encoder.by_word
    assert all(x.ids == ids[a:b].tolist() for x, a, b in zip(encoder.tokenizer.encode_batch(texts, add_special_tokens=False), starts[:-1], starts[1:]))


def test_packed_sequences_hold_every_piece_once(odd_documents, tokenizer):
    packed = packing.pack_pieces(packing.token_pieces(odd_documents, tokenizer, capacity=500), capacity=500).cache()
    rows = packed.collect()
    held = defaultdict(dict)
    for r in rows:
        assert r.offset not in held[r.sequence_id]
        held[r.sequence_id][r.offset] = bytes(r.ids)
    for parts in held.values():
        ends = np.cumsum([len(parts[k]) // 4 for k in sorted(parts)])
        assert sorted(parts) == [0, *ends[:-1]] and ends[-1] <= 500
    whole = {r.sequence_id: bytes(r.ids) for r in packing.token_sequences(packed).collect()}
    assert whole == {k: b"".join(v[i] for i in sorted(v)) for k, v in held.items()}


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free = []
    for length in sorted(lengths, reverse=True):
        best = min((i for i, room in enumerate(free) if room >= length), key=lambda i: free[i], default=None)
        if best is None:
            free.append(capacity - length)
        else:
            free[best] -= length
    return len(free)


@pytest.mark.parametrize("draw", [
    lambda rng: rng.integers(1, 513, 2000), lambda rng: rng.integers(150, 280, 2000), lambda rng: np.minimum(512, 1 + rng.lognormal(4, 1, 2000)).astype(int),
    lambda rng: rng.choice([176, 257, 86], 900), lambda rng: np.array([512]), lambda rng: np.array([], int),
])
def test_about_as_few_sequences_as_best_fit(draw):
    lengths = draw(np.random.default_rng(0))
    counts = np.bincount(lengths, minlength=513)
    places = packing.plan_places(counts, 512)
    assert places.groupby("length")["pieces"].sum().to_dict() == {n: c for n, c in enumerate(counts) if c}
    used = {p.sequence + i for p in places.itertuples() for i in range(-(-p.pieces // p.each))}
    assert len(used) <= 1.01 * best_fit_decreasing(lengths.tolist(), 512) + 1


def test_texts_are_cut_where_their_hash_says(odd_documents):
    frame = fill_middle.fill_in_middle(odd_documents).withColumn("restored", fill_middle.restored_text()).collect()
    want = Counter()
    for row in odd_rows():
        text = row[4] or ""
        draws = hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest()
        first, second, third, fourth = (int(draws[k : k + 8], 16) for k in (0, 8, 16, 24))
        a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        if not text or "<P>" in text or third % 100 >= 90:
            want[row[0], len(text), "plain", None, None, text, text] += 1
        elif fourth % 100 < 20:
            want[row[0], len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", text] += 1
        else:
            want[row[0], len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", text] += 1
    assert Counter(map(tuple, frame)) == want
    assert {r.form for r in frame} == {"plain", "psm", "spm"}


def test_cuts_never_divide_a_unit(spark):
    texts = {i: "one two  three\nfour five"[: 5 + i] for i in range(19)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for row in fill_middle.fill_in_middle(frame, plain_percent=0, unit=r"\s*\S+\s*").collect():
        ends = {0, *(match.end() for match in regex.finditer(r"\S+\s*", texts[row.doc_id]))}
        assert row.n == len(texts[row.doc_id].split()) and {row.prefix_chars, row.prefix_chars + row.middle_chars} <= ends


@pytest.mark.parametrize("unit", [r"(?s:.)", r"\s*\S+"])
def test_long_texts_are_matched_in_stretches(unit):
    text, units = "ab cde  f\n" * 500 + "g", regex.compile(f"({unit})*")
    assert fill_middle.unit_ends(text, units, stretch=64).tolist() == units.fullmatch(text).ends(1)


def test_empty_tables_give_empty_results(spark, tokenizer):
    none = spark.createDataFrame([], COLUMNS)
    results = [manifest.audit(none, "text"), packing.pack_pieces(packing.token_pieces(none, tokenizer)), fill_middle.fill_in_middle(none)]
    assert [r.count() for r in results] == [0] * 3
