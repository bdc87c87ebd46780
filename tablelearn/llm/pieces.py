"""Sampled tokenization with a public SentencePiece vocabulary.

All segmentations of a word into vocabulary pieces form a lattice.  A forward
pass sums the weights of the paths to every position, and a backward pass draws
one path from the end to the start with its exact probability.  The draws
come from a hash of the row's key, so a text is always cut the same way.  Ids
turn back into the exact text.

The lattice of each distinct word is built once per slice of texts, and all
occurrences are drawn together in NumPy.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.arrow_text import flat_bytes, mix64, slices
from tablelearn.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Longer words are cut where no piece could lie across, and their sums are rescaled.
LONG_WORD = 32
LENGTH_BONUS = 5.0
SPACE = "▁".encode()
RADIX = 0x9E3779B97F4A7C15
TABLE_BITS = 20


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes by id; and hashes of all beginnings of pieces, each with an id (-1: only a beginning) and a weight."""

    pieces: list[bytes]
    hashes: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    byte_weight: float
    longest: int


def load_vocabulary(path: str, smoothing: float = 1.0) -> Vocabulary:
    """Reads a SentencePiece model that has a piece for every byte.

    A unigram model's scores are log-probabilities.  A BPE model's scores are
    negative merge ranks, which Zipf's law turns into log-probabilities.
    ``smoothing``, from 0 to 1.5, multiplies them: 0 draws all segmentations alike, more
    favours likely ones.  Pieces with a space after another character are decoded
    but never drawn.
    """
    if not 0 <= smoothing <= 1.5:
        raise ValueError("smoothing must be from 0 to 1.5")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids, drawn, pieces = {}, {}, []
    for i in range(model.get_piece_size()):
        piece = b"" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i) else model.id_to_piece(i).encode().replace(SPACE, b" ")
        if model.is_byte(i):
            piece = bytes([int(piece[3:5], 16)])
            byte_ids[piece[0]] = i
        elif piece and b" " not in piece.lstrip(b" "):
            drawn[piece] = i
        pieces.append(piece)
    if len(byte_ids) < 256:
        raise ValueError(f"{path} has no pieces for single bytes, so it cannot encode every text")
    scores = {piece: model.get_score(i) for piece, i in drawn.items()}
    if min(scores.values()) < -1000:
        scores = {piece: -math.log(10 + min(-score, len(pieces))) for piece, score in scores.items()}
    # every path through a word has the same length, so a bonus per byte changes no odds; it keeps the sums in range
    weight = lambda score, length: math.exp(smoothing * (score + LENGTH_BONUS * length))
    table = {}
    for piece, i in drawn.items():
        h = 0
        for k, byte in enumerate(piece, 1):
            h = (h + byte + 1) * RADIX % (1 << 64)
            if k < len(piece):
                table.setdefault(h, (-1, 0.0))
        table[h] = (i, weight(scores[piece], len(piece)))
    return Vocabulary(
        pieces, np.array(list(table), np.uint64), np.array([i for i, _ in table.values()], np.int32),
        np.array([w for _, w in table.values()]), np.array([byte_ids[b] for b in range(256)], np.int32), weight(min(scores.values()) - 2, 1),
        max(map(len, drawn)),
    )


def _slots(hashes: np.ndarray) -> np.ndarray:
    """Hash table of fixed size: the number of the hash in each slot, or -1; a taken slot moves it to the next."""
    table = np.full(1 << TABLE_BITS, -1, np.int32)
    left, at = np.arange(len(hashes), dtype=np.int32), (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    while len(left):
        free = table[at] < 0
        table[at[free]] = left[free]
        moved = table[at] != left
        left, at = left[moved], (at[moved] + 1) % len(table)
    return table


def _find(table: np.ndarray, hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Number of each wanted hash, or -1."""
    at = (wanted >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    out = table[at]
    odd = np.flatnonzero((out >= 0) & (hashes[out] != wanted))
    while len(odd):
        at[odd] = (at[odd] + 1) % len(table)
        out[odd] = table[at[odd]]
        odd = odd[(out[odd] >= 0) & (hashes[out[odd]] != wanted[odd])]
    return out


def _find_pieces(data: np.ndarray, room: np.ndarray, vocabulary: Vocabulary, table: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """For each length, where pieces start and their numbers; ``room`` is how many bytes the word has from each place on."""
    at, hashes = np.arange(len(data), dtype=np.int32), np.zeros(len(data), np.uint64)
    for length in range(1, vocabulary.longest + 1):
        inside = room[at] >= length
        at, hashes = at[inside], hashes[inside]
        hashes = (hashes + data[at + (length - 1)] + np.uint64(1)) * np.uint64(RADIX)
        number = _find(table, vocabulary.hashes, hashes)
        hit = number >= 0
        at, hashes, number = at[hit], hashes[hit], number[hit]
        piece = vocabulary.ids[number] >= 0
        yield at[piece], length, number[piece]


def _room(starts: np.ndarray) -> np.ndarray:
    """Bytes from each place to the end of its word."""
    return np.repeat(starts[1:], np.diff(starts)) - np.arange(starts[-1])


def _words(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary, table: np.ndarray) -> np.ndarray:
    """Where words start: at a text's start and at a space after another character.

    Long words are also cut wherever no piece lies across, which changes no odds.
    """
    space = data == 32
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1]
    cut[starts] = True
    begin = np.flatnonzero(cut)
    size = np.diff(begin)
    long = size > LONG_WORD
    if long.any():
        where = np.flatnonzero(np.repeat(long, size))
        across = np.zeros(len(where) + 1, np.int32)
        for start, length, _ in _find_pieces(data[where], _room(np.concatenate([[0], np.cumsum(size[long])])), vocabulary, table):
            across[start + 1] += 1
            across[start + length] -= 1
        cut[where[np.cumsum(across[:-1]) == 0]] = True
        begin = np.flatnonzero(cut)
    return begin


@dataclass(frozen=True)
class Lattice:
    """Arcs of all words by end node.  Node ``levels[k] + w`` lies k bytes into word w."""

    levels: np.ndarray
    arcs: np.ndarray
    source: np.ndarray
    ids: np.ndarray
    shares: np.ndarray
    total: np.ndarray


def build_lattice(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary, table: np.ndarray) -> Lattice:
    """Forward pass over words, longest first: ``shares`` is the weight of all paths through an arc, ``total`` of those to a node.

    In long words, both are divided by a power of two for each node, so that they stay in range.
    """
    count, size = len(starts) - 1, np.diff(starts)
    word = np.repeat(np.arange(count, dtype=np.int32), size)
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts[:-1], size).astype(np.int32)
    active = np.searchsorted(-size, -np.arange(size.max(initial=0) + 1), "right")
    levels = np.concatenate([[0], np.cumsum(active)]).astype(np.int32)

    found = []
    covered = np.zeros(len(data), bool)
    for start, length, number in _find_pieces(data, _room(starts), vocabulary, table):
        found.append((start, length, vocabulary.ids[number], vocabulary.weights[number]))
        if length <= 4:
            # where a piece covers just one character, the pieces for its bytes are not needed
            one = start[_char_bytes(data[start]) == length]
            for k in range(length):
                covered[one + k] = True
    lone = np.flatnonzero(~covered)
    found.append((lone, 1, vocabulary.byte_ids[data[lone]], np.full(len(lone), vocabulary.byte_weight)))

    ends = [levels[place[start] + length] + word[start] for start, length, _, _ in found]
    arcs = np.zeros(levels[-1] + 1, np.int32)
    for end in ends:
        arcs[end + 1] += 1
    arcs = np.cumsum(arcs, dtype=np.int32)
    source, ids, shares = np.empty(arcs[-1], np.int32), np.empty(arcs[-1], np.int32), np.empty(arcs[-1])
    free = arcs[:-1].copy()
    for end, (start, _, piece, weight) in zip(reversed(ends), reversed(found)):
        to = free[end]
        source[to], ids[to], shares[to] = levels[place[start]] + word[start], piece, weight
        free[end] = to + 1

    total = np.zeros(levels[-1])
    total[:count] = 1
    power = np.zeros(levels[-1] if len(levels) > LONG_WORD + 2 else 0, np.int64)  # of two, by which a node's sums are divided
    for level, (low, high) in enumerate(zip(levels[1:-1], levels[2:]), 1):
        here = slice(arcs[low], arcs[high])
        shares[here] *= total[source[here]]
        number = np.diff(arcs[low : high + 1])
        reached = np.flatnonzero(number)
        if not len(reached):
            continue
        first = arcs[low + reached] - arcs[low]
        if level > LONG_WORD:
            own = power[source[here]]
            most = np.maximum.reduceat(own, first)
            shares[here] = np.ldexp(shares[here], own - np.repeat(most, number[reached]))
            shift = np.frexp(np.add.reduceat(shares[here], first))[1]
            shares[here] = np.ldexp(shares[here], -np.repeat(shift, number[reached]))
            power[low + reached] = most + shift
        total[low + reached] = np.add.reduceat(shares[here], first)
    return Lattice(levels, arcs, source, ids, shares, total)


def _char_bytes(lead: np.ndarray) -> np.ndarray:
    return 1 + (lead >= 0xC0).astype(int) + (lead >= 0xE0) + (lead >= 0xF0)


def draw_paths(lattice: Lattice, word: np.ndarray, size: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Backward pass: piece ids of every occurrence, end to end, and how many each has.

    ``word`` is the lattice's word for each occurrence, ``size`` its bytes, and
    ``key`` a random number that fixes its draws.
    """
    node, left, steps = lattice.levels[size] + word, np.arange(len(word)), []
    number = np.zeros(len(word), np.int64)
    words = lattice.levels[1] if len(word) else 0
    while len(left):
        step = np.uint64((len(steps) + 1) * RADIX % (1 << 64))
        draw = (mix64(key[left] + step) >> np.uint64(11)) * 2.0**-53
        arc, last = lattice.arcs[node], lattice.arcs[node + 1] - 1
        over = draw * lattice.total[node] - lattice.shares[arc]
        on = np.flatnonzero((over >= 0) & (arc < last))
        while len(on):
            arc[on] += 1
            over[on] -= lattice.shares[arc[on]]
            on = on[(over[on] >= 0) & (arc[on] < last[on])]
        steps.append((left, lattice.ids[arc]))
        number[left] += 1
        node = lattice.source[arc]
        more = node >= words  # the first nodes are the words' starts
        left, node = left[more], node[more]
    end = np.cumsum(number)
    out = np.empty(int(end[-1]) if len(end) else 0, np.int32)
    for k, (where, ids) in enumerate(steps):
        out[end[where] - 1 - k] = ids
    return out, number


def encode(texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, table: np.ndarray) -> pa.ListArray:
    """Sampled piece ids of each text; null for a null text.  As usual for SentencePiece, a space is put before the text."""
    texts = texts.cast(pa.large_string())
    none, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    given = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
    data, starts = flat_bytes(given)
    if not len(data):
        return pa.array([None if x is None else [] for x in texts.to_pylist()], pa.list_(pa.int32()))
    begin = _words(data, starts, vocabulary, table)
    raw = pa.py_buffer(np.ascontiguousarray(data))
    words = pa.Array.from_buffers(pa.binary(), len(begin) - 1, [None, pa.py_buffer(begin.astype(np.int32)), raw]).dictionary_encode()
    longest_first = np.argsort(-pc.binary_length(words.dictionary).to_numpy(), kind="stable")
    number_of = np.empty(len(longest_first), np.int32)
    number_of[longest_first] = np.arange(len(longest_first))
    own = words.dictionary.take(pa.array(longest_first)).cast(pa.large_binary())
    own_starts = np.frombuffer(own.buffers()[1], np.int64)[: len(own) + 1]
    lattice = build_lattice(np.frombuffer(own.buffers()[2], np.uint8)[: own_starts[-1]], own_starts, vocabulary, table)
    of_text = np.searchsorted(begin, starts)
    count = np.diff(of_text)
    place = np.arange(len(begin) - 1) - np.repeat(of_text[:-1], count)
    key = mix64(np.repeat(keys.view(np.uint64), count) ^ mix64(place.astype(np.uint64) + np.uint64(1)))
    ids, number = draw_paths(lattice, number_of[words.indices.to_numpy()], np.diff(begin), key)
    offsets = np.concatenate([[0], np.cumsum(number)])[of_text].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids), mask=pc.is_null(texts))


def decode(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The texts that ``encode`` was given, byte for byte."""
    ids = pa.concat_arrays([ids])
    flat = pieces.take(pc.fill_null(ids.values, 0)).cast(pa.large_binary())
    ends = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset : flat.offset + len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    offsets = ends[ids.offsets.to_numpy()]
    filled = np.diff(offsets) > 0
    own = np.ones(int(ends[-1]), bool)
    own[offsets[:-1][filled]] = False  # the space before the text
    data = np.frombuffer(flat.buffers()[2], np.uint8)[: len(own)][own] if filled.any() else np.zeros(0, np.uint8)
    offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
    texts = pa.Array.from_buffers(pa.large_string(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(pc.is_valid(ids), texts, pa.scalar(None, texts.type)).cast(pa.string())


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    table, pieces = _slots(vocabulary.hashes), pa.array(vocabulary.pieces, pa.binary())
    for batch in slices(batches):
        texts = batch.column("text")
        ids = encode(texts, batch.column("row_key").to_numpy(), vocabulary, table)
        same = pc.fill_null(pc.equal(decode(ids, pieces), texts), True)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, same], names=["doc_id", "ids", "lossless"])


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    pieces = pa.array(vocabulary.pieces, pa.binary())
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), decode(batch.column("ids"), pieces)], names=["doc_id", "text"])


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, seed: int = 3) -> DataFrame:
    """Sampled piece ids of every document: doc_id, ids, and whether they decode to the exact text.

    The draws depend on doc_id and seed alone, so repeated rows get equal ids.  A
    null text has null ids, an empty one none.  The vocabulary has a fixed size and
    goes to every task.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", F.lit(seed)).alias("row_key"), "text")
    return rows.mapInArrow(lambda batches: _encode_batches(batches, vocabulary), "doc_id bigint, ids array<int>, lossless boolean")


def decode_texts(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The exact texts behind columns doc_id and ids; null ids give a null text."""
    rows = encoded.select(F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>"))
    return rows.mapInArrow(lambda batches: _decode_batches(batches, vocabulary), "doc_id bigint, text string")


def sampled_pieces(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Every document as sampled SentencePiece ids, with their number and a check that they decode exactly.

    ``model`` is the path of a vocabulary; by default the one in the folder that TOKENIZER_DIR names.
    """
    vocabulary = load_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    encoded = encode_texts(read_table(spark, base, "documents"), vocabulary)
    return encoded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "lossless", "ids")
