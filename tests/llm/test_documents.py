"""Document operators on small invented rows: nulls, empty and very long texts, ties, repeats, clashing columns."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablelearn.llm import exact_copies, language, mixing, near_copies, pieces, sharding
from tablelearn.llm.selection import keep_documents

COLUMNS = "doc_id bigint, text string, lang string, source string, size string, score string, name string, row_key string"


def invented_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(400)}" for _ in range(words))


def odd_rows() -> list[tuple]:
    """Made up for the test: every case the operators must answer, with extra columns named like their own."""
    base = invented_text(1, 200)
    words = base.split()
    near = " ".join([*words[:100], "changed", *words[101:]])
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(words))
    texts = [base, base.upper(), near, far, None, "", "", "  \n", "one two", "One two", "é ß 日本語", "É ß 日本語", invented_text(2, 60_000), "x" * 300_000, invented_text(3, 30)]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "a", "b", "c", "d") for i, t in enumerate(texts)]
    return [*rows, rows[0], rows[0], (None, base, "en", "s1", None, None, None, None), (None, None, None, None, None, None, None, None), (3, invented_text(4, 50), "en", "s2", None, None, None, None)]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


def ascii_lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_groups_match_a_plain_grouping(odd_documents):
    got = exact_copies.exact_groups(odd_documents).collect()
    groups = defaultdict(list)
    for row in odd_rows():
        groups[ascii_lower(row[1])].append(row[0])
    want = Counter()
    for ids in groups.values():
        for doc_id in ids:
            want[doc_id, max((x for x in ids if x is not None), default=None), len(ids)] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_block_names_tell_long_texts_apart(spark):
    long = "ab" * 9000
    texts = [long, long, long[:-1] + "c", "c" + long[1:], long[:4096], long[:4097], long[:8192]]
    got = exact_copies.exact_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.keep_id for r in got} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}


@pytest.mark.parametrize("text, words", [
    ("Don’t stop—now…\u3000OK\u00a0é ß", ["don", "t", "stop", "now", "ok", "é", "ß"]), ("「日本語」、ABC語def。x", ["日", "本", "語", "abc", "語", "def", "x"]),
    ("กินabc", ["กิ", "น", "abc"]), ("한국어 текст, 𠀀𠀁 😀", ["한국어", "текст", "𠀀", "𠀁", "😀"]), ("", []), ("。", []),
])
def test_words_of_any_script(text, words):
    hashes, starts = near_copies.hash_words(pa.array(["日", text, "a"]))
    each, _ = near_copies.hash_words(pa.array(["日", *words, "a"]))
    assert hashes.tolist() == each.tolist() and starts.tolist() == [0, 1, 1 + len(words), 2 + len(words)]


def test_near_copies_without_spaces_are_linked(spark):
    text = "".join(chr(0x4E00 + random.Random(9).randrange(3000) + i) for i in range(200))
    rows = [(1, text), (2, text[:100] + "変" + text[101:]), (3, text[::-1])]
    got = near_copies.near_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in got} == {1: (1, 1), 2: (1, 1), 3: (3, 0)}


def plain_near_groups(rows, threshold=0.8):
    sets = []
    for _, text, *_ in rows:
        words = "".join(c if c.isascii() and c.isalnum() or not c.isascii() else " " for c in ascii_lower(text)).split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    alike = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= threshold * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(sets)))
    for _ in sets:
        label = [min([label[i], *(label[j] for j in alike[i])]) for i in range(len(sets))]
    return label, [len(x) for x in alike]


def test_near_groups_match_brute_force(odd_documents):
    rows = odd_rows()
    label, links = plain_near_groups(rows)
    least = {k: min((rows[i][0] for i in range(len(rows)) if label[i] == k and rows[i][0] is not None), default=None) for k in set(label)}
    want = Counter((rows[i][0], least[label[i]], links[i]) for i in range(len(rows)))
    got = near_copies.near_groups(odd_documents).collect()
    assert Counter((r.doc_id, r.class_id, r.links) for r in got) == want


def test_large_near_groups_are_verified_in_blocks(spark):
    words = invented_text(5, 120).split()
    rows = [(i, " ".join([*words, f"end{i}"]), "") for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = near_copies.near_groups(frame, block_weight=6000).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 59)} and sum(r.kept for r in got) == 1


def test_prefixes_are_shortened_to_the_target():
    one = np.ones(1)
    depth = near_copies.prefix_depth(np.array([0.8]), one, 30, 10, 0.999)
    assert near_copies.expected_recall(np.array([0.8]), one, depth, 30) >= 0.999 > near_copies.expected_recall(np.array([0.8]), one, depth + 1, 30)
    assert near_copies.prefix_depth(np.array([0.8, 0.99]), np.array([1, 999]), 30, 10, 0.999) > depth


def test_shared_levels_are_counted_from_the_root():
    bits = near_copies.LEVEL_BITS
    path = lambda *levels: sum(v << bits * (2 - i) for i, v in enumerate(levels))
    a, b = (np.array(x) for x in ([path(1, 2, 3)] * 4, [path(1, 2, 3), path(1, 2, 4), path(1, 5, 3), path(9, 2, 3)]))
    assert near_copies.shared_levels(a, b, 3).tolist() == [3, 2, 1, 0]


def test_nearly_all_similar_pairs_are_found(spark):
    """Made up for the test: 150 families of texts with similarities around the threshold."""
    rng, rows = random.Random(12), []
    for family in range(150):
        words = invented_text(family + 1000, 150).split()
        for _ in range(4):
            own = words[:]
            for place in rng.sample(range(150), rng.randrange(0, 5)):
                own[place] = f"new{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(own)))
    rng.shuffle(rows)
    _, links = plain_near_groups(rows)
    got = {r.doc_id: r.links for r in near_copies.near_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)).collect()}
    assert all(got[row[0]] <= n for row, n in zip(rows, links))
    assert sum(got.values()) >= 0.99 * sum(links) > 300


def test_kept_documents_are_whole_and_unique(odd_documents):
    kept = keep_documents(odd_documents, exact_copies.exact_groups(odd_documents))
    texts = [ascii_lower(r.text) for r in kept.collect()]
    assert kept.columns == odd_documents.columns
    assert len(texts) == len(set(texts)) == len({ascii_lower(r[1]) for r in odd_rows()})


def test_languages_of_invented_words(spark):
    rng = random.Random(7)
    syllables = {"aa": ["la", "lo", "mi"], "bb": ["kr", "tz", "sch"], "cc": ["ñu", "çe", "ão"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang := ["aa", "bb", "cc"][i % 3]), lang) for i in range(240)] + [(900, None, "aa"), (901, "12 34", "bb"), (902, "", None), (903, "x", None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:240])
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in got.values()) and any(r.held_out for r in got.values())


def test_neighbours_in_a_batch_do_not_change_a_prediction(spark):
    model = (["a", "b"], np.random.default_rng(0).normal(size=(language.FEATURES, 2)).astype(np.float32))
    texts = [(i, t) for i, t in enumerate(["abc", "d", "", "efghijk"])]
    together = language.predict_languages(spark.createDataFrame(texts, "doc_id int, text string").coalesce(1), model).collect()
    alone = [r for t in texts for r in language.predict_languages(spark.createDataFrame([t], "doc_id int, text string"), model).collect()]
    assert sorted(together) == sorted(alone)


def test_seats_by_highest_quotients():
    rng = np.random.default_rng(3)
    for _ in range(50):
        weights, most, seats = rng.integers(0, 50, 6), rng.integers(0, 30, 6), int(rng.integers(0, 90))
        want = [0] * 6
        for _ in range(min(seats, int(most[weights > 0].sum()))):
            best = max((i for i in range(6) if weights[i] and want[i] < most[i]), key=lambda i: (weights[i] / (2 * want[i] + 1), -i))
            want[best] += 1
        assert mixing.highest_quotients(weights, seats, most).tolist() == want


def test_targets_stop_at_twice_the_size():
    got = mixing.capped_targets([10, 100, 100, 0], [5, 2, 1, 5], 1.5, 2.0)
    assert got.tolist() == pytest.approx([20.0, 295 * 2 / 3, 295 / 3, 0.0])


def test_mix_comes_near_its_targets_and_reruns_agree(odd_documents):
    first = mixing.mix_sources(odd_documents).collect()
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix_sources(odd_documents.repartition(5)).collect()))
    assert len(first) == len(odd_rows()) and all(0 <= r.taken <= 2 * r.size for r in first)
    taken, target = Counter(), {}
    for r in first:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[k] - target[k]) <= 2 * mixing.BLOCK_WORDS for k in target)


def test_shards_are_level_and_slots_gapless(spark, odd_documents):
    rows = [(i, invented_text(i % 380, 20 + i % 90)) for i in range(400)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 5).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.min() and len(sizes) == 5
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    odd = sharding.assign_shards(odd_documents, 3).toPandas()
    assert len(odd) == len(odd_rows()) and all(sorted(s) == list(range(len(s))) for _, s in odd.groupby("shard")["slot"])


def test_a_huge_group_is_split_among_shards(spark):
    rows = [(i, "the same text" if i < 300 else invented_text(i, 3)) for i in range(900)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 9).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.2 * sizes.min()


def test_repeated_rows_are_spread_over_shards(spark):
    rows = [(None, "the same text again")] * 600 + [(i, invented_text(i, 3)) for i in range(300)]
    got = sharding.assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), 6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert sizes.max() < 1.2 * sizes.min() and all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_packets_go_where_the_dot_product_is_highest():
    vectors = np.random.default_rng(8).integers(1, 50, (60, 3)).astype(float)
    vectors[-1] = 2048 - vectors[:-1].sum(axis=0)  # a power of two in all, so that scores are exact and ties are real
    scaled = vectors / 512
    left, want = [[1.0] * 3 for _ in range(4)], {}
    for i in sorted(range(60), key=lambda i: -max(scaled[i])):
        fits = [s for s in range(4) if left[s][0] >= scaled[i][0]]
        score = (lambda s: sum(a * b for a, b in zip(left[s], scaled[i]))) if fits else (lambda s: left[s][0])
        want[i] = max(fits or range(4), key=score)
        left[want[i]] = [a - b for a, b in zip(left[want[i]], scaled[i])]
    assert sharding.pack_vectors(vectors, 4).tolist() == [want[i] for i in range(60)]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.load_vocabulary(os.path.join(folder, pieces.MODEL))


def test_pieces_decode_to_the_exact_text(odd_documents, vocabulary):
    encoded = pieces.encode_texts(odd_documents, vocabulary).cache()
    assert all(r.lossless for r in encoded.collect())
    back = pieces.decode_texts(encoded, vocabulary).collect()
    assert Counter((r.doc_id, r.text) for r in back) == Counter((r[0], r[1]) for r in odd_rows())
    again = pieces.encode_texts(odd_documents.coalesce(1), vocabulary)
    assert sorted(map(str, again.collect())) == sorted(map(str, encoded.collect()))


def test_drawn_paths_have_their_exact_odds(vocabulary):
    n = 40_000
    ids = pieces.encode(pa.array(["abc"] * n), np.arange(n, dtype=np.int64), vocabulary, pieces._slots(vocabulary.hashes)).to_pylist()
    weight = {int(i): w / np.exp(pieces.LENGTH_BONUS * len(vocabulary.pieces[i])) for i, w in zip(vocabulary.ids, vocabulary.weights) if i >= 0}
    number = {vocabulary.pieces[i]: i for i in weight}

    def paths(rest: bytes):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if rest[:k] in number:
                i = number[rest[:k]]
                yield from (((i, *more), weight[i] * w) for more, w in paths(rest[k:]))

    odds = dict(paths(b" abc"))
    total, seen = sum(odds.values()), Counter(map(tuple, ids))
    assert set(seen) <= set(odds)
    assert all(abs(seen[path] / n - w / total) < 0.012 for path, w in odds.items())


def test_long_words_are_cut_with_their_exact_odds(vocabulary):
    n, word = 10_000, b" " + b"internationalization" * 4
    ids = pieces.encode(pa.array([word[1:].decode()] * n), np.arange(n, dtype=np.int64), vocabulary, pieces._slots(vocabulary.hashes)).to_pylist()
    weight = {vocabulary.pieces[i]: w for i, w in zip(vocabulary.ids, vocabulary.weights) if i >= 0}
    before, after = [1.0], [1.0]  # weight of all paths from the start to a place, and from there to the end
    for k in range(1, len(word) + 1):
        before.append(sum(before[j] * weight.get(word[j:k], 0) for j in range(k)))
        after.append(sum(after[j] * weight.get(word[len(word) - k : len(word) - j], 0) for j in range(k)))
    cuts = Counter(int(k) for x in ids for k in np.cumsum([len(vocabulary.pieces[i]) for i in x]))
    assert all(abs(cuts[k] / n - before[k] * after[len(word) - k] / before[-1]) < 0.025 for k in range(1, len(word) + 1))


def test_the_longest_pieces_are_drawn(vocabulary):
    number = max((i for i in vocabulary.ids if i >= 0), key=lambda i: len(vocabulary.pieces[i]))
    assert len(vocabulary.pieces[number]) == vocabulary.longest > 16
    texts = pa.array([vocabulary.pieces[number].decode().removeprefix(" ")] * 1000)
    ids = pieces.encode(texts, np.arange(1000, dtype=np.int64), vocabulary, pieces._slots(vocabulary.hashes))
    assert number in ids.values.to_pylist()


def test_empty_tables_give_empty_results(no_documents, vocabulary):
    results = [
        exact_copies.exact_groups(no_documents), near_copies.near_groups(no_documents), language.identify_languages(no_documents),
        mixing.mix_sources(no_documents), sharding.assign_shards(no_documents, 4), pieces.encode_texts(no_documents, vocabulary),
    ]
    assert [r.count() for r in results] == [0] * 6
