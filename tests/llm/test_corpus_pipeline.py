"""Every stage of the corpus pipeline keeps the documents' own columns, whatever their names, and does its work."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

OWN = {"copy": "c", "copies": "d", "score": "e", "has_letter": "f", "mix_key": "g", "lang_pred": "h", "row": "i", "others": "j", "kept": "k", "possible": "l", "word": "m"}


@pytest.fixture(scope="module")
def documents(spark):
    """Made up for the test: two languages of invented syllables, copies, a near copy, and texts without letters."""
    rng = random.Random(1)
    syllables = {"aa": ["la", "lo", "mi"], "bb": ["kr", "tz", "sch"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60))
    rows = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2 if i % 5 else None, f"s{i % 4}") for i in range(80)]
    words = rows[7][1].split()
    rows += [(100, rows[3][1], "bb", "s1"), (101, rows[3][1].upper(), "bb", "s1"), (102, " ".join([*words[:-1], "new"]), "bb", "s1"), (103, "12 34", "aa", None), (104, None, None, None)]
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in OWN)
    return spark.createDataFrame([(*row, *OWN.values()) for row in rows], schema).cache()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_all_columns(spark, documents, name, stage):
    rows, given = stage(spark, documents, "").collect(), {(r.doc_id, r.text): r for r in documents.collect()}
    assert rows and rows[0].asDict().keys() == given[rows[0].doc_id, rows[0].text].asDict().keys()
    assert all({c: r[c] for c in OWN} == OWN and r.source == given[r.doc_id, r.text].source for r in rows)
    ids = sorted(r.doc_id for r in rows)
    if name == "language":
        assert ids == sorted(set(range(80)) | {100, 101, 102}) and all(r.lang == "ab"[r.doc_id % 2] * 2 for r in rows if r.doc_id < 80)
    if name == "exact_copies":
        assert len(ids) == len(given) - 2 and len({3, 100, 101} & set(ids)) == 1
    if name == "near_copies":
        assert len(ids) == len(given) - 3 and len({7, 102} & set(ids)) == 1
    if name == "mix":
        assert max(map(ids.count, ids)) == 2 and len(ids) > len(set(ids))


def test_the_whole_pipeline_ends_in_token_ids(spark, documents, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(r.lossless and r.ids for r in rows) and not {103, 104} & {r.doc_id for r in rows}
