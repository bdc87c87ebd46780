"""Page text, vector search, URL lists and token files on small invented rows."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablelearn.llm.page_text import extract_pages, main_text
from tablelearn.llm.token_files import count_tokens
from tablelearn.llm.url_lists import entries_for, judge_captures, validity_intervals
from tablelearn.llm.vector_search import nearest, whole_vectors

PROSE = "A sentence that is long enough to look like the text of an article, and not like a menu."


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>x", "x"), ("a &lt; b &amp;amp; c", "a < b &amp; c"),
    (f"<nav><a href=/>Home</a></nav><article><header><h1>Title</h1></header><p>{PROSE}<p>Short.</article><footer>(c)</footer>", f"Title\n{PROSE}\nShort."),
    (f"<div class='cookie-notice'>{PROSE}</div><div><p>{PROSE}\n  More<br>of it.</p></div><div id=comments><p>{PROSE}</p></div>", f"{PROSE} More of it."),
    (f"<script>var a = '<p>no</p>';</script><!-- <p>no --><form><p>{PROSE}</form><main><p>Yes", "Yes"),
    ("<script>never closed <p>hidden", ""),
    (f"<div><p>{PROSE}<p>{PROSE}</div>" + "<nav><p>Home</nav>" * 3 + "<article><h3><a href=/1>Latest post</a></h3><p>Soon.</article>" * 2, f"{PROSE}\n{PROSE}"),
    (f"<article><h1><a href=/1>Title</a></h1><p>{PROSE}</article><article><a href=/2>Next</a></article>", f"Title\n{PROSE}"),
    ("<article><a href=/1>Only a link</a></article>", "Only a link"),
    *((f"<div {mark}><div><h1>Title</h1><p>{PROSE}</p></div></div><div class=ad>Buy this.</div>", f"Title\n{PROSE}")
      for mark in ("class='elementor-widget text'", "class='widget Blog'", "id=page class=has-sidebar", "class=share")),
    (f"<div class=widget><article><p>{PROSE}</article></div><div><p>{PROSE * 2}</div>", f"{PROSE}\n{PROSE * 2}"),
    (f"<p class=share-text>{PROSE}", PROSE),
    ("<div class=ad>An advert longer than the text.</div><article><p>Short.</article>", "Short."),
    (f"<article><p>{PROSE}</article><div id=comments>" + f"<article class=comment-body><p>{PROSE}</article>" * 3 + "</div>", PROSE),
    *((f"<{element}><h1><a href=/1>Title</a></h1><p>{PROSE}<div class=ad>{'<p>Buy.' * 4}</div><p>The end.</{element}>", f"Title\n{PROSE}\nThe end.") for element in ("article", "div", "section")),
    (f"<div><p>{PROSE}<ul>{'<li><a href=/x>One</a>' * 3}</ul><p>Short.</div>", f"{PROSE}\nOne\nOne\nOne\nShort."),
    (f"<article><p>{PROSE}<h2 id=related-work>Related work</h2><h2 id=search>Search</h2><section id=response-to-comments><p>{PROSE}</section></article>", f"{PROSE}\nRelated work\nSearch\n{PROSE}\n".strip()),
    (f"<div><p>{PROSE}</div><div><p>Short.</div><div id=ad-slot><p>Buy.</div><div><p>{PROSE}</div><div id=related-posts><p>{PROSE}</div>", f"{PROSE}\nShort.\n{PROSE}"),
])
def test_main_text(page, text):
    assert main_text(page) == text


def test_pages_of_any_layout_give_their_whole_article():
    """Pages without article elements, built so that the answer is known: every block of the article is there, in order."""
    rng = random.Random(6)
    for _ in range(200):
        blocks, html = [], []
        for i in range(rng.randrange(2, 12)):
            text = " ".join(["word"] * rng.choice([1, 2, 30, 80])) + f" {i}."
            blocks.append(text)
            html.append(rng.choice(["<p>{}</p>", "<h2 id=share>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<p><a href=/x>{}</a></p>"]).format(text))
            html.append(rng.choice(["", "", "<div class='ad banner'><p>Buy.</p><p>Now.</p><p>Here.</p><p>Go.</p></div>"]))
        blocks.append(PROSE)
        html.append(f"<p>{PROSE}</p>")
        menu = "<div class=menu>" + "<a href=/>Home</a>" * 5 + "</div><div><a href=/a>All</a></div>"
        assert main_text(f"<body>{menu}<div class=page>{''.join(html)}</div><div id=footer><p>{PROSE}</p></div></body>") == "\n".join(blocks)


def test_pages_are_answered_row_by_row(spark):
    rows = [(1, "u", "<p>é&nbsp; x", 5), (1, "u", "<p>é&nbsp; x", 5), (None, None, None, None)]
    got = extract_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, text int")).collect()
    assert [tuple(r) for r in got if r.page_id] == [(1, "u", "é x", 3)] * 2
    assert [tuple(r) for r in got if r.page_id is None] == [(None, None, "", 0)]


def test_nearest_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(500)]
    rows += [(500, rows[3][1]), (501, rows[3][1]), (501, rows[3][1]), (600, None), (601, [1.0, None]), (602, [float("nan")] * 6), (603, [float("inf")] * 6), (604, []), (None, [1.0] * 6), (700, [1.0, 2.0])]
    vectors = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    got = sorted(map(tuple, nearest(vectors, vectors.where("vec_id % 50 = 0"), 7).collect()))
    usable = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows[:503]]
    want = []
    for q, v in [x for x in usable if x[0] % 50 == 0]:
        best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:7]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_lists_apply_as_of_the_fetch(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("bad", "Example.org", day(3), True), ("bad", "example.org", day(5), True), ("bad", "example.org", day(9), False), ("bad", "example.org", day(20), True), ("ads", "a.example.org/x", day(1), True), ("ads", "b.org", day(1), True), ("ads", "b.org", day(1), False), (None, "c.org", day(1), True)]
    frame = spark.createDataFrame(changes, "list string, entry string, changed_at timestamp, active boolean")
    spans = {(r.list, r.entry, r.valid_from, r.valid_to) for r in validity_intervals(frame).collect()}
    assert spans == {("bad", "example.org", day(3), day(9)), ("bad", "example.org", day(20), None), ("ads", "a.example.org/x", day(1), None)}
    captures = [(1, "http://u:p@A.example.org:80/x/y?q#f", day(3)), (2, "http://example.org", day(9)), (3, "https://example.org/", day(2)), (4, "http://a.example.org/xy", day(21)), (5, None, day(3)), (6, "nonsense", day(3)), (7, "http://b.org", None), (2, "http://example.org", day(9)), (8, "http://notexample.org/", day(4))]
    got = judge_captures(spark.createDataFrame(captures, "page_id bigint, url string, fetched_at timestamp"), frame).collect()
    assert sorted((r.page_id, r.lists) for r in got) == [(1, ["ads", "bad"]), (2, []), (2, []), (3, []), (4, ["bad"]), (5, []), (6, []), (7, []), (8, [])]
    assert judge_captures(spark.createDataFrame([], "page_id bigint, url string, fetched_at timestamp"), frame).count() == 0


def test_entries_of_a_url(spark):
    row = spark.createDataFrame([("http://a.b.c/d//e/?x",)], "url string")
    assert row.select(entries_for(F.col("url")).alias("e")).first()["e"] == ["a.b.c", "b.c", "c", "a.b.c/d", "a.b.c/d/e"]


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_are_counted_across_blocks(spark, tmp_path, width):
    rng = np.random.default_rng(width)
    want = []
    for number, lengths in enumerate([[3, 0, 0, 25, 1], [40], [], [7, 7]]):
        tokens, start = [], 0
        for ordinal, n in enumerate(lengths):
            tokens += [*rng.integers(1, 200, n), 0]
            want.append((f"{number}.bin", ordinal, start, n, True))
            start += n + 1
        if number == 3:
            tokens += [5, 6]
            want.append(("3.bin", 2, start, 2, False))
        np.array(tokens, f"<u{width}").tofile(tmp_path / f"{number}.bin")
    got = count_tokens(spark, str(tmp_path), separator=0, width=width, block_tokens=4).collect()
    assert sorted(map(tuple, got)) == want
