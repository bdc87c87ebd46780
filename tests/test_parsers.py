"""Line parsers on hand-made lines, including malformed ones."""

from __future__ import annotations

import pytest

from tablelearn.operators.features import Layout, levels, one_hot_long
from tablelearn.plans.bank import parse_bank_lines
from tablelearn.plans.credit import CREDIT_LAYOUT, parse_credit_lines
from tablelearn.sources.delimited import Field, parse_lines


def test_credit_lines(spark):
    # Made-up application lines: good, spaced, '?' in a number, short, empty, bad label.
    lines = [
        (1, "b,30.83,0,u,g,w,v,1.25,t,t,01,f,g,00202,0,+"),
        (2, "a, 58.67, 4.46, u, g, q, h, 3.04, t, t, 06, f, g, 00043, 560, -"),
        (3, "a,?,4.46,u,g,q,h,3.04,t,t,06,f,g,00043,560,-"),
        (4, "a,24.50,0.5,u,g"),
        (5, ""),
        (6, "zz,24.50,0.5,u,g,q,h,1.5,t,f,0,f,g,00120,0,x"),
    ]
    typed, bad = parse_credit_lines(spark.createDataFrame(lines, "line_id long, line string"))
    got = {r["line_id"]: r for r in typed.collect()}
    assert set(got) == {1, 2}
    assert got[2]["age"] == 58.67 and got[2]["zip_code"] == 43.0 and got[2]["label"] == 1.0 and got[1]["label"] == 0.0
    reasons = {r["line_id"]: r["reason"] for r in bad.collect()}
    assert set(reasons) == {3, 4, 5, 6}
    assert reasons[5] == "empty line" and reasons[4] == "expected 16 fields"
    encoded = {(r["line_id"], r["slot"]): r["value"] for r in one_hot_long(typed, CREDIT_LAYOUT, ["line_id", "label"]).collect()}
    assert encoded[(1, 0)] == 1.0 and encoded[(1, 2)] == 30.83 and (1, 3) not in encoded


def test_bank_lines_drop_every_header(spark):
    header = '"age";"job";"marital";"education";"default";"balance";"housing";"loan";"contact";"day";"month";"duration";"campaign";"pdays";"previous";"poutcome";"y"'
    # Made-up call extract lines.
    good = '30;"admin.";"married";"basic.9y";"no";-5;"yes";"no";"cellular";3;"may";120;1;-1;0;"nonexistent";"no"'
    lines = [
        (1, "f1", 1, header), (2, "f1", 2, good), (3, "f1", 3, header), (4, "f1", 4, good.replace("120", "n/a")),
        (5, "f2", 1, header), (6, "f2", 2, ""), (7, "f2", 3, good.replace('"no"', '"yes"', 1)),
    ]
    typed, bad, headers = parse_bank_lines(spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string"))
    assert sorted(r["line_id"] for r in headers.collect()) == [1, 3, 5]
    rows = {r["line_id"]: r for r in typed.collect()}
    assert set(rows) == {2, 7} and rows[2]["balance"] == -5.0 and rows[2]["label"] == 1.0
    assert sorted(r["line_id"] for r in bad.collect()) == [4, 6]


def test_colliding_layout_is_rejected():
    with pytest.raises(ValueError):
        Layout(width=4, numeric={"x": 1}, categorical={"c": levels(1, ["a", "b"])}).check()


def test_a_missing_line_is_not_valid(spark):
    typed, bad = parse_lines(spark.createDataFrame([(1, None), (2, "3")], "id int, line string"), "line", ["id"], ",", [Field("n", 0, "integer")], 1)
    assert [r["id"] for r in typed.collect()] == [2] and [(r["id"], r["reason"]) for r in bad.collect()] == [(1, "no line")]
