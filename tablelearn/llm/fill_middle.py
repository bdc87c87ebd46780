"""Documents rearranged for fill-in-the-middle training.

A text is cut into prefix, middle and suffix, and the parts are put in an order
in which a model reads both sides before it writes the middle.  One full match of
a repeated unit keeps the end of every repetition, which gives the number of units
and the place of both cuts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.arrow_text import slices
from tablelearn.tables import read_table

#: What a cut never divides: one character (code point).
UNIT = r"(?s:.)"
#: The marks before prefix, suffix and middle.
MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
#: Longest stretch of text, in characters, that one match covers: each unit costs about 170 bytes while it is matched.
STRETCH = 1 << 20
CUT = "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string"


def unit_ends(text: str, unit: regex.Pattern, stretch: int = STRETCH) -> np.ndarray:
    """End of every unit, from left to right.  ``unit`` is a repeated group; a text that it does not cover has no units."""
    if len(text) <= stretch:
        match = unit.fullmatch(text)
        return np.array(match.ends(1) if match else [], np.int64)
    ends, at = [], 0
    while at < len(text):
        # units that touch the end of a stretch may go on behind it, so the last one is matched again
        found = np.array(unit.match(text, at, min(at + stretch, len(text))).ends(1), np.int64)
        if len(found) > 1 and at + stretch < len(text):
            found = found[:-1]
        if not len(found) or found[-1] == at:
            return np.zeros(0, np.int64)
        ends.append(found)
        at = int(found[-1])
    return np.concatenate(ends)


def _draw(seed: int, place: int) -> Column:
    """The ``place``-th 32-bit number of a document's own hash."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * place + 1, 8), 16, 10).cast("bigint")


def _rearrange(batches: Iterator[pa.RecordBatch], unit: str, marks: tuple[str, str, str]) -> Iterator[pa.RecordBatch]:
    before, after, middle = marks
    units = regex.compile(f"({unit})*")
    for batch in slices(batches):
        rows = []
        columns = [batch.column(name).to_pylist() for name in ("text", "first", "second", "form")]
        for text, first, second, form in zip(*columns):
            text = text or ""
            ends = unit_ends(text, units)
            n = len(ends)
            if not n or any(mark in text for mark in marks):
                form = PLAIN
            if form == PLAIN:
                rows.append((n, form, None, None, text))
                continue
            low, high = sorted((first % (n + 1), second % (n + 1)))
            a, b = (int(ends[k - 1]) if k else 0 for k in (low, high))
            parts = (before, text[:a], after, text[b:]) if form == PSM else (after, text[b:], before, text[:a])
            rows.append((n, form, a, b - a, "".join((*parts, middle, text[a:b]))))
        n, form, prefix, inner, output = zip(*rows)
        integers = [pa.array(x, pa.int64()) for x in (n, prefix, inner)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), integers[0], pa.array(form, pa.string()), *integers[1:], pa.array(output, pa.string())],
            names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
        )


def fill_in_middle(
    documents: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1, unit: str = UNIT, marks: tuple[str, str, str] = MARKS
) -> DataFrame:
    """Every document in the order prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), or as it is (``plain``).

    Columns: doc_id, n (units of the text), form, prefix_chars, middle_chars
    (characters; null if plain) and output.  Of 100 documents about ``plain_percent``
    stay plain, and of the others ``spm_percent`` have the suffix first.  A text that
    is null, empty, holds one of the marks or is not made of whole units stays plain;
    a null text gives an empty output.  Cuts depend on doc_id, seed and number of
    units alone, so repeated rows are cut alike and a lost task repeats its answer.
    A null doc_id counts as an empty one.
    """
    form = F.when(_draw(seed, 2) % 100 >= 100 - plain_percent, PLAIN).when(_draw(seed, 3) % 100 < spm_percent, SPM).otherwise(PSM)
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second"), form.alias("form"))
    return rows.mapInArrow(lambda batches: _rearrange(batches, unit, marks), CUT)


def restored_text(marks: tuple[str, str, str] = MARKS) -> Column:
    """The exact text behind columns form and output.

    No mark occurs in a text that was cut, so the first of each kind is the one that was put there.
    """
    before, after, middle = (regex.escape(mark) for mark in marks)
    psm = F.regexp_replace("output", f"(?s)^{before}(.*?){after}(.*?){middle}(.*)$", "$1$3$2")
    spm = F.regexp_replace("output", f"(?s)^{after}(.*?){before}(.*?){middle}(.*)$", "$2$3$1")
    return F.when(F.col("form") == PSM, psm).when(F.col("form") == SPM, spm).otherwise(F.col("output"))


def middle_filled_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents cut for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read_table(spark, base, "documents"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored_text(), 256).alias("restored_sha256")
    )
