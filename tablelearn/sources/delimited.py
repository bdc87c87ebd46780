"""Delimited text lines to typed rows, with a quarantine for malformed lines.

Lines arrive as a string column (one row per line).  Splitting, trimming,
unquoting, type checks and casts are all Column expressions, so parsing is
a single map-side stage with no Python in the hot path.  Every input line
ends up in exactly one of: the typed table, the quarantine (with a reason),
or -- for files with header lines -- the dropped headers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class Field:
    """One field of a delimited line: its output name, position and kind.

    ``kind`` is ``text`` (kept as trimmed text), ``decimal`` or ``integer``
    (checked, then cast to double), or ``choice`` (text that must be one of
    ``choices``).
    """

    name: str
    position: int
    kind: str = "text"
    choices: tuple[str, ...] = field(default_factory=tuple)


def read_delimited(spark, path: str, sep: str, schema: StructType, header: bool = False) -> DataFrame:
    """Delimited files with a fixed schema; fields are trimmed and quotes removed."""
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", str(header).lower())
        .option("quote", '"')
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def split_fields(line: Column, sep: str, strip_quotes: bool = False) -> Column:
    """Split a line on a literal separator; each field trimmed, quotes removed if asked."""
    pattern = "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep
    parts = F.split(line, pattern, -1)
    if strip_quotes:
        return F.transform(parts, lambda x: F.trim(F.regexp_replace(x, '"', "")))
    return F.transform(parts, lambda x: F.trim(x))


def parse_lines(
    lines: DataFrame,
    line_col: str,
    keep_cols: Sequence[str],
    sep: str,
    fields: Sequence[Field],
    n_fields: int,
    strip_quotes: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Returns ``(typed, quarantine)``.

    A line is valid when it splits into exactly ``n_fields`` fields and
    every checked field passes.  ``quarantine`` holds ``keep_cols``, the raw
    line and the first failing check as ``reason``.
    """
    arr = "__fields"
    # exploding a single array keeps later checks from splitting the line again
    df = lines.withColumn(arr, F.explode(F.array(split_fields(F.col(line_col), sep, strip_quotes))))
    checks: list[tuple[str, Column]] = [
        ("no line", F.col(line_col).isNull()),
        ("empty line", F.trim(F.col(line_col)) == F.lit("")),
        (f"expected {n_fields} fields", F.size(arr) != F.lit(n_fields)),
    ]
    for f in fields:
        value = F.get(F.col(arr), f.position)
        if f.kind == "decimal":
            checks.append((f"{f.name} is not a decimal number", ~value.rlike(DECIMAL_PATTERN)))
        elif f.kind == "integer":
            checks.append((f"{f.name} is not an integer", ~value.rlike(INTEGER_PATTERN)))
        elif f.kind == "choice":
            checks.append((f"{f.name} is not one of {', '.join(f.choices)}", ~value.isin(*f.choices)))
    reason = F.lit(None).cast("string")
    for text, failed in reversed(checks):
        reason = F.when(failed, F.lit(text)).otherwise(reason)
    df = df.withColumn("__reason", reason)
    quarantine = df.where(F.col("__reason").isNotNull()).select(
        *keep_cols, F.col(line_col).alias("line"), F.col("__reason").alias("reason")
    )
    out = []
    for f in fields:
        value = F.get(F.col(arr), f.position)
        if f.kind in ("decimal", "integer"):
            value = value.cast("double")
        out.append(value.alias(f.name))
    typed = df.where(F.col("__reason").isNull()).select(*keep_cols, *out)
    return typed, quarantine
