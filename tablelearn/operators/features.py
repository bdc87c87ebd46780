"""Feature encoding: fixed one-hot layouts, assembly, polynomial expansion.

A layout maps every input column to slots of one feature vector: numeric
columns own one slot, categorical columns own one slot per known level.
Encoding is a literal-map lookup per column (JVM side, no join), producing
either a dense ``array<double>`` or the long form ``(slot, value)`` with
zero slots absent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """``numeric`` maps a column to its slot; ``categorical`` maps a column to ``{level: slot}``."""

    width: int
    numeric: dict[str, int]
    categorical: dict[str, dict[str, int]]

    def check(self) -> None:
        used: dict[int, str] = {}
        for name, slot in self.numeric.items():
            if slot in used:
                raise ValueError(f"slot {slot} used by {used[slot]} and {name}")
            used[slot] = name
        for name, levels in self.categorical.items():
            for level, slot in levels.items():
                if slot in used:
                    raise ValueError(f"slot {slot} used by {used[slot]} and {name}={level}")
                used[slot] = f"{name}={level}"
        if any(s < 0 or s >= self.width for s in used):
            raise ValueError("slot outside the vector width")

    @property
    def category_slots(self) -> list[int]:
        return sorted(s for levels in self.categorical.values() for s in levels.values())


def levels(start: int, values: Sequence[str]) -> dict[str, int]:
    """Consecutive slots from ``start`` for the given levels, in order."""
    return {v: start + i for i, v in enumerate(values)}


def _slot_values(layout: Layout) -> list[tuple[int, Column]]:
    """(slot, value) for every slot of the layout, as Column expressions."""
    by_slot: dict[int, Column] = {}
    for name, slot in layout.numeric.items():
        by_slot[slot] = F.col(name).cast("double")
    for name, lv in layout.categorical.items():
        for level, slot in lv.items():
            by_slot[slot] = F.when(F.col(name) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
    return [(s, by_slot.get(s, F.lit(0.0))) for s in range(layout.width)]


def dense_features(layout: Layout) -> Column:
    """The encoded row as a dense ``array<double>`` of the layout's width."""
    layout.check()
    return F.array(*[F.coalesce(v, F.lit(0.0)) for _, v in _slot_values(layout)])


def one_hot_long(df: DataFrame, layout: Layout, keep: Sequence[str]) -> DataFrame:
    """One row per input row and non-zero slot: ``keep`` columns, ``slot``, ``value``.

    Categorical columns set a slot only for a listed level (case-sensitive);
    any other value sets nothing and no level is dropped.
    """
    layout.check()
    entries = []
    for name, slot in layout.numeric.items():
        entries.append(F.struct(F.lit(slot).alias("slot"), F.col(name).cast("double").alias("value")))
    for name, lv in layout.categorical.items():
        lookup = F.create_map(*[x for level, slot in lv.items() for x in (F.lit(level), F.lit(slot))])
        entries.append(F.struct(F.element_at(lookup, F.col(name)).alias("slot"), F.lit(1.0).alias("value")))
    exploded = df.select(*keep, F.explode(F.array(*entries)).alias("e"))
    return exploded.where(F.col("e.slot").isNotNull() & F.col("e.value").isNotNull() & (F.col("e.value") != 0)).select(
        *keep, F.col("e.slot").cast("int").alias("slot"), F.col("e.value").alias("value")
    )


def distinct_examples(encoded: DataFrame, id_col: str, label_col: str, features_col: str) -> DataFrame:
    """Merge rows equal in label and every feature value.

    The example keeps the smallest id and counts its rows.  The grouping is
    partial per task then final, so a feature vector shared by a large share
    of the rows still costs one row per task before the shuffle.
    """
    return encoded.groupBy(label_col, features_col).agg(
        F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("lines")
    )


def monomials(names: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """All monomials of degree 1..``degree`` as tuples of factor names in input order."""
    out: list[tuple[str, ...]] = []
    for d in range(1, degree + 1):
        out.extend(combinations_with_replacement(names, d))
    return out


def poly_expand_long(df: DataFrame, keep: Sequence[str], names: Sequence[str], degree: int) -> DataFrame:
    """One row per input row and monomial: ``keep``, ``term`` ('a*b'), ``value`` (the product)."""
    entries = []
    for mono in monomials(names, degree):
        value = F.lit(1.0)
        for factor in mono:
            value = value * F.col(factor).cast("double")
        entries.append(F.struct(F.lit("*".join(mono)).alias("term"), value.alias("value")))
    return df.select(*keep, F.explode(F.array(*entries)).alias("m")).select(*keep, "m.term", "m.value")


def learn_slots(df: DataFrame, columns: Sequence[str], scratch: str) -> DataFrame:
    """A one-hot dictionary of all values: ``column``, ``value``, ``slot``, numbered by column in the given order, then by value.

    Values are sorted into ranges, which are written to the new folder ``scratch``;
    a slot is a value's rank in its range after all earlier ranges, so no task sees all values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("at"), F.lit(c).alias("column"), F.col(c).alias("value")) for i, c in enumerate(columns)]))
    distinct = df.select(values.alias("v")).select("v.*").where(F.col("value").isNotNull()).distinct()
    distinct.repartitionByRange("at", "value").withColumn("range", F.spark_partition_id()).write.parquet(scratch)
    ranged = df.sparkSession.read.parquet(scratch)
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rank = F.row_number().over(Window.partitionBy("range").orderBy("at", "value"))
    return ranged.withColumn("rank", rank).join(offsets, "range").select("column", "value", (F.col("offset") + F.col("rank") - 1).cast("int").alias("slot"))


def encode_slots(df: DataFrame, key: str, columns: Sequence[str], dictionary: DataFrame) -> DataFrame:
    """``key`` and ``slots``, the sorted slots of the row's values; null or unlisted values set none."""
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns]))
    long = df.select(key, values.alias("v")).select(key, "v.*")
    return long.join(dictionary, ["column", "value"], "left").groupBy(key).agg(F.sort_array(F.collect_list("slot")).alias("slots"))
