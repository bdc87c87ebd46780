"""Keyed pseudo-randomness that does not depend on partitioning.

``randomSplit`` and ``sample`` draw from per-partition generators, so the
rows they pick change when the input is split differently.  Hashing the key
instead gives every row a fixed uniform value: the first eight hex digits of
``md5(seed || ':' || key)`` read as an unsigned 32-bit integer, over 2^32.
The same rule written in SQL gives the same rows in any engine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_uniform(key: Column | str, seed: str | int) -> Column:
    """Uniform value in [0, 1) fixed by ``(seed, key)``; the key is rendered in decimal."""
    key_col = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), key_col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def keyed_part(
    key: Column | str,
    seed: str | int,
    weights: Sequence[float],
    names: Sequence[str],
) -> Column:
    """Name of the part a key falls in, splitting [0, 1) by cumulative weights."""
    if len(weights) != len(names) or not weights:
        raise ValueError("weights and names must have the same non-zero length")
    total = float(sum(weights))
    u = keyed_uniform(key, seed)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(name)).otherwise(expr)
    return expr
