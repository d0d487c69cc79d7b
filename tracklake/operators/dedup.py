"""Keyed de-duplication that keeps one whole row per key.

``keep_newest`` groups by the key and takes the maximum of one struct that
puts a rank first and the row's values after it.  So every value of an output
row comes from the same input row, ties are impossible when the rank ends in
unique ids, and the result does not depend on partitioning.

It is an aggregate, not a window: each map task first reduces its rows to one
per key (partial aggregation) and only those cross the shuffle.  A key that
holds a third of all rows therefore costs one row per map task downstream,
instead of one task sorting all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_newest(df: DataFrame, key: str | list[str], rank: Column, values: list[str]) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the row with the greatest ``rank``.

    ``df`` must hold ``key`` and ``values`` columns; the output has ``key`` then
    ``values``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max(F.struct(rank.alias("r"), F.struct(*values).alias("v"))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.v.{c}").alias(c) for c in values])
