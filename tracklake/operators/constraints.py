"""Key, not-null and reference rules as DataFrame operations.

Parquet and catalog tables enforce no constraints, so these checks run before
anything is written and return the offending rows instead of failing on the
first one.  Each is one aggregate or one semi/anti join: the checked batch is
never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(batch: DataFrame, key: str, loaded_keys: DataFrame | None = None) -> DataFrame:
    """Key values that are NULL, repeated in ``batch`` or already in ``loaded_keys``.

    One row per offending value (NULL counts as one value) with ``n_rows`` and
    ``already_loaded``.
    """
    counts = batch.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    if loaded_keys is None:
        counts = counts.withColumn("already_loaded", F.lit(False))
    else:
        flags = loaded_keys.select(F.col(key), F.lit(True).alias("already_loaded")).distinct()
        counts = counts.join(flags, key, "left").withColumn(
            "already_loaded", F.coalesce(F.col("already_loaded"), F.lit(False))
        )
    return counts.where(F.col(key).isNull() | (F.col("n_rows") > 1) | F.col("already_loaded"))


def not_null_violations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where any of ``columns`` is NULL; an empty string passes."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def foreign_key_violations(child: DataFrame, column: str, parent_keys: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from ``parent_keys``."""
    parents = parent_keys.select(F.col(parent_key).alias(column))
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
