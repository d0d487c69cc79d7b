"""Tables in ascending order of an id, dealt into ranges of about as many rows each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_ranges(rows: DataFrame, column: str, ranges: int) -> list[tuple[int, int]]:
    """Smallest and largest id of each range, in ascending order; at most ``ranges`` pairs.

    Spark's range partitioning chooses the ranges, from the ids alone.  Null
    ids are in none, and equal ids never lie in two.
    """
    ids = rows.select(F.col(column).cast("long").alias("id")).where("id IS NOT NULL")
    dealt = ids.repartitionByRange(ranges, "id").withColumn("part", F.spark_partition_id())
    found = dealt.groupBy("part").agg(F.min("id").alias("least"), F.max("id").alias("most")).collect()
    return sorted((row["least"], row["most"]) for row in found)


def range_number(column: str, ranges: list[tuple[int, int]]) -> Column:
    """Number of the range that an id lies in, from 0; ids below all ranges and null ones count to the first."""
    if len(ranges) < 2:
        return F.lit(0)
    starts = F.array(*[F.lit(least) for least, _ in ranges[1:]])
    # A binary search: each step is taken if the start that it leads to isn't beyond the id.
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(ranges).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= F.col(column), at + step).otherwise(at))
