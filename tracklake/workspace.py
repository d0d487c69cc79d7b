"""Shared folders and size-checked joins.

Jobs that write intermediate tables, stream checkpoints or serving tables put
them under the folder the cluster names in ``spark.checkpoint.dir``: it is
shared by all executors, so a lost executor never loses written state.  Only a
local-mode session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast by ``join_bounded``.
BROADCAST_MAX_ROWS = 2_000_000
# Largest size of its Parquet files; in memory it takes a few times as much.
BROADCAST_MAX_BYTES = 64 << 20
# Largest size of its rows as text: files of repeated values are far smaller than the rows in memory.
BROADCAST_MAX_TEXT = 32 << 20


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if missing in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tracklake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/tracklake/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage (a lost executor never recomputes upstream stages),
    runs the upstream plan exactly once (an eager ``checkpoint()`` computes it
    twice: once to count, once to save), and gives later plans true sizes.
    """
    spark = df.sparkSession
    path = new_folder(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_small(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether a table read from files may be broadcast, by its rows, the size of its files and that of its values."""
    files = table.groupBy(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).count()
    rows, size = files.agg(F.sum("count"), F.sum("size")).first()
    if (rows or 0) > max_rows or (size or 0) > BROADCAST_MAX_BYTES:
        return False
    return (table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_MAX_TEXT


def join_bounded(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str],
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a side that is usually small, broadcasting it only when it is.

    ``small`` is written once to the shared folder and measured.  Within
    ``max_rows`` and the sizes that ``is_small`` allows it is broadcast, so ``big`` is filtered where it is read and
    never shuffled; beyond that the join is left to a shuffle join.
    """
    small = materialize(small)
    if is_small(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


def keep_keys(
    big: DataFrame,
    keys: DataFrame,
    key: str,
    universe: DataFrame | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Rows of ``big`` whose ``key`` is among ``keys``, filtered where ``big`` is read.

    ``keys`` is written once and measured (repeated keys are harmless: the
    joins are semi and anti joins).  Within ``max_rows`` it is broadcast
    (semi join).  Otherwise, given ``universe`` (every key ``big`` can hold),
    the complement ``universe - keys`` is computed on keys only and, within
    ``max_rows``, broadcast instead (anti join): selecting almost everything
    costs a broadcast of the few rejected keys.  Only when both sides are
    large does ``big`` take part in a shuffle join.
    """
    keys = materialize(keys.select(key))
    if is_small(keys, max_rows):
        return big.join(F.broadcast(keys), key, "left_semi")
    if universe is not None:
        others = materialize(universe.select(key).join(keys, key, "left_anti"))
        if is_small(others, max_rows):
            return big.join(F.broadcast(others), key, "left_anti")
    return big.join(keys, key, "left_semi")


def run_together(*actions: Callable[[], object]) -> list[object]:
    """Run independent Spark actions as concurrent jobs and return their results.

    Spark schedules jobs submitted from several threads side by side, so
    small independent writes share the executors instead of queueing.  The
    first failure is raised after all actions have finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
    return [f.result() for f in futures]
