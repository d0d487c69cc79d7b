"""Readers of the ingestion tables.

Each reader declares its schema instead of inferring it.  ``read_pages``
takes the dotted field paths a job uses and reads only those Parquet leaf
columns: Spark does not prune nested fields below an explode on its own, so
without this every job would read every field of every item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklake import model


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_pages(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """The page table (one row per API page as received), narrowed to ``fields``."""
    schema = model.PAGES if not fields else model.pruned(model.PAGES, fields)
    return spark.read.schema(schema).parquet(table_path(root, "playlist_pages"))


def read_landed(spark: SparkSession, root: str, fields: list[str] | None = None) -> DataFrame:
    """The landed raw documents (one row per stored file)."""
    schema = model.LANDED if not fields else model.pruned(model.LANDED, fields)
    return spark.read.schema(schema).parquet(table_path(root, "landed_documents"))


def read_links(spark: SparkSession, root: str) -> DataFrame:
    """Submitted playlist links."""
    return spark.read.schema(model.LINK_REQUESTS).parquet(table_path(root, "playlist_links"))


def read_known(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A serving table as loaded by earlier runs: ``artist``, ``album`` or ``song``."""
    spec = model.TABLES_BY_NAME[table]
    return spark.read.schema(spec.ddl()).parquet(table_path(root, f"known_{table}s"))
