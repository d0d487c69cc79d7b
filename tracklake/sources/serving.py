"""Serving tables in the Spark catalog, and a JDBC sink.

The serving tables are Parquet tables at explicit locations in a catalog
namespace.  Spark does not enforce their key, not-null or reference rules, so
``plans.serving`` checks every batch before it appends (parents first).
Replacing a table's rows is a write to a fresh folder followed by one
``ALTER TABLE ... SET LOCATION``: readers see either the old or the new rows,
never a half-written table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake import model


def create_serving_tables(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Create the namespace and the three tables where absent; existing rows stay.

    Returns the names of the tables this call created.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION '{location}'")
    created = [s.name for s in model.SERVING_TABLES if not spark.catalog.tableExists(f"{namespace}.{s.name}")]
    for spec in model.SERVING_TABLES:
        cols = ", ".join(
            f"{c.name} {c.ddl_type}{' NOT NULL' if c.name in spec.not_null else ''}" for c in spec.columns
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {namespace}.{spec.name} ({cols}) USING parquet "
            f"LOCATION '{location}/{spec.name}'"
        )
    return created


def describe_serving_tables(spark: SparkSession, namespace: str) -> DataFrame:
    """One row per column of the serving tables, in declared order, with key and not-null flags."""
    rows = []
    for spec in model.SERVING_TABLES:
        for i, col in enumerate(spark.catalog.listColumns(f"{namespace}.{spec.name}"), start=1):
            rows.append((spec.name, i, col.name, col.dataType, col.name == spec.key, col.name in spec.not_null))
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string, is_key boolean, not_null boolean"
    )


def serving_table(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    return spark.table(f"{namespace}.{table}")


def append(df: DataFrame, namespace: str, table: str) -> None:
    """Append rows (in the table's column order) to a serving table."""
    spec = model.TABLES_BY_NAME[table]
    df.select(*spec.column_names).write.insertInto(f"{namespace}.{table}")


def replace_rows(df: DataFrame, namespace: str, table: str, location_root: str) -> str:
    """Write ``df`` to a fresh folder and point the table at it in one catalog change."""
    spec = model.TABLES_BY_NAME[table]
    path = f"{location_root}/{table}-{uuid.uuid4().hex}"
    df.select(*spec.column_names).write.parquet(path)
    df.sparkSession.sql(f"ALTER TABLE {namespace}.{table} SET LOCATION '{path}'")
    df.sparkSession.catalog.refreshTable(f"{namespace}.{table}")
    return path


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    partitions: int = 8,
    batch_size: int = 1000,
) -> None:
    """Insert every row of ``df`` into a database table, ``partitions`` connections at a time.

    No conflict handling: run the checks of ``plans.serving`` first.
    """
    options = dict(properties)
    options["batchsize"] = str(batch_size)
    df.repartition(partitions).write.jdbc(url, table, mode="append", properties=options)


def keys_of(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Distinct non-NULL keys of a table with a constant TRUE ``flag`` column."""
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))
