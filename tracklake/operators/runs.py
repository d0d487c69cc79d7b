"""Fetch runs: choosing one copy of each page, auditing the page chain and
assembling complete runs.

A run is one fetch of one playlist; its pages may repeat (retries), arrive
unreadable (NULL items) or be missing.  All decisions here are made on
page *metadata* (ids, times, item counts), a few dozen bytes per page, so the
shuffles below move metadata only.  Item arrays are touched once, when the
chosen pages of the selected runs are read back (``selected_entries``); that
read filters the page table where it is scanned, via a size-checked
broadcast of the chosen page ids, instead of shuffling the page table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake import workspace
from tracklake.operators.entries import explode_items
from tracklake.sources.tables import read_pages

PAGE_SIZE = 100

COPY_FIELDS = ["page_uid", "run_id", "playlist_id", "page_no", "fetched_at", "total", "next", "items.is_local"]


def page_copies(pages: DataFrame) -> DataFrame:
    """Metadata of every page row: readable flag and item count instead of items."""
    return pages.select(
        "page_uid",
        "run_id",
        "playlist_id",
        "page_no",
        "fetched_at",
        "total",
        "next",
        F.col("items").isNotNull().alias("readable"),
        F.when(F.col("items").isNotNull(), F.size("items").cast("bigint")).alias("n_items"),
    )


def read_copies(spark: SparkSession, root: str) -> DataFrame:
    """Page metadata straight from the page table (one narrow leaf of items is read)."""
    return page_copies(read_pages(spark, root, COPY_FIELDS))


def resolve_pages(copies: DataFrame) -> DataFrame:
    """One row per (run_id, page_no): the chosen copy and the copy count.

    The chosen copy is the readable one fetched first (ties: lower page_uid);
    when no copy is readable it is the copy with the lowest page_uid and its
    ``n_items`` is NULL.  Also carries the largest reported total and the
    earliest fetch time of the page's copies, for run-level audits.
    """
    choice = F.struct(
        (~F.col("readable")).alias("unreadable"),
        F.when(F.col("readable"), F.col("fetched_at")).alias("t"),
        F.col("page_uid").alias("page_uid"),
        F.col("n_items").alias("n_items"),
        F.col("next").alias("next"),
        F.col("fetched_at").alias("fetched_at"),
    )
    # One exchange: hash-partitioned by run, the copies of a page meet in one
    # task and every run-level step after this needs no further shuffle.
    return copies.repartition("run_id").groupBy("run_id", "page_no").agg(
        F.max("playlist_id").alias("playlist_id"),
        F.min(choice).alias("c"),
        F.count(F.lit(1)).alias("copies"),
        F.max("total").alias("max_total"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        "run_id",
        "page_no",
        "playlist_id",
        F.col("c.page_uid").alias("page_uid"),
        F.col("c.n_items").alias("n_items"),
        "copies",
        F.col("c.next").isNull().alias("is_last"),
        (~F.col("c.unreadable")).alias("readable"),
        F.col("c.fetched_at").alias("chosen_fetched_at"),
        "max_total",
        "first_fetched_at",
    )


def run_audit(resolved: DataFrame, with_pages: bool = False) -> DataFrame:
    """One row per run: expected pages, missing or unreadable pages, retried rows,
    broken next links, completeness, first fetch time and item count.

    ``resolved`` is partitioned by run (``resolve_pages``), so the run-wide
    total and the per-run aggregate run where the pages already are.  With
    ``with_pages`` a run also has ``page_uids``, its readable chosen pages, and
    ``fetched_at``, when the first of them was fetched, so a job that goes on
    to read the pages needn't resolve them again.
    """
    run = Window.partitionBy("run_id")
    total = F.coalesce(F.max("max_total").over(run), F.lit(0))
    pages = resolved.withColumn("expected_pages", F.greatest(F.lit(1), F.ceil(total / F.lit(PAGE_SIZE))).cast("bigint"))
    in_chain = (F.col("page_no") >= 0) & (F.col("page_no") < F.col("expected_pages"))
    last_no = F.col("expected_pages") - 1
    bad_next = (F.col("is_last") & (F.col("page_no") < last_no)) | (~F.col("is_last") & (F.col("page_no") == last_no))
    readable = lambda column: F.when(F.col("readable"), F.col(column))
    chosen = [F.min(readable("chosen_fetched_at")).alias("fetched_at"), F.collect_list(readable("page_uid")).alias("page_uids")] if with_pages else []
    runs = pages.groupBy("run_id").agg(
        F.max("playlist_id").alias("playlist_id"),
        F.max("expected_pages").alias("expected_pages"),
        F.count_if(in_chain & F.col("readable")).alias("present"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("retried_rows"),
        F.count_if(bad_next).cast("bigint").alias("bad_next"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.coalesce(F.sum(readable("n_items")), F.lit(0)).cast("bigint").alias("n_items"),
        *chosen,
    )
    return runs.select(
        "run_id",
        "playlist_id",
        "expected_pages",
        (F.col("expected_pages") - F.col("present")).alias("missing_pages"),
        "retried_rows",
        "bad_next",
        (F.col("expected_pages") == F.col("present")).alias("complete"),
        "first_fetched_at",
        "n_items",
        *(["fetched_at", "page_uids"] if with_pages else []),
    )


def latest_complete(audit: DataFrame) -> DataFrame:
    """Per playlist with a complete run: its complete run with the latest first
    fetch (ties: larger run_id), and the playlist's run count.  One aggregate."""
    latest = F.max(F.when(F.col("complete"), F.struct("first_fetched_at", "run_id", "n_items")))
    per = audit.groupBy("playlist_id").agg(latest.alias("l"), F.count(F.lit(1)).alias("n_runs"))
    return per.where(F.col("l").isNotNull()).select(
        "playlist_id", F.col("l.run_id").alias("run_id"), F.col("l.first_fetched_at").alias("first_fetched_at"),
        F.col("l.n_items").alias("n_items"), "n_runs",
    )


def chosen_pages(resolved: DataFrame, runs: DataFrame) -> DataFrame:
    """Readable chosen pages of the given runs with ``offset``: the number of
    items on earlier pages of the run, so entry numbers run 0.. in order."""
    pages = resolved.where("readable").join(runs.select("run_id"), "run_id")
    earlier = Window.partitionBy("run_id").orderBy("page_no").rowsBetween(Window.unboundedPreceding, -1)
    return pages.select(
        "run_id",
        "playlist_id",
        "page_no",
        "page_uid",
        "n_items",
        F.coalesce(F.sum("n_items").over(earlier), F.lit(0)).cast("bigint").alias("offset"),
    )


def selected_entries(
    spark: SparkSession,
    root: str,
    chosen: DataFrame,
    fields: list[str],
    numbered: bool = False,
    max_rows: int = workspace.BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Entries of the chosen pages, with their run, playlist and page number.

    The page table is filtered by the chosen page ids where it is read
    (``workspace.keep_keys``: the chosen ids or, when those are many, the
    few other ids are broadcast).  With ``numbered`` each entry also gets
    ``entry_no``, its place in the assembled run, which needs the chosen
    pages' offsets joined in.
    """
    page_cols = ["page_uid", "run_id", "playlist_id", "page_no"]
    pages = read_pages(spark, root, [*page_cols, *fields])
    if not numbered:
        universe = read_pages(spark, root, ["page_uid"])
        kept = workspace.keep_keys(pages, chosen, "page_uid", universe, max_rows)
        return explode_items(kept, page_cols)
    keys = chosen.select("page_uid", "offset")
    joined = workspace.join_bounded(pages, keys, "page_uid", max_rows=max_rows)
    return explode_items(joined, [*page_cols, "offset"]).withColumn("entry_no", F.col("offset") + F.col("pos"))


def complete_run_pages(spark: SparkSession, root: str, latest_only: bool) -> tuple[DataFrame, DataFrame]:
    """(runs, chosen pages) for every complete run, or only each playlist's latest one."""
    resolved = resolve_pages(read_copies(spark, root))
    audit = run_audit(resolved)
    runs = latest_complete(audit) if latest_only else audit.where("complete")
    runs = workspace.materialize(runs)
    return runs, chosen_pages(resolved, runs)
