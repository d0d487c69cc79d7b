"""Benchmark texts inside training texts, found with a positional inverted index.

A benchmark text is looked for by its windows of 13 words.  The corpus counts
tell the rarest terms of each window.  The index holds the postings (term,
document, position) of these terms.  A window can only begin where the
positions of its rare terms, each less its place in the window, agree; there
the words of the document are compared with those of the window.  Where they
agree but for a few words, the window has a proximity match: the passage may have
been edited.  All steps are DataFrame operations.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.workspace import join_bounded, materialize

WINDOW = 13
#: Terms of a window that the index is asked for.
RARE_TERMS = 2
#: Words that may have come or gone between the rare terms of a proximity match.
SLACK = 2


def word_list(text: str) -> Column:
    """Words of a text column: runs of digits, letters and characters beyond ASCII, A to Z in lower case."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def test_windows(tests: DataFrame) -> DataFrame:
    """Each distinct window once: ``phrase``, its ``terms`` in order, and the ``items`` that have it.

    ``tests`` has ``item_id`` and ``text``.  A text of fewer than 13 words, but
    not none, is one window.
    """
    words = tests.filter("item_id IS NOT NULL").select("item_id", word_list("text").alias("words")).filter("size(words) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - WINDOW + 1, F.lit(1)))
    windows = words.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, WINDOW))).alias("terms"))
    return windows.groupBy(F.array_join("terms", " ").alias("phrase")).agg(F.first("terms").alias("terms"), F.collect_set("item_id").alias("items"))


def rare_terms(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """(phrase, term, place) of the rarest terms of every window, by their counts in ``docs``; a window with a term that ``docs`` lack is left out."""
    places = windows.select("phrase", F.posexplode("terms").alias("place", "term"))
    words = docs.select(F.explode(word_list("text")).alias("term"))
    counts = join_bounded(words, places.select("term").distinct(), "term").groupBy("term").agg(F.count("*").alias("n"))
    ranked = places.join(counts, "term", "left").groupBy("phrase").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "place"))).alias("terms")
    )
    rarest = ranked.filter(F.col("terms")[0]["n"] > 0).select("phrase", F.explode(F.slice("terms", 1, RARE_TERMS)).alias("t"))
    return rarest.select("phrase", "t.term", "t.place")


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The index: ``term``, ``doc_id`` and ``position`` (from 0) of every occurrence of the given terms."""
    words = docs.filter("doc_id IS NOT NULL").select("doc_id", F.posexplode(word_list("text")).alias("position", "term"))
    return materialize(join_bounded(words, terms.select("term").distinct(), "term").select("term", "doc_id", "position"))


def near_matches(begins: DataFrame, wanted: DataFrame, slack: int) -> DataFrame:
    """(doc_id, phrase) where all rare terms of a window lie as in the window, give or take ``slack`` words.

    ``begins`` has a row for each place where a rare term (``place`` in its
    window) would let the window ``start``; ``wanted`` the number of rare terms
    of each phrase.
    """
    # Rows are sorted by hashes of the phrases, and the places met are the bits of a number.
    starts = begins.select("doc_id", F.xxhash64("phrase").alias("id"), "start", F.expr("shiftleft(1, place)").alias("bit"))
    ahead = Window.partitionBy("doc_id", "id").orderBy("start").rangeBetween(0, slack)
    met = starts.select("doc_id", "id", F.bit_count(F.bit_or("bit").over(ahead)).alias("n"))
    phrases = wanted.select(F.xxhash64("phrase").alias("id"), "phrase", "wanted")
    return join_bounded(met, phrases, "id").filter("n = wanted").select("doc_id", "phrase").distinct()


def contamination(docs: DataFrame, tests: DataFrame, slack: int | None = None) -> DataFrame:
    """What each row of ``docs`` has of the benchmark texts.

    ``n_words``; ``n_hit``, words inside a window's occurrence; ``item_ids``,
    the texts with an occurring window, sorted as strings; ``contaminated``,
    whether at least a twentieth of the words is hit.  With ``slack``, also
    ``near_item_ids``: texts with a proximity match, exact ones included (see
    ``near_matches``); they are no verdict.  A null text has no words.  Rows of one id are judged each by its own text; a row without an
    id is not searched and has no hits.
    """
    docs = docs.select("doc_id", "text")
    windows = materialize(test_windows(tests))
    rarest = materialize(rare_terms(docs, windows))
    index = postings(docs, rarest)
    begins = join_bounded(index, rarest, "term").select("doc_id", "phrase", "term", "place", (F.col("position") - F.col("place")).alias("start"))
    wanted = rarest.groupBy("phrase").agg(F.count("*").alias("wanted"))
    agreed = begins.filter("start >= 0").distinct().groupBy("doc_id", "start", "phrase").agg(F.count("*").alias("n"))
    places = join_bounded(join_bounded(agreed, wanted, "phrase").filter("n = wanted"), windows, "phrase")
    asked = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "terms", "items")).alias("asked"))
    also = []
    if slack is not None:
        near = join_bounded(near_matches(begins, wanted, slack), windows.select("phrase", F.explode("items").alias("item")), "phrase")
        near = near.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("near_item_ids"))
        asked = asked.join(near, "doc_id", "full")
        also = [F.coalesce("near_item_ids", F.array().cast("array<string>")).alias("near_item_ids")]

    found = join_bounded(docs, asked, "doc_id", "left", max_rows=500_000).withColumn("words", word_list("text"))
    same = F.filter("asked", lambda a: F.slice("words", a["start"] + 1, F.size(a["terms"])) == a["terms"])
    found = found.select("doc_id", F.size("words").cast("long").alias("n_words"), F.coalesce(same, F.array().cast("array<struct<start:int,terms:array<string>,items:array<bigint>>>")).alias("found"), *also)
    hit = F.array_distinct(F.flatten(F.transform("found", lambda a: F.sequence(a["start"], a["start"] + F.size(a["terms"]) - 1))))
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda a: F.transform(a["items"], lambda i: i.cast("string"))))))
    counted = found.select("doc_id", "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("item_ids"), *(["near_item_ids"] if also else []))
    return counted.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def document_contamination(spark: SparkSession, data_folder: str) -> DataFrame:
    """How much of each document comes from the benchmark, from which of its texts, and how many it may have edited."""
    tables = [spark.read.parquet(os.path.join(data_folder, f"{name}.parquet")) for name in ("documents", "benchmark")]
    found = contamination(*tables, slack=SLACK)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )
