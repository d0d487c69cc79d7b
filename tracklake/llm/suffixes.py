"""Passages that occur more than once in a corpus, by a sparse suffix array.

Of all suffixes (the text from some word on) only a few are kept: in every
stretch of ``WINDOW`` word positions, the one whose first ``KEY_WORDS`` words
have the least hash.  The choice depends on the words alone, so a passage of
``KEY_WORDS + WINDOW - 1`` words keeps the same suffix wherever it stands.
Kept suffixes that begin with the same words are neighbours in sorted order.
Around them, every window of ``MIN_WORDS`` words is compared with the first of
its equals, by document and position.  The first holder of a few common words
need not hold the whole passage, so they decide only where to look.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklake.llm.words import Texts, over_texts, text_groups
from tracklake.workspace import join_bounded, materialize

KEY_WORDS, WINDOW = 30, 21
MIN_WORDS = KEY_WORDS + WINDOW - 1


def sparse_suffixes(docs: DataFrame) -> DataFrame:
    """Kept suffixes: hash of the first ``KEY_WORDS`` words, ``doc_id``, and the word where it begins."""

    def work(ids, data, at):
        import pyarrow as pa

        texts = Texts(data, at)
        start, key, text = texts.windows(KEY_WORDS)
        if len(key) < WINDOW:
            return [ids[:0], pa.array([], pa.int64()), pa.array([], pa.int64())]
        # The least of each WINDOW successive ones, where all lie in one text.
        within = np.flatnonzero(text[: len(text) - WINDOW + 1] == text[WINDOW - 1 :])
        least = np.lib.stride_tricks.sliding_window_view(key, WINDOW).argmin(axis=1)
        kept = np.unique(within + least[within])
        return [ids.take(pa.array(text[kept])), key[kept].view(np.int64), start[kept] - texts.first[text[kept]]]

    return over_texts(docs.filter("doc_id IS NOT NULL"), "doc_id", "text", "doc_id long, key long, word long", work)


def _windows_at(docs: DataFrame, points: DataFrame, size: int) -> DataFrame:
    """Hashes of the windows of ``size`` words that begin at most ``WINDOW`` - 1 words before a point (``doc_id``, ``word``) or there.

    One row for each point, with the first word of its first window; a window
    near several points goes to the first of them.
    """
    asked = points.groupBy("doc_id").agg(F.sort_array(F.collect_set("word")).alias("words"))
    texts = join_bounded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), asked, "doc_id", max_rows=1_000_000)

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for first, stop, data, at in text_groups(batch.column(1)):
                texts = Texts(data, at)
                _, hashes, owner = texts.windows(size)
                begin = np.searchsorted(owner, np.arange(len(texts) + 1))
                points = batch.column(2).slice(first, stop - first)
                text = np.repeat(np.arange(len(texts)), points.value_lengths().to_numpy())
                word = points.flatten().to_numpy()
                low = np.maximum(word - WINDOW + 1, 0)
                next_one = np.flatnonzero(text[1:] == text[:-1]) + 1
                low[next_one] = np.maximum(low[next_one], word[next_one - 1] + 1)
                n = np.minimum(word + 1, np.diff(begin)[text]) - low
                text, low, n = text[n > 0], low[n > 0], n[n > 0]
                offsets = np.concatenate([[0], np.cumsum(n)])
                taken = hashes[np.repeat(begin[text] + low - offsets[:-1], n) + np.arange(offsets[-1])]
                windows = pa.ListArray.from_arrays(offsets.astype(np.int32), taken.view(np.int64))
                ids = batch.column(0).slice(first, stop - first).take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(low), windows], ["doc_id", "word", "windows"])

    return texts.select("doc_id", "text", "words").mapInArrow(read, "doc_id long, word long, windows array<long>")


def _later(places: DataFrame, firsts: DataFrame, key: str) -> DataFrame:
    """``places`` whose ``key`` an earlier place has too, with the document of the first one as ``other``."""
    shared = materialize(firsts.filter("n > 1").select(key, "first.doc_id", "first.word").toDF(key, "other", "there"))
    return places.join(shared, key).filter("struct(doc_id, word) > struct(other, there)")


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Stretches of text that also occur earlier in the corpus, by ``doc_id`` and then by position.

    One row for each stretch of ``min_words`` words or more: ``doc_id``,
    ``first_word`` and ``end_word`` (positions from 0, the end not included),
    ``n_words``, and ``earlier_doc_id``, a document that has (a part of) it
    earlier.  The earliest occurrence gives no row.  Words are runs without
    white space and must be equal in all their characters.  Null and short
    texts and rows without an id give no row; rows of one id count as one text.
    """
    if min_words < MIN_WORDS:
        raise ValueError(f"passages of under {MIN_WORDS} words may keep no common suffix")
    suffixes = materialize(sparse_suffixes(docs))
    common = materialize(suffixes.groupBy("key").count().filter("count > 1").select("key"))
    points = suffixes.join(common, "key", "left_semi").select("doc_id", "word")
    rows = materialize(_windows_at(docs, points, min_words).withColumn("row", F.xxhash64("windows")))

    # Of equal rows of windows the later ones are repeats as a whole; only the first one's windows are looked up singly.
    firsts = materialize(rows.groupBy("row").agg(F.min(F.struct("doc_id", "word", "windows")).alias("first"), F.count("*").alias("n")))
    whole = _later(rows.select("row", "doc_id", "word", F.size("windows").alias("size")), firsts, "row")
    single = firsts.select("first.doc_id", "first.word", F.posexplode("first.windows").alias("at", "window"))
    single = single.select("window", "doc_id", (F.col("word") + F.col("at")).alias("word"))
    parts = _later(single, single.groupBy("window").agg(F.min(F.struct("doc_id", "word")).alias("first"), F.count("*").alias("n")), "window")
    matches = whole.drop("row").unionByName(parts.drop("window").withColumn("size", F.lit(1))).select(
        "doc_id", "other", F.col("word").alias("low"), (F.col("word") + F.col("size") + min_words - 1).alias("high")
    )

    # Matches of one text that touch are one stretch.
    by_place = Window.partitionBy("doc_id").orderBy("low", "high")
    reach = F.max("high").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    stretches = matches.withColumn("begins", F.coalesce(F.col("low") > reach, F.lit(True)).cast("int")).withColumn("stretch", F.sum("begins").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        stretches.groupBy("doc_id", "stretch")
        .agg(F.min("low").alias("first_word"), F.max("high").alias("end_word"), F.min("other").alias("earlier_doc_id"))
        .select("doc_id", "first_word", "end_word", (F.col("end_word") - F.col("first_word")).alias("n_words"), "earlier_doc_id")
    )


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the given stretches of words; other columns stay as they are."""
    name = "_spans"
    while name in docs.columns:
        name += "_"
    spans = passages.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "end_word"))).alias(name))
    joined = docs.join(spans, "doc_id", "left")
    # Spark may run a deterministic function again for each later use of the text; this one is run once.

    @F.pandas_udf("string")
    def cut(text, spans):
        import pandas as pd

        kept = []
        for t, s in zip(text, spans):
            if t is None or s is None or not len(s):
                kept.append(t)
                continue
            data = t.encode()
            words = Texts(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
            starts, parts, at = np.append(words.starts, len(data)), [], 0
            for span in s:
                parts.append(data[at : starts[span["first_word"]]])
                at = starts[span["end_word"]]
            kept.append(b"".join([*parts, data[at:]]).decode())
        return pd.Series(kept, dtype=object)

    return joined.withColumn("text", F.when(F.col(name).isNull(), F.col("text")).otherwise(cut.asNondeterministic()("text", name))).select(docs.columns)


def repeated_document_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return repeated_passages(spark.read.parquet(os.path.join(data_folder, "documents.parquet")))
