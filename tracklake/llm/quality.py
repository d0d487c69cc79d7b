"""Quality rules: plain text measures, and how much a text reads like trusted ones.

The second rule compares two multinomials over hashed n-grams, single words and
pairs of neighbours: one of trusted texts (labelled good and not toxic) and one
of the whole corpus.  What the trusted texts have more often than the corpus
counts for a text, what they have less often against it, each by the logarithm
of the ratio.  The sum is divided by the number of n-grams.  Differences that
may be chance count nothing.
Texts below a threshold are rejected.  The threshold is the one that best
tells labelled toxic texts from trusted ones that took no part in the counts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.words import LOWER_CASE, Texts, mix, over_texts, per_text, text_groups

#: Labelled texts used at most: the trusted counts and the threshold are fitted on this sample.
LABELLED_ROWS = 40_000
#: Hashed n-grams fall into 2**BUCKET_BITS buckets, so the model has a fixed size.
BUCKET_BITS = 20
#: A bucket counts if the log-likelihood ratio statistic of its two counts is above this: by chance, one in 2000 is.
SURE = 12.0

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
NOT_LETTERS = np.array([not (chr(b).isalnum() or b >= 128) for b in range(256)])


@dataclass
class QualityModel:
    """Log ratios by bucket and the least score of a kept text."""

    ratios: np.ndarray
    threshold: float


def _hashed_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and text of every word as written, and of single words and pairs of their lower-case letters and digits."""
    shift = np.uint64(64 - BUCKET_BITS)
    plain = Texts(texts.data, texts.at, NOT_LETTERS, LOWER_CASE)
    _, written, text = texts.windows(1)
    buckets, owners = [written >> shift], [text]
    for size in (1, 2):
        _, spoken, text = plain.windows(size)
        buckets.append(mix(spoken + np.uint64(size)) >> shift)
        owners.append(text)
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def _scores(texts: Texts, ratios: np.ndarray) -> np.ndarray:
    buckets, text = _hashed_ngrams(texts)
    n = np.bincount(text, minlength=len(texts))
    return np.bincount(text, ratios[buckets], len(texts)) / np.maximum(n, 1)


def _labelled_sample(labels: DataFrame, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in order, whether trusted, and whether toxic, of at most ``rows`` labelled texts."""
    usable = (F.col("toxic") == 1) | ((F.col("toxic") == 0) & (F.col("quality") == 1))
    found = (
        labels.filter(usable & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .toArrow()
        .sort_by("doc_id")
    )
    toxic = found["toxic"].to_numpy() == 1
    return found["doc_id"].to_numpy(), ~toxic, toxic


def _found(ids, among: np.ndarray) -> np.ndarray:
    """Whether each id (an Arrow array) is among sorted ids."""
    known = ids.is_valid().to_numpy(zero_copy_only=False)
    values = ids.fill_null(0).to_numpy(zero_copy_only=False)
    at = np.minimum(np.searchsorted(among, values), max(len(among) - 1, 0))
    return known & (among[at] == values) if len(among) else np.zeros(len(values), bool)


def fit_quality(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> QualityModel:
    """Count the corpus and the trusted texts, and choose the threshold.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.  The corpus counts cover all texts.  Four fifths
    of the trusted sample are counted, the rest serves for the threshold.
    Without trusted texts there is no threshold, so all are kept.
    """
    ids, trusted, toxic = _labelled_sample(labels, labelled_rows)
    held_out = mix(ids.astype(np.uint64)) % np.uint64(5) == 0
    counted = ids[trusted & ~held_out]

    def partial_counts(batches):
        """Counts by bucket of one partition."""
        every, good = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            among = _found(batch.column(0), counted)
            for start, stop, data, at in text_groups(batch.column(1)):
                buckets, text = _hashed_ngrams(Texts(data, at))
                every += np.bincount(buckets, minlength=len(every))
                if among[start:stop].any():
                    good += np.bincount(buckets[among[start:stop][text]], minlength=len(good))
        filled = np.flatnonzero(every)
        for part in np.array_split(filled, len(filled) // 50_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(every[part]), pa.array(good[part])], ["bucket", "every", "good"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    sums = (
        texts.mapInArrow(partial_counts, "bucket int, every long, good long")
        .groupBy("bucket")
        .agg(F.sum("every").alias("every"), F.sum("good").alias("good"))
        .toArrow()
    )
    every, good = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    every[sums["bucket"]], good[sums["bucket"]] = sums["every"].to_numpy(), sums["good"].to_numpy()
    expected = every * (good.sum() / max(every.sum(), 1))
    sure = 2 * (good * np.log(np.maximum(good, 1) / np.maximum(expected, 1e-9)) - good + expected) > SURE
    ratios = np.where(sure, np.log((good + 1) / (expected + 1)), 0).astype(np.float32)

    judged = ids[toxic | held_out]
    if not len(judged) or not len(counted):
        return QualityModel(ratios, -np.inf)
    chosen = docs.sparkSession.createDataFrame([(int(i),) for i in judged], "doc_id long")
    scored = over_texts(
        docs.join(F.broadcast(chosen), "doc_id", "left_semi"), "doc_id", "text", "id long, score double",
        lambda some, data, at: [some, _scores(Texts(data, at), ratios)],
    ).toArrow()
    is_toxic = np.isin(scored["id"].to_numpy(), ids[toxic])
    return QualityModel(ratios, _threshold(scored["score"].to_numpy()[~is_toxic], scored["score"].to_numpy()[is_toxic]))


def _threshold(good: np.ndarray, bad: np.ndarray) -> float:
    """Least score to keep: the cut with the largest share of bad texts below it less that of good ones."""
    if not len(good) or not len(bad):
        return -np.inf
    cuts = np.unique(np.concatenate([good, bad]))
    below = lambda x: np.searchsorted(np.sort(x), cuts, "right") / len(x)
    best = int(np.argmax(below(bad) - below(good)))
    if below(bad)[best] <= below(good)[best]:
        return -np.inf
    return float((cuts[best] + cuts[min(best + 1, len(cuts) - 1)]) / 2)


def text_measures(texts: Texts) -> dict[str, np.ndarray]:
    """Plain measures of each text.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that repeat an earlier line;
    ``n_repeat_words``, words in 5-word windows that the text has twice or more.
    """
    salt = lambda text: mix(text.astype(np.uint64) + np.uint64(1))
    chars = texts.inside & ((texts.data & 0xC0) != 0x80)

    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.at[:-1], breaks + 1]))
    starts = starts[starts < len(texts.data)]
    ends = np.concatenate([starts[1:], [len(texts.data)]]) if len(starts) else starts
    ends = ends - (texts.data[ends - 1] == 10)
    with_word = np.searchsorted(texts.starts, starts) < np.searchsorted(texts.starts, ends)
    starts, ends = starts[with_word], ends[with_word]
    line_text = np.searchsorted(texts.at, starts, "right") - 1
    _, firsts = np.unique(texts.bytes_hash.of(starts, ends) ^ salt(line_text), return_index=True)
    n_lines = np.bincount(line_text, minlength=len(texts))

    start, window, text = texts.windows(5)
    _, which, times = np.unique(window ^ salt(text), return_inverse=True, return_counts=True)
    again = start[times[which] > 1]
    cover = np.zeros(len(texts.starts) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + 5, -1)
    return {
        "n_words": texts.n_words.astype(np.int64),
        "word_chars": per_text(chars, texts.at),
        "n_symbols": per_text(SYMBOLS[texts.data], texts.at),
        "n_dup_lines": n_lines - np.bincount(line_text[firsts], minlength=len(texts)),
        "n_repeat_words": per_text(np.cumsum(cover[:-1]) > 0, texts.first),
    }


def judge_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Measures and verdict of every row of ``docs``, repeated rows included.

    ``base_failed``: fewer than 10 words, or over a fifth of them in repeated
    windows.  ``kept``: not ``base_failed``, and a score of at least the
    model's threshold.  A null text has no words and so fails.
    """
    schema = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, score double"
    return over_texts(docs, "doc_id", "text", schema, lambda ids, data, at: [ids, *_judged(Texts(data, at), model)])


def _judged(texts: Texts, model: QualityModel) -> list[np.ndarray]:
    """Measures, whether the base rule fails, whether the text is kept, and its score."""
    found = text_measures(texts)
    failed = (found["n_words"] < 10) | (100 * found["n_repeat_words"] > 20 * found["n_words"])
    score = _scores(texts, model.ratios)
    return [*found.values(), failed, ~failed & (score >= model.threshold), score]


def is_kept(text: Column | str, model: QualityModel) -> Column:
    """The verdict of ``judge_quality`` on a text column, to filter rows by."""

    def judge(texts: pa.Array) -> pa.Array:
        kept = [_judged(Texts(data, at), model)[-2] for _, _, data, at in text_groups(texts)]
        return pa.array(np.concatenate(kept) if kept else [], pa.bool_())

    return F.arrow_udf(judge, "boolean")(text)


def document_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measures and verdict of every document, judged against its labelled part."""
    docs = spark.read.parquet(os.path.join(data_folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_folder, "labels.parquet"))
    return judge_quality(docs, fit_quality(docs, labels))
