"""Clean, de-duplicate and pack a corpus of documents, stage by stage.

Each stage takes the documents that the one before kept, is written as Parquet
to the shared folder, and is read again by the next.  All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.contamination import contamination
from tracklake.llm.jaccard import near_duplicates
from tracklake.llm.packing import pack_texts
from tracklake.llm.quality import fit_quality, is_kept
from tracklake.llm.suffixes import cut_passages, repeated_passages
from tracklake.llm.tokens import tokenizer_file
from tracklake.workspace import materialize


#: Largest batch of texts sent to Python at once. Every task holds a few, which would be much memory at Spark's usual 64 MB.
BATCH_BYTES = 4 << 20


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in small batches from here on, in the whole session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Each row is judged by its own text, whatever its id."""
    small_batches(spark)
    return docs.where(is_kept("text", fit_quality(docs, _table(spark, sf_dir, "labels"))))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of equal rows one stays.  A row without an id stays unless it equals another one.
    """
    small_batches(spark)
    copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    again = materialize(docs.groupBy(F.col("doc_id").alias("_again")).count().where("count > 1").select("_again"))
    if again.isEmpty():
        return left
    same = left["doc_id"].eqNullSafe(again["_again"])
    return left.join(again, same, "left_anti").unionByName(left.join(again, same, "left_semi").distinct())


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has too; those left without words go."""
    small_batches(spark)
    left = cut_passages(docs, materialize(repeated_passages(docs)))
    return left.withColumn("n_chars", F.length("text").cast("long")).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    found = contamination(docs, _table(spark, sf_dir, "benchmark")).filter("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2048; one row for each piece."""
    small_batches(spark)
    return pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = _table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
