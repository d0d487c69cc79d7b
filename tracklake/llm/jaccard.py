"""Texts that share most of their word n-grams, and the groups they form.

Candidates come from many global orders of all n-grams.  Under each order a
text has a first n-gram, its prefix.  The orders are taken in sets of three;
two texts are candidates if their prefixes agree under all three orders of a
set.  With 32 sets, a pair at a similarity of 0.8 is missed with a probability
of 1e-10, one at 0.85 with 6e-14, however long the texts are.  Unrelated texts
with a common passage hardly ever agree three times, so the candidates form
small families.  Inside a family every text is compared exactly.  Many short
texts can still form a long chain of candidates; such a family is compared
only where prefixes agree.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.words import LOWER_CASE, Texts, mix, over_texts, text_groups
from tracklake.operators.graph import connected_components
from tracklake.workspace import join_bounded, materialize

SETS, ORDERS = 32, 3

#: n-grams of a family that are compared in one task; larger families are compared block by block.
BLOCK_NGRAMS = 4_000_000

#: Texts times n-grams of a family from which it may be compared by agreeing prefixes instead of as a whole.
LARGE_FAMILY = 50_000_000

_ORDERS = np.random.default_rng(7).integers(1, 2**63, SETS * ORDERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text in ascending order, and where each text's begin."""
    _, hashes, text = texts.windows(words, short=True)
    at = np.searchsorted(text, np.arange(len(texts) + 1))
    sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)])


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """Number of n-grams, a 128-bit hash of the set, and a key for each set of orders."""

    def work(ids, data, at):
        import pyarrow as pa

        grams, first = ngram_sets(Texts(data, at, case=LOWER_CASE), words)
        full = np.flatnonzero(first[1:] > first[:-1])
        keys = np.zeros((len(first) - 1, SETS), np.uint64)
        whole = np.zeros((len(first) - 1, 2), np.uint64)
        if len(full):
            starts = first[full]
            for k, factor in enumerate(_ORDERS):
                keys[full, k // ORDERS] = mix(keys[full, k // ORDERS] + np.minimum.reduceat(grams * factor, starts) + np.uint64(k))
            whole[full, 0] = np.add.reduceat(grams, starts)
            whole[full, 1] = np.add.reduceat(mix(grams), starts)
        offsets = np.arange(len(first), dtype=np.int32) * SETS
        return [ids, np.diff(first), whole[:, 0].view(np.int64), whole[:, 1].copy().view(np.int64), pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))]

    return over_texts(docs, "doc_id", "text", "doc_id long, n_shingles long, set_a long, set_b long, keys array<long>", work)


def _linked(n: np.ndarray, grams: np.ndarray, percent: int) -> np.ndarray:
    """For each text of a family the smallest text that links lead to; a text's ``n`` n-grams lie in a row in ``grams``."""
    _, codes = np.unique(grams, return_inverse=True)
    marked = np.zeros(len(codes) + 1, bool)
    ends = np.cumsum(n)
    group, rest = np.full(len(n), -1), np.arange(len(n))
    rest_codes, rest_starts = codes, ends - n
    for seed in range(len(n)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        while queue:
            here = queue.pop()
            open_ = group[rest] < 0
            if not open_.any():
                break
            if open_.sum() < 0.8 * len(rest):  # leave out texts that have their group
                rest_codes = rest_codes[np.repeat(open_, n[rest])]
                rest = rest[open_]
                rest_starts = np.cumsum(n[rest]) - n[rest]
                open_ = np.ones(len(rest), bool)
            own = codes[ends[here] - n[here] : ends[here]]
            marked[own] = True
            common = np.add.reduceat(marked[rest_codes], rest_starts, dtype=np.int64)
            marked[own] = False
            near = rest[open_ & (100 * common >= percent * (n[here] + n[rest] - common))]
            group[near] = seed
            queue += near.tolist()
    return group


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the texts whose sets of n-grams have a Jaccard similarity of ``percent`` / 100 or more.

    ``docs`` has ``doc_id`` and ``text``.  Words are runs without white space,
    A to Z in lower case; a text of fewer than ``words`` words has one n-gram,
    all of them.  The result has a row for each row of ``docs``: ``doc_id``,
    ``n_shingles`` (distinct n-grams) and ``component_id``, the smallest id
    that links lead to.  A text without words, or null, links with nothing.
    Rows of one id are judged each by its own text; a null id takes part and is
    named only if its group has no other.
    """
    found = materialize(_signatures(docs, words))
    # Equal sets are one class from here on, named by its smallest id.
    classes = materialize(
        found.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys"))
    )
    keys = classes.select("id", F.posexplode("keys").alias("set", "key"))
    firsts = keys.groupBy("set", "key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    agreeing = materialize(keys.join(firsts, ["set", "key"]).select("id", "first", "key"))
    alike = materialize(agreeing.filter("id <> first").select(F.col("id").alias("src"), F.col("first").alias("dst")).distinct())
    ends = alike.select(F.col("src").alias("id")).union(alike.select("dst")).distinct()
    families = connected_components(ends, alike).withColumnRenamed("component", "family")
    members = materialize(classes.join(families, "id").select("id", "set_a", "set_b", "n_shingles", "family"))
    links = materialize(_links_in_families(docs, _divided(members, agreeing), words, percent))
    groups = connected_components(links.select(F.col("src").alias("id")).distinct(), links)
    named = classes.join(groups, "id", "left").select("set_a", "set_b", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _divided(members: DataFrame, agreeing: DataFrame) -> DataFrame:
    """``members`` with each large family replaced by the groups whose prefixes agree, if these take less work."""
    work = (F.count("*") * F.sum("n_shingles")).alias("work")
    large = materialize(members.groupBy("family").agg(work).filter(F.col("work") > LARGE_FAMILY))
    if large.isEmpty():
        return members
    parts = materialize(members.join(large, "family").join(agreeing.select("id", "key"), "id"))
    divided = parts.groupBy("family", "key").agg(work, F.first("work").alias("whole")).groupBy("family").agg(F.sum("work").alias("work"), F.first("whole").alias("whole"))
    divided = materialize(divided.filter("work < whole").select("family"))
    whole = members.join(divided, "family", "left_anti").select(*members.columns)
    return whole.union(parts.join(divided, "family", "left_semi").withColumn("family", F.col("key")).select(*members.columns))


def _links_in_families(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """(src, dst) for every member of a family: itself, or a text that links lead to."""
    sizes = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    # Each pair of blocks meets in one group, so a family of one block forms one group.
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.join(sizes, "family")
        .select(F.col("id").alias("doc_id"), "set_a", "set_b", "family", block.alias("own"), other.alias("other"))
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("set_a", "set_b", "family", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))).alias("places"))
    )
    texts = join_bounded(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), dealt, "doc_id", max_rows=1_000_000)

    def sets(batches):
        import pyarrow as pa

        for batch in batches:
            for start, stop, data, at in text_groups(batch.column(1)):
                grams, first = ngram_sets(Texts(data, at, case=LOWER_CASE), words)
                rows = []
                for i, places in enumerate(batch.column(2).slice(start, stop - start).to_pylist()):
                    own = grams[first[i] : first[i + 1]]
                    with np.errstate(over="ignore"):
                        whole = int(own.sum().view(np.int64)) if len(own) else 0
                    doc = batch.column(0)[start + i].as_py()
                    rows += [(p["family"], p["a"], p["b"], doc, own.tobytes()) for p in places if p["set_a"] == whole]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["family", "a", "b", "id", "grams"])

    def compare(table):
        import pyarrow as pa

        ids = table.column("id").to_numpy()
        grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("grams")]
        group = _linked(np.array([len(g) for g in grams]), np.concatenate(grams), percent)
        return pa.table({"src": ids, "dst": ids[group]})

    dealt_sets = texts.select("doc_id", "text", "places").mapInArrow(sets, "family long, a long, b long, id long, grams binary")
    return dealt_sets.groupBy("family", "a", "b").applyInArrow(compare, "src long, dst long").distinct()


def similar_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their sequences of four words."""
    return near_duplicates(spark.read.parquet(os.path.join(data_folder, "documents.parquet")), words=4, percent=85)
