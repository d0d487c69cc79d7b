"""Rare spellings of frequent words.

Two words are near if one edit of one character leads from one to the other.
Near words have the first or the last half in common, so only words that share
such a half are compared.  These are compared as whole matrices of code points,
padded at the end for the common prefix and at the start for the common suffix:
where both together reach the longer word's length less one, there is one edit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.workspace import materialize

#: Words compared in one matrix; a larger group is cut into blocks of about half as many, compared pair by pair.
TILE_WORDS = 4096
#: Rows of a matrix compared at a time.
ROWS = 256

NO_RANK = np.iinfo(np.int32).max


def text_words(docs: DataFrame, letters: str, least: int) -> DataFrame:
    """Every occurrence of a word in ``text``, with its ``doc_id``: a whole run of ``letters``, at least ``least`` long.

    ``letters`` is the inside of a character class.  A-Z become lower case,
    other letters stay.  A null text has no words.
    """
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"([{letters}]{{{least},}})"), 1)
    found = docs.select("doc_id", F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def _matrices(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words of ``width`` or one less characters, padded at the end and at the start."""
    codes = np.array(words, f"<U{width}").view("<u4").reshape(-1, width)
    codes = codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes
    late = codes.copy()
    short = codes[:, -1] == 0
    late[short, 1:], late[short, 0] = codes[short, :-1], 0
    return codes, late


def _common(a: np.ndarray, b: np.ndarray, order: range) -> np.ndarray:
    """How many columns, in ``order`` and from its start on, each row of ``a`` has in common with each row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.uint8 if len(order) < 127 else np.int32)
    for column in order:
        same &= a[:, column, None] == b[None, :, column]
        length += same
    return length


def near_words(words: list[str], counts: list[int], shorter: int, by_prefix: bool, blocks: list[int] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how many near ones the tile holds, and which of them is the most frequent (-1: none).

    The words have ``shorter`` or one more characters; of two longer ones none
    is reported.  With ``blocks``, only words of different blocks are compared.  A pair that shares its first half is reported in the tile of
    that half alone.
    """
    order = sorted(range(len(words)), key=lambda i: (-counts[i], words[i]))
    words, blocks = [words[i] for i in order], np.array([blocks[i] for i in order]) if blocks else None
    early, late = _matrices(words, shorter + 1)
    size = np.array([len(word) for word in words])
    found, best = np.zeros(len(words), np.int64), np.full(len(words), NO_RANK)
    rank = np.arange(len(words), dtype=np.int32)
    short = np.flatnonzero(size == shorter)
    for at in range(0, len(short), ROWS):
        rows = short[at : at + ROWS]
        # Padding meets padding only in two short words, so only their columns without it are compared.
        prefix = _common(early[rows], early, range(shorter))
        suffix = _common(late[rows], late, range(shorter, 0, -1))
        near = prefix + suffix >= (size - 1).astype(prefix.dtype)
        near[np.arange(len(rows)), rows] = False
        if not by_prefix:
            near &= prefix < shorter // 2
        if blocks is not None:
            near &= blocks[rows, None] != blocks[None, :]
        found[rows] += near.sum(axis=1)
        best[rows] = np.minimum(best[rows], np.where(near, rank[None, :], NO_RANK).min(axis=1))
        # Longer words are no rows, so they learn of their shorter ones here.
        near[:, size == shorter] = False
        found += near.sum(axis=0)
        best = np.minimum(best, np.where(near, rank[rows][:, None], NO_RANK).min(axis=0))
    order = np.array(order)
    counted, chosen = np.zeros_like(found), np.full(len(words), -1)
    counted[order] = found
    chosen[order[best < NO_RANK]] = order[best[best < NO_RANK]]
    return counted, chosen


def _compare(batches):
    for batch in batches:
        for row in batch.to_pylist():
            words, counts, blocks = ([w[name] for w in row["words"]] for name in ("word", "n", "block"))
            found, chosen = near_words(words, counts, row["shorter"], row["by_prefix"], blocks if row["tile"]["a"] != row["tile"]["b"] else None)
            some = np.flatnonzero(found)
            if len(some):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([words[i] for i in some], pa.string()),
                        pa.array(found[some]),
                        pa.array([counts[i] for i in chosen[some]], pa.int64()),
                        pa.array([words[i] for i in chosen[some]], pa.string()),
                    ],
                    ["word", "n_near", "best_n", "best"],
                )


def count_near(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Near words of each word that has some: ``n_near``, and the most frequent one as ``best`` with its ``best_n``.

    ``words`` has ``word``, each once, and its count ``n``.  Ties go to the
    word that comes first in code-point order.
    """
    size = F.length("word")
    # A word is the shorter or the longer one of a pair, and shares its first or its last half.
    roles = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where("shorter >= 1")
    halves = F.expr("map(true, left(word, int(shorter / 2)), false, right(word, int(shorter / 2)))")
    keyed = roles.select("word", "n", "shorter", F.explode(halves).alias("by_prefix", "half"))
    group = ["shorter", "by_prefix", "half"]
    large = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > tile_words)
    large = large.withColumn("blocks", F.ceil(2 * F.col("size") / tile_words).cast("int")).drop("size")
    dealt = keyed.join(materialize(large), group, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    # Each block meets every other one, and itself where it meets none: (0, 1), (0, 2), ... and (1, 1), (2, 2), ...
    others = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) AS a, greatest(block, other) AS b))")
    tiles = dealt.select(*group, F.struct("word", "n", "block").alias("word"), F.explode(others).alias("tile"))
    tiles = tiles.groupBy(*group, "tile").agg(F.collect_list("word").alias("words")).where(F.size("words") > 1)
    found = tiles.select("shorter", "by_prefix", "tile", "words").mapInArrow(_compare, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("n"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select("word", "n_near", (-F.col("b.n")).alias("best_n"), "b.best")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``form`` from word to word to the last one. Each round doubles the steps taken, so few are needed."""
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        later = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        ahead = materialize(steps.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root"), F.col("later").isNotNull().alias("moved")))
        steps = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_length: int, least_count: int, times: int, tile_words: int = TILE_WORDS) -> DataFrame:
    """Each word with the frequent word that it is probably a misspelling of.

    ``words`` has every occurrence in ``word``; null ones don't count.  Words
    of at least ``least_length`` characters and ``least_count`` occurrences
    are compared.  ``form`` is the most frequent near word, if it occurs at
    least ``times`` times as often; ``root`` is the last of a chain of forms,
    or the word itself.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants, at least twice as frequent")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    counted = materialize(counted)
    near = counted.join(count_near(counted, tile_words), "word", "left")
    form = F.col("best_n") >= times * F.col("n")
    near = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(form, F.col("best")).alias("form"), F.when(form, F.col("best_n")).alias("form_n")))
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
