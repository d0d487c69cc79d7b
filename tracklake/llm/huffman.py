"""Token ids in files, under one canonical Huffman code for the whole corpus.

The code comes from the counts of all ids and no code word is longer than
``LONGEST`` bits, so a single table look-up decodes an id.  A file holds
blocks that decode on their own.  In a block, every document starts at a byte,
and the bit offset of each ``STRIDE``-th id is kept, so the stretches between
these checkpoints are decoded side by side.

The files are Parquet, one block in a row, so any store that Spark reaches can
hold them; the code lengths lie beside them in a table of their own.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.ranges import id_ranges, range_number
from tracklake.llm.tokens import token_ids, tokenizer_file
from tracklake.workspace import new_folder

LONGEST = 18
STRIDE = 128
BLOCK_IDS = 1 << 18

BLOCKS = "start long, doc_ids array<long>, n_tokens array<long>, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits of each symbol's code word: the shortest total with none over ``longest`` (package-merge). 0: no count."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need code words of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.int64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, pairs])
        sorting = np.argsort(both, kind="stable")
        level = both[sorting]
        is_leaf.append(sorting < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        n = int(leaf[:take].sum())
        lengths[order[:n]] += 1
        take = 2 * (take - n)
    return lengths


class Code:
    """Canonical code words: in order of length, then of id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort([used, lengths[used]])]
        spans = np.int64(1) << (LONGEST - self.lengths[order])
        begins = np.cumsum(spans) - spans
        self.words = np.zeros(len(lengths), np.uint64)
        self.words[order] = (begins >> (LONGEST - self.lengths[order])).astype(np.uint64)
        self.symbol = np.zeros(1 << LONGEST, np.uint32)
        filled = int(spans.sum())
        self.symbol[:filled] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of some ids, and the bit offset of every ``STRIDE``-th one."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        word = at >> 5
        shifted = self.words[ids] << (64 - (at & 31) - sizes).astype(np.uint64)
        n = int(ends[-1] + 31 >> 5) + 1
        # The code words in one 32-bit word share no bit, so their sum is exact.
        out = np.bincount(word, (shifted >> np.uint64(32)).astype(float), n)
        out += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(float), n)[:n]
        return out.astype(">u4").tobytes()[: int(ends[-1] + 7 >> 3)], at[::STRIDE].astype("<i8")

    def decode(self, bits: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Ids from each checkpoint on, as many as ``sizes`` says, all stretches one after the other."""
        words = np.frombuffer(bits + bytes(12 + LONGEST * STRIDE // 8 + -len(bits) % 4), ">u4").astype(np.uint64)
        at, found = checkpoints.astype(np.int64), np.zeros((int(sizes.max(initial=0)), len(checkpoints)), np.uint32)
        for step in found:
            word = at >> 5
            both = (words[word] << np.uint64(32)) | words[word + 1]
            step[:] = self.symbol[(both >> (64 - LONGEST - (at & 31)).astype(np.uint64)) & np.uint64((1 << LONGEST) - 1)]
            at = at + self.lengths[step]
        return found.T[np.arange(len(found)) < sizes[:, None]]


def _add(counts: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Sum of two arrays of counts, of which one may be shorter."""
    if len(more) > len(counts):
        counts, more = more.copy(), counts
    counts[: len(more)] += more
    return counts


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> None:
    """Encode all texts and write their ids to ``folder`` in ascending order of ``doc_id``.

    Every row is written, repeated ids too; rows without an id come first.  A
    null text is an empty one, which still has its end id.
    """
    spark = docs.sparkSession
    staged = new_folder(spark, "token-ids")

    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("ids", pa.binary()), ("counts", pa.binary())])

    def encode(batches):
        """Ids of each text, and after them one row with how often each id occurs in the partition."""
        counts = np.zeros(1, np.int64)
        for batch in batches:
            done, size = [], 0
            for key, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), tokenizer)):
                done.append((key, ids))
                size += len(ids)
                if size > BLOCK_IDS:
                    counts = _add(counts, np.bincount(np.concatenate([ids for _, ids in done])))
                    yield rows(done)
                    done, size = [], 0
            if done:
                counts = _add(counts, np.bincount(np.concatenate([ids for _, ids in done])))
                yield rows(done)
        yield pa.RecordBatch.from_pylist([{"counts": counts.tobytes()}], schema)

    def rows(done):
        columns = [[key for key, _ in done], [len(ids) for _, ids in done], [ids.tobytes() for _, ids in done], [None] * len(done)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts.mapInArrow(encode, "doc_id long, n long, ids binary, counts binary").write.option("compression", "zstd").parquet(staged)
    staged = spark.read.parquet(staged)
    ids = staged.where("counts IS NULL").drop("counts")

    def count(batches):
        counts = np.zeros(1, np.int64)
        for batch in batches:
            for some in batch.column(0):
                counts = _add(counts, np.frombuffer(some.as_buffer(), np.int64))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counted = staged.select("counts").where("counts IS NOT NULL").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/code")

    # Ranges of document ids, and how many ids come before each range.
    n_parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), int(counts.sum() // BLOCK_IDS) + 1))
    ranges = id_ranges(ids, "doc_id", n_parts)
    dealt = ids.withColumn("part", range_number("doc_id", ranges).cast("int"))
    totals = {row["part"]: row["n"] for row in dealt.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    before = {p: sum(n for q, n in totals.items() if q < p) for p in totals}

    def compress(batches):
        code = Code(lengths)
        for batch in batches:
            coded = [code.encode(np.frombuffer(x.as_buffer(), "<u4")) for x in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([c.tobytes() for _, c in coded], pa.binary()), pa.array([b for b, _ in coded], pa.binary())],
                ["part", "doc_id", "n", "checkpoints", "bits"],
            )

    def block(batches):
        docs, held, start = [], 0, None

        def row():
            shift, offsets = 0, []
            for doc in docs:
                offsets.append(np.frombuffer(doc["checkpoints"], "<i8") + 8 * shift)
                shift += len(doc["bits"])
            columns = [[start], [[d["doc_id"] for d in docs]], [[d["n"] for d in docs]], [np.concatenate(offsets).astype("<i8").tobytes()], [b"".join(d["bits"] for d in docs)]]
            types = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["start", "doc_ids", "n_tokens", "checkpoints", "bits"])

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for doc in batch.slice(at, 256).to_pylist():
                    start = before[doc["part"]] if start is None else start
                    docs.append(doc)
                    held += doc["n"]
                    if held >= BLOCK_IDS:
                        yield row()
                        docs, held, start = [], 0, start + held
        if docs:
            yield row()

    (
        dealt.select("part", "doc_id", "n", "ids")
        .mapInArrow(compress, "part int, doc_id long, n long, checkpoints binary, bits binary")
        .repartitionById(max(len(ranges), 1), F.col("part"))
        .sortWithinPartitions("doc_id", "n", "bits")
        .mapInArrow(block, BLOCKS)
        .write.option("compression", "none")
        .parquet(f"{folder}/blocks")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files of ``write_token_files``: ``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each document.

    ``start`` is the number of ids of all documents before; ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    lengths = np.frombuffer(spark.read.parquet(f"{folder}/code").first()["lengths"], np.uint8)

    def decode(batches):
        code = Code(lengths)
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, n_tokens, checkpoints, bits = (c[i] for c in batch.columns)
                n = np.array(n_tokens.as_py(), np.int64)
                stretches = (n + STRIDE - 1) // STRIDE
                sizes = np.full(int(stretches.sum()), STRIDE)
                sizes[np.cumsum(stretches) - 1] = n - (stretches - 1) * STRIDE
                ids = code.decode(bits.as_py(), np.frombuffer(checkpoints.as_py(), "<i8"), sizes).astype("<u4")
                ends = np.cumsum(n)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + ends - n), pa.array(n), pa.array([ids[e - k : e].tobytes() for e, k in zip(ends, n)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return spark.read.schema(BLOCKS).parquet(f"{folder}/blocks").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the token ids of every document to files, read them back, and give a checksum of each document's ids."""
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(os.path.join(data_folder, "documents.parquet")), tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
