"""Packing of token ids into training sequences under several limits at once.

A sequence has room for so many tokens, so many segments (pieces of examples)
and so many tokens that bear loss.  Room and demand are vectors over these
three.  A sequence is filled by taking, again and again, the example whose
demand has the largest dot product with the room left.  When no example fits,
one is cut so that it does; so sequences end up full.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.tokens import token_ids, tokenizer_file

#: Tokens gathered before sequences are filled from them, as a multiple of a sequence's length.
CHOICE = 64


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold at most."""

    tokens: int = 2048
    segments: int = 512
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence must have room for at least one token, segment and loss token")


class Packer:
    """Fills sequences from a stream of examples, with a bounded number of them in memory.

    Examples with as many ids left, and as many of these without loss, are of
    one kind.  The choice is among kinds, so very many short texts take no
    longer than their number.
    """

    def __init__(self, limits: Limits):
        self.limits = limits
        self.sequences = self.total = 0
        self._forget({})

    def add(self, examples: list) -> Iterator[tuple]:
        """Take examples in (key, ids, number of ids before the first that bears loss); give the pieces of the sequences that can be filled well."""
        for key, ids, silent in examples:
            self._wait(key, ids, 0, silent)
        if self.total >= CHOICE * self.limits.tokens:
            while self.total >= CHOICE // 4 * self.limits.tokens:
                yield from self._fill(self.limits.tokens)
            self._forget(self.waiting)

    def finish(self) -> Iterator[tuple]:
        """Place all that is left. The last ids fill sequences whose lengths are powers of two, without padding."""
        while self.total:
            yield from self._fill(min(self.limits.tokens, 1 << (self.total.bit_length() - 1)))
        self._forget({})

    def _wait(self, key, ids, start: int, silent: int) -> None:
        left = len(ids) - start
        if left:
            self.waiting.setdefault((left, max(silent - start, 0)), []).append((key, ids, start, silent))
            self.total += left

    def _forget(self, waiting: dict) -> None:
        """Keep only the kinds that have examples."""
        self.waiting = {kind: examples for kind, examples in waiting.items() if examples}
        self.kinds: list = []

    def _fill(self, length: int) -> Iterator[tuple]:
        """Pieces of one sequence: key, first id, ids, all ids of the example, sequence, offset, loss tokens."""
        limits = self.limits
        whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        room, offset = np.array([length, limits.segments, limits.loss_tokens], np.int64), 0
        while room[0] and room[1]:
            if len(self.kinds) != len(self.waiting):
                self.kinds = list(self.waiting)
                self.left, self.quiet = np.array(self.kinds, np.int64).reshape(-1, 2).T
                self.there = np.array([bool(examples) for examples in self.waiting.values()])
            loss = np.maximum(self.left - self.quiet, 0)
            worth = (self.left * (room[0] / whole[0] ** 2) + loss * (room[2] / whole[2] ** 2)) + room[1] / whole[1] ** 2
            fits = self.there & (self.left <= room[0]) & (loss <= room[2])
            if fits.any():
                i = int(np.argmax(np.where(fits, worth, -1)))
                take = int(self.left[i])
            else:
                part = np.where(self.there, np.minimum(np.minimum(self.left, room[0]), self.quiet + room[2]), 0)
                i = int(np.argmax(part)) if len(part) else 0
                take = int(part[i]) if len(part) else 0
                if not take:
                    break
            same = self.waiting[self.kinds[i]]
            key, ids, start, silent = same.pop()
            self.there[i] = bool(same)
            self.total -= int(self.left[i])
            bearing = max(0, take - int(self.quiet[i]))
            yield key, start, ids[start : start + take], len(ids), self.sequences, offset, bearing
            rest = (len(ids) - start - take, max(silent - start - take, 0))
            self._wait(key, ids, start + take, silent)
            if rest in self.waiting and len(self.kinds) == len(self.waiting) and rest[0]:
                self.there[self.kinds.index(rest)] = True
            room -= np.array([take, 1, bearing])
            offset += take
        self.sequences += 1


PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, loss_tokens long"


def pack_texts(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """Encode texts and pack them; one row for each piece, with its ids as little-endian unsigned 32-bit integers.

    ``docs`` has ``doc_id``, ``text`` and, if named, the column ``prompt``, a
    text that goes before ``text`` and bears no loss.  Every row is packed by
    itself, repeated ids and null ids too; a null text is an empty one, which
    still has its end id.  ``sequence_id`` and ``offset`` tell where a piece
    lies.  Each partition fills sequences of its own, so nothing is shuffled.
    """

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 33
        packer, fields = Packer(limits), [f.split()[0] for f in PIECES.split(", ")]

        def rows(pieces):
            found = [(key, start, len(ids), ids.tobytes(), n, first + sequence, offset, loss) for key, start, ids, n, sequence, offset, loss in pieces]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if name == "ids" else pa.int64()) for name, c in zip(fields, zip(*found))], fields)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            before = token_ids(batch.column(2), tokenizer) if prompt else None
            waiting, size = [], 0
            for key, ids in zip(keys, token_ids(batch.column(1), tokenizer)):
                lead = next(before)[:-1] if before else ids[:0]
                waiting.append((key, np.concatenate([lead, ids]) if len(lead) else ids, len(lead)))
                size += len(ids) + len(lead)
                if size > CHOICE // 2 * limits.tokens:
                    yield from rows(packer.add(waiting))
                    waiting, size = [], 0
            yield from rows(packer.add(waiting))
        yield from rows(packer.finish())

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return docs.select(*columns, *([F.col(prompt).cast("string").alias("prompt")] if prompt else [])).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, data_folder: str) -> DataFrame:
    """Every document in sequences of 2048 tokens: where each piece lies, with a checksum of its ids."""
    docs = spark.read.parquet(os.path.join(data_folder, "documents.parquet"))
    pieces = pack_texts(docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens")
