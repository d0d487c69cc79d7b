"""Words and word windows of many texts at once, as numpy arrays over their UTF-8 bytes.

A window of words is known by a 64-bit polynomial hash, taken from running
sums, so a window of any length costs two look-ups.  Two different windows
share a hash with a probability of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in groups of about so many bytes, which take some 20 times as much memory; a longer text forms a group of its own.
GROUP_BYTES = 1 << 17

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = np.where((SAME_CASE >= 65) & (SAME_CASE <= 90), SAME_CASE + 32, SAME_CASE).astype(np.uint8)

_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**64, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number modulo 2**64 and of its inverse."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, b in (("up", self.base), ("down", self.inverse)):
                steps = np.full(n, b, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(0x9E3779B97F4A7C15), _Powers(0xD6E8FEB86659FD93)


class RunningHash:
    """Hashes of any stretch of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray, powers: _Powers):
        up, self.down = powers.upto(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])


def hashed_bytes(data: np.ndarray, case: np.ndarray = SAME_CASE) -> RunningHash:
    """Hashes of any stretch of some bytes; ``case`` says which byte each one counts as."""
    return RunningHash(_BYTE_CODES[case[data]], _BYTE_POWERS)


class Texts:
    """Some texts, split into words.

    ``data`` holds the bytes of all texts, text i those from ``at[i]`` to
    ``at[i + 1]``.  Word w takes the bytes ``starts[w]`` to ``ends[w]``; the
    words of text i are ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, spaces: np.ndarray = SPACE, case: np.ndarray = SAME_CASE):
        self.data, self.at, self.case = data, at, case
        inside = ~spaces[data]
        begins, finishes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        finishes[:-1] &= ~inside[1:]
        full = np.flatnonzero(at[1:] > at[:-1])
        begins[at[full]] = inside[at[full]]
        finishes[at[full + 1] - 1] = inside[at[full + 1] - 1]
        self.inside = inside
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        self.first = np.searchsorted(self.starts, at)
        self.n_words = np.diff(self.first)
        self._bytes = self._words = None

    def __len__(self) -> int:
        return len(self.at) - 1

    @property
    def bytes_hash(self) -> RunningHash:
        if self._bytes is None:
            self._bytes = hashed_bytes(self.data, self.case)
        return self._bytes

    @property
    def words_hash(self) -> RunningHash:
        if self._words is None:
            self._words = RunningHash(self.bytes_hash.of(self.starts, self.ends), _WORD_POWERS)
        return self._words

    def windows(self, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, hash and text of every window of ``size`` words, in order.

        With ``short``, a text of fewer words, but not none, is one window.
        """
        count = np.maximum(self.n_words - size + 1, 0)
        if short:
            count = np.maximum(count, self.n_words > 0)
        text = np.repeat(np.arange(len(self)), count)
        start = self.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        end = np.minimum(start + size, self.first[text + 1])
        return start, self.words_hash.of(start, end), text


def text_groups(column: pa.Array, limit: int = GROUP_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of rows: first row, end row, bytes, offsets. A null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    at = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield start, stop, data[at[start] : at[stop]], at[start : stop + 1] - at[start]
        start = stop


def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive offsets."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[at[1:]] - sums[at[:-1]]


def over_texts(docs, id_col: str, text_col: str, schema: str, work):
    """A DataFrame made by ``work(ids, data, at)`` from every group of texts of ``docs``.

    ``work`` gets the ids as an Arrow array and the texts as bytes and offsets,
    and returns the columns of ``schema`` in order.  Ids pass through as they
    are, nulls and repeated ones included.
    """
    from pyspark.sql import functions as F

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for start, stop, data, at in text_groups(batch.column(1)):
                columns = [c if isinstance(c, pa.Array) else pa.array(c) for c in work(ids.slice(start, stop - start), data, at)]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = [field.split()[0] for field in schema.split(",")]
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
