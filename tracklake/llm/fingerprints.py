"""Fingerprints of texts that stay alike when a text is edited (context-triggered piecewise hashing).

A hash rolls over the bytes of a text.  Where it is small enough, a piece ends,
so the ends depend on the bytes near them alone and an edit changes only the
pieces that it touches.  Where the same few bytes come again and again, every
second, fourth or eighth of their places ends larger pieces; else a repeated
word would end all pieces or none.  Each piece gives two characters.  A fingerprint is
``block:pieces:pieces:pieces:pieces``, with pieces of 2**block bytes on average,
and then twice as many each time.  Two fingerprints are compared by the edit distance of
their pieces, at the smallest block size that both have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklake.llm.words import hashed_bytes, text_groups

#: Bytes that the rolling hash covers.
WINDOW = 4
#: Bytes between two places with the same window that count as a repetition.
NEAR = 256
#: Most pieces that a fingerprint has at its smallest block size. One word of bits holds them.
PIECES = 64
#: Block sizes in a fingerprint, each twice the one before.
SIZES = 4
#: The smallest block size is 2**LEAST.
LEAST = 1

CHARACTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _halvings(rolling: np.ndarray, ends: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often the place of each window among its near repetitions can be halved; 0 for a window without any."""
    order = np.lexsort(((rolling >> np.uint64(32)).astype(np.uint16), (rolling >> np.uint64(48)).astype(np.uint16)))
    window, ends, text = rolling[order] >> np.uint64(32), ends[order], text[order]
    at = np.arange(len(order))
    again = (window[1:] == window[:-1]) & (text[1:] == text[:-1]) & (ends[1:] - ends[:-1] <= NEAR)
    first = np.zeros(len(order), np.int64)
    first[1:] = np.where(again, 0, at[1:])
    place = at - np.maximum.accumulate(first) + 1
    found = np.zeros(len(order), np.int64)
    found[order] = np.log2(place & -place)
    return found


def _some_fingerprints(data: np.ndarray, at: np.ndarray) -> pa.Array:
    """Fingerprints of the texts that lie in ``data`` from each offset of ``at`` to the next."""
    n, hashes = len(at) - 1, hashed_bytes(data)
    rolling = np.zeros(0, np.uint64)
    if len(data) >= WINDOW:
        rolling = (hashes.sums[WINDOW:] - hashes.sums[:-WINDOW]) * hashes.down[: len(data) - WINDOW + 1]
    found = np.flatnonzero(rolling < np.uint64(1 << (64 - LEAST)))
    # Leading zeros of the hash: the largest block size, as a power of two, at which a piece ends here.
    zeros = 63 - np.log2(np.maximum(rolling[found], 1).astype(float)).astype(np.int64)
    ends = found + WINDOW
    text = np.searchsorted(at, ends - 1, "right") - 1
    inside = ends - at[text] >= WINDOW
    ends, text = ends[inside], text[inside]
    zeros = np.clip(zeros[inside] + _halvings(rolling[found[inside]], ends, text), 0, 63)

    counts = np.bincount(text * 64 + zeros, minlength=n * 64).reshape(n, 64)
    larger = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    block = LEAST + np.argmax(larger[:, LEAST:] < PIECES, axis=1)

    last = at[1:][at[1:] > at[:-1]]
    parts = [pa.array(block).cast(pa.string())]
    for size in range(SIZES):
        stops = np.union1d(ends[zeros >= block[text] + size], last)
        codes = (hashes.of(np.concatenate([[0], stops[:-1]]).astype(np.int64), stops) >> np.uint64(52)).astype(np.int64) if len(stops) else stops
        written = CHARACTERS[np.stack([codes >> 6, codes & 63], axis=1)].tobytes()
        offsets = 2 * np.searchsorted(stops, at, "right").astype(np.int32)
        offsets -= offsets[0]
        parts.append(pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(written)))
    return pc.binary_join_element_wise(*parts, ":")


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; a null counts as an empty text."""
    done = [_some_fingerprints(data, at) for _, _, data, at in text_groups(texts)]
    return pa.concat_arrays(done) if done else pa.array([], pa.string())


def _same_size(one: str, other: str) -> tuple[str, str] | None:
    """Pieces of two fingerprints at the smallest block size of both, if there is one."""
    (a, *ours), (b, *theirs) = one.split(":"), other.split(":")
    apart = int(a) - int(b)
    if abs(apart) >= SIZES:
        return None
    return ours[max(-apart, 0)], theirs[max(apart, 0)]


def _distances(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Edit distance of each row of ``a`` and the same row of ``b``, all rows at once.

    The column of the distance table is held as bits: where it grows and where
    it falls from one cell to the next (Myers' algorithm).
    """
    one = np.uint64(1)
    grows, falls = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    last, distance = one << np.maximum(n_a - 1, 0).astype(np.uint64), n_a.copy()
    for j in range(int(n_b.max(initial=0))):
        same = np.packbits(a == b[:, j : j + 1], axis=1, bitorder="little").view("<u8")[:, 0]
        down = same | falls
        across = (((same & grows) + grows) ^ grows) | same
        more, less = falls | ~(across | grows), grows & across
        distance += np.where(j < n_b, ((more & last) != 0).astype(np.int64) - ((less & last) != 0), 0)
        more, less = (more << one) | one, less << one
        grows, falls = less | ~(down | more), more & down
    return np.where(n_a == 0, n_b, distance)


def likeness(ours: list[str], others: list[str]) -> np.ndarray:
    """From 0 to 1, how much of each pair of fingerprints is alike; 0 for block sizes too far apart."""
    pairs = [_same_size(one, other) for one, other in zip(ours, others)]
    sides = []
    for side in (0, 1):
        pieces = [pair[side].encode() if pair else b"" for pair in pairs]
        codes = np.frombuffer(b"".join(p.ljust(2 * PIECES, b"\0") for p in pieces), "<u2").reshape(-1, PIECES)
        sides += [codes, np.array([len(p) // 2 for p in pieces], np.int64)]
    longer = np.maximum(sides[1], sides[3])
    alike = 1 - _distances(*sides) / np.maximum(longer, 1)
    return np.where([pair is not None for pair in pairs], alike, 0.0)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a text column. Equal texts have equal ones; a null counts as an empty text."""
    return F.arrow_udf(fingerprints, "string")(text)


def fingerprint_likeness(one: Column | str, other: Column | str) -> Column:
    """Likeness of two fingerprint columns, from 0 to 1; null if one is null."""

    def compare(ours: pa.Array, others: pa.Array) -> pa.Array:
        known = pc.and_(ours.is_valid(), others.is_valid())
        found = likeness(pc.fill_null(ours, "1::::").to_pylist(), pc.fill_null(others, "1::::").to_pylist())
        return pc.if_else(known, pa.array(found, pa.float64()), pa.scalar(None, pa.float64()))

    return F.arrow_udf(compare, "double")(one, other)
