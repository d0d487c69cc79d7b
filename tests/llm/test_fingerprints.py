"""Fingerprints against plain edit distances, and their behaviour under edits."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tracklake.llm import fingerprints as fp


def plain_distance(a, b) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        before, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            before, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, before + (x != y))
    return row[-1]


def some_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 9))) for _ in range(words))


def test_distances_of_many_pairs_equal_plain_ones():
    rng = random.Random(1)
    sides = [[[rng.randrange(4) for _ in range(rng.choice([0, 1, 5, 63, 64]))] for _ in range(200)] for _ in range(2)]
    padded = [np.array([row + [900 + side] * (64 - len(row)) for row in rows], np.uint16) for side, rows in enumerate(sides)]
    sizes = [np.array([len(row) for row in rows]) for rows in sides]
    found = fp._distances(padded[0], sizes[0], padded[1], sizes[1])
    assert found.tolist() == [plain_distance(a, b) for a, b in zip(*sides)]


def test_fingerprint_depends_on_the_text_alone():
    rng = random.Random(2)
    texts = ["", None, "a", "ab" * 3000, "same word " * 500, *[some_text(rng, n) for n in (1, 3, 10, 100, 1000, 30_000)]]
    together = fp.fingerprints(pa.array(texts)).to_pylist()
    alone = [fp.fingerprints(pa.array([text])).to_pylist()[0] for text in texts]
    assert together == alone and together[0] == together[1]
    assert all(len(part) <= 2 * fp.PIECES for found in together for part in found.split(":")[1:])


def test_half_edited_texts_stay_alike_and_other_texts_do_not():
    rng = random.Random(3)
    texts = [some_text(rng, n) for n in (30, 100, 1000, 5000) for _ in range(20)] + ["Again and again. " * 300, "Ha " * 900]
    others = texts[1:] + texts[:1]
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, others)]
    found = [fp.fingerprints(pa.array(some)).to_pylist() for some in (texts, edited, others)]
    assert fp.likeness(found[0], found[1]).min() > 0.15
    assert fp.likeness(found[0], found[2]).max() < 0.12
    assert set(fp.likeness(found[0], found[0])) == {1.0}


def test_columns_with_nulls_and_without_rows(docs):
    rows = docs([(1, None), (2, ""), (None, "some text"), (None, "some text")])
    found = rows.select("id", fp.fingerprint("text").alias("f")).select("f", fp.fingerprint_likeness("f", "f").alias("near")).collect()
    assert found[0] == found[1] and found[2] == found[3] and {row.near for row in found} == {1.0}
    assert docs([]).select(fp.fingerprint("text")).collect() == []
