"""Near words against a plain comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from tracklake.llm.spelling import spelling_variants, text_words


def one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts: dict[str, int], times: int) -> dict:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= times * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


@pytest.mark.parametrize("tile_words", [4096, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, tile_words):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(2, 6))) for _ in range(250)} | {"a𝄞bcdef", "a𝄞bcde", "x" * 300, "x" * 299}
    counts = {word: rng.choice([1, 2, 2, 5, 10, 60]) for word in sorted(words)}
    rows = [(word, 1) for word, n in counts.items() for _ in range(n)] + [(None, 1)] * 3
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int"), 2, 2, 5, tile_words).collect()
    wanted = expected({word: n for word, n in counts.items() if n >= 2}, 5)
    assert len(found) == len(wanted)
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in found} == wanted


def test_no_words_give_no_rows(spark, docs):
    words = text_words(docs([(1, None), (2, ""), (3, "a bc 12"), (None, "Über ALLES")]), "A-Za-zÀ-ÿ", 4)
    assert sorted(row.word for row in words.collect()) == ["alles", "Über"]
    assert spelling_variants(words.limit(0), 2, 1, 5).collect() == []
    assert [row.root for row in spelling_variants(words, 5, 1, 5).collect()] == ["alles"]
    with pytest.raises(ValueError):
        spelling_variants(words, 2, 1, 1)
