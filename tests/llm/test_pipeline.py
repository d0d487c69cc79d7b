"""Each stage of the corpus pipeline on small documents, with odd rows and without any."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(6)
TERMS = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(7)) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(TERMS) for _ in range(n)) + "."


@pytest.fixture
def folder(spark, tmp_path):
    """Labels that name no document, and a benchmark with one text."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, " ".join(TERMS[:30]))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def texts(df):
    return sorted((row.doc_id is not None, row.doc_id, row.text) for row in df.collect())


def test_quality_judges_each_row_by_its_own_text(spark, docs, folder):
    good, other = prose(40), prose(40)
    table = docs([(1, good), (1, "too short"), (None, other), (None, None), (2, "")])
    left = stage("quality rules")(spark, table, folder)
    assert left.columns == table.columns and texts(left) == texts(docs([(1, good), (None, other)]))


def test_one_of_each_group_of_copies_stays(spark, docs, folder):
    one, other = prose(200), prose(50)
    table = docs([(5, one), (3, one + " More."), (4, other), (4, other), (None, "No id."), (None, "No id."), (7, None)])
    left = stage("near duplicates")(spark, table, folder)
    assert left.columns == table.columns and texts(left) == texts(docs([(3, one + " More."), (4, other), (None, "No id."), (7, None)]))


def test_repeated_passages_are_cut_and_benchmark_texts_dropped(spark, docs, folder):
    shared, a, b = prose(60), prose(30), prose(30)
    left = stage("repeated passages")(spark, docs([(1, f"{a} {shared}"), (2, f"{b} {shared}"), (3, shared)]), folder)
    assert [(row.doc_id, row.text.split()) for row in left.orderBy("doc_id").collect()] == [(1, f"{a} {shared}".split()), (2, b.split())]
    left = stage("benchmark decontamination")(spark, docs([(1, a), (2, f"{b} {' '.join(TERMS[5:25])}"), (None, a)]), folder)
    assert texts(left) == texts(docs([(1, a), (None, a)]))


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_an_empty_table(spark, docs, folder, name):
    assert stage(name)(spark, docs([]), folder).collect() == []
