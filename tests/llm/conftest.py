from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, id string, key long"


@pytest.fixture
def docs(spark):
    """Makes a documents table from (doc_id, text) rows, with more columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", "clash", 7) for i, text in rows], DOCS)

    return make
