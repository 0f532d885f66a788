"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, pos int, row string, bytes string, n long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from ``(doc_id, text)``; its other columns have names that operators use inside."""

    def make(rows):
        return spark.createDataFrame([(i, text, "en", 7, "r", "b", 5) for i, text in rows], SCHEMA)

    return make
