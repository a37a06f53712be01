"""Small tables of documents that the tests build themselves."""

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept string, row string, component string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build documents from (doc_id, text) or longer rows; the last columns bear names that operators use inside."""

    def build(rows):
        full = [(*r, *("en", "web")[len(r) - 2 :], len(r[1] or ""), "k", "r", "c") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build
