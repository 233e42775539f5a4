"""Rows that the operator tests share."""

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def build(rows):
        return spark.createDataFrame(rows, "doc_id bigint, text string")

    return build
