"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_DOCUMENTS, make_df


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the sample directory, which contains 1,000 realistic documents."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Load the sample documents as a list of dicts."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_DOCUMENTS`` with extra columns whose names collide with those the operators create."""
    colliding_names = "fingerprint bucket node kept kept_id hash chunk score size copies target ids start words blocks guess"
    return make_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'x' AS {name}" for name in colliding_names.split())
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    """Return an empty DataFrame with the document schema."""
    return make_df(spark, [], DOCUMENT_SCHEMA)
