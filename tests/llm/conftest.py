"""Small corpus fixtures shared by the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    edge_case_rows,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def sample_docs(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def awkward(spark):
    return with_conflicting_columns(make_documents_df(spark, edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])
