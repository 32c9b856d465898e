"""Shared document fixtures for the text operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.made_up_corpus import create_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> DataFrame:
    """Return the synthetic edge-case documents, backed by multiple Parquet files."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    create_edge_case_documents(spark).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def sample_texts(sample: str) -> dict[int, str]:
    """Return the sample document texts keyed by ``doc_id``."""
    columns = pq.read_table(f"{sample}/documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))
