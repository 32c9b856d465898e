"""Shared fixtures for the Spark session, raw table directories and warehouses."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up_shop
from tests.support import FORCE_SHUFFLE_CONF, create_local_session, settings, write_raw
from tillstar.plans.refresh import full_refresh


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast and partition coalescing so small data is planned like large data."""
    with settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the synthetic shop's raw tables and return their directory."""
    return write_raw(tmp_path_factory.mktemp("shop"), **made_up_shop.tables())


@pytest.fixture(scope="session")
def shop_warehouse(
    spark: SparkSession, shop: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Publish a warehouse from the synthetic shop data. Tests must treat it as read-only."""
    return _published(spark, shop, tmp_path_factory.mktemp("shop-warehouse"))


@pytest.fixture(scope="session")
def sample(samples: Path) -> str:
    """Return the directory of the medium-sized raw sample tables."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_warehouse(
    spark: SparkSession, sample: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Publish a warehouse from the sample tables. Tests must treat it as read-only."""
    return _published(spark, sample, tmp_path_factory.mktemp("sample-warehouse"))


def _published(spark: SparkSession, source_dir: str, warehouse_dir: Path) -> str:
    full_refresh(spark, source_dir, str(warehouse_dir))
    return str(warehouse_dir)
