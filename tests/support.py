"""Test helpers for writing raw tables and comparing results with each other or with reference SQL."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.definitions import build_reference_sql
from tillstar.session import build_session
from tillstar.sources.layouts import CARD_SCANS, CUSTOMER_UPDATES, EXPORTS
from tillstar.sources.uploads import UPLOADS_SCHEMA, UPLOADS_TABLE

LAYOUTS = {
    **EXPORTS,
    CUSTOMER_UPDATES.table: CUSTOMER_UPDATES,
    CARD_SCANS.table: CARD_SCANS,
}
SCHEMAS = {
    layout.raw_name: to_arrow_schema(layout.raw_schema) for layout in LAYOUTS.values()
}
SCHEMAS[UPLOADS_TABLE] = to_arrow_schema(UPLOADS_SCHEMA)

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session with Spark logging off, files in ``base_dir`` and one retry per task."""
    logging.getLogger("py4j").setLevel(logging.ERROR)
    spark = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            # Disable the JVM's optimizing JIT compiler: it costs more than it saves on short queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark configuration values, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 date or timestamp as UTC."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def add_ingest_metadata(rows: Iterable[Sequence]) -> list[tuple]:
    """Prepend ``line_no`` (10, 20, ...) and append an arrival time, used if the row has none."""
    return [
        (10 * row_number, *row, at("2024-01-01"))
        for row_number, row in enumerate(rows, start=1)
    ]


def write_rows(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write raw table rows that already include ingest metadata to a single Parquet file."""
    schema = SCHEMAS[table]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_raw(
    output_dir: Path, files: Iterable[Sequence] = (), **tables: Iterable[Sequence]
) -> str:
    """Write all raw tables, applying :func:`add_ingest_metadata`. Omitted tables are empty.

    Rows are written in reverse so that nothing can rely on their physical order.
    """
    rows_by_table = {
        layout.raw_name: tables.get(table, ()) for table, layout in LAYOUTS.items()
    }
    for name, rows in {**rows_by_table, UPLOADS_TABLE: files}.items():
        write_rows(
            output_dir / f"{name}.parquet" / "first.parquet",
            name,
            reversed(add_ingest_metadata(rows)),
        )
    return str(output_dir)


def append_raw_file(source_dir: str, table: str, rows: Iterable[Sequence]) -> None:
    """Append a file to a table created by :func:`write_raw`. Rows must include ingest metadata."""
    table_dir = Path(source_dir) / f"{table}.parquet"
    write_rows(
        table_dir / f"later-{len(list(table_dir.iterdir()))}.parquet", table, rows
    )


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB over the raw tables in ``source_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def defined(
    source_dir: str, name: str, select: str = "SELECT * FROM result"
) -> pa.Table:
    """Run reference SQL ``name`` on ``source_dir``, exposing it to ``select`` as the CTE ``result``."""
    return run_sql(source_dir, f"WITH result AS ({build_reference_sql(name)}) {select}")


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps as microseconds."""
    return sort_rows(
        zip(*(column.to_pylist() for column in _to_normalized_arrow(data).columns))
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small float tolerance."""
    actual = _to_normalized_arrow(actual)
    expected = _to_normalized_arrow(expected)
    assert actual.schema == expected.schema, f"\n{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected)
    ):
        approx_values = (
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(
            approx_values
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_same_facts(actual: DataFrame, expected: pa.Table) -> None:
    """Compare fact tables like :func:`assert_same`, with ``sales_key`` covering 1 to N in any order."""
    actual = actual.toArrow()
    assert (
        actual.schema.field(0).name == "sales_key"
        and actual.schema.field(0).type == pa.int64()
    )
    assert sorted(actual["sales_key"].to_pylist()) == list(
        range(1, actual.num_rows + 1)
    )
    compared_columns = [name for name in expected.column_names if name != "sales_key"]
    assert_same(actual.drop_columns("sales_key"), expected.select(compared_columns))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _to_normalized_arrow(data: DataFrame | pa.Table) -> pa.Table:
    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_timestamp(column.type):
            return column.cast(pa.int64())
        return (
            column.cast(pa.string())
            if pa.types.is_large_string(column.type)
            else column
        )

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return pa.table(
        [normalize_column(column) for column in table.columns], table.schema.names
    )
