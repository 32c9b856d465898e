"""The staging layer ``stg``: raw exports ingested as text, with no cleaning or filtering."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import union_all
from tillstar.operators.ranking import number_by_id
from tillstar.operators.staging import write_with_metrics
from tillstar.sources import uploads
from tillstar.sources.layouts import CUSTOMER_UPDATES, EXPORTS, Layout
from tillstar.sources.published import Draft
from tillstar.sources.raw import UPLOADED_TO, read_raw
from tillstar.sources.warehouse import Warehouse, get_line_no_watermarks, record_rebuild

logger = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"
REFUSED_FILES = "refused_files"

_TEXT_COLUMNS = {table: layout.columns for table, layout in EXPORTS.items()}
_FILE_COLUMNS = ("file_id", "file_name", *uploads.VALIDATION_COLUMNS)
_UPLOAD_TABLES = {
    **{table: tuple(layout.staged_types) for table, layout in EXPORTS.items()},
    **dict.fromkeys((LOADED_FILES, REFUSED_FILES), (*_FILE_COLUMNS, "received_at")),
}


def read_exports(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Read all five raw exports from ``source`` for staging, keyed by table name."""
    return run_concurrently(
        spark, EXPORTS, lambda table: read_raw(spark, source, EXPORTS[table], once=True)
    )


def refresh_staging(warehouse: Warehouse, exports: Mapping[str, DataFrame]) -> None:
    """Atomically replace the five staging tables."""

    def load_table(table: str) -> None:
        stage_rows(draft, EXPORTS[table], exports[table], append=False)

    with warehouse.stg.publish() as draft:
        _reset_load_history(draft)
        run_concurrently(warehouse.spark, EXPORTS, load_table)
    register_staging(warehouse)


def refresh_staging_from_uploads(warehouse: Warehouse, files: DataFrame) -> None:
    """Atomically replace the five staging tables and the two file audit tables."""
    with warehouse.stg.publish() as draft:
        _reset_load_history(draft)
        stage_uploads(draft, files, append=False)
    register_staging(warehouse)


def register_staging(warehouse: Warehouse) -> None:
    """Register the published staging tables in the catalog."""
    update_columns = {CUSTOMER_UPDATES.table: CUSTOMER_UPDATES.columns}
    warehouse.stg.register({**_UPLOAD_TABLES, **_TEXT_COLUMNS, **update_columns})


def load_exports(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Stage the exports in ``source``; return the staged rows, numbered from 1 in each export."""
    warehouse = Warehouse.at(spark, target)
    refresh_staging(warehouse, read_exports(spark, source))
    snapshot = warehouse.stg.current()

    def read_numbered_rows(table: str) -> DataFrame:
        return number_by_id(snapshot.read(table), "line_no", "row_no").select(
            lit(table).alias("table_name"), "row_no", *_numbered_fields(EXPORTS[table])
        )

    return union_all(run_concurrently(spark, EXPORTS, read_numbered_rows).values())


def validate_uploaded_files(spark: SparkSession, source: str) -> DataFrame:
    """Validate each uploaded file against its layout and report where its first error occurs."""
    return uploads.validate_files(uploads.read_uploads(spark, source)).select(
        *_FILE_COLUMNS
    )


def load_uploaded_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Replace the staging tables with records from the uploaded files and return those records.

    Each file is loaded in full or rejected. Rejected files are listed in ``refused_files``.
    """
    warehouse = Warehouse.at(spark, target)
    refresh_staging_from_uploads(warehouse, uploads.read_uploads(spark, source))
    snapshot = warehouse.stg.current()
    return union_all(
        snapshot.read(table).select(
            "file_id",
            "record_no",
            lit(table).alias("table_name"),
            *_numbered_fields(layout),
        )
        for table, layout in EXPORTS.items()
    )


def stage_uploads(draft: Draft, files: DataFrame, *, append: bool) -> None:
    """Stage records from valid files and log each file as loaded or rejected, in a single pass."""
    table_name = col("table_name")
    target_table = (
        when(col("record_no") > 0, substring_index("file_name", ".", 1))
        .when(col("verdict") == uploads.VERDICT_OK, LOADED_FILES)
        .otherwise(REFUSED_FILES)
    )
    watermarks = get_line_no_watermarks(draft)
    source_exprs: dict[str, list[Column]] = {}
    for table, columns in _TEXT_COLUMNS.items():
        line_no = lit(watermarks.setdefault(table, 0) + 1).cast("bigint")
        for column, value in [
            ("line_no", line_no),
            *zip(columns, map(col, uploads.FIELDS)),
        ]:
            source_exprs.setdefault(column, []).append(when(table_name == table, value))
    routed_records = (
        uploads.explode_file_records(uploads.validate_files(files))
        .withColumn("table_name", target_table)
        .withColumns(
            {column: coalesce(*exprs) for column, exprs in source_exprs.items()}
        )
    )
    _, row_counts = write_with_metrics(
        lambda df: draft.distribute(df, table_name, _UPLOAD_TABLES, append=append),
        routed_records,
        *(count_if(table_name == table) for table in _UPLOAD_TABLES),
    )
    for table, row_count in zip(_UPLOAD_TABLES, row_counts):
        logger.info("stg.%s: %d rows loaded", table, row_count)
        if table in EXPORTS and row_count:
            watermarks[table] += row_count
            draft.notes.setdefault(UPLOADED_TO, {})[table] = watermarks[table]


def stage_rows(draft: Draft, layout: Layout, df: DataFrame, *, append: bool) -> None:
    """Stage raw rows with their ``line_no``, which must exceed all staged values when appending."""
    columns = (
        (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
        for name, data_type in layout.staged_types.items()
    )
    write = partial(draft.append if append else draft.replace, layout.table)
    _, (row_count, max_line_no) = write_with_metrics(
        write, df.select(*columns), count("*"), F.max("line_no")
    )
    watermarks = get_line_no_watermarks(draft)
    watermarks[layout.table] = max(
        watermarks.get(layout.table, 0) + row_count, max_line_no or 0
    )
    logger.info("stg.%s: %d rows loaded", layout.table, row_count)


def _reset_load_history(draft: Draft) -> None:
    """Clear the history of uploads and deliveries, since a full load supersedes them."""
    draft.notes.clear()
    record_rebuild(draft)
    for table in [table for table in draft if table not in EXPORTS]:
        draft.replace(table, draft.read(table).limit(0))


def _numbered_fields(layout: Layout) -> list[Column]:
    values = [col(name) for name in layout.columns]
    values += [lit(None).cast("string")] * (len(uploads.FIELDS) - len(values))
    return [value.alias(field) for value, field in zip(values, uploads.FIELDS)]
