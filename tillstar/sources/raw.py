"""Read an export's raw rows from Parquet, CSV or a warehouse staging layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.ranking import number_in_order
from tillstar.operators.staging import stage
from tillstar.sources.csv_exports import read_export
from tillstar.sources.filesystem import Location
from tillstar.sources.layouts import Layout
from tillstar.sources.published import Snapshot
from tillstar.sources.warehouse import Warehouse

# Staging metadata key: the highest line_no reserved by uploads, per table.
UPLOADED_TO = "uploaded_to"


def read_raw(
    spark: SparkSession, source: str, layout: Layout, *, once: bool = False
) -> DataFrame:
    """Read the export's string columns and ``line_no``, a unique sequence number in read order.

    ``source`` contains ``raw_<table>.parquet`` or ``<table>.csv``, or is a warehouse, in which
    case its staging layer is read. CSV is materialized in scratch space to avoid reparsing it for
    every filter and pass. Set ``once`` to skip that step when the caller only copies it once.
    """
    if is_csv(spark, source, layout):
        df = read_export(spark, source, layout)
        return df if once else stage(df, layout.table)
    if export_exists(spark, source, layout):
        return spark.read.schema(layout.raw_schema).parquet(
            _parquet_path(source, layout)
        )
    snapshot = Warehouse(spark, source).stg.current()
    if layout.table not in snapshot:
        raise FileNotFoundError(
            f"{source} has no {layout.raw_name}.parquet, {layout.file_name} or stg.{layout.table}"
        )
    return read_staged(snapshot, layout)


def export_exists(spark: SparkSession, folder: str, layout: Layout) -> bool:
    """Return whether the folder contains the export as Parquet or CSV."""
    paths = (_parquet_path(folder, layout), f"{folder}/{layout.file_name}")
    return any(Location(spark, path).exists() for path in paths)


def is_csv(spark: SparkSession, folder: str, layout: Layout) -> bool:
    """Return whether the export is read from CSV, in which case ``line_no`` restarts per folder."""
    has_parquet = Location(spark, _parquet_path(folder, layout)).exists()
    return not has_parquet and export_exists(spark, folder, layout)


def read_staged(
    snapshot: Snapshot, layout: Layout, watermark: int | None = None
) -> DataFrame:
    """Read a staging table, optionally only the rows with a ``line_no`` above ``watermark``.

    Uploaded rows from one load share a ``line_no``, with one number reserved per row. Unique
    numbers are assigned here in arrival order, which avoids shuffling all files at load time.
    """
    df = snapshot.read(layout.table)
    if watermark is not None:
        df = df.where(df["line_no"] > watermark)
    if snapshot.notes.get(UPLOADED_TO, {}).get(layout.table, 0) > (watermark or 0):
        sort_columns = ["line_no", "received_at", "file_id", "record_no"]
        df = number_in_order(df, sort_columns, "place").rows
        df = df.withColumn("line_no", df["place"] + (watermark or 0))
    return df.select(*layout.raw_schema.names)


def _parquet_path(folder: str, layout: Layout) -> str:
    return f"{folder}/{layout.raw_name}.parquet"
