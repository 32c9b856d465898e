"""Load uploaded CSV files into the staging tables as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from tillstar.functions.periods import month_start, to_utc_date
from tillstar.incremental.keyed import filter_by_ids
from tillstar.operators.staging import stage
from tillstar.plans.bronze import (
    LOADED_FILES,
    REFUSED_FILES,
    register_staging,
    stage_uploads,
)
from tillstar.sources import uploads
from tillstar.sources.published import Draft, Snapshot
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    run,
)


def ingest_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each valid upload to the staging layer of the warehouse at ``target``, exactly once.

    Invalid files are recorded in ``refused_files`` with their verdict and do not stop the stream.
    Files that were already processed, for example by a batch load, are skipped.
    Returns cumulative file and record counts per file name and UTC arrival month.
    """
    files = read_table_stream(
        spark, source, uploads.UPLOADS_TABLE, uploads.UPLOADS_SCHEMA, pace
    )
    warehouse = Warehouse.at(spark, target)
    register = partial(register_staging, warehouse)
    snapshot = run(files, warehouse.stg, _stage_new_files, pace, on_published=register)
    is_loaded = col("verdict") == uploads.VERDICT_OK
    return (
        _read_processed_files(snapshot)
        .groupBy(
            "file_name", month_start(to_utc_date("received_at")).alias("month_start")
        )
        .agg(
            count_if(is_loaded).alias("files_loaded"),
            count_if(~is_loaded).alias("files_refused"),
            F.sum(when(is_loaded, col("record_count")).otherwise(0)).alias(
                "records_loaded"
            ),
        )
    )


def _read_processed_files(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(LOADED_FILES).unionByName(snapshot.read(REFUSED_FILES))


def _stage_new_files(draft: Draft, files: DataFrame) -> None:
    if LOADED_FILES in draft:
        seen_ids = filter_by_ids(
            _read_processed_files(draft).select("file_id"), files, "file_id"
        )
        files = files.join(stage(seen_ids, "known-files"), "file_id", "left_anti")
    stage_uploads(draft, files, append=True)
