"""Read raw tables as streams, and commit the changes from each micro-batch exactly once.

No stream sets a watermark, because resent and late rows must be processed however late they arrive.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.staging import scratch_scope
from tillstar.sources.filesystem import Location, escape_glob
from tillstar.sources.layouts import Layout
from tillstar.sources.published import Draft, Snapshot, TableGroup

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without ``every``, the query processes all available data and stops; with an interval such as
    ``"5 minutes"`` it keeps running. ``files_per_batch`` limits new files per source and trigger.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()


class MissingCheckpointError(RuntimeError):
    """Raised when a stream has committed batches but has no checkpoint to resume from."""


def read_table_stream(
    spark: SparkSession,
    source: str,
    table: str,
    schema: StructType,
    trigger: TriggerConfig,
) -> DataFrame:
    """Stream ``<source>/<table>.parquet``: a single file, or a folder in which files arrive."""
    if not Location(spark, f"{source}/{table}.parquet").exists():
        raise FileNotFoundError(f"{source} has no {table}.parquet to stream")
    # The file source requires a folder or a glob, so use a glob to support single files too.
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", trigger.files_per_batch)
        .option("maxFileAge", "36500d")
        .parquet(f"{escape_glob(source)}/{{{table}.parquet}}")
    )


def read_export_stream(
    spark: SparkSession, source: str, layout: Layout, trigger: TriggerConfig
) -> DataFrame:
    """Stream the raw rows of an export."""
    return read_table_stream(spark, source, layout.raw_name, layout.raw_schema, trigger)


def run(
    stream: DataFrame,
    tables: TableGroup,
    apply_batch: Callable[[Draft, DataFrame], None],
    trigger: TriggerConfig,
    output_mode: str = "append",
    on_published: Callable[[], None] = lambda: None,
) -> Snapshot:
    """Run ``apply_batch`` on each micro-batch until the query stops; return the latest snapshot.

    The batch ID is committed atomically with the batch's changes, so replays after a restart are
    idempotent: an uncommitted batch is applied and a committed batch is skipped.
    ``on_published`` is called in both cases.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= tables.current().notes.get("batch_id", -1):
            # Stateful operators commit their state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
            on_published()
            return
        # The batch is a static DataFrame, but its session has adaptive query execution disabled.
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        with scratch_scope(), tables.publish() as draft:
            apply_batch(draft, batch)
            draft.notes["batch_id"] = batch_id
        on_published()
        logger.info("Batch %d is published in %s", batch_id, tables.root)

    checkpoint = f"{tables.root}/checkpoint"
    if (
        "batch_id" in tables.current().notes
        and not Location(tables.spark, checkpoint).names()
    ):
        raise MissingCheckpointError(
            f"{checkpoint} is missing; stream into a new target instead"
        )
    trigger_options = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(publish_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )
    try:
        # Poll so an interrupt can stop a long-running query; a blocking JVM call can't receive it.
        while trigger.every and query.isActive:
            time.sleep(1)
        query.awaitTermination()
    finally:
        query.stop()
    if "batch_id" not in tables.current().notes:
        with scratch_scope(), tables.publish() as draft:
            apply_batch(
                draft, create_small_dataframe(tables.spark, [], stream.schema.toDDL())
            )
        on_published()
    return tables.current()


def update_running_totals(
    draft: Draft, table: str, key: str, deltas: DataFrame
) -> None:
    """Apply signed deltas to a small table of running totals with one row per ``key``."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in deltas.dtypes
        if name != key
    ]
    if table in draft:
        deltas = deltas.unionByName(draft.read(table))
    draft.replace(table, deltas.groupBy(key).agg(*sums))
