"""Capture stage metrics and query plans for a block of code from Spark's status stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class QueryMetrics:
    """Shuffled and written row counts, and the final physical plan of each query."""

    shuffled_rows: int = 0
    written_rows: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[QueryMetrics]:
    """Yield a :class:`QueryMetrics` that is populated when the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()
    stage_store = jvm_context.statusStore()
    sql_store = spark._jsparkSession.sharedState().statusStore()

    def run_marker_query() -> tuple[int, int]:
        spark.range(1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        last_execution = sql_store.executionsList().last()
        return last_execution.stages().head(), last_execution.executionId()

    metrics = QueryMetrics()
    start_stage_id, start_query_id = run_marker_query()
    yield metrics
    end_stage_id, end_query_id = run_marker_query()
    # In a long session, skipped stages are the first to be evicted from the status store.
    get_stage_info = spark.sparkContext.statusTracker().getStageInfo
    for stage in map(
        stage_store.lastStageAttempt,
        filter(get_stage_info, range(start_stage_id + 1, end_stage_id)),
    ):
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.written_rows += stage.outputRecords()
    for execution in map(sql_store.execution, range(start_query_id + 1, end_query_id)):
        metrics.plans.append(execution.get().physicalPlanDescription())
