"""Full refresh: rebuild and publish each layer in order, from the exports to the star schema."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tillstar.functions.money import TOTAL_TYPE, total
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import create_small_dataframe, union_all
from tillstar.plans.bronze import (
    read_exports,
    refresh_staging,
    refresh_staging_from_uploads,
    register_staging,
)
from tillstar.plans.gold import refresh_gold, register_star_schema
from tillstar.plans.rejects import RejectedRowsError, Violations
from tillstar.plans.silver import CleanedTables, refresh_silver, register_cleaned
from tillstar.plans.star_schema import DIMENSIONS, FACTS, REVENUE_VIEW
from tillstar.sources.layouts import EXPORTS
from tillstar.sources.raw import read_staged
from tillstar.sources.uploads import read_uploads
from tillstar.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LAYER_TABLES = {
    "stg": tuple(EXPORTS),
    "slv": tuple(EXPORTS),
    "gold": (*DIMENSIONS, FACTS),
}

# The monetary column summed as each table's control total.
_CONTROL_TOTALS = {
    "slv.order_items": "price",
    f"gold.{FACTS}": "line_total",
    f"gold.{REVENUE_VIEW}": "revenue",
}


def refresh_warehouse(
    warehouse: Warehouse,
    exports: Mapping[str, DataFrame] | None,
    *,
    strict: bool = False,
    analyses: bool = False,
    on_step: Callable[[str], None] | None = None,
) -> None:
    """Rebuild ``stg``, ``slv`` and ``gold`` in order, each from its upstream layer.

    If ``exports`` is None, the existing staging layer is used, e.g. one loaded from uploads.

    If a layer fails, it keeps its previous version, completed layers stay published, and the
    error is logged and re-raised. To recover, rerun the refresh. With ``strict``, any rejected
    row fails its layer. ``on_step`` is a progress callback, called with ``stg``, ``slv``,
    ``gold.dimensions``, ``gold.facts`` and ``gold`` as each step completes.
    ``analyses`` adds the built-in analysis views, which later refreshes keep up to date.
    """
    spark = warehouse.spark
    notify = on_step or (lambda step: logger.info("Finished %s", step))
    try:
        for layer in warehouse.layers:
            layer.create_namespace()
        if exports is not None:
            refresh_staging(warehouse, exports)
            notify("stg")
        staging_snapshot = warehouse.stg.current()
        raw_tables = run_concurrently(
            spark, EXPORTS, lambda table: read_staged(staging_snapshot, EXPORTS[table])
        )
        refresh_silver(
            warehouse,
            CleanedTables.of(spark, raw_tables),
            strict=strict,
            staged=staging_snapshot,
        )
        notify("slv")
        refresh_gold(warehouse, strict=strict, analyses=analyses, on_step=notify)
        notify("gold")
    except Exception as error:
        logger.error("The refresh of %s stopped: %s", warehouse.root, error)
        raise


def full_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the warehouse from the exports in ``source``, quarantining invalid rows.

    Returns the :func:`inventory` of the published tables, including the revenue view.
    """
    warehouse = Warehouse.at(spark, target)
    refresh_warehouse(warehouse, read_exports(spark, source))
    return inventory(warehouse, with_view=True)


def refresh_from_uploads(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the warehouse from files uploaded by branches, read in arrival order.

    Files that do not match their layout are rejected entirely. Returns the :func:`inventory`.
    """
    warehouse = Warehouse.at(spark, target)
    refresh_staging_from_uploads(warehouse, read_uploads(spark, source))
    refresh_warehouse(warehouse, None)
    return inventory(warehouse, with_view=True)


def strict_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Refresh the warehouse, stopping at the first layer with rejects, and return a status report.

    Each table is listed with its layer's ``outcome``: ``published``, ``rolled_back`` (with the
    violation count and first rejected line number), or ``not_run``.
    """
    warehouse = Warehouse.at(spark, target)
    outcomes = dict.fromkeys(LAYER_TABLES, "published")
    violations = {}
    try:
        refresh_warehouse(warehouse, read_exports(spark, source), strict=True)
    except RejectedRowsError as error:
        downstream_layers = list(outcomes)[list(outcomes).index(error.layer) + 1 :]
        outcomes |= {error.layer: "rolled_back"} | dict.fromkeys(
            downstream_layers, "not_run"
        )
        violations = {
            (error.layer, table): table_violations
            for table, table_violations in error.tables.items()
        }

    rows = []
    for layer, outcome in outcomes.items():
        default_violations = (
            (None, None) if outcome == "not_run" else Violations(0, None)
        )
        for table in LAYER_TABLES[layer]:
            rows.append(
                (
                    layer,
                    table,
                    outcome,
                    *violations.get((layer, table), default_violations),
                )
            )
    report = create_small_dataframe(
        spark,
        rows,
        "layer string, table_name string, outcome string, violations bigint, first_line_no bigint",
    )
    published_rows = when(col("outcome") == "published", col("row_count"))
    return report.join(inventory(warehouse), ["layer", "table_name"], "left").select(
        *report.columns, published_rows.alias("published_rows")
    )


def register_warehouse(warehouse: Warehouse) -> None:
    """Register an already published warehouse in the current session's SQL catalog."""
    if not any(layer.current().version for layer in warehouse.layers):
        raise FileNotFoundError(f"Nothing is published in {warehouse.root}")
    register_staging(warehouse)
    register_cleaned(warehouse)
    register_star_schema(warehouse)


def inventory(warehouse: Warehouse, *, with_view: bool = False) -> DataFrame:
    """Return each published table's ``row_count`` and control total (``amount``), if it has one."""
    tables = {}
    for layer in warehouse.layers:
        snapshot = layer.current()
        for table in LAYER_TABLES[layer.name]:
            if table in snapshot:
                tables[f"{layer.name}.{table}"] = snapshot.read(table)
    if with_view:
        view = warehouse.spark.table(f"{warehouse.gold.namespace}.{REVENUE_VIEW}")
        tables[f"{warehouse.gold.name}.{REVENUE_VIEW}"] = view
    return _control_totals(tables)


def inventory_from_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the :func:`inventory`, including the revenue view, read through the SQL catalog."""
    names_by_layer = LAYER_TABLES | {"gold": (*LAYER_TABLES["gold"], REVENUE_VIEW)}
    qualified_names = (
        f"{layer}.{table}"
        for layer, table_names in names_by_layer.items()
        for table in table_names
    )
    tables = {
        name: warehouse.spark.table(warehouse.prefix + name) for name in qualified_names
    }
    return _control_totals(tables)


def _control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate each table separately, so tables that only need a row count scan no columns."""

    def aggregate_table(position: int, name: str) -> DataFrame:
        layer, _, table = name.partition(".")
        amount = total(_CONTROL_TOTALS[name]) if name in _CONTROL_TOTALS else lit(None)
        return tables[name].agg(
            lit(position).alias("place"),
            lit(layer).alias("layer"),
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            amount.cast(TOTAL_TYPE).alias("amount"),
        )

    totals_df = union_all(
        aggregate_table(position, name) for position, name in enumerate(tables)
    )
    return totals_df.repartition(1).sortWithinPartitions("place").drop("place")
