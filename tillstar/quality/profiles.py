"""Data profiling of the raw exports, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    day,
    isnull,
    length,
    lit,
    month,
    posexplode,
    when,
)

from tillstar.functions.parsing import parse_date
from tillstar.functions.text import is_blank, strip
from tillstar.operators.frames import create_small_dataframe, union_all
from tillstar.sources.layouts import CUSTOMERS, EXPORTS, ORDERS, Layout
from tillstar.sources.raw import read_raw

_DATE_COLUMNS = {CUSTOMERS: "registration_date", ORDERS: "order_date"}


def column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report null, empty, blank, padded and distinct counts and max length per text column.

    Each table is scanned once. Values are grouped first, so each distinct value is checked once.
    """

    def unpivot_columns(layout: Layout) -> DataFrame:
        values = read_raw(spark, source, layout).select(
            posexplode(array(*layout.columns)).alias("position", "value")
        )
        column_offset = qualified_names.index((layout.raw_name, layout.key))
        return values.select((col("position") + column_offset).alias("column"), "value")

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    qualified_names = [
        (layout.raw_name, column)
        for layout in EXPORTS.values()
        for column in layout.columns
    ]
    column_lookup = create_small_dataframe(
        spark,
        ((index, *name) for index, name in enumerate(qualified_names)),
        "column int, table_name string, column_name string",
    )
    value = col("value")
    stripped = col("stripped")
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": count_rows_where(isnull(value)),
        "empty_count": count_rows_where(value == ""),
        "space_count": count_rows_where((value != "") & (stripped == "")),
        "padded_count": count_rows_where((stripped != "") & (stripped != value)),
        "distinct_count": count(value),
    }
    profile = (
        union_all(map(unpivot_columns, EXPORTS.values()))
        .groupBy("column", "value")
        .count()
        .withColumn("stripped", strip(value))
        .groupBy("column")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(length(value)).alias("max_length"),
        )
    )
    return (
        column_lookup.join(profile, "column", "left")
        .drop("column")
        .fillna(0, list(count_exprs))
    )


def date_formats(spark: SparkSession, source: str) -> DataFrame:
    """Profile each export's date formats and count dates that differ if parsed month-first."""
    raw_dates = union_all(
        read_raw(spark, source, layout).select(
            lit(layout.raw_name).alias("table_name"), col(column).alias("text")
        )
        for layout, column in _DATE_COLUMNS.items()
    )
    raw_date = col("text")
    parsed_date = col("day")
    date_format = (
        when(is_blank(raw_date), "blank")
        .when(isnull(parsed_date), "unreadable")
        .when(raw_date.contains("/"), "slash")
        .when(raw_date.contains("."), "dot")
        .otherwise("iso")
    )
    is_ambiguous = (
        ~raw_date.contains("-")
        & (day(parsed_date) <= 12)
        & (day(parsed_date) != month(parsed_date))
    )
    return (
        raw_dates.groupBy("table_name", "text")
        .count()
        .withColumn("day", parse_date(raw_date))
        .groupBy("table_name", date_format.alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min(parsed_date).alias("first_date"),
            F.max(parsed_date).alias("last_date"),
            F.sum(when(is_ambiguous, col("count")).otherwise(0)).alias("swappable"),
        )
    )
