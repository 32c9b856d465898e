"""Reports on duplicate rows and uploads, and on the data lost to keep-first deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    expr,
    get,
    lit,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
)

from tillstar.functions.money import sum_or_zero
from tillstar.functions.parsing import parse_id
from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.dedupe import first_per_key
from tillstar.operators.frames import union_all
from tillstar.operators.joins import join_lookup, join_spread
from tillstar.operators.staging import stage
from tillstar.plans.cleaning import has_key, type_orders
from tillstar.plans.mart import CleanedMart, is_sale
from tillstar.plans.silver import CleanedTables
from tillstar.sources import uploads
from tillstar.sources.layouts import EXPORTS, FEEDS, ORDERS
from tillstar.sources.raw import read_raw


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return ids that occur in multiple raw rows. ``versions`` above 1 means the rows conflict.

    Duplicate ids are found from the key column alone, and materialized so that Spark can tell
    whether they are small enough to broadcast. Only rows with those ids are then compared.
    """

    def find_duplicates(table: str) -> DataFrame:
        layout = EXPORTS[table]
        raw_df = read_raw(spark, source, layout).withColumn(
            "key_id", parse_id(col(layout.key))
        )
        duplicate_ids = stage(
            raw_df.groupBy("key_id").count().where("count > 1"), "repeated-ids"
        )
        return join_lookup(raw_df, duplicate_ids, "key_id", "left_semi").select(
            lit(layout.raw_name).alias("table_name"),
            "key_id",
            "line_no",
            col(layout.key).alias("spelling"),
            array(*layout.payload).alias("version"),
        )

    return (
        union_all(run_concurrently(spark, EXPORTS, find_duplicates).values())
        .groupBy("table_name", "key_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("spelling").alias("spellings"),
            count_distinct("version").alias("versions"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def conflicting_resends(spark: SparkSession, source: str) -> DataFrame:
    """Return every value in a resent order or line that differs from the retained first row."""

    def find_conflicts(table: str) -> DataFrame:
        layout = EXPORTS[table]
        raw_df = (
            read_raw(spark, source, layout)
            .where(has_key(layout))
            .select(
                "line_no",
                col(layout.key).alias("key_text"),
                array(*layout.payload).alias("values"),
            )
        )
        resent_keys = stage(
            raw_df.groupBy("key_text")
            .agg(F.min("line_no").alias("first_line_no"), count("*").alias("copies"))
            .where("copies > 1"),
            "resent-keys",
        )
        duplicates = stage(
            join_lookup(raw_df, resent_keys, "key_text", "inner"), "resends"
        )
        first_rows = duplicates.where("line_no = first_line_no").selectExpr(
            "key_text", "values AS firsts"
        )
        return (
            join_lookup(
                duplicates.where("line_no > first_line_no"), first_rows, "key_text"
            )
            .select("*", posexplode("values").alias("position", "resent_value"))
            .select(
                lit(layout.raw_name).alias("table_name"),
                "line_no",
                get(lit(list(layout.payload)), "position").alias("column_name"),
                "key_text",
                "first_line_no",
                get("firsts", "position").alias("first_value"),
                "resent_value",
            )
            .where("first_value IS DISTINCT FROM resent_value")
        )

    return union_all(
        run_concurrently(spark, (feed.table for feed in FEEDS), find_conflicts).values()
    )


def resent_status_impact(spark: SparkSession, source: str) -> DataFrame:
    """Report how revenue would change if each order used the status of its latest valid row.

    Returns one row per differing ``kept_status`` and ``latest_status`` pair among dated orders.
    ``amount`` is their total value. ``revenue_change`` is that amount if they would become sales,
    its negative if they would no longer count as sales, and 0 otherwise.
    """
    cleaned = CleanedTables.open(spark, source)
    valid_orders = type_orders(cleaned.raw(ORDERS)).where("fault IS NULL")
    latest_orders = first_per_key(valid_orders, ["order_id"], [desc("line_no")])
    status_changes = (
        cleaned.table(ORDERS, look_up=False)
        .where("order_date IS NOT NULL")
        .selectExpr("order_id", "status AS kept_status")
        .join(
            latest_orders.selectExpr("order_id", "status AS latest_status"), "order_id"
        )
        .where("kept_status IS DISTINCT FROM latest_status")
    )
    change_sign = is_sale("latest_status").cast("int") - is_sale("kept_status").cast(
        "int"
    )
    return (
        status_changes.join(CleanedMart(cleaned).order_sums(), "order_id", "left")
        .groupBy("kept_status", "latest_status")
        .agg(
            count("*").alias("order_count"),
            sum_or_zero("revenue").alias("amount"),
            sum_or_zero(change_sign * col("revenue")).alias("revenue_change"),
        )
    )


def duplicate_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Return loadable files whose records all appear in earlier files with the same name.

    Staging ingests every file, so these records are staged twice. Records are compared by value,
    ignoring record order, quoting and line endings, and only their digests are shuffled.
    ``first_file_id`` is the earliest file containing any of them. Files with no records are skipped.
    """
    records = uploads.explode_file_records(
        uploads.validate_files(uploads.read_uploads(spark, source))
    )
    digest = unhex(sha2(to_json(array("file_name", *uploads.FIELDS)), 256))
    arrival_order = struct("received_at", "file_id").alias("arrival")
    records = records.where("record_no > 0").select(
        "file_id", "file_name", "record_count", arrival_order, digest.alias("digest")
    )
    records = stage(records, "record-digests")
    first_arrivals = records.groupBy("digest").agg(F.min("arrival").alias("first"))
    return (
        join_spread(records, first_arrivals, "digest", "file_id")
        .groupBy("file_id", "file_name", "record_count")
        .agg(
            F.min("first").alias("first"), expr("bool_and(first < arrival) AS is_known")
        )
        .where("is_known")
        .selectExpr(
            "file_id", "file_name", "first.file_id AS first_file_id", "record_count"
        )
    )
