"""Row numbers, running totals, ntiles and medians without single-partition windows.

Rows are range-partitioned by the sort order. Each partition is numbered locally, then offset by
the size of the preceding partitions. Only per-partition totals are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc_nulls_first,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    rank,
    shiftright,
    sort_array,
    split,
    when,
)

from tillstar.functions.id_blocks import (
    id_block_index,
    bitmask_agg,
    count_ids_at_or_above,
)
from tillstar.operators.joins import join_lookup
from tillstar.operators.staging import stage, stage_with_metrics

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33
_MEDIAN_BAND_BITS = 17
# File rows are counted in chunks of 2**12, which bounds the list of gaps searched for each row.
_RUN_BITS = 12


class Ordered(NamedTuple):
    """A DataFrame with an added row number or running total, and that column's final value."""

    rows: DataFrame
    total: int | Decimal


def number_in_order(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> Ordered:
    """Assign row numbers 1 to N. The result is deterministic if ``order`` has no ties."""
    partitioned, [offset], [count] = _range_partition_with_offsets(
        df, order, F.count("*")
    )
    return Ordered(
        partitioned.withColumn(output_column, offset + _row_number_in_range()).drop(
            "_slot"
        ),
        count,
    )


def number_in_partition_order(df: DataFrame, output_column: str) -> Ordered:
    """Assign row numbers 1 to N in existing partition order, without a shuffle or join."""
    return number_in_order(df, [], output_column)


def number_by_file_position(
    df: DataFrame, condition: Column, output_column: str
) -> Ordered:
    """Number the rows of an unfiltered Parquet scan that match ``condition`` from 1 to N.

    Row numbers derive from file positions, so they don't depend on how files are split into tasks.
    The rows are not copied. Only a summary is written: each chunk's offset and excluded positions.
    """
    row_index = col("_metadata.row_index")
    chunk_keys = ["_file", "_run"]
    indexed = df.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        shiftright(row_index, _RUN_BITS).alias("_run"),
        row_index.bitwiseAND(2**_RUN_BITS - 1).cast("int").alias("_at"),
        condition.eqNullSafe(True).alias("_kept"),
    )
    chunk_sizes = (
        indexed.where("_kept").groupBy(*chunk_keys).agg(F.count("*").alias("_size"))
    )
    gaps = indexed.where("NOT _kept").select(*chunk_keys, "_at")
    chunks = (
        chunk_sizes.unionByName(gaps, allowMissingColumns=True)
        .groupBy(*chunk_keys)
        .agg(
            F.sum("_size").alias("_size"),
            sort_array(collect_list("_at")).alias("_gaps"),
        )
        .where("_size > 0")
    )
    chunks, count = running_total(chunks, chunk_keys, "_size", "_last")
    gaps_before = expr(
        "if(size(_gaps) = 0, 0, array_position(sort_array(array_append(_gaps, _at)), _at) - 1)"
    )
    row_number = col("_last") - col("_size") + col("_at") + 1 - gaps_before
    joined = indexed.where("_kept").join(chunks, chunk_keys, "left")
    return Ordered(joined.select(*df.columns, row_number.alias(output_column)), count)


def row_in_partition() -> Column:
    """Return a zero-based index per partition, counting only the rows it is evaluated for."""
    return monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)


def running_total(
    df: DataFrame,
    order: Sequence[Column | str],
    value_column: str,
    output_column: str,
    place: str | None = None,
) -> Ordered:
    """Add the inclusive running sum of ``value_column``, and optionally a ``place`` row number."""
    partitioned, [sum_offset, row_offset], [total, _] = _range_partition_with_offsets(
        df, order, F.sum(value_column), F.count("*")
    )
    partition_window = Window.partitionBy(_range_partition_id()).orderBy("_slot")
    new_columns = {
        output_column: sum_offset + F.sum(value_column).over(partition_window)
    }
    if place:
        new_columns[place] = row_offset + _row_number_in_range()
    return Ordered(partitioned.withColumns(new_columns).drop("_slot"), total)


def number_by_id(df: DataFrame, id_column: str, output_column: str) -> DataFrame:
    """Number materialized rows 1 to N by a unique BIGINT id, sorting id blocks instead of rows."""
    id_value = col(id_column)
    with_block = df.withColumn("_block", id_block_index(id_value))
    blocks = with_block.groupBy("_block").agg(
        bitmask_agg(id_value).alias("_mask"), F.count("*").alias("_members")
    )
    block_totals = running_total(blocks, ["_block"], "_members", "_last_number").rows
    row_number = col("_last_number") + 1 - count_ids_at_or_above(col("_mask"), id_value)
    return with_block.join(block_totals, "_block", "left").select(
        *df.columns, row_number.alias(output_column)
    )


def _range_partition_with_offsets(
    df: DataFrame, order: Sequence[Column | str], *aggregates: Column
) -> tuple[DataFrame, list[Column], list[int | Decimal]]:
    """Return the sorted rows, and each aggregate's sum over preceding partitions and grand total.

    Rows are materialized with their ``_slot`` so later passes see the same partition boundaries.
    """
    ordered = df.orderBy(*order) if order else df
    with_row_id = ordered.withColumn("_slot", monotonically_increasing_id())
    partitioned, (max_partition_id, *totals) = stage_with_metrics(
        with_row_id, "sorted", F.max(_range_partition_id()), *aggregates
    )
    totals = [total or 0 for total in totals]
    if not max_partition_id:
        return partitioned, [lit(0) for _ in aggregates], totals

    partition_totals = partitioned.groupBy(_range_partition_id()).agg(*aggregates)
    by_partition = {index: values for index, *values in partition_totals.collect()}
    by_aggregate = zip(
        *(
            by_partition.get(index, [0] * len(aggregates))
            for index in range(max_partition_id)
        )
    )
    offset_columns = []
    for values, (_, data_type) in zip(by_aggregate, partition_totals.dtypes[1:]):
        offsets = accumulate((value or 0 for value in values), initial=0)
        offset_array = split(lit(",".join(map(str, offsets))), ",").cast(
            f"array<{data_type}>"
        )
        offset_columns.append(get(offset_array, _range_partition_id()))
    return partitioned, offset_columns, totals


def _range_partition_id() -> Column:
    return shiftright("_slot", _ROW_BITS).cast("int")


def _row_number_in_range() -> Column:
    return col("_slot").bitwiseAND(2**_ROW_BITS - 1) + 1


def ntile_label(place: Column, row_count: int, labels: Sequence[str]) -> Column:
    """Split rows 1 to ``row_count`` into one bucket per label; earlier buckets take extra rows."""
    bucket_size, remainder = divmod(row_count, len(labels))
    upper_bounds = accumulate(
        bucket_size + (index < remainder) for index in range(len(labels))
    )
    return coalesce(
        *(when(place <= bound, label) for label, bound in zip(labels, upper_bounds))
    )


def rank_within(group_columns: Sequence[str], measure: str) -> Column:
    """Rank rows within each group by descending measure, nulls first. Ties share a rank."""
    return rank().over(
        Window.partitionBy(*group_columns).orderBy(desc_nulls_first(measure))
    )


def lower_median(df: DataFrame, key: str, value_column: str) -> DataFrame:
    """Compute the exact lower ``median`` and ``value_count`` of an integer column for each key.

    Equal values are counted before the shuffle. The median is then located in two steps: first
    its band of 2**17 consecutive values, then its position in that band. This keeps the windows
    small for values of up to 34 bits (every amount in cents) however many rows a key has.
    """
    histogram = stage(
        df.groupBy(key, value_column).agg(F.count("*").alias("_count")), "histogram"
    )
    histogram = histogram.withColumn(
        "_band", shiftright(value_column, _MEDIAN_BAND_BITS)
    )
    key_window = Window.partitionBy(key)
    value_count = F.sum("_count").over(key_window)
    band_offset = F.sum("_count").over(key_window.orderBy("_band")) - col("_count")
    median_band = (
        histogram.groupBy(key, "_band")
        .agg(F.sum("_count").alias("_count"))
        .withColumns(
            {
                "value_count": value_count,
                "_wanted": shiftright(value_count + 1, 1) - band_offset,
            }
        )
        .where(col("_wanted").between(1, col("_count")))
        .drop("_count")
    )
    return (
        join_lookup(histogram, median_band, [key, "_band"], "inner")
        .withColumn("_reached", F.sum("_count").over(key_window.orderBy(value_column)))
        .where("_reached >= _wanted")
        .groupBy(key, "value_count")
        .agg(F.min(value_column).alias("median"))
    )
