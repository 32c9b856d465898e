"""Read a CSV export as text, preserving each record's line number.

An export is one uncompressed file, or a folder of the same name whose files are read in natural
sort order (``part-2`` before ``part-10``). Every file starts with a header line, which is skipped.

Values may contain line breaks, so record boundaries cannot be found from a byte range alone, and
Spark's CSV reader assigns such a file to a single task. This module reads every file in splits. The
first pass counts lines and quotes per split to determine the parser state at the start of the next.
The second pass parses each split locally. Only multiline records are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    expr,
    format_string,
    get,
    min_by,
    raise_error,
    sort_array,
    struct,
    when,
)

from tillstar.functions import csv_text
from tillstar.operators.frames import create_small_dataframe
from tillstar.operators.ranking import row_in_partition
from tillstar.sources.filesystem import Location
from tillstar.sources.layouts import Layout

# A quote left open across more than this many bytes of whole splits is treated as malformed.
MAX_QUOTED_BYTES = 256 * 2**20

_BLOCK_OFFSETS_SCHEMA = (
    "file_name string, start long, header_slot long, line_shift long, odd_shift long"
)


class MalformedExportError(ValueError):
    """Raised when an export cannot be split into records."""


class _FileSplit(NamedTuple):
    """Statistics for the part of a file read by one task. *Odd* lines have an odd quote count."""

    file_name: str
    start: int
    size: int
    lines: int
    odd_lines: int
    first_slot: int
    first_odd_before: int
    first_is_odd: bool


def read_export(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read an export into ``line_no``, the layout's string columns and ``received_at``.

    ``line_no`` is the 1-based line on which a record starts, counted across all files including
    headers. ``received_at`` is the file's modification time. The job fails on a record with the
    wrong number of fields, invalid UTF-8 or an unclosed quote.
    """
    path = f"{folder}/{layout.file_name}"
    if not Location(spark, path).exists():
        raise MalformedExportError(f"{path} is missing")
    lines = _lines(spark, path)
    splits = _collect_splits(lines)
    if not splits:
        raise MalformedExportError(f"{path} lacks even its header line")
    # Safe to broadcast: one row per split, like the task list Spark already holds for the scan.
    offsets = broadcast(
        create_small_dataframe(spark, _starts(splits), _BLOCK_OFFSETS_SCHEMA)
    )
    numbered = (
        lines.join(offsets, ["file_name", "start"])
        .where("slot != header_slot")
        .selectExpr(
            "slot + line_shift AS line_no",
            "received_at",
            "validate_utf8(value) AS record",
            "is_odd",
            "odd_before + odd_shift AS odd_before",
        )
    )
    return _parse_records(
        (
            _merge_multiline_records(numbered)
            if any(s.odd_lines for s in splits)
            else numbered
        ),
        layout,
    )


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with their file split metadata.

    ``slot`` is the row index within the partition, and ``odd_before`` counts the preceding lines
    in that partition with an odd number of quotes.
    """
    lines = (
        _session_with_fixed_splits(spark)
        .read.text(path)
        .selectExpr(
            "value",
            "_metadata.file_name",
            "_metadata.file_block_start AS start",
            "_metadata.file_block_length AS size",
            "_metadata.file_modification_time AS received_at",
        )
    )
    lines = create_small_dataframe(spark, [], lines.schema.toDDL()).union(lines)
    # A counter increments only when evaluated, so odd and even lines are numbered separately.
    indexed = lines.withColumn(
        "is_odd", csv_text.has_unclosed_quote(col("value"))
    ).withColumns(
        {
            "slot": row_in_partition(),
            "alike_before": when(col("is_odd"), row_in_partition()).when(
                ~col("is_odd"), row_in_partition()
            ),
        }
    )
    return indexed.withColumn(
        "odd_before", expr("if(is_odd, alike_before, slot - alike_before)")
    )


def _session_with_fixed_splits(spark: SparkSession) -> SparkSession:
    """Return a session that splits files identically on every scan, even as executors change."""
    session = spark.newSession()
    min_partitions_key = "spark.sql.files.minPartitionNum"
    settings = {
        min_partitions_key: str(spark.sparkContext.defaultParallelism),
        **spark.conf.getAll,
    }
    for key, value in settings.items() - session.conf.getAll.items():
        try:
            session.conf.set(key, value)
        except AnalysisException as error:
            # A builder can add immutable application-level configs to a session. No scan uses them.
            if error.getCondition() != "CANNOT_MODIFY_CONFIG":
                raise
    return session


def _collect_splits(lines: DataFrame) -> list[_FileSplit]:
    """Collect statistics for the non-empty file splits, in read order."""
    split_stats = lines.groupBy("file_name", "start", "size").agg(
        count("*"),
        count_if("is_odd"),
        F.min("slot"),
        F.min("odd_before"),
        min_by("is_odd", "slot"),
    )
    splits = map(_FileSplit._make, split_stats.collect())
    return sorted(splits, key=lambda split: (_natural_sort_key(split.file_name), split))


def _natural_sort_key(file_name: str) -> list[str | int]:
    chunks = re.split(r"([0-9]+)", unquote(file_name))
    return [int(chunk) if index % 2 else chunk for index, chunk in enumerate(chunks)]


def _starts(splits: list[_FileSplit]) -> Iterator[tuple]:
    """Yield each split's header index and the offsets from partition-local to global counts."""
    line_count = odd_count = quoted_bytes = 0
    for file_name, file_splits in groupby(splits, lambda split: split.file_name):
        for split in file_splits:
            has_header = split.start == 0
            odd_count -= has_header and split.first_is_odd
            offsets = (
                line_count + 1 - split.first_slot,
                odd_count - split.first_odd_before,
            )
            yield file_name, split.start, (
                split.first_slot if has_header else -1
            ), *offsets
            line_count = line_count + split.lines
            odd_count = odd_count + split.odd_lines
            quoted_bytes = (
                quoted_bytes + split.size
                if odd_count % 2 and not split.odd_lines
                else 0
            )
            if quoted_bytes > MAX_QUOTED_BYTES:
                raise MalformedExportError(
                    f"A quote is not closed in time in {file_name}"
                )
        if odd_count % 2:
            raise MalformedExportError(f"A quote is never closed in {file_name}")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records, each spanning from one line with an odd quote count to the next."""
    is_multiline = col("is_odd") | (col("odd_before") % 2 == 1)
    sorted_lines = sort_array(collect_list(struct("line_no", "record")))["record"]
    merged = (
        lines.where(is_multiline)
        .groupBy(expr("odd_before DIV 2"), "received_at")
        .agg(
            F.min("line_no").alias("line_no"),
            array_join(sorted_lines, "\n").alias("record"),
        )
    )
    columns = ("line_no", "received_at", "record")
    return lines.where(~is_multiline).select(*columns).union(merged.select(*columns))


def _parse_records(records: DataFrame, layout: Layout) -> DataFrame:
    expected_count = len(layout.columns)
    fields = col("fields")
    field_count_error = _raise_error(
        f"{layout.file_name} needs {expected_count} fields, but a record has %s: %s",
        F.size(fields),
        col("record"),
    )
    validated = records.withColumn(
        "fields", csv_text.split_fields(col("record"))
    ).withColumn(
        "fields",
        when(F.size(fields) == expected_count, fields).otherwise(field_count_error),
    )
    values = [
        csv_text.unquote_field(get(fields, index)).alias(name)
        for index, name in enumerate(layout.columns)
    ]
    return validated.select("line_no", *values, "received_at")


def _raise_error(message: str, *format_args: Column) -> Column:
    return raise_error(format_string(message, *format_args))
