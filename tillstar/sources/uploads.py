"""CSV files uploaded by branches, stored one per row and loaded in full or not at all.

Each file is validated and split into records within its partition, so neither step needs a shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_prepend,
    array_remove,
    array_size,
    coalesce,
    col,
    create_map,
    get,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillstar.functions import csv_text
from tillstar.sources.layouts import EXPORTS, MAX_COLUMN_COUNT

UPLOADS_TABLE = "export_files"
UPLOADS_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("file_name", StringType()),
        StructField("content", StringType()),
        StructField("received_at", TimestampType()),
    ]
)
FIELDS = tuple(f"field_{number}" for number in range(1, MAX_COLUMN_COUNT + 1))
VALIDATION_COLUMNS = ("verdict", "record_count", "bad_records", "first_bad_record")
VERDICT_OK = "ok"


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read the table of uploaded files from the ``source`` folder."""
    return spark.read.schema(UPLOADS_SCHEMA).parquet(
        f"{source}/{UPLOADS_TABLE}.parquet"
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``verdict``, ``record_count``, ``bad_records`` and ``first_bad_record``.

    The verdicts, in order of precedence, are ``unknown_name``, ``empty``, ``unclosed_quote``,
    ``wrong_field_count`` and ``ok``. The numeric columns are populated only for the last two.
    """
    content = col("content")
    delimiters = col("_skeleton")
    separators = col("_shapes")
    malformed = col("_misfits")
    file_error = col("_unreadable")
    expected_separators = _expected_separator_count(col("file_name"))
    first_error = (
        when(isnull(expected_separators), "unknown_name")
        .when(isnull(content) | (content == ""), "empty")
        .when(delimiters.contains('"'), "unclosed_quote")
    )
    # Reduce each record to its separator commas to check the field count.
    record_separators = regexp_extract_all(delimiters, lit(r"(,*+)\n"), 1)
    count_verdict = when(array_size(malformed) > 0, "wrong_field_count").otherwise(
        VERDICT_OK
    )
    return (
        files.withColumn("body", csv_text.extract_body(content))
        .withColumn("_skeleton", csv_text.extract_delimiters(col("body")))
        .withColumn("_unreadable", first_error)
        .withColumn("_shapes", when(isnull(file_error), record_separators))
        .withColumn("_misfits", array_remove(separators, expected_separators))
        .select(
            *files.columns,
            "body",
            coalesce(file_error, count_verdict).alias("verdict"),
            array_size(separators).cast("bigint").alias("record_count"),
            array_size(malformed).cast("bigint").alias("bad_records"),
            array_position(separators, get(malformed, 0)).alias("first_bad_record"),
        )
    )


def explode_file_records(validated_df: DataFrame) -> DataFrame:
    """Return one row per file (``record_no`` 0), plus a parsed row per record of ``ok`` files."""
    valid_body = when(col("verdict") == VERDICT_OK, col("body")).otherwise("")
    records = array_prepend(csv_text.split_records(valid_body), lit(""))
    file_columns = ("file_id", "file_name", *VALIDATION_COLUMNS, "received_at")
    exploded_df = validated_df.select(
        *file_columns, posexplode(records).alias("index", "record")
    )
    return exploded_df.withColumn(
        "fields", csv_text.split_fields(col("record"))
    ).select(
        *file_columns,
        col("index").cast("bigint").alias("record_no"),
        *(
            csv_text.unquote_field(get("fields", i)).alias(name)
            for i, name in enumerate(FIELDS)
        ),
    )


def _expected_separator_count(file_name: Column) -> Column:
    entries = (
        (layout.file_name, "," * len(layout.payload)) for layout in EXPORTS.values()
    )
    return try_element_at(
        create_map(*map(lit, chain.from_iterable(entries))), file_name
    )
