"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def group_by_all_labels(
    df: DataFrame, column: str, labels: Iterable[str]
) -> GroupedData:
    """Group by a label column, including groups for labels that have no rows.

    Each label gets one extra row of nulls, so count a column rather than rows.
    """
    labels_df = create_small_dataframe(df.sparkSession, zip(labels), f"{column} string")
    return df.unionByName(labels_df, allowMissingColumns=True).groupBy(column)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python tuples and a DDL schema string.

    Passing the data as Arrow produces a relation of known size that needs no Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
