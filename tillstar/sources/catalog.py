"""Register a table group in the SQL catalog and switch all its tables to a new version atomically.

A catalog updates one entry at a time, so public views never reference data directly. Each published
folder is an external table in a backing namespace, where a pointer view, ``current``, unions the
folders of one version. Each public view has a fixed definition that filters the union to one table,
and Spark prunes the other branches during planning::

    gold.fact_sales  ->  gold_versions.current  ->  gold_versions.fact_sales_<folder>

Altering ``current`` is therefore the only statement that changes what readers see.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from tillstar.operators.concurrency import run_concurrently
from tillstar.sources.published import Snapshot

_POINTER_NAME = "current"


class Namespace:
    """The public views of a table group and their backing tables."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self._name = name
        self._location = _quote_sql_string(location)
        self._backing = f"{name}_versions"
        self._pointer = f"{self._backing}.{_POINTER_NAME}"

    def create(self) -> None:
        """Create the public and backing databases if they do not exist."""
        for name in (self._name, self._backing):
            self._spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {self._location}"
            )

    def show(
        self,
        snapshot: Snapshot,
        columns_by_table: Mapping[str, Sequence[str]],
        on_switch: Callable[[], None],
    ) -> None:
        """Expose the snapshot's tables and columns listed in ``columns_by_table`` as public views.

        ``on_switch`` is called right after the pointer view is switched. This method is safe to
        interrupt and retry at any point. The previous version stays in the catalog for readers
        that have already resolved it.
        """
        self.create()
        mappings = {
            table: _assign_union_columns(
                [snapshot.schema(table)[column] for column in columns]
            )
            for table, columns in columns_by_table.items()
            if table in snapshot
        }
        if not mappings:
            return
        existing_tables = self._listed("TABLES", self._backing)
        active_tables = set()
        if _POINTER_NAME in existing_tables:
            (view_ddl,) = self._spark.sql(f"SHOW CREATE TABLE {self._pointer}").first()
            active_tables = existing_tables.intersection(re.findall(r"\w+", view_ddl))

        folders = {
            _backing_name(t, f): (t, f) for t in mappings for f in snapshot.folders(t)
        }
        missing = folders.keys() - active_tables
        run_concurrently(
            self._spark, missing, lambda name: self._declare(snapshot, *folders[name])
        )
        command = "ALTER" if _POINTER_NAME in existing_tables else "CREATE"
        self._spark.sql(
            f"{command} VIEW {self._pointer} AS {self._union(snapshot, mappings)}"
        )
        on_switch()

        new_views = mappings.keys() - self._listed("VIEWS", self._name)
        run_concurrently(
            self._spark, new_views, lambda view: self._give_name(view, mappings[view])
        )
        for name in existing_tables - active_tables - folders.keys():
            if re.fullmatch(r"\w+_[0-9a-f]{16}", name):
                self._spark.sql(f"DROP TABLE {self._backing}.{name}")

    def _listed(self, object_type: str, namespace: str) -> set[str]:
        rows = self._spark.sql(f"SHOW {object_type} IN {namespace}").collect()
        return {name for _, name, is_temporary in rows if not is_temporary}

    def _declare(self, snapshot: Snapshot, table: str, folder: str) -> None:
        """Register a folder as an external table. Dropping the table does not delete its files."""
        name = f"{self._backing}.{_backing_name(table, folder)}"
        partition_columns = ", ".join(snapshot.partition_columns(table))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({snapshot.schema(table).toNullable().toDDL()})"
            f" USING parquet {partition_clause} LOCATION {_quote_sql_string(folder)}"
        )
        if partition_clause:
            self._spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")

    def _union(
        self, snapshot: Snapshot, mappings: Mapping[str, Mapping[str, StructField]]
    ) -> str:
        null_exprs = {
            alias: f"CAST(NULL AS {field.dataType.simpleString()})"
            for mapping in mappings.values()
            for alias, field in mapping.items()
        }
        branches = []
        for table, mapping in mappings.items():
            exprs = null_exprs | {
                alias: f"`{field.name}`" for alias, field in mapping.items()
            }
            select_list = ", ".join(
                f"{expr} AS {alias}" for alias, expr in exprs.items()
            )
            branches += (
                f"SELECT '{table}' AS table_name, {select_list}"
                f" FROM {self._backing}.{_backing_name(table, folder)} WHERE {condition}"
                for folder, condition in snapshot.parts(table)
            )
        return " UNION ALL ".join(branches)

    def _give_name(self, table: str, mapping: Mapping[str, StructField]) -> None:
        select_list = ", ".join(
            f"{column} AS `{field.name}`" for column, field in mapping.items()
        )
        self._spark.sql(
            f"CREATE VIEW {self._name}.{table} AS"
            f" SELECT {select_list} FROM {self._pointer} WHERE table_name = '{table}'"
        )


def _assign_union_columns(fields: Sequence[StructField]) -> dict[str, StructField]:
    """Map union column names to fields. Tables share union columns of the same data type."""
    type_counts: Counter[str] = Counter()
    mapping = {}
    for field in fields:
        type_name = "_".join(re.findall(r"\w+", field.dataType.simpleString()))
        type_counts[type_name] += 1
        mapping[f"{type_name}_{type_counts[type_name]}"] = field
    return mapping


def _backing_name(table: str, folder: str) -> str:
    return f"{table}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
