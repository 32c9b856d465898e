"""Groups of Parquet tables that are published atomically.

New data is always written to new folders. A versioned manifest lists the folders that make up
each table, and readers use the latest manifest. Writing the manifest is the commit point, so
output from a run that stops earlier is never visible to readers::

    <root>/manifests/0000000002.json
    <root>/data/v2-<random>/<table>/part-*.parquet

A group supports one writer at a time. Folders from earlier versions are retained for active
readers; :meth:`TableGroup.unused_folders` lists them for a retention job.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.operators.frames import union_all
from tillstar.sources.filesystem import Location, ManagedFolder, escape_glob

# Number of same-generation folders that are compacted into one folder of the next generation.
FOLDERS_PER_MERGE = 8
# Zstandard level 1 is about as fast as Snappy and produces files just over half the size.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

CompactionFn = Callable[[DataFrame], DataFrame]


class TableNotPublishedError(LookupError):
    """Raised when the requested table does not exist in the table group."""


class Part(NamedTuple):
    """A table's data folder and the SQL predicate that selects its live rows."""

    folder: str
    condition: str


class Snapshot:
    """One version of a table group. ``notes`` holds small metadata values committed with it."""

    def __init__(self, spark: SparkSession, root: str, manifest: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.manifest = manifest
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def schema(self, table: str) -> StructType:
        """Return the table's schema."""
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return [
            f"{self.root}/data/{part['path']}" for part in self._entry(table)["parts"]
        ]

    def parts(self, table: str) -> list[Part]:
        """Return the table's :meth:`folders` with their filter predicates."""
        predicates = (
            part.get("where", ["true"]) for part in self._entry(table)["parts"]
        )
        return list(map(Part, self.folders(table), map(" AND ".join, predicates)))

    def partition_columns(self, table: str) -> list[str]:
        """Return the columns that the table's data folders are partitioned by."""
        return self._tables.get(table, {}).get("partition_by", [])

    def read(self, table: str, parts: slice = slice(None)) -> DataFrame:
        """Read the table, or a slice of its folders. Partition columns come last."""
        reader = self.spark.read.schema(self.schema(table))
        if not self.partition_columns(table):
            return reader.parquet(*self.folders(table)[parts])
        selected = self.parts(table)[parts]
        return union_all(
            reader.parquet(folder).where(predicate) for folder, predicate in selected
        )

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self:
            raise TableNotPublishedError(
                f"No table {table!r} is published in {self.root}"
            )
        return self._tables[table]


class Draft(Snapshot):
    """The next, uncommitted version of a table group. It can read its own writes."""

    def __init__(self, previous: Snapshot):
        manifest = {**copy.deepcopy(previous.manifest), "version": previous.version + 1}
        super().__init__(previous.spark, previous.root, manifest)
        self.previous = previous
        self._folder = ManagedFolder(
            self.spark, f"{self.root}/data", f"v{self.version}"
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``."""
        self._attach(
            table, df.schema, self._write(table, df, partition_by), append=False
        )
        self._tables[table]["partition_by"] = list(partition_by)

    def keep_partitions(self, table: str, predicate: str) -> None:
        """Logically delete existing partitions whose values do not match a SQL predicate."""
        for part in self._entry(table)["parts"]:
            part["where"] = sorted({*part.get("where", ()), f"({predicate})"})

    def append(
        self, table: str, df: DataFrame, compact_fn: CompactionFn | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return the new rows, read back from storage.

        ``compact_fn`` drops obsolete rows whenever small folders are compacted.
        """
        self._merge_small_folders(table, compact_fn)
        path = self._write(table, df, self.partition_columns(table))
        self._attach(table, df.schema, path, append=True)
        return self.read(table, slice(-1, None))

    def distribute(
        self,
        df: DataFrame,
        target_table: Column,
        columns_by_table: Mapping[str, Sequence[str]],
        *,
        append: bool = False,
    ) -> None:
        """Route rows to several tables in a single pass, each table with its own columns."""
        all_columns = dict.fromkeys(chain.from_iterable(columns_by_table.values()))
        routed_df = df.select(*all_columns, target_table.alias("table"))
        path = self._write(next(iter(columns_by_table)), routed_df, ["table"])
        for table, columns in columns_by_table.items():
            if append:
                self._merge_small_folders(table, None)
            schema = StructType([df.schema[name] for name in columns])
            self._attach(table, schema, f"{path}/table={table}", append=append)
            Location(self.spark, self.folders(table)[-1]).make_folder()

    def discard(self) -> None:
        """Delete all data written by this draft."""
        self._folder.remove()

    def _write(
        self, label: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        path = f"{self._folder.name}/{label}-{uuid.uuid4().hex[:8]}"
        writer = df.write.options(**_COMPRESSION_OPTIONS)
        writer.parquet(
            f"{self.root}/data/{path}", partitionBy=list(partition_by) or None
        )
        return path

    def _attach(
        self, table: str, schema: StructType, path: str, *, append: bool
    ) -> None:
        parts = self._tables[table]["parts"] if append and table in self else []
        if parts and set(schema.names) != set(self.schema(table).names):
            raise ValueError(
                f"Cannot append to {table}, whose columns are not {schema.names}"
            )
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "partition_by": self.partition_columns(table) if append else [],
            "parts": [*parts, {"path": path, "generation": 0}],
        }

    def _merge_small_folders(self, table: str, compact_fn: CompactionFn | None) -> None:
        """Compact folders to keep their count and write amplification logarithmic in appends."""
        parts = self._tables[table]["parts"] if table in self else []
        tail = slice(-FOLDERS_PER_MERGE, None)
        while (
            len(parts) >= FOLDERS_PER_MERGE
            and parts[tail][0]["generation"] == parts[-1]["generation"]
        ):
            df = self.read(table, tail)
            df = compact_fn(df) if compact_fn else df
            path = self._write(table, df, self.partition_columns(table))
            parts[tail] = [{"path": path, "generation": parts[-1]["generation"] + 1}]


class TableGroup:
    """A set of tables under one root that are versioned and committed together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    def current(self) -> Snapshot:
        """Return the latest published snapshot, or an empty version 0 if there is none."""
        latest = Location(
            self.spark, f"{escape_glob(self.root)}/manifests/*.json"
        ).last_match()
        if latest is None:
            return Snapshot(
                self.spark, self.root, {"version": 0, "tables": {}, "notes": {}}
            )
        return Snapshot(
            self.spark, self.root, json.loads(Location(self.spark, latest).read_text())
        )

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a writable draft; commit it on success, or discard it if the block raises."""
        draft = Draft(self.current())
        try:
            yield draft
        except BaseException:
            draft.discard()
            raise
        manifest_file = Location(
            self.spark, f"{self.root}/manifests/{draft.version:010d}.json"
        )
        try:
            manifest_file.create_text(json.dumps(draft.manifest))
        except FileExistsError:
            draft.discard()
            raise

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by the current version, for a retention job."""
        snapshot = self.current()
        data_root = f"{self.root}/data/"
        referenced = {
            folder.removeprefix(data_root).partition("/")[0]
            for table in snapshot
            for folder in snapshot.folders(table)
        }
        draft_prefix = f"v{snapshot.version + 1}-"
        return sorted(
            data_root + name
            for name in Location(self.spark, data_root).names()
            if name not in referenced and not name.startswith(draft_prefix)
        )
