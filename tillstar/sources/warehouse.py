"""The three warehouse layers, and the watermarks that track incremental loads between them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from tillstar.operators.staging import new_scratch_path
from tillstar.sources.catalog import Namespace
from tillstar.sources.published import Draft, Snapshot, TableGroup


class Layer(TableGroup):
    """A table group that is also exposed as a SQL namespace."""

    def __init__(self, warehouse: Warehouse, name: str):
        super().__init__(warehouse.spark, f"{warehouse.root}/{name}")
        self.name = name
        self.namespace = warehouse.prefix + name
        self._names = Namespace(self.spark, self.namespace, self.root)
        self._on_switch = warehouse.on_switch

    def create_namespace(self) -> None:
        """Create the layer's database in the catalog if it is missing."""
        self._names.create()

    def register(self, columns_by_table: Mapping[str, Sequence[str]]) -> None:
        """Point ``<namespace>.<table>`` at the current version, atomically for all given tables."""
        self._names.show(
            self.current(), columns_by_table, lambda: self._on_switch(self.name)
        )


class Warehouse:
    """The layers ``stg``, ``slv`` and ``gold`` under one root.

    ``prefix`` is prepended to each namespace name, so several warehouses can share a catalog.
    ``on_switch`` is called with a layer's name when its new version becomes visible to SQL readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        on_switch: Callable[[str], None] = lambda layer: None,
    ):
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"A namespace prefix takes only letters, digits and _: {prefix!r}"
            )
        self.spark = spark
        self.root = root
        self.prefix = prefix
        self.on_switch = on_switch
        self.layers = tuple(Layer(self, name) for name in ("stg", "slv", "gold"))
        self.stg, self.slv, self.gold = self.layers

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """Return the warehouse at ``target``, or a new scratch warehouse with unique namespaces."""
        if target is not None:
            return cls(spark, target)
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"trial_{uuid.uuid4().hex[:12]}_",
        )


def get_or_create_table_group(
    spark: SparkSession, target: str | None, label: str
) -> TableGroup:
    """Return the table group at ``target``, or a new one in scratch space if it is ``None``."""
    return TableGroup(
        spark, new_scratch_path(spark, label) if target is None else target
    )


def get_line_no_watermarks(snapshot: Snapshot) -> dict[str, int]:
    """Return the ``line_no`` high watermark per export. Rows loaded later are numbered above it."""
    return snapshot.notes.setdefault("last_line_no", {})


def record_rebuild(draft: Draft, upstream: Snapshot | None = None) -> None:
    """Record a full rebuild of a layer and the upstream version it is built from, if any."""
    draft.notes["rebuilt_in"] = draft.version
    draft.notes["follows"] = upstream.notes.get("rebuilt_in", 0) if upstream else None
    draft.notes["last_line_no"] = (
        dict(get_line_no_watermarks(upstream)) if upstream else {}
    )


def follows(snapshot: Snapshot, upstream: Snapshot) -> bool:
    """Return whether ``upstream`` has only had appends since ``snapshot`` was built from it."""
    return snapshot.notes.get("follows") == upstream.notes.get("rebuilt_in", 0)
