"""Rejected row handling: log a warning, or abort publishing the layer in strict mode."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

logger = logging.getLogger(__name__)


class Violations(NamedTuple):
    """A table's rejected row count and the source line number of its first rejected row."""

    rows: int
    first_line_no: int | None


class RejectedRowsError(RuntimeError):
    """Raised when a strict refresh rejects rows. ``tables`` maps table names to violations."""

    def __init__(self, layer: str, tables: dict[str, Violations]):
        messages = (
            f"{layer}.{table} rejects {row_count} rows, the first at line_no {first_line_no}"
            for table, (row_count, first_line_no) in sorted(tables.items())
        )
        super().__init__("; ".join(messages))
        self.layer = layer
        self.tables = tables


def rejects_table(table: str) -> str:
    """Return the name of the table that stores the rejected rows of ``table``."""
    return f"{table}_rejects"


def report_rejects(
    layer: str, tables: Mapping[str, Violations], *, strict: bool
) -> None:
    """Log a summary of any rejected rows or, with ``strict``, raise :class:`RejectedRowsError`."""
    tables_with_rejects = {
        table: violations for table, violations in tables.items() if violations.rows
    }
    if not tables_with_rejects:
        return
    error = RejectedRowsError(layer, tables_with_rejects)
    if strict:
        raise error
    logger.warning("%s", error)
