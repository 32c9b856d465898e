"""Validate unique key, not-null and foreign key constraints before tables are published.

All constraints of a layer are checked in a single query that scans each table once, without joins.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, when

from tillstar.functions.id_blocks import id_block_index, bitmask_agg
from tillstar.operators.frames import union_all


@dataclass(frozen=True)
class Constraints:
    """Integrity constraints for a table. Key columns must be integers or dates.

    ``keys`` columns must each be unique and non-null. ``required`` columns must be non-null.
    ``foreign_keys`` maps a nullable column to the referenced table, where it is a key.
    """

    keys: tuple[str, ...]
    required: tuple[str, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


class ConstraintError(RuntimeError):
    """Raised when constraints fail. ``violations`` holds counts by column and violation type."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        messages = (
            f"{column}: {n} {check}"
            for (column, check), n in sorted(violations.items())
        )
        super().__init__("; ".join(messages))
        self.violations = violations


def enforce_constraints(
    read_table: Callable[[str], DataFrame], constraints: Mapping[str, Constraints]
) -> None:
    """Raise :class:`ConstraintError` if a value is ``missing``, ``repeated`` or ``unknown``.

    Orphaned foreign key values are reported as ``unknown`` under the referenced key column.
    """
    columns = [
        (t, c)
        for t, rules in constraints.items()
        for c in (*rules.keys, *rules.required)
    ]
    constraint_values = union_all(
        _explode_constraint_values(read_table(table), table, rules, columns.index)
        for table, rules in constraints.items()
    )
    value = col("value")
    is_definition = col("defines")
    block_stats = constraint_values.groupBy("column", id_block_index(value)).agg(
        count_if(is_definition & isnull(value)).alias("nulls"),
        count_if(is_definition & isnotnull(value)).alias("definitions"),
        bitmask_agg(when(is_definition, value)).alias("defined"),
        bitmask_agg(when(~is_definition, value)).alias("used"),
    )
    checks = {
        "missing": F.sum("nulls"),
        "repeated": F.sum(expr("definitions - bit_count(defined)")),
        "unknown": F.sum(expr("bit_count(used & ~defined)")),
    }
    violations = {
        (".".join(columns[column_index]), check): count
        for column_index, *counts in block_stats.groupBy("column")
        .agg(*checks.values())
        .collect()
        for check, count in zip(checks, counts)
        if count
    }
    if violations:
        raise ConstraintError(violations)


def _explode_constraint_values(
    df: DataFrame,
    table: str,
    rules: Constraints,
    index_of: Callable[[tuple[str, str]], int],
) -> DataFrame:
    """Unpivot the constrained columns into one row per value, tagged with its column index."""
    dtypes = dict(df.dtypes)

    def to_bigint(column: str) -> str:
        return (
            f"bigint(unix_date({column}))"
            if dtypes[column] == "date"
            else f"bigint({column})"
        )

    stack_rows = [
        *(f"{index_of((table, key))}, {to_bigint(key)}, true" for key in rules.keys),
        *(
            f"{index_of((table, name))}, bigint(NULL), {name} IS NULL"
            for name in rules.required
        ),
        *(
            f"{index_of((parent, key))}, {to_bigint(key)}, false"
            for key, parent in rules.foreign_keys.items()
        ),
    ]
    return df.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (`column`, value, defines)"
    )
