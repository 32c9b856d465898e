"""Reference SQL for validating job results against another engine.

Each subpackage has a ``sql`` directory with one DuckDB ``SELECT`` per result, written for
clarity rather than speed. A query can read the raw tables and the results of any other queries
it declares as dependencies in a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def build_reference_sql(name: str) -> str:
    """Build a self-contained DuckDB query for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        (path,) = _PACKAGE_DIR.glob(f"*/sql/{cte_name}.sql")
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
