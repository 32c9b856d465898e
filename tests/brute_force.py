"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

from tillstar.sources.layouts import EXPORTS

COLUMN_COUNTS = {layout.file_name: len(layout.columns) for layout in EXPORTS.values()}


def format_csv(
    rows: Iterable[Sequence], num_columns: int, line_terminator: str = "\n"
) -> str:
    """Format the first ``num_columns`` fields of each row as CSV with a header row."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    header = [f"Heading {index}" for index in range(num_columns)]
    return "".join(
        ",".join(map(format_field, row[:num_columns])) + line_terminator
        for row in [header, *rows]
    )


def write_exports(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the five exports as CSV files. Omitted tables get a header-only file."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table, layout in EXPORTS.items():
        text = format_csv(tables.get(table, ()), len(layout.columns))
        (output_dir / layout.file_name).write_bytes(text.encode())
    return str(output_dir)


def parse_csv_records(content: str) -> list[list[str | None]] | None:
    """Parse CSV character by character, skipping the header. Return None on an unclosed quote."""
    body = content.replace("\r\n", "\n").replace("\r", "\n").partition("\n")[2]
    if body and not body.endswith("\n"):
        body += "\n"
    records = []
    record = []
    value = None
    in_quotes = False
    prev_char = ""
    for char in body:
        if char == '"':
            value = (value or "") + ('"' if prev_char == '"' and not in_quotes else "")
            in_quotes = not in_quotes
        elif in_quotes or char not in ",\n":
            value = (value or "") + char
        else:
            record, value = [*record, value], None
            if char == "\n":
                records, record = [*records, record], []
        prev_char = char
    return None if in_quotes else records


def validate_csv_file(file_name: str, content: str | None) -> tuple:
    """Return an upload's status, record count, invalid count and first invalid record number."""
    if file_name not in COLUMN_COUNTS:
        return "unknown_name", None, None, None
    if not content:
        return "empty", None, None, None
    records = parse_csv_records(content)
    if records is None:
        return "unclosed_quote", None, None, None
    invalid = [
        n
        for n, record in enumerate(records, start=1)
        if len(record) != COLUMN_COUNTS[file_name]
    ]
    return (
        "wrong_field_count" if invalid else "ok",
        len(records),
        len(invalid),
        min(invalid, default=None),
    )


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def components(nodes: Iterable[int], edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return each node with the minimum node id and the size of its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)
    return sorted(
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    )


def count_frequent_itemsets(
    baskets: Iterable[Sequence[int]], size: int, min_count: int
) -> dict[tuple, int]:
    """Count itemsets of length ``size`` with support >= ``min_count``. Baskets must be sorted."""
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_count}
