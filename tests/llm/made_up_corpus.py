"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tillstar.operators.frames import create_small_dataframe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "count group host key kept length line n_lines n_removed n_words others owner place row score "
    "site size spans start with.dot"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñ".split()


def generate_text(num_words: int, seed: int) -> str:
    """Generate ``num_words`` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(60, 1),
    -1: None,
    0: "",
    1: " \t\n\r\v\f\n",
    2: "One",
    3: "one  TWO\tthree",
    4: "İstanbul ΣΑΣ Straße 😀😀 é x y \x00 <|endoftext|> it's #1 | 50% & $3",
    5: generate_text(60, 1),
    6: generate_text(60, 1) + " " + generate_text(30, 2),
    7: "\n".join(
        [
            generate_text(30, 3),
            generate_text(30, 4),
            "",
            generate_text(30, 3),
            generate_text(30, 3) + "!",
            " ",
        ]
    ),
    8: "spam " * 3000,
    9: generate_text(40_000, 5),
    10: generate_text(40_000, 5)[:150_000] + "?" + generate_text(40_000, 5)[150_000:],
    11: "x" * 70_000,
    12: "\n".join(generate_text(3, seed) for seed in range(400)),
    2**63 - 1: "zz " + generate_text(70, 6),
}


def documents(spark: SparkSession, texts: Mapping[int, str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts`` with a constant language and source."""
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in texts.items()
    ]
    return create_small_dataframe(spark, rows, COLUMNS)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents that deduplicate to ``EDGE_CASE_TEXTS``.

    Every base column contains nulls, and many extra columns have conflicting names. The rows
    include an exact duplicate, a duplicate id whose text sorts lower, and a null id.
    """
    texts = [
        *EDGE_CASE_TEXTS.items(),
        (6, EDGE_CASE_TEXTS[6]),
        (2**63 - 1, "a lesser text"),
        (None, "no id"),
    ]
    rows = [
        (doc_id, text, *(("en", "web", 1) if (doc_id or 0) % 2 else (None, None, None)))
        for doc_id, text in texts
    ]
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_small_dataframe(spark, rows, COLUMNS).select("*", *extra_columns)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, Row]:
    """Collect rows into a dict indexed by the ``key`` column, asserting that keys are unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
