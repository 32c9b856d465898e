"""Test CSV exports and uploads against a reference parser. Malformed files are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests import brute_force
from tests.support import (
    at,
    executed_plan,
    sort_rows,
    run_sql,
    settings,
    collect_sorted,
    write_raw,
)
from tillstar.plans.bronze import (
    REFUSED_FILES,
    load_uploaded_files,
    validate_uploaded_files,
)
from tillstar.quality.resends import duplicate_uploads
from tillstar.sources.csv_exports import MalformedExportError, read_export
from tillstar.sources.layouts import STORES
from tillstar.sources.warehouse import Warehouse

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "a\n\n,\nb",
    '"\n"',
    "é🌱",
    "#",
]
PARAMETRIZE_BLOCK_SIZE = pytest.mark.parametrize(
    "block_bytes", [10**6, 5], ids=["whole", "split"]
)


def _read_stores_df(spark, export_dir: Path, block_bytes: int):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(block_bytes)}):
        return read_export(spark, str(export_dir), STORES)


def _collect_stores(spark, export_dir: Path, block_bytes: int) -> list[tuple]:
    rows = collect_sorted(
        _read_stores_df(spark, export_dir, block_bytes).drop("received_at")
    )
    assert len({line_no for line_no, *_ in rows}) == len(rows)
    return [row[1:] for row in rows]


@pytest.mark.parametrize("block_bytes", [10**6, 16, 3])
def test_line_no_is_first_line_of_record_at_any_block_size(
    spark, tmp_path, block_bytes
):
    (tmp_path / "stores.csv").mkdir()
    for file_index in range(20 if block_bytes > 100 else 2):
        content = b'"h\n1,"a\n\nb",,\n2,,,\n3,"\n","\n",\n'
        (tmp_path / "stores.csv" / str(file_index)).write_bytes(content)
    line_nos = [
        line_no
        for line_no, *_ in collect_sorted(_read_stores_df(spark, tmp_path, block_bytes))
    ]
    assert line_nos == [
        8 * file + line for file in range(file_index + 1) for line in (2, 5, 6)
    ]


def test_reads_export_when_session_overrides_application_config(spark, tmp_path):
    (tmp_path / "stores.csv").write_bytes(b"h\n1,a,,\n")
    session = spark.newSession()
    # Mimic how SparkSession.builder applies its config when a session is already running.
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.memory", "1g"
    )
    assert collect_sorted(
        read_export(session, str(tmp_path), STORES).select("title")
    ) == [("a",)]


def test_only_multiline_records_are_shuffled(spark, spread_out, tmp_path):
    (tmp_path / "stores.csv").write_bytes(b'h\n1,"a\nb",,\n' + b"2,plain,,\n" * 500)
    plan = executed_plan(_read_stores_df(spark, tmp_path, 1000))
    single_line_plan, _, multiline_plan = plan.partition("ObjectHashAggregate")
    assert (
        "Exchange hashpartitioning" not in single_line_plan
        and "FileScan text" in single_line_plan
    )
    assert multiline_plan.count("Exchange hashpartitioning") == 1


def test_rejects_quoted_span_exceeding_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillstar.sources.csv_exports.MAX_QUOTED_BYTES", 1000)
    (tmp_path / "stores.csv").write_bytes(
        b'h\n1,",,\n' + b"2,plain,,\n" * 500 + b'3,",,\n'
    )
    with pytest.raises(MalformedExportError, match="not closed in time"):
        _read_stores_df(spark, tmp_path, 700)


@pytest.mark.parametrize(
    "block_bytes, line_end", [(10**6, "\n"), (10**6, "\r"), (700, "\r\n"), (97, "\n")]
)
def test_multi_file_export_round_trips(spark, tmp_path, block_bytes, line_end):
    rng = random.Random(3)
    rows = [tuple(rng.choices(EDGE_CASE_VALUES, k=4)) for _ in range(300)]
    (tmp_path / "stores.csv").mkdir()
    parts = {
        "part 2": rows[:150],
        "part 3": [],
        "part 10": rows[150:160],
        "part 11": rows[160:],
    }
    for name, part_rows in parts.items():
        text = '\N{BYTE ORDER MARK}"' + brute_force.format_csv(part_rows, 4, line_end)
        (tmp_path / "stores.csv" / name).write_bytes(
            text.removesuffix(line_end).encode()
        )
    assert _collect_stores(spark, tmp_path, block_bytes) == rows


@PARAMETRIZE_BLOCK_SIZE
def test_embedded_line_breaks_are_normalized_to_lf(spark, tmp_path, block_bytes):
    (tmp_path / "stores.csv").write_bytes(b'h\n1,"a\r\nb","c\rd",x"y,z"\n')
    assert _collect_stores(spark, tmp_path, block_bytes) == [
        ("1", "a\nb", "c\nd", "xy,z")
    ]


@PARAMETRIZE_BLOCK_SIZE
@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"h\n1,a,b\n", "needs 4 fields"),
        (b"h\n1,a,b,c,d\n", "needs 4 fields"),
        (b"h\n1,a,b,c\n\n2,a,b,c\n", "needs 4 fields"),
        (b'h\n1,"a,b,c\n2,a,b,c\n', "never closed"),
        (b"h\n1,\xff,b,c\n", "UTF8"),
        (b"", "lacks even its header"),
    ],
)
def test_malformed_export_fails(spark, tmp_path, block_bytes, content, complaint):
    (tmp_path / "stores.csv").write_bytes(content)
    with pytest.raises((PySparkException, MalformedExportError), match=complaint):
        _collect_stores(spark, tmp_path, block_bytes)


@pytest.fixture(params=["made up", "sample"])
def uploaded(request, samples, tmp_path) -> str:
    if request.param == "sample":
        return str(samples / "sf0.01")
    rng = random.Random(4)
    names = [*brute_force.COLUMN_COUNTS, "Stores.csv", "stores.csv ", "notes.txt"]
    files = [
        (name, content)
        for name in names
        for content in (None, "", "h", "h\r\n", "\n\n")
    ]
    for _ in range(400):
        rows = [rng.choices(EDGE_CASE_VALUES, k=5) for _ in range(rng.randrange(4))]
        text = brute_force.format_csv(
            rows, rng.choice([4, 5]), rng.choice(["\n", "\r\n", "\r"])
        )
        pos = rng.randrange(len(text))
        noise = rng.choice(["", "", "", '"', '""', ",", "\n"])
        files.append(
            (rng.choice(names), text[:pos] + noise + text[pos : rng.choice([-1, None])])
        )
    return write_raw(tmp_path / "raw", files)


def _read_export_files(source: str) -> list[tuple]:
    return collect_sorted(
        run_sql(source, "SELECT file_id, file_name, content FROM export_files")
    )


def test_upload_validation_matches_reference(spark, uploaded):
    assert collect_sorted(validate_uploaded_files(spark, uploaded)) == [
        (file_id, name, *brute_force.validate_csv_file(name, content))
        for file_id, name, content in _read_export_files(uploaded)
    ]


def test_each_upload_is_loaded_atomically(spark, uploaded, tmp_path):
    records, rejected = [], []
    for file_id, name, content in _read_export_files(uploaded):
        if brute_force.validate_csv_file(name, content)[0] != "ok":
            rejected.append((file_id,))
            continue
        for record_no, fields in enumerate(
            brute_force.parse_csv_records(content), start=1
        ):
            records.append(
                (file_id, record_no, name.removesuffix(".csv"), *[*fields, None][:5])
            )

    target = str(tmp_path / "warehouse")
    assert collect_sorted(load_uploaded_files(spark, uploaded, target)) == sort_rows(
        records
    )
    rejected_df = Warehouse(spark, target).stg.current().read(REFUSED_FILES)
    assert collect_sorted(rejected_df.select("file_id")) == rejected


def test_duplicate_uploads_reference_earliest_copy(spark, tmp_path):
    files = [
        ("stores.csv", "h\n1,a,b,c\n", at("2024-02-01")),
        ("stores.csv", "other header\r\n1,a,b,c", at("2024-01-01")),
        ("stores.csv", "h\n1,a,b,c\n", at("2024-01-01")),
        ("stores.csv", "h\n1,a,b,C\n"),
        ("products.csv", "h\n1,a,b,c\n"),
        *[("stores.csv", content) for content in ("h\n", "h\n1,a\n", None)] * 2,
    ]
    assert collect_sorted(duplicate_uploads(spark, write_raw(tmp_path, files))) == [
        (10, "stores.csv", 20, 1),
        (30, "stores.csv", 20, 1),
    ]


def test_duplicate_uploads_are_detected_by_parsed_records(spark, spread_out, tmp_path):
    bodies = {
        "first": "1,a,b,c\n2,d,e,\n",
        "second": "3,f,g,h\n",
        "reordered": "2,d,e,\n1,a,b,c\n",
        "subset": "2,d,e,\n",
        "requoted": '"1","a",b,"c"\n',
        "from both": "3,f,g,h\n2,d,e,\n",
        "empty for null": '2,d,e,""\n',
        "one new": "1,a,b,c\n4,i,j,k\n",
        "twice in itself": "5,l,m,n\n5,l,m,n\n",
    }
    source = write_raw(
        tmp_path, [("stores.csv", f"h\n{body}") for body in bodies.values()]
    )
    duplicates_df = duplicate_uploads(spark, source).drop("file_name")
    assert collect_sorted(duplicates_df) == [
        (30, 10, 2),
        (40, 10, 1),
        (50, 10, 1),
        (60, 10, 2),
    ]
