"""Test scalar parsing, text, money and date functions. The malformed values are synthetic."""

from __future__ import annotations

import unicodedata
from datetime import date
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at, settings, collect_sorted
from tillstar.functions import money, parsing, periods, text
from tillstar.functions.accents import without_accents
from tillstar.operators.frames import create_small_dataframe

INVALID_NUMBERS = (
    None,
    "",
    " ",
    ".",
    "-",
    "e1",
    "1e",
    "nan",
    "inf",
    "1,0",
    "1_0",
    "0x1",
    "1d",
    "1 2",
)
PARSER_CASES = {
    "id": (
        parsing.parse_id,
        {
            **dict.fromkeys(["7", "+7", " 007", "7\xa0", "\t7\n"], 7),
            **{
                "-0": 0,
                "9223372036854775807": 2**63 - 1,
                "-9223372036854775808": -(2**63),
            },
            **dict.fromkeys(
                [*INVALID_NUMBERS, "7.0", "1e1", "+ 7", "٣", "7\x00", "\x1f7", "1" * 20]
            ),
        },
    ),
    "whole number": (
        partial(parsing.parse_whole_number, data_type="int"),
        {
            **{
                "2.0": 2,
                "2.9": 2,
                "-2.9": -2,
                "+2.": 2,
                ".75": 0,
                "-0.5": 0,
                " 1E2 ": 100,
            },
            **{
                "2147483647.9": 2**31 - 1,
                "1e-999999999": 0,
                "0e999999999": 0,
                "25e-1": 2,
            },
            **dict.fromkeys([prefix + "2." + "9" * 20 for prefix in ("", " ", "+")], 2),
            **{
                " -2." + "9" * 50: -2,
                "0.00" + "9" * 50 + "e3": 9,
                "9" * 50 + "e-49": 9,
            },
            **{"-.5e1": -5, "1.25e+4": 12500, "1e00000000001": 10},
            **dict.fromkeys([*INVALID_NUMBERS, "2147483648", "1e999999999"]),
        },
    ),
    "amount": (
        parsing.parse_amount,
        {
            **{
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "\xa0.5": Decimal("0.50"),
            },
            **{
                "1e1": Decimal(10),
                "99999999.994": Decimal("99999999.99"),
                "1e-99": Decimal(0),
            },
            **{"0" * 50 + "1.5": Decimal("1.5"), "0.004" + "9" * 50: Decimal(0)},
            **dict.fromkeys([*INVALID_NUMBERS, "99999999.995", "1e8"]),
        },
    ),
    "date": (
        parsing.parse_date,
        {
            **dict.fromkeys(
                ["2024-02-03", "2024-2-3\xa0", "03/02/2024"], date(2024, 2, 3)
            ),
            **{"\t3.2.2024\n": date(2024, 2, 3), "29.02.2024": date(2024, 2, 29)},
            **{
                "0001-01-01": date.min,
                "10/10/1582": date(1582, 10, 10),
                "31.12.9999": date.max,
            },
            **dict.fromkeys(
                [None, "", " ", "29.02.2023", "02/13/2024", "0000-01-01", "3.2.24"]
            ),
            **dict.fromkeys(
                ["2024", "2024-02", "2024/02/03", "03-02-2024", "3/2.2024"]
            ),
            **dict.fromkeys(
                ["2024-02-03 10:00", "3.2.2024x", "x\n3.2.2024", "+2024-02-03"]
            ),
        },
    ),
    "strip": (
        text.strip,
        {
            None: None,
            "": "",
            "a b": "a b",
            "\u3000a\xa0b\t": "a\xa0b",
            "à": "à",
            "\x1f": "\x1f",
        },
    ),
    "blank": (
        text.is_blank,
        {
            None: True,
            "": True,
            " \u2028\x85": True,
            " x": False,
            "\u200b": False,
            "é": False,
        },
    ),
    "name key": (
        text.name_key,
        {
            **dict.fromkeys(["Édun Brül", "brül\xa0 ÉDUN "], "brül édun"),
            **{None: None, " ": "", "Bo Al Bo": "al bo bo", "Quill, Zed": "quill, zed"},
        },
    ),
    "title case": (
        text.title_case,
        {
            None: None,
            "": "",
            " o'dun-BAY 24H": " O'Dun-Bay 24h",
            "über_mARKT": "Über_Markt",
        },
    ),
    "accents": (
        without_accents,
        {
            None: None,
            "": "",
            "Plain": "Plain",
            "Édun Bru\u0308l": "Edun Brul",
            "Søß": "Søß",
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reading", PARSER_CASES)
def test_parser_returns_expected_values(spark, reading, ansi):
    parse, expected = PARSER_CASES[reading]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_small_dataframe(spark, zip(expected), "text string").repartition(1)
        table = df.select("text", parse(col("text"))).toArrow()
    assert dict(zip(*table.to_pydict().values())) == expected


def test_case_conversion_ignores_turkish_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        name = lit("IRKÖ ivöI")
        (actual,) = collect_sorted(
            spark.range(1).select(text.name_key(name), text.title_case(name))
        )
    finally:
        locale.setDefault(original_locale)
    assert actual == ("irkö ivöi", "Irkö Ivöi")


def test_accent_removal_matches_unicode_decomposition(spark):
    def strip_accents(character: str) -> str:
        parts = unicodedata.normalize("NFD", character)
        return "".join(
            part for part in parts if not unicodedata.category(part).startswith("M")
        )

    # Use only Unicode 3.2 characters, which every Java and Python version supports.
    characters = [
        c
        for c in map(chr, range(0x30000))
        if unicodedata.ucd_3_2_0.category(c)[0] in "LM"
    ]
    df = create_small_dataframe(spark, zip(characters), "text string").repartition(3)
    actual = collect_sorted(df.select("text", without_accents(col("text"))))
    assert [row for row in actual if row[1] != strip_accents(row[0])] == []


def test_line_total_is_null_on_overflow(spark):
    rows = [
        (3, Decimal("1.10")),
        (2, Decimal("50000000")),
        (-1, Decimal("0.01")),
        (1, None),
    ]
    df = create_small_dataframe(spark, rows, "quantity int, price decimal(10,2)")
    totals = df.select(money.line_total(col("quantity"), col("price"))).collect()
    assert [total for (total,) in totals] == [
        Decimal("3.30"),
        None,
        Decimal("-0.01"),
        None,
    ]


def test_percent_rounds_half_up_and_is_null_for_zero_denominator(spark):
    df = create_small_dataframe(
        spark, [(1, 32), (2, 3), (10**12, 10**12), (0, 0)], "a bigint, b bigint"
    )
    percentages = df.select(money.percent(col("a"), col("b"))).collect()
    assert [pct for (pct,) in percentages] == [
        Decimal("3.13"),
        Decimal("66.67"),
        100,
        None,
    ]


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        at("1969-12-31 23:59:59.5"),
        at("2024-03-31 23:59:59"),
        at("2024-04-01"),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        df = create_small_dataframe(spark, zip(timestamps), "t timestamp").select(
            periods.to_utc_date("t")
        )
        assert [day for (day,) in df.collect()] == [
            timestamp.date() for timestamp in timestamps
        ]


def test_months_before_clamps_to_end_of_shorter_month():
    assert periods.months_before(date(2024, 2, 29), 12) == date(2023, 2, 28)
    assert periods.months_before(date(2024, 1, 31), 2) == date(2023, 11, 30)
    assert periods.months_before(date(1, 6, 1), 12) == date.min
