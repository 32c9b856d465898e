"""Parsers for IDs, numbers, amounts and dates in exported text.

Each parser accepts surrounding whitespace and returns null for invalid input,
regardless of ANSI mode. The most common format is tried first as a fast path because it is
several times cheaper than the full grammar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    substring_index,
    when,
)

from tillstar.functions.money import AMOUNT_TYPE
from tillstar.functions.text import boundary_chars_in_range, strip, strip_padded


def _anchor_with_padding(pattern: str) -> str:
    return rf"^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


_ID_PATTERN = _anchor_with_padding(r"[+-]?[0-9]++")
_PLAIN_NUMBER_PATTERN = r"^-?[0-9]++\.?+[0-9]*+\z"
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = _anchor_with_padding(
    r"([+-]?)(?=\.?[0-9])([0-9]*+)\.?+([0-9]*+)(?:[eE]([+-]?[0-9]++))?"
)

# Supported date formats: year-month-day, day/month/year and day.month.year.
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = _anchor_with_padding(
    rf"{_YEAR_PATTERN}-[0-9]{{1,2}}-[0-9]{{1,2}}"
)
_DAY_FIRST_PATTERN = _anchor_with_padding(
    rf"([0-9]{{1,2}})([/.])([0-9]{{1,2}})\2({_YEAR_PATTERN})"
)


def parse_id(text: Column) -> Column:
    """Parse optionally signed ASCII digits as BIGINT: ``7``, ``+7`` and `` 007``, but not ``7.0``."""
    digits = when(boundary_chars_in_range(text, "0", "9"), text).when(
        text.rlike(_ID_PATTERN), strip_padded(text)
    )
    return digits.try_cast("bigint")


def parse_whole_number(text: Column, data_type: str) -> Column:
    """Parse a decimal as ``int`` or ``bigint``, truncating toward zero: ``-2.9`` becomes -2.

    Truncation is done on the string, so a long run of nines cannot round up.
    """
    integer_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (2, 4)
    )
    decimal_position = length(integer_part) + coalesce(exponent.try_cast("int"), lit(0))
    padded = regexp_replace(text, _NUMBER_PATTERN, r"$1\0$2$3")
    digits = rpad(padded, instr(padded, "0") + greatest(decimal_position, lit(0)), "0")
    fast_path = when(text.rlike(_PLAIN_NUMBER_PATTERN), substring_index(text, ".", 1))
    return fast_path.otherwise(_guard_magnitude(text, digits)).try_cast(data_type)


def parse_amount(text: Column) -> Column:
    """Parse an amount as DECIMAL(10,2), rounding half away from zero. Return null on overflow."""
    fallback = _guard_magnitude(text, strip_padded(text))
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .otherwise(fallback)
        .try_cast(AMOUNT_TYPE)
    )


def _guard_magnitude(text: Column, parsed: Column) -> Column:
    """Return ``parsed``, or zero if ``text`` is tiny, or null if it is too large or not numeric.

    The magnitude is checked as a double first to avoid expanding every digit of a value like
    ``1e-99999999``.
    """
    magnitude = F.abs(strip_padded(text).try_cast("double"))
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(magnitude < 1e-20, "0").when(magnitude < 1e20, parsed),
    )


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in year-month-day, day/month/year or day.month.year format."""
    year_first = when(text.rlike(_YEAR_FIRST_PATTERN), strip(text))
    # Other input matches the catch-all alternative and becomes "--", which casts to null.
    reordered = regexp_replace(text, rf"{_DAY_FIRST_PATTERN}|(?s).++", "$4-$3-$1")
    return when(text.contains("-"), year_first).otherwise(reordered).try_cast("date")
