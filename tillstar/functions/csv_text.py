"""Column expressions for parsing the CSV dialect used by the exports.

Commas separate fields and line breaks terminate records. A double quote at any position opens or
closes a quoted section, in which commas and line breaks are literal and ``""`` is an escaped quote.
An unquoted empty field is null, a quoted one is an empty string, and an empty line is a record
with one field. Spark's CSV reader skips empty lines and treats mid-field quotes as literals, so
it would silently load files that must be rejected.

All regex quantifiers are possessive, which keeps matching linear in the input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    endswith,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_QUOTED = r'"[^"]*+"'
_RECORD = rf'((?:[^"\n]++|{_QUOTED})*+)\n'
_FIELD = rf'((?:[^",]++|{_QUOTED})*+),'
_FIELD_CONTENT = rf'{_QUOTED}|[^",\n]++'
_QUOTED_SECTION = r'"((?:[^"]++|"")*+)"'


def extract_body(content: Column) -> Column:
    """Drop the header line and terminate every remaining line with a single line feed."""
    line_feed = lit("\n")
    terminated = when(endswith(content, line_feed), content).otherwise(
        concat(content, line_feed)
    )
    normalised = replace(
        replace(terminated, lit("\r\n"), line_feed), lit("\r"), line_feed
    )
    return get(split(normalised, "\n", 2), 1)


def extract_delimiters(body: Column) -> Column:
    """Remove field contents from a CSV body, leaving only delimiters and any unclosed quote."""
    return regexp_replace(body, _FIELD_CONTENT, "")


def has_unclosed_quote(text: Column) -> Column:
    """Check whether the text contains an odd number of double quotes."""
    quote_count = octet_length(text) - octet_length(replace(text, lit('"')))
    return quote_count % 2 == 1


def split_records(body: Column) -> Column:
    """Split a CSV body into records. All quotes must be closed."""
    return regexp_extract_all(body, lit(_RECORD), 1)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. An unquoted empty field becomes null."""
    unquoted = replace(
        regexp_replace(field, _QUOTED_SECTION, "$1"), lit('""'), lit('"')
    )
    return when(field.contains('"'), unquoted).when(field != "", field)
