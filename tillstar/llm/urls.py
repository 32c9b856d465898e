"""Extract the URL components used to group pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

_HOST_AND_SECTION_PATTERN = (
    r"^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)[^/?#]*(?:/([^/?#]*)/)?"
)


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_AND_SECTION_PATTERN, 1)), lit(""))


def extract_section(url: Column) -> Column:
    """Return the first directory in the path, or an empty string for a top-level page."""
    return regexp_extract(url, _HOST_AND_SECTION_PATTERN, 2)
