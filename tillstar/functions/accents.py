"""Accent removal using a ``unicodedata`` mapping, since Spark has no Unicode normalisation."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

# Hangul syllable code points enumerate every combination of these three sets of jamo (letters).
_FIRST_SYLLABLE = "\uac00"
_LAST_SYLLABLE = "\ud7a3"
_HANGUL_LEADING_CONSONANTS = [chr(code) for code in range(0x1100, 0x1113)]
_HANGUL_VOWELS = [chr(code) for code in range(0x1161, 0x1176)]
_HANGUL_TRAILING_CONSONANTS = ["", *(chr(code) for code in range(0x11A8, 0x11C3))]


def without_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove all combining marks."""
    unaccented = translate(
        regexp_replace(_decompose_hangul(text), r"\p{M}", ""),
        *_build_base_char_mapping(),
    )
    return when(octet_length(text) == length(text), text).otherwise(unaccented)


@cache
def _build_base_char_mapping() -> tuple[str, str]:
    """Build ``translate`` arguments for characters that decompose to one base plus any marks."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char:
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul(text: Column) -> Column:
    """Decompose each Hangul syllable into two or three jamo; ``translate`` only maps one-to-one."""

    def decompose_syllable(char: Column) -> Column:
        syllable_index = F.ascii(char) - ord(_FIRST_SYLLABLE)
        parts, stride = [], 1
        for jamo in (
            _HANGUL_TRAILING_CONSONANTS,
            _HANGUL_VOWELS,
            _HANGUL_LEADING_CONSONANTS,
        ):
            jamo_index = (syllable_index / stride).cast("int") % len(jamo)
            parts.insert(0, get(split(lit(",".join(jamo)), ","), jamo_index))
            stride *= len(jamo)
        is_syllable = char.between(_FIRST_SYLLABLE, _LAST_SYLLABLE)
        return when(is_syllable, concat(*parts)).otherwise(char)

    decomposed = array_join(transform(split(text, ""), decompose_syllable), "")
    return when(
        text.rlike(f"[{_FIRST_SYLLABLE}-{_LAST_SYLLABLE}]"), decomposed
    ).otherwise(text)
