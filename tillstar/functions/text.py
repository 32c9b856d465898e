"""Text normalisation that handles all Unicode whitespace consistently."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    collate,
    concat,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    substr,
    substring,
    substring_index,
    transform,
    upper,
    when,
)

# Characters with the Unicode White_Space property. Spark's built-in trim only removes U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_LOCALE_INDEPENDENT_COLLATION = "UNICODE"
_WORD = r"\P{IsWhite_Space}++"
# Matches two words of characters below U+1680, the first whitespace after the no-break space.
_TWO_WORDS = r"^[!-~\xA1-\u167F]++ [!-~\xA1-\u167F]++\z"
_ALPHANUMERIC = r"\p{L}\p{Nd}"


def boundary_chars_in_range(text: Column, min_char: str, max_char: str) -> Column:
    """Check whether the first and last characters are both within an inclusive ASCII range.

    This is much cheaper than a regex, so it serves as a fast path for clean values.
    """
    last_byte = substring(text.cast("binary"), -1, 1)
    first_in_range = (text >= min_char) & (text < chr(ord(max_char) + 1))
    return first_in_range & last_byte.between(min_char.encode(), max_char.encode())


def strip_padded(text: Column) -> Column:
    """Trim whitespace like :func:`strip`, without the fast path for unpadded text."""
    return btrim(text, lit(WHITE_SPACE))


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return when(boundary_chars_in_range(text, "!", "~"), text).otherwise(
        strip_padded(text)
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    starts_with_visible_ascii = (text >= "!") & (text < "\x7f")
    return isnull(text) | (~starts_with_visible_ascii & (strip_padded(text) == ""))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return when(~is_blank(text), strip(text))


def lower_case(text: Column) -> Column:
    """Convert to lowercase. Plain ``lower`` uses each JVM's locale, so I may not map to i."""
    return lower(collate(text, _LOCALE_INDEPENDENT_COLLATION)).cast("string")


def upper_case(text: Column) -> Column:
    """Convert to uppercase, regardless of the JVM locale."""
    return upper(collate(text, _LOCALE_INDEPENDENT_COLLATION)).cast("string")


def words(text: Column) -> Column:
    """Split the text on whitespace into lowercase words, preserving their order."""
    return regexp_extract_all(lower_case(text), lit(_WORD), 0)


def name_key(name: Column) -> Column:
    """Build a match key for names that ignores word order, spacing and case.

    The common two-word case takes a fast path that sorts the words without building an array.
    """
    lowered = lower_case(name)
    first, last = (substring_index(lowered, " ", index) for index in (1, -1))
    two_word_key = when(first <= last, lowered).otherwise(concat(last, lit(" "), first))
    fallback_key = array_join(sort_array(words(name)), " ")
    return when(lowered.rlike(_TWO_WORDS), two_word_key).otherwise(fallback_key)


def title_key(title: Column) -> Column:
    """Build a match key for titles that ignores spacing and case but preserves word order."""
    return array_join(words(title), " ")


def title_case(text: Column) -> Column:
    """Capitalise every run of letters and digits: ``o'dun-BAY 24H`` gives ``O'Dun-Bay 24h``.

    Spark's ``initcap`` starts a new word only after a space.
    """

    def capitalise(token: Column) -> Column:
        head = substring(token, 1, 1)
        tail = substr(token, lit(2))
        is_word = token.rlike(f"^[{_ALPHANUMERIC}]")
        return when(is_word, concat(upper_case(head), lower_case(tail))).otherwise(
            token
        )

    tokens = regexp_extract_all(
        text, lit(f"[{_ALPHANUMERIC}]++|[^{_ALPHANUMERIC}]++"), 0
    )
    return array_join(transform(tokens, capitalise), "")
