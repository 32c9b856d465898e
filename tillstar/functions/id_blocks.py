"""Bitmap encoding of ID sets, using one BIGINT bitmask per block of 64 consecutive IDs.

IDs are mostly sequential, so this compresses a set by up to 64x before a shuffle.
Sparse IDs produce the same results but do not benefit from the compression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    getbit,
    lit,
    shiftright,
)

_OFFSET_BITS = 6


def id_block_index(id_value: Column | str) -> Column:
    """Return the ID's block index, which never decreases as the ID increases."""
    return shiftright(id_value, _OFFSET_BITS)


def block_id_range(first_block: int, last_block: int) -> tuple[int, int]:
    """Return the minimum and maximum ID covered by an inclusive range of blocks."""
    return first_block << _OFFSET_BITS, ((last_block + 1) << _OFFSET_BITS) - 1


def bitmask_agg(id_value: Column) -> Column:
    """Aggregate the non-null IDs of one block into a bitmask."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_position(id_value))
    return coalesce(bit_or(bit), lit(0))


def bitmask_contains(mask: Column, id_value: Column) -> Column:
    """Check whether the ID's bit is set in its block's bitmask."""
    return getbit(mask, _bit_position(id_value)) == 1


def count_ids_at_or_above(mask: Column, id_value: Column) -> Column:
    """Count the IDs in the block's bitmask that are greater than or equal to ``id_value``."""
    return bit_count(call_function("shiftrightunsigned", mask, _bit_position(id_value)))


def _bit_position(id_value: Column) -> Column:
    return id_value.bitwiseAND(2**_OFFSET_BITS - 1).cast("int")
