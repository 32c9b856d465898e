"""Suffix array construction for a single shard of a corpus."""

from __future__ import annotations

import numpy as np

from tillstar.llm.arrays import lengths_to_offsets


def suffix_array(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return the suffix array of small non-negative integers, with the empty suffix first.

    Uses prefix doubling: each pass ranks longer prefixes by the ranks of their parts. If ``depth``
    is set, suffixes that share their first ``depth`` symbols may appear in any order.
    """
    ranks = np.append(symbols.astype(np.int64) + 1, 0)
    size, prefix_length = len(ranks), 1
    positions = np.arange(size)
    position_bits = size.bit_length()
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (63 - position_bits) // rank_bits)
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(next_ranks)] |= next_ranks
        prefix_length *= ranks_per_key

        if ranks_per_key * rank_bits + position_bits <= 63:
            # Packing the position into the key and sorting is several times faster than argsort.
            keys <<= position_bits
            keys |= positions
            keys.sort()
            order = keys & (1 << position_bits) - 1
            keys >>= position_bits
        else:
            order = np.argsort(keys)
            keys = keys[order]
        sorted_ranks = lengths_to_offsets(keys[1:] != keys[:-1])
        if sorted_ranks[-1] == size - 1 or prefix_length >= (depth or size):
            return order
        ranks[order] = sorted_ranks
