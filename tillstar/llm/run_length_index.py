"""A run-length encoded Burrows-Wheeler transform (BWT) with suffix array samples at run boundaries.

This is the r-index of Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded
Space" (2018). Matching statistics follow Boucher et al., "PHONI: Streamed Matching Statistics
with Multi-Genome References" (2021), with the indexed text itself as the stream.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillstar.llm.arrays import common_prefix_lengths, uint64_windows
from tillstar.llm.suffix_array import suffix_array

_START_SENTINEL = 256


class RunLengthIndex(NamedTuple):
    """The symbol, length, and first and last suffix array samples of each BWT run."""

    letters: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> RunLengthIndex:
        """Build the index for a non-empty text. More repetitive text produces fewer runs."""
        suffixes = suffix_array(text)
        bwt = np.insert(text.astype(np.int16), 0, _START_SENTINEL)[suffixes]
        bounds = np.flatnonzero(np.r_[True, bwt[1:] != bwt[:-1], True])
        return cls(
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffixes[bounds[:-1]],
            suffixes[bounds[1:] - 1],
        )

    def matching_statistics(
        self, text: np.ndarray, max_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's lexicographic predecessor position and their common prefix length.

        The text is streamed from right to left. Within a run, each step moves the pointer back one
        byte and extends the match by one byte. At the start of a run, the match breaks and the
        pointer jumps to the last sample of the symbol's previous run. Text is compared only at
        these breakpoints. The samples give their positions, so the intervals between them are
        filled in one vectorized step. Lengths are exact up to ``max_length``.
        """
        runs = np.argsort(self.letters, kind="stable")[:-1]
        breakpoints = self.first_samples[runs] - 1
        targets = np.insert(self.last_samples[runs[:-1]] - 1, 0, len(text))
        limits = np.minimum(max_length, len(text) - np.maximum(breakpoints, targets))
        windows = uint64_windows(text)
        lcp = common_prefix_lengths(windows, breakpoints, windows, targets, limits)

        text_order = np.argsort(breakpoints)
        interval_lengths = np.diff(breakpoints[text_order], prepend=-1)
        positions = np.arange(len(text))
        pointers = (
            np.repeat((targets - breakpoints)[text_order], interval_lengths) + positions
        )
        return (
            pointers,
            np.repeat((lcp + breakpoints)[text_order], interval_lengths) - positions,
        )


def has_earlier_occurrence(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each offset in ``starts`` whose ``length`` bytes also occur at a smaller one.

    Matches of at least ``length`` bytes link all occurrences of a substring into a chain. Pointer
    jumping finds each chain's root, which is the grouping key for finding the earliest occurrence.
    """
    pointers, match_lengths = RunLengthIndex.of(text).matching_statistics(text, length)
    roots = np.where(match_lengths >= length, pointers, np.arange(len(text)))
    active = np.flatnonzero(match_lengths >= length)
    while active.size:
        parents = roots[active]
        roots[active] = grandparents = roots[parents]
        active = active[grandparents != parents]
    roots = roots[starts]
    earliest = np.full(len(text), len(text))
    np.minimum.at(earliest, roots, starts)
    return earliest[roots] < starts
