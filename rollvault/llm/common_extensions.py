"""Longest common extension queries over a sorted sample of suffixes (Burkhardt and Kärkkäinen, 2003).

Suffixes are sampled with a difference cover, so any two positions reach sampled positions at the same small
offset. From there, their longest common prefix (LCP) is a range minimum query over the sample's LCP array,
answered by a sparse table.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every remainder modulo 21 is the difference of two of these five values.
MODULUS = 21
DIFFERENCE_COVER = (0, 1, 6, 8, 18)

_REMAINDERS = np.arange(MODULUS)
_IS_SAMPLED_AT_OFFSET = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % MODULUS, DIFFERENCE_COVER
)
# For each pair of remainders, the smallest offset that puts both in the cover.
_STEPS_TO_SAMPLES = (_IS_SAMPLED_AT_OFFSET[:, None] & _IS_SAMPLED_AT_OFFSET).argmax(
    axis=2
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _REMAINDERS)


class LongestCommonExtensionIndex:
    """Index for constant-time LCP queries between two distinct suffixes of a sequence.

    Symbols are integers from 0 to 2**32, and the sequence must end with a unique sentinel.
    """

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        samples = (
            np.arange(0, len(symbols), MODULUS)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._samples = samples[samples < len(symbols)]
        *prefix_ranks, self._ranks = self._sort_samples()
        self._minima = _build_sparse_table(self._shared_by_neighbours(prefix_ranks))

    def lengths(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the LCP length of the suffixes starting at each pair of positions."""
        offsets = _STEPS_TO_SAMPLES[first % MODULUS, second % MODULUS]
        lengths = self._compare(first, second, offsets)
        pending = np.flatnonzero(lengths == offsets)
        rank_a, rank_b = (
            self._rank_at(positions[pending] + offsets[pending])
            for positions in (first, second)
        )
        low = np.minimum(rank_a, rank_b)
        high = np.maximum(rank_a, rank_b)
        level = np.frexp(high - low)[1] - 1
        lengths[pending] += np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )
        return lengths

    def _rank_at(self, samples: np.ndarray) -> np.ndarray:
        return self._ranks[
            samples // MODULUS * len(DIFFERENCE_COVER) + _COVER_INDEX[samples % MODULUS]
        ]

    def _compare(
        self, first: np.ndarray, second: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Compute LCP lengths by comparing symbols one at a time, up to a per-pair limit."""
        lengths = np.zeros(len(first), np.int64)
        active = np.flatnonzero(limits)
        offset = 0
        while len(active):
            active = active[
                self._symbols[first[active] + offset]
                == self._symbols[second[active] + offset]
            ]
            lengths[active] = offset = offset + 1
            active = active[limits[active] > offset]
        return lengths

    def _sort_samples(self) -> list[np.ndarray]:
        """Return the sample ranks from each prefix-doubling round, from 21 symbols until all ranks are unique."""
        padded = np.pad(self._symbols, (0, MODULUS)).astype(">u4")
        prefixes = (
            sliding_window_view(padded, MODULUS)[self._samples]
            .view(f"S{4 * MODULUS}")
            .ravel()
        )
        prefix_ranks = [np.unique(prefixes, return_inverse=True)[1]]
        shift = len(DIFFERENCE_COVER)
        while (ranks := prefix_ranks[-1]).max() < len(ranks) - 1:
            pair_keys = ranks * len(ranks)
            pair_keys[:-shift] += ranks[shift:]
            prefix_ranks.append(np.unique(pair_keys, return_inverse=True)[1])
            shift *= 2
        return prefix_ranks

    def _shared_by_neighbours(self, prefix_ranks: list[np.ndarray]) -> np.ndarray:
        """Build the LCP array of the sorted samples, using equal prefix ranks to skip matching blocks."""
        order = self._ranks.argsort()
        skipped = np.zeros(len(order) - 1, np.int64)
        for level, ranks in reversed(list(enumerate(prefix_ranks))):
            skipped += (ranks[order[:-1] + skipped] == ranks[order[1:] + skipped]) * (
                len(DIFFERENCE_COVER) << level
            )
        first = self._samples[order[:-1] + skipped]
        second = self._samples[order[1:] + skipped]
        return skipped // len(DIFFERENCE_COVER) * MODULUS + self._compare(
            first, second, np.full(len(first), MODULUS)
        )


def _build_sparse_table(values: np.ndarray) -> np.ndarray:
    """Build a range-minimum table where row ``k`` holds the minimum of each full window of ``2**k`` values."""
    table = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int32)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return table
