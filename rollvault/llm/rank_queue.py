"""A priority queue of positions keyed by small integer ranks, with operation cost independent of queue size."""

from itertools import pairwise

import numpy as np

from rollvault.llm import arrays

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a hierarchical bitmap.

    A set bit marks a non-empty bucket at the lowest level, and a non-zero word in the level below otherwise.
    Finding the minimum rank takes one find-first-set per level, e.g. three for 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._levels = [[0] * -(-n_ranks // _WORD_BITS)]
        while (n_words := len(self._levels[-1])) > 1:
            self._levels.append([0] * -(-n_words // _WORD_BITS))

    def __bool__(self) -> bool:
        return bool(self._levels[-1][0])

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank."""
        order = ranks.argsort()
        ranks, positions = ranks[order], positions[order]
        run_starts = arrays.run_start_mask(ranks).nonzero()[0]
        for rank, (start, end) in zip(
            ranks[run_starts].tolist(), pairwise([*run_starts.tolist(), len(ranks)])
        ):
            if rank not in self._buckets:
                self._open(rank)
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the minimum-rank bucket and return its rank and its positions in arbitrary order."""
        rank = 0
        for level in reversed(self._levels):
            lowest_bit = level[rank] & -level[rank]
            rank = rank * _WORD_BITS + lowest_bit.bit_length() - 1
        return rank, np.concatenate(self._close(rank))

    def _open(self, rank: int) -> None:
        self._buckets[rank], word_index = [], rank
        for level in self._levels:
            word_index, bit = divmod(word_index, _WORD_BITS)
            level[word_index] |= 1 << bit

    def _close(self, rank: int) -> list[np.ndarray]:
        word_index = rank
        for level in self._levels:
            word_index, bit = divmod(word_index, _WORD_BITS)
            level[word_index] ^= 1 << bit
            if level[word_index]:
                break
        return self._buckets.pop(rank)
