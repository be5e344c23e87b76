"""Vectorized DC3 (difference cover modulo 3) suffix array construction (Kärkkäinen and Sanders, 2003)."""

import numpy as np

from rollvault.llm.arrays import run_start_mask

# Three symbols or ranks are packed into one 63-bit sort key.
_SYMBOL_BITS = 21
MAX_SYMBOLS = (1 << _SYMBOL_BITS) - 1


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes. Symbols must be positive integers up to ``MAX_SYMBOLS``."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"cannot sort more than {MAX_SYMBOLS} suffixes at once")
    if size < 2:
        return np.arange(size)
    text = np.concatenate([symbols, np.zeros(3, np.int64)])
    return _merge_nonsample_suffixes(text, _sort_sample_suffixes(text))


def _sort_sample_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 modulo 3 by ranking their leading triples and recursing on ties."""
    size = len(text) - 3
    # The 1 mod 3 class may include the empty suffix, so that its last triple always contains the end sentinel.
    sample = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    triples = _pack_sort_key(text[sample], text[sample + 1], text[sample + 2])
    order = np.argsort(triples)
    is_run_start = run_start_mask(triples[order])
    if not is_run_start.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_run_start)
        order = build_suffix_array(triple_ranks)
    return sample[order]


def _merge_nonsample_suffixes(text: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """Merge the suffixes at multiples of 3 into the sorted sample.

    Any two suffixes both reach sampled positions after at most two symbols, where ranks break the tie. A
    binary search can therefore count the sample suffixes of each class that precede a non-sample suffix.
    """
    size = len(text) - 3
    sample = sample[sample < size]
    rank = np.zeros(len(text), np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)

    def build_pair_keys(positions: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[positions], rank[positions + 1])

    def build_triple_keys(positions: np.ndarray) -> np.ndarray:
        return _pack_sort_key(text[positions], text[positions + 1], rank[positions + 2])

    nonsample = 3 * np.argsort(build_pair_keys(np.arange(0, size, 3)))
    is_mod1 = sample % 3 == 1
    num_preceding = np.searchsorted(
        build_pair_keys(sample[is_mod1]), build_pair_keys(nonsample)
    )
    num_preceding += np.searchsorted(
        build_triple_keys(sample[~is_mod1]), build_triple_keys(nonsample)
    )
    merged = np.full(size, -1)
    merged[num_preceding + np.arange(len(nonsample))] = nonsample
    merged[merged < 0] = sample
    return merged


def _pack_sort_key(key: np.ndarray, *components: np.ndarray) -> np.ndarray:
    for component in components:
        key = key << _SYMBOL_BITS | component
    return key
