"""Word shingle sets, with prefix signatures and sketches for set similarity search."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollvault.llm import arrays

MIN_SKETCH_WORDS = 8
_SKETCH_BITS_PER_TOKEN = 2


def build_shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit tokens, along with the offsets of the sets.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words yields
    a single token covering all of its words.
    """
    texts = arrays.to_text_buffer(pc.ascii_lower(column))
    words = arrays.split(texts)
    hashes = arrays.hash_byte_ranges(texts.data, words)
    starts, offsets = arrays.window_starts(words.offsets, width)
    tokens = arrays.mix64(arrays.hash_windows(hashes, width)[starts])
    is_short = (np.diff(offsets) == 0) & (np.diff(words.offsets) > 0)
    if is_short.any():
        tokens = np.insert(
            tokens,
            offsets[:-1][is_short],
            arrays.hash_sequences(hashes, words.offsets)[is_short],
        )
        offsets = offsets + arrays.counts_to_offsets(is_short)
    for doc_tokens in np.split(tokens, offsets[1:-1]):
        doc_tokens.sort()
    distinct = np.flatnonzero(
        arrays.run_start_mask(tokens)
        | arrays.run_start_mask(arrays.segment_ids(offsets))
    )
    return tokens[distinct].view(np.int64), np.searchsorted(distinct, offsets)


def compute_prefix_signatures(
    set_size: int,
    tokens: np.ndarray,
    doc_freqs: np.ndarray,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> np.ndarray:
    """Compute prefix-filter signatures. Any two sets that meet the similarity ``threshold`` share at least one.

    Of the set's ``set_size`` tokens, ``tokens`` holds those that also occur in other sets, in ascending order
    of frequency. ``doc_freqs`` is the number of sets containing each. Class 1 tokens, with frequencies up to
    ``class_limits[0]``, are used as signatures directly. Class k tokens are combined k at a time, since far
    fewer sets share a combination (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

    The prefix is extended until any set with no signature in common must be missing too many of this set's
    tokens to meet the threshold.
    """
    min_overlap = ceil(threshold * set_size)
    required_coverage = max(len(tokens) - min_overlap + 1, 0)
    classes = np.searchsorted(class_limits, doc_freqs) + 1
    tokens = tokens.view(np.uint64)
    num_rare = min(required_coverage, np.count_nonzero(classes == 1))
    signatures = [tokens[:num_rare]]
    if num_rare < required_coverage:
        # Both sets in a pair must combine tokens the same way, so both use the smaller set's size band.
        for band in range(min_overlap.bit_length(), set_size.bit_length() + 1):
            num_lanes = _lane_count(1 << (band - 1), threshold, len(class_limits) + 1)
            signatures.extend(
                _combine_tokens(
                    tokens[num_rare:],
                    classes[num_rare:],
                    required_coverage - num_rare,
                    num_lanes,
                )
            )
    return np.unique(np.concatenate(signatures)).view(np.int64)


def _lane_count(set_size: int, threshold: Fraction, num_classes: int) -> int:
    """Return the number of lanes (hash partitions) per class. Tokens are only combined within a lane.

    Having only a few prefix tokens per lane keeps the number of combinations linear in the set size. However,
    each lane of class k adds k - 1 tokens to the prefix, so the set must have enough tokens left over.
    """
    return min(
        floor((1 - threshold) * set_size),
        (ceil(threshold * set_size) - 1) // sum(range(num_classes)),
    )


def _combine_tokens(
    tokens: np.ndarray, classes: np.ndarray, required_coverage: int, num_lanes: int
) -> list[np.ndarray]:
    if not num_lanes:
        return [tokens[:required_coverage]]
    lane_ids = classes * num_lanes + (tokens % num_lanes).astype(np.int64)
    order = np.argsort(lane_ids, kind="stable")
    rank_in_lane = np.arange(len(lane_ids)) - np.searchsorted(
        lane_ids[order], lane_ids[order]
    )
    prefix_end = np.sort(order[rank_in_lane >= classes[order] - 1])[
        required_coverage - 1
    ]
    rank_in_lane = rank_in_lane[order <= prefix_end]
    order = order[order <= prefix_end]
    tokens, classes = tokens[order], classes[order]

    signatures = []
    for arity in range(2, classes.max() + 1):
        indices = np.flatnonzero(classes == arity)
        combined = tokens[indices]
        for _ in range(arity - 1):
            num_choices = rank_in_lane[indices]
            indices = (
                np.repeat(indices, num_choices)
                - 1
                - arrays.segment_positions(arrays.counts_to_offsets(num_choices))
            )
            combined = arrays.mix64(np.repeat(combined, num_choices)) + tokens[indices]
        signatures.append(combined)
    return signatures


def build_parity_sketch(set_size: int, tokens: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each token flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    The length is a power of two, so a sketch can be folded to match a shorter one.
    """
    num_bits = max(
        64 * MIN_SKETCH_WORDS, 1 << (_SKETCH_BITS_PER_TOKEN * set_size).bit_length()
    )
    return np.packbits(
        np.bincount(tokens & (num_bits - 1), minlength=num_bits) & 1
    ).view(np.int64)
