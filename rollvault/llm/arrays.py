"""Vectorized tokenization and hashing over the flat buffers of an Arrow column."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"

# Temporary arrays are many times larger than the input text; this slice size keeps them in the CPU cache.
_SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TextBuffer(NamedTuple):
    """A contiguous byte buffer of texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def to_arrow(self) -> pa.Array:
        """Return a zero-copy Arrow string array backed by this buffer."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self.offsets) - 1, buffers)


class ByteRanges(NamedTuple):
    """Byte ranges within a :class:`TextBuffer`; the ranges of text ``i`` start at index ``offsets[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Convert a string or binary column to a :class:`TextBuffer`, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBuffer(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_batch_slices(column: pa.Array) -> Iterator[slice]:
    """Return row slices that divide a column into cache-friendly batches without splitting any text."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    batch_starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // _SLICE_BYTES)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*batch_starts.tolist(), len(column)])
    )


def split(texts: TextBuffer, separators: bytes = WHITESPACE) -> ByteRanges:
    """Split texts on ``separators`` (whitespace by default) and return the byte ranges of non-empty tokens."""
    is_token_byte = np.ones(256, bool)
    is_token_byte[list(separators)] = False
    in_token = is_token_byte.take(texts.data)
    continues_token = np.zeros(len(in_token) + 1, bool)
    continues_token[1:-1] = in_token[1:] & in_token[:-1]
    continues_token[texts.offsets] = False
    starts = np.flatnonzero(in_token & ~continues_token[:-1])
    return ByteRanges(
        starts,
        np.flatnonzero(in_token & ~continues_token[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def words(
    column: pa.Array, separators: bytes = WHITESPACE
) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a column, returning a flat string array of words and each text's offset into it."""
    texts = to_text_buffer(column)
    starts, ends, offsets = split(texts, separators)
    gaps_and_words = TextBuffer(
        texts.data, np.append(0, np.column_stack([starts, ends]))
    ).to_arrow()
    return (
        gaps_and_words.take(np.arange(1, len(gaps_and_words), 2)).cast(pa.string()),
        offsets,
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed uint64 values with the bijective SplitMix64 mixer."""
    values = values.astype(np.uint64, copy=False) + _GOLDEN
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def hash_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash for each segment of ``values``."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        mix64(values + segment_positions(offsets).view(np.uint64) * _GOLDEN),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


def hash_byte_ranges(data: np.ndarray, ranges: ByteRanges) -> np.ndarray:
    """Hash each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ranges.ends - ranges.starts
    offsets = counts_to_offsets((lengths + 7) // 8)
    chunks = uint64_view[
        np.repeat(ranges.starts, np.diff(offsets)) + 8 * segment_positions(offsets)
    ]
    chunks[offsets[1:] - 1] <<= (8 * (-lengths & 7)).view(np.uint64)
    return mix64(hash_sequences(chunks, offsets) + lengths.view(np.uint64))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    multipliers = mix64(np.arange(width.bit_length())) | np.uint64(3)
    for step, multiplier in zip(_doubling_steps(width), multipliers):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes


def minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum, by upper 32 bits, in each sliding window of ``width`` hashes."""
    index_mask = np.uint64(0xFFFFFFFF)
    minimizers = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    return (minimizers & index_mask).view(np.int64)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a window from 1 to ``width``, at most doubling it at each step."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each sliding window that fits within a segment, and per-segment window offsets."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    window_offsets = counts_to_offsets(counts)
    return (
        np.arange(window_offsets[-1])
        + np.repeat(offsets[:-1] - window_offsets[:-1], counts),
        window_offsets,
    )
