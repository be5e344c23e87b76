"""Bit-sliced Bloom signature index. Term lookups may return false positives but never false negatives.

A document's signature is a Bloom filter with one key per term, plus another for each doubling of the term's
frequency. Its width scales with the number of keys, so long and short texts have a similar false positive
rate. Signatures of equal width are stored transposed in blocks. A slice holds one bit position for every
document in the block, and ANDing a few slices gives the documents that may contain a key.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollvault.llm import arrays
from rollvault.llm.frames import deduplicate_by_id, write_stage

# Term frequency thresholds. Each one a term reaches adds a key to the signature.
FREQUENCY_TIERS = (1, 2, 4, 8, 16, 32)
# Together these limit the false positive rate to 0.7%.
_BITS_PER_KEY = 12
_NUM_PROBES = 4
_BLOCK_BITS = 1 << 22
_BLOCK_DOCUMENTS = 1024
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# A single pass over the texts emits two row types: blocks, and per-batch document frequencies of terms.
_INDEX_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "slices": pa.binary(),
        "term": pa.string(),
        "holders": pa.int64(),
    }
)


class SignatureIndex(NamedTuple):
    """Query-independent tables and corpus statistics used for search.

    Attributes:
        docs: The ``doc_id`` and ``text`` of the indexed documents.
        blocks: The ``slices`` of each block, with its documents' ``doc_ids`` and ``lengths`` in terms.
        vocabulary: Partial document counts (``holders``) per ``term``, which sum to its document frequency.
        documents: Number of documents with at least one term.
        terms: Total number of term occurrences in those documents.
    """

    docs: DataFrame
    blocks: DataFrame
    vocabulary: DataFrame
    documents: int
    terms: int


class TermCounts(NamedTuple):
    """Sparse term frequencies and text lengths.

    Text ``rows[i]`` contains ``frequencies[i]`` occurrences of ``terms[codes[i]]``.
    """

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    frequencies: np.ndarray
    lengths: np.ndarray


def build_index(docs: DataFrame) -> SignatureIndex:
    """Index every document's ``text`` in a single pass, without truncating or shuffling the text.

    Texts with no terms, including nulls, are excluded from blocks and counts. Rows with a null ``doc_id`` are
    dropped, duplicate ids are resolved by keeping the greatest text, and other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))
    index_rows = write_stage(
        docs.mapInArrow(_build_index_rows, from_arrow_schema(_INDEX_SCHEMA))
    )
    blocks = index_rows.where("holders IS NULL").select("doc_ids", "lengths", "slices")
    num_docs, num_terms = (
        blocks.select(F.explode("lengths")).agg(F.count("*"), F.sum("col")).first()
    )
    return SignatureIndex(
        docs,
        blocks,
        index_rows.select("term", "holders").dropna(),
        num_docs,
        num_terms or 0,
    )


def count_terms(texts: pa.Array) -> TermCounts:
    """Count term frequencies in each text.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """
    words, offsets = arrays.words(pc.ascii_lower(texts), _SEPARATORS)
    encoded = words.dictionary_encode()
    pairs = np.sort(arrays.segment_ids(offsets) << 32 | encoded.indices.to_numpy())
    run_starts = np.flatnonzero(arrays.run_start_mask(pairs))
    rows, codes = np.divmod(pairs[run_starts], 1 << 32)
    return TermCounts(
        encoded.dictionary,
        rows,
        codes,
        np.diff(run_starts, append=len(pairs)),
        np.diff(offsets),
    )


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Hash each term. Collisions can only cause false positives."""
    data, offsets = arrays.to_text_buffer(terms)
    return arrays.hash_byte_ranges(
        data, arrays.ByteRanges(offsets[:-1], offsets[1:], np.arange(len(offsets)))
    )


def bloom_probes(hashes: np.ndarray, tier: int) -> np.ndarray:
    """Return one column of probes per term for ``tier``. A probe modulo the signature width is a bit position."""
    keys = arrays.mix64(hashes + np.uint64(tier)).view(np.int64)
    return keys + np.arange(_NUM_PROBES)[:, None] * (keys >> 32 | 1)


def to_slice_matrix(slices: pa.Scalar, documents: int) -> np.ndarray:
    """View a block's slices as a byte matrix, with one row per slice and eight documents per byte."""
    return np.frombuffer(slices.as_buffer(), np.uint8).reshape(-1, -(-documents // 8))


def match_bloom_filters(slices: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """For each column of probes, return a bitmap of the block's documents that have all probed bits set."""
    return np.bitwise_and.reduce(slices.take(probes & (len(slices) - 1), axis=0))


def _build_index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending_blocks = defaultdict(list)
    for batch in batches:
        counts = count_terms(batch["text"])
        yield _to_index_batch(term=counts.terms, holders=np.bincount(counts.codes))
        doc_ids = batch["doc_id"].to_numpy()
        for row, signature in _build_bloom_filters(counts):
            block = pending_blocks[len(signature)]
            block.append((doc_ids[row], counts.lengths[row], signature))
            if (
                len(block) == _BLOCK_DOCUMENTS
                or 8 * len(signature) * len(block) >= _BLOCK_BITS
            ):
                yield _build_bit_sliced_block(pending_blocks.pop(len(signature)))
    yield from map(_build_bit_sliced_block, pending_blocks.values())


def _build_bloom_filters(counts: TermCounts) -> Iterator[tuple[int, bytes]]:
    """Yield the row index and Bloom filter of each text with at least one term. Widths are powers of two."""
    tier_counts = np.searchsorted(FREQUENCY_TIERS, counts.frequencies, "right")
    key_counts = np.bincount(counts.rows, tier_counts, len(counts.lengths))
    widths = 1 << np.ceil(np.log2(np.maximum(_BITS_PER_KEY * key_counts, 64))).astype(
        np.int64
    )
    offsets = arrays.counts_to_offsets(widths)
    hashes = hash_terms(counts.terms)
    bits = np.zeros(offsets[-1], bool)
    for tier in range(len(FREQUENCY_TIERS)):
        rows = counts.rows[tier_counts > tier]
        codes = counts.codes[tier_counts > tier]
        bits[
            offsets[rows] + (bloom_probes(hashes[codes], tier) & (widths[rows] - 1))
        ] = True
    packed = np.packbits(bits).tobytes()
    return (
        (row, packed[offsets[row] // 8 : offsets[row + 1] // 8])
        for row in np.flatnonzero(key_counts)
    )


def _build_bit_sliced_block(documents: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    doc_ids, lengths, signatures = zip(*documents)
    transposed = (
        np.frombuffer(b"".join(signatures), np.uint8).reshape(len(doc_ids), -1).T.copy()
    )
    slices = np.stack(
        [np.packbits(transposed & (128 >> bit), axis=1) for bit in range(8)], axis=1
    )
    return _to_index_batch(
        doc_ids=[doc_ids], lengths=[lengths], slices=[slices.tobytes()]
    )


def _to_index_batch(**columns) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    nulls = {field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.RecordBatch.from_pydict(nulls | columns, _INDEX_SCHEMA)
