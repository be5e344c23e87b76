"""SentencePiece encoding and decoding of DataFrame columns using the ``tokenizers`` library."""

import os
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from rollvault.llm import arrays
from rollvault.llm.frames import CORPUS_SETTINGS, text_or_empty
from rollvault.llm.piece_model import (
    CONTROL,
    SPACE_MARKER,
    build_tokenizer,
    parse_model,
)
from rollvault.session import apply_defaults

_MAX_MODEL_BYTES = 64 << 20
# Limits on the per-task token id cache: number of words and their total size in bytes.
_REMEMBERED_WORDS = 400_000
_MAX_CACHE_BYTES = 16 << 20
# Batch sizes for tokenizer calls, which bound the number of live Python objects.
_WORDS_PER_CALL = 10_000
_TEXTS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class _TokenizerConfig(NamedTuple):
    """Configuration for loading the tokenizer in a task."""

    definition: str
    original: bytes
    by_words: bool
    printable: np.ndarray
    threads: int

    def load(self) -> Tokenizer:
        # The thread pool is sized when a process first uses it.
        os.environ.update(
            RAYON_NUM_THREADS=str(self.threads), TOKENIZERS_PARALLELISM="true"
        )
        tokenizer = Tokenizer.from_str(self.definition)
        # Disable the built-in cache: words are already deduplicated, and it would persist in threads across tasks.
        tokenizer.model._resize_cache(0)
        return tokenizer


def encode_texts(
    docs: DataFrame, model_path: str, *, verify: bool = False, threads: int = 2
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each row's ``text``, without control tokens.

    ``model_path`` is read where the job is submitted, and each task encodes with ``threads`` threads.
    ``verify`` adds two validation columns: ``parity`` (the ``sentencepiece`` library produces the same ids for
    every word) and ``round_trip`` (decoding restores the text). The round trip is expected to fail if the
    model normalizes the text or the text contains the marker ``▁``, which decodes as a space.

    Rows are encoded independently, so duplicate rows and null ids get no special handling. A null text yields
    no tokens. Existing columns with the same names as the output columns are overwritten.
    """
    config = _build_tokenizer_config(docs.sparkSession, model_path, threads)
    output_fields = {"token_ids": "array<int>", "n_tokens": "long"}
    output_fields |= {"parity": "boolean", "round_trip": "boolean"} if verify else {}

    @F.arrow_udf(
        ", ".join(f"{name} {sql_type}" for name, sql_type in output_fields.items())
    )
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(_Encoder(config, verify).encode, batches)

    encoded = encode(F.make_valid_utf8(text_or_empty()))
    return docs.withColumns({name: encoded[name] for name in output_fields})


def decode_tokens(rows: DataFrame, model_path: str, *, threads: int = 2) -> DataFrame:
    """Decode each row's ``token_ids`` into the ``text`` column.

    Control tokens, null ids and out-of-vocabulary ids are skipped, and a null list decodes to an empty
    string. A run of byte tokens that is not valid UTF-8 decodes to replacement characters.
    """
    config = _build_tokenizer_config(rows.sparkSession, model_path, threads)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = config.load()
        return (_decode(tokenizer, config.printable, batch) for batch in batches)

    return rows.withColumn("text", decode("token_ids"))


def _build_tokenizer_config(
    spark: SparkSession, model_path: str, threads: int
) -> _TokenizerConfig:
    apply_defaults(spark, CORPUS_SETTINGS)
    model_bytes = Path(model_path).read_bytes()
    if len(model_bytes) > _MAX_MODEL_BYTES:
        raise ValueError(f"{model_path} is too large to be a SentencePiece model")
    model = parse_model(model_bytes)
    printable = np.array([piece.kind != CONTROL for piece in model.pieces])
    return _TokenizerConfig(
        build_tokenizer(model).to_str(),
        model_bytes,
        model.encodes_words_alone,
        printable,
        threads,
    )


def _decode(
    tokenizer: Tokenizer, printable: np.ndarray, token_lists: pa.Array
) -> pa.Array:
    ids = token_lists.flatten().fill_null(-1).to_numpy()
    is_decodable = (
        (ids >= 0) & (ids < len(printable)) & printable.take(ids, mode="clip")
    )
    bounds = arrays.counts_to_offsets(
        token_lists.value_lengths().fill_null(0).to_numpy()
    )[1:-1]
    sequences = [
        row_ids[mask]
        for row_ids, mask in zip(np.split(ids, bounds), np.split(is_decodable, bounds))
    ]
    texts = []
    for start in range(0, len(token_lists), _TEXTS_PER_CALL):
        batch = [
            sequence.tolist() for sequence in sequences[start : start + _TEXTS_PER_CALL]
        ]
        texts += tokenizer.decode_batch(batch, skip_special_tokens=False)
    return pa.array(texts, pa.string())


class _Encoder:
    """Per-task text encoder. Caches token ids by word, where the model allows it, to avoid re-encoding."""

    def __init__(self, config: _TokenizerConfig, verify: bool):
        self._backend = config
        self._tokenizer = config.load()
        self._original = (
            SentencePieceProcessor(model_proto=config.original) if verify else None
        )
        self._known = self._encode_words(pa.array([], pa.large_string()))

    def encode(self, column: pa.Array) -> pa.Array:
        """Return the token ids, token count and any validation results for each text."""
        words, offsets = self._split(arrays.to_text_buffer(column))
        cache_indices = self._look_up(words)
        ids = self._known["ids"].take(cache_indices)
        token_ids = pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
        result = {
            "token_ids": token_ids,
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
        }
        if self._original:
            mismatches = (
                self._known["differs"]
                .take(cache_indices)
                .to_numpy(zero_copy_only=False)
            )
            result["parity"] = pa.array(
                np.diff(arrays.counts_to_offsets(mismatches)[offsets]) == 0
            )
            decoded = _decode(self._tokenizer, self._backend.printable, token_ids)
            result["round_trip"] = pc.equal(decoded, column)
        # Frequent words tend to appear early, so evict the newest cache entries first.
        max_entries = (
            np.searchsorted(
                arrays.to_text_buffer(self._known["word"]).offsets, _MAX_CACHE_BYTES
            )
            - 1
        )
        self._known = self._known[: min(max_entries, _REMEMBERED_WORDS)]
        pa.default_memory_pool().release_unused()
        return pa.StructArray.from_arrays(list(result.values()), list(result))

    def _split(self, texts: arrays.TextBuffer) -> tuple[pa.Array, np.ndarray]:
        """Split on each interior space that follows a word. The model's dummy prefix restores that space."""
        is_split = np.zeros(len(texts.data) + 1, bool)
        if self._backend.by_words:
            prev_bytes = texts.data[:-1]
            follows_word = (prev_bytes != ord(" ")) & (
                prev_bytes != SPACE_MARKER.encode()[-1]
            )
            is_split[1:-1] = (texts.data[1:] == ord(" ")) & follows_word
            is_split[texts.offsets] = is_split[texts.offsets - 1] = False
        splits = np.flatnonzero(is_split)
        splits_before = np.searchsorted(splits, texts.offsets)
        bounds = np.insert(
            splits - np.arange(len(splits)),
            splits_before,
            texts.offsets - splits_before,
        )
        words = arrays.TextBuffer(texts.data[~is_split[:-1]], bounds).to_arrow()
        return words, splits_before + np.arange(len(splits_before))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's index in the cache, encoding and adding any missing words."""
        num_cached = len(self._known)
        indexed = pa.concat_arrays([self._known["word"], words]).dictionary_encode()
        starts = range(num_cached, len(indexed.dictionary), _WORDS_PER_CALL)
        new_entries = [
            self._encode_words(indexed.dictionary[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        self._known = pa.concat_batches([self._known, *new_entries])
        return indexed.indices[num_cached:]

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        texts = words.to_pylist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        expected_ids = (
            self._original.encode(texts, num_threads=1)
            if self._original and texts
            else ids
        )
        mismatches = pa.array(
            [actual != expected for actual, expected in zip(ids, expected_ids)],
            pa.bool_(),
        )
        return pa.record_batch(
            {
                "word": words,
                "ids": pa.array(ids, _TOKEN_IDS_TYPE),
                "differs": mismatches,
            }
        )
