"""Exact filter for records whose key occurs more than once in a corpus.

A text yields one record every few bytes, and most keys are unique. Storing each record as a Spark row would
cost far more than the text itself, so records are shuffled as packed arrays and only those with duplicate
keys are expanded into rows.

For a very large corpus, the bucket count exceeds the number of records per task, which would shrink each
array to a single record. Records are then shuffled in multiple rounds, each of which partitions on one digit
of the bucket id.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollvault.llm.arrays import (
    TextBuffer,
    to_text_buffer,
    mix64,
    run_start_mask,
    iter_batch_slices,
)
from rollvault.llm.frames import bucket_count, total_bytes

Records = Mapping[str, np.ndarray]

# Approximate number of records a task holds in memory on either side of the shuffle.
_RECORDS_IN_MEMORY = 750_000
# Maximum number of buckets those records are split into per shuffle round.
_MAX_FAN_OUT = 1 << 16
_NUMPY_TYPES = {"long": np.int64, "int": np.int32, "boolean": np.bool_}
_SALTED_TOGETHER = 64


def find_duplicate_key_records(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Records],
    fields: Mapping[str, str],
    bytes_per_record: int,
) -> DataFrame:
    """Extract records from every row of ``texts`` and return those whose ``key`` is not unique.

    Args:
        texts: DataFrame with a ``text`` column. The other columns must together uniquely identify a row.
        extract: Function that converts a batch of rows into one array per field.
        fields: SQL type of each field. ``key`` must be a uniformly distributed ``long``.
        bytes_per_record: Approximate bytes of text per extracted record, used to size the buckets.
    """
    num_buckets = bucket_count(
        texts.sparkSession, total_bytes(texts) // bytes_per_record, _RECORDS_IN_MEMORY
    )
    num_rounds = ceil(log2(num_buckets) / log2(_MAX_FAN_OUT))
    fan_out = ceil(num_buckets ** (1 / num_rounds))
    dtypes = {
        name: _NUMPY_TYPES[sql_type]
        for name, sql_type in {**fields, "repeated": "boolean"}.items()
    }

    def extract_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches:
            for rows in iter_batch_slices(batch["text"]):
                yield {
                    name: values.astype(dtypes[name])
                    for name, values in extract(batch[rows]).items()
                }

    def extract_and_pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _rebatch_records(extract_records(batches), list(fields)):
            yield _pack_by_bucket(
                records, _checksum(records) % fan_out**num_rounds, fan_out, 0
            )

    def unpack(packed: pa.Table) -> Records:
        return {
            name: to_text_buffer(packed[name].combine_chunks()).data.view(dtypes[name])
            for name in dtypes
        }

    def reshuffle(packed_df: DataFrame, round_index: int) -> DataFrame:
        def repack(packed):
            records = unpack(packed.sort_by([(name, "ascending") for name in dtypes]))
            return pa.table(
                _pack_by_bucket(
                    records, packed["bucket"][0].as_py(), fan_out, round_index
                )
            )

        return packed_df.groupBy("bucket").applyInArrow(repack, packed_df.schema)

    def select_duplicates(packed):
        records = unpack(packed)
        is_duplicate = records["repeated"] | _duplicate_key_mask(records["key"])
        return pa.table({name: records[name][is_duplicate] for name in fields})

    # Sorting here and in reshuffle keeps bucket assignment deterministic across task retries.
    sorted_df = texts.sortWithinPartitions(
        *(name for name in texts.columns if name != "text")
    )
    packed_df = sorted_df.mapInArrow(
        extract_and_pack,
        ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)]),
    )
    for round_index in range(1, num_rounds):
        packed_df = reshuffle(packed_df, round_index)
    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    return packed_df.groupBy("bucket").applyInArrow(select_duplicates, schema)


def _rebatch_records(
    chunks: Iterable[Records], field_names: Sequence[str]
) -> Iterator[Records]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk["key"])
        if count >= _RECORDS_IN_MEMORY:
            yield {
                name: np.concatenate([chunk[name] for chunk in buffer])
                for name in field_names
            }
            buffer, count = [], 0
    if count:
        yield {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in field_names
        }


def _duplicate_key_mask(keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the keys that occur more than once."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(~run_start_mask(keys[order]))
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def _checksum(records: Records) -> int:
    """Return a uniformly distributed checksum. It covers every field, so it differs even for duplicate texts."""
    return int(
        mix64(
            np.array([values.sum(dtype=np.int64) for values in records.values()])
        ).sum()
    )


def _pack_by_bucket(
    records: Records, current_bucket: int, fan_out: int, round_index: int
) -> pa.RecordBatch:
    """Pack records into one row of arrays per target bucket.

    The target is ``current_bucket`` with digit ``round_index`` replaced by the same digit of the key.

    Keys that repeat within this batch are already known duplicates. The first record for each carries that
    flag to the key's bucket, and the rest are salted across buckets so that hot keys do not cause skew.
    """
    routing_keys = records["key"].astype(np.uint64)
    place_value = fan_out**round_index
    is_duplicate = _duplicate_key_mask(routing_keys)
    to_salt = np.delete(
        np.flatnonzero(is_duplicate),
        np.unique(routing_keys[is_duplicate], return_index=True)[1],
    )
    routing_keys[to_salt] = mix64(
        np.arange(len(to_salt), dtype=np.uint64) // _SALTED_TOGETHER
        + _checksum(records)
    )
    is_duplicate |= records.get("repeated", False)
    digits = (routing_keys // place_value % fan_out).astype(np.min_scalar_type(fan_out))
    order = np.argsort(digits, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(digits[order]))
    offsets = np.append(run_starts, len(order))
    digit_deltas = (
        digits[order[run_starts]].astype(np.int64)
        - current_bucket // place_value % fan_out
    )
    columns = {"bucket": current_bucket + digit_deltas * place_value}
    for name, values in {**records, "repeated": is_duplicate}.items():
        packed = TextBuffer(values[order].view(np.uint8), offsets * values.itemsize)
        columns[name] = packed.to_arrow().cast(pa.binary())
    return pa.record_batch(columns)
