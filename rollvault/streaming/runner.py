"""Utilities for reading a table as a stream and processing its micro-batches."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollvault.session import STREAM_SETTINGS, apply_defaults
from rollvault.sources.folders import Folder
from rollvault.sources.schemas import TABLES
from rollvault.sources.scratch import materialize, scratch_scope
from rollvault.sources.store import Store, retrying


def thin_out_copies(stream: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch to reduce skew before a ``dropDuplicates``.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so every copy of a heavily
    duplicated row would otherwise go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from grouped.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def create_heartbeat_stream(spark: SparkSession, table: str) -> DataFrame:
    """Create a stream that emits an empty micro-batch on every trigger, so that a job can poll a store."""
    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return TABLES[table].conform(ticks.where("value < 0"))


class MicroBatch(NamedTuple):
    """A micro-batch and the progress metadata to publish with its results to mark it as committed."""

    rows: DataFrame
    progress: dict[str, Any]


@dataclass(frozen=True)
class StreamConfig:
    """Configuration for a streaming query.

    Attributes:
        checkpoint_dir: Checkpoint location for offsets and state. Defaults to a folder inside the store.
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval for a long-running stream, such as ``"1 minute"``. By
            default the stream stops after processing the available data.
    """

    checkpoint_dir: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table: str) -> DataFrame:
        """Read a declared table as a streaming DataFrame."""
        if not Folder(spark, data_dir).holds(f"{table}.parquet"):
            raise FileNotFoundError(
                f"there is no {table}.parquet in {data_dir} to follow"
            )
        reader = spark.readStream.schema(TABLES[table].ddl)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # Use a glob so that the path can be either a single file or a folder.
        return reader.parquet(f"{data_dir}/{{{table}.parquet}}")

    def run(
        self,
        store: Store,
        name: str,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Call ``handler`` with the updated rows of each micro-batch not yet committed to the store.

        Each batch is transformed by ``prepare`` and then materialized in the store's own session. Spark
        disables adaptive query execution in stateful streams; materializing lets joins use the batch's size
        and split skewed keys. A batch is retried if its commit conflicts with another job.
        """
        spark = store.spark
        apply_defaults(spark, STREAM_SETTINGS)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            store.refresh()
            last_commit = store.progress.get(name)
            if last_commit and last_commit["query"] != query_id:
                raise ValueError(
                    f"{name} has fed this store from another checkpoint; rows would count twice"
                )
            with scratch_scope(spark):
                # Even a replayed batch must be consumed, or Spark would not commit its state.
                batch_df = materialize(prepare(batch_df), spark)
                if not last_commit or last_commit["batch"] < batch_id:
                    retrying(handler)(
                        MicroBatch(
                            batch_df, {name: {"query": query_id, "batch": batch_id}}
                        )
                    )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        checkpoint_dir = self.checkpoint_dir or f"{store.path}/_checkpoints/{name}"
        query = writer.option("checkpointLocation", checkpoint_dir).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


DEFAULT_STREAM_CONFIG = StreamConfig()
