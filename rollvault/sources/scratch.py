"""Intermediate tables written to the cluster's shared folder so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, partial

from pyspark.sql import DataFrame, SparkSession

from rollvault.session import run_concurrently
from rollvault.sources.folders import (
    Folder,
    TemporaryFolder,
    get_shared_folder,
    generate_unique_name,
)

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_folder", default=None
)


def _new_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return Folder(spark, parent).make_temporary("rollvault-scratch")


_session_folder = lru_cache(maxsize=1)(_new_folder)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and return a DataFrame that reads them back.

    This truncates lineage like ``checkpoint()``. It also enables downstream column pruning and gives Spark
    accurate size statistics, so the result is broadcast only if it really is small. The result is bound to
    ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = _scoped_folder.get() or _session_folder(spark, get_shared_folder(spark))
    path = f"{folder.path}/{generate_unique_name()}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block when it exits, rather than on application exit."""
    folder = _new_folder(spark, get_shared_folder(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()
