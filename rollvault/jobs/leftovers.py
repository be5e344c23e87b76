"""Find files that still contain PII of erased persons.

An erasure changes what a store publishes, but a job may only delete files that it created. Earlier versions,
output from runs that were interrupted or hit a commit conflict, and input files all remain until the
retention process removes them. This scan lists exactly which files it needs to remove.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.jobs.copies import (
    ERASURE_STATUS,
    RECEIPT_TABLES,
    get_erased_student_ids,
    erasure_status,
)
from rollvault.jobs.pseudonyms import list_unverified_folders
from rollvault.operators.joins import union_all
from rollvault.plans import traces
from rollvault.sources.folders import Folder, enclosing, decode_file_path
from rollvault.sources.store import Store, retrying

ERASURE_LEFTOVERS = "erasure_leftovers"

# Progress key for all input paths scanned so far, so that a run with a different input still checks them.
_INPUTS_TABLE = "erasure_inputs"
_LEFTOVERS_SCHEMA = "path string, place string, mentions bigint"
_FILE_GLOBS = {"parquet": "*.parquet", "json": "*.{json,json.gz}"}

_log = logging.getLogger(__name__)


@retrying
def report_leftovers(store: Store) -> DataFrame:
    """Scan for leftover files and publish ``erasure_leftovers`` and ``erasure_status``. Returns the former."""
    spark = store.spark
    erased_ids = get_erased_student_ids(store, {})
    input_paths = sorted({*store.progress.get(_INPUTS_TABLE, []), *store.input_paths()})
    results = [spark.createDataFrame([], _LEFTOVERS_SCHEMA).limit(0)]
    if not erased_ids.isEmpty():
        results += [
            _find_files_with_pii(spark, paths, erased_ids).withColumn(
                "place", F.lit(location)
            )
            for location, paths in _list_scan_locations(store, input_paths).items()
            if paths
        ]
        results += [
            _find_files_with_pseudonyms(spark, paths).withColumn(
                "place", F.lit(location)
            )
            for location, paths in list_unverified_folders(store).items()
            if paths
        ]
        if temp_dirs := Folder(spark, store.path).find("*/*/_temporary"):
            results.append(
                spark.createDataFrame(
                    [(path, "unfinished", None) for path in temp_dirs],
                    _LEFTOVERS_SCHEMA,
                )
            )
    leftovers = store.stage(ERASURE_LEFTOVERS, union_all(results))
    file_count = store.read(leftovers).count()
    reports = {
        ERASURE_LEFTOVERS: leftovers,
        ERASURE_STATUS: erasure_status(store, file_count),
    }
    store.publish(reports, progress={_INPUTS_TABLE: input_paths})
    if file_count:
        _log.warning(
            "Erasure incomplete: %s lists %d files in %s",
            store.path,
            file_count,
            ERASURE_LEFTOVERS,
        )
    return store[ERASURE_LEFTOVERS]


def _list_scan_locations(
    store: Store, input_paths: Sequence[str]
) -> dict[str, list[str]]:
    """List the paths where PII can remain after an erasure: unpublished files and a log not yet purged."""
    spark = store.spark
    published_paths = {path for name in store for path in store.files(name).paths}
    excluded_paths = published_paths | {
        f"{store.path}/{name}" for name in RECEIPT_TABLES
    }
    written_paths = Folder(spark, store.path).leaves("[^_]*/*")
    return {
        "superseded": [
            path for path in written_paths if excluded_paths.isdisjoint(enclosing(path))
        ],
        "input": [
            path
            for path in input_paths
            if path not in published_paths and Folder(spark, path).exists()
        ],
        "current_log": store.files("commands").paths if "commands" in store else [],
    }


def _find_files_with_pii(
    spark: SparkSession, paths: Sequence[str], erased_ids: DataFrame
) -> DataFrame:
    """Count PII mentions per file, reading all tables with one narrow schema in which missing columns are null."""

    def read_files(file_format: str) -> DataFrame:
        reader = spark.read.schema(traces.PII_COLUMNS_TABLE.ddl).option(
            "recursiveFileLookup", True
        )
        df = reader.load(
            list(paths), file_format, pathGlobFilter=_FILE_GLOBS[file_format]
        )
        return df.select("*", "_metadata.file_path")

    matches = traces.find_mentions(
        read_files("parquet").union(read_files("json")), erased_ids, "file_path"
    ).where("has_details")
    counts = matches.groupBy("file_path").agg(F.count("*").alias("mentions"))
    return counts.select(decode_file_path(F.col("file_path")).alias("path"), "mentions")


def _find_files_with_pseudonyms(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List pseudonymized files with no mention counts: without the secret, any row may be an erased student's."""
    df = spark.read.schema("pseudonym string").parquet(*paths)
    return (
        df.select("_metadata.file_path")
        .distinct()
        .select(decode_file_path(F.col("file_path")).alias("path"))
    )
