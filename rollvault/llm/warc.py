"""Web archives: writing pages, making archives seekable, and reading records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
Normalization decompresses it once, rewrites each record as a separate gzip member, and writes a sidecar
offset index. After that, any task can fetch any record.

Tasks stream files through PyArrow, so folders must be on a file system accessible to both PyArrow and Spark.
Each task attempt writes uniquely named files to the ``_drafts`` staging directory, and they are committed
only after Spark has accepted its result. Readers therefore never see output from failed or duplicate attempts.
"""

import gzip
import io
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollvault.llm.frames import deduplicate_by_id, text_or_empty, write_stage
from rollvault.llm.warc_records import (
    RECORD_ID_PATTERN,
    CorruptSpan,
    Record,
    build_page_record,
    read_records,
    salvage_records,
)
from rollvault.operators.joins import skew_join
from rollvault.sources.folders import Folder

ARCHIVE_SUFFIX = ".warc.gz"
INDEX_SUFFIX = ".index.jsonl"

# WARC headers stored in the index, keyed by column name.
_INDEXED_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "declared_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in _INDEXED_HEADERS)
_INDEX_SCHEMA = f"archive string, offset long, length long, {_FIELDS_SCHEMA}"
_REPORT_SCHEMA = pa.schema(
    {"draft": "string", "source": "string", "archive": "string"}
    | {"n_records": "int64", "skipped_bytes": "int64", "error": "string"}
)
_STAGING_DIR = "_drafts"
_BUFFER_BYTES = 1 << 20
# Reads are assigned to tasks in contiguous byte ranges of about this size.
_CHUNK_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 28,
    level: int = 1,
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as a WARC record in single-stream gzip archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets
    a response record and the rest get revisit records. Files roll over at ``archive_bytes`` uncompressed.
    ``folder`` must not already contain archives. Returns the ``archive`` and ``n_records`` of each file.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the greatest html. Other columns are ignored.
    """
    folder = _prepare_output_dir(pages.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "html")
    pages = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            build_page_record(**page, date=date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            name = f"pages-{uuid.uuid4().hex}{ARCHIVE_SUFFIX}"
            n_bytes = 0
            n_records = 0
            with (
                _open_staging_file(folder, name) as file,
                gzip.GzipFile("", "wb", level, file, 0) as archive,
            ):
                for record in chain([first_record], records):
                    n_bytes, n_records = n_bytes + archive.write(record), n_records + 1
                    if n_bytes >= archive_bytes:
                        break
            yield pa.record_batch(
                {"draft": [name], "archive": [name], "n_records": [n_records]}
            )

    with_revisits = pages.join(
        _find_revisits(pages, min_revisit_bytes), "page_id", "left"
    )
    return _commit_staged_files(
        with_revisits.mapInArrow(
            write_partition, "draft string, archive string, n_records long"
        ),
        folder,
        [""],
    )


def normalize_archives(
    spark: SparkSession, source: str, folder: str, *, level: int = 4
) -> DataFrame:
    """Rewrite every archive under ``source`` into ``folder`` with one gzip member per record, and index it.

    Record bytes and order are preserved, and each task holds one record in memory at a time. The index has
    one JSON line per record. ``folder`` must not already contain archives. Returns ``source``, ``archive``,
    ``n_records``, ``skipped_bytes`` and ``error`` for each file. Malformed records and records over 2 GB are
    skipped individually. A corrupt gzip stream is unrecoverable, so the file is read only up to that point.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    paths = reader.load(source, pathGlobFilter=f"*{ARCHIVE_SUFFIX}").select("path")
    folder = _prepare_output_dir(spark, folder)

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalize_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    partitioned = paths.repartition(
        max(1, min(paths.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    )
    return _commit_staged_files(
        partitioned.mapInArrow(normalize_partition, from_arrow_schema(_REPORT_SCHEMA)),
        folder,
        ["", INDEX_SUFFIX],
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location and indexed headers of each record in the normalized archives in ``folder``."""
    folder = Folder(spark, folder).path
    index = spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    return index.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def fetch_records(index: DataFrame) -> DataFrame:
    """Read only the records referenced by ``index``, returning their indexed headers and ``payload``."""
    schema = pa.schema(
        dict.fromkeys(_INDEXED_HEADERS, pa.string()) | {"payload": pa.binary()}
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in _read_gzip_members(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            rows.append(_extract_indexed_fields(record) | {"payload": record.payload})
            buffered_bytes += len(record.head) + len(record.block)
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Index rows are far smaller than their records, so Spark must not coalesce these partitions by size.
    n_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    locations = index.select("archive", "offset", "length")
    partitioned = locations.repartition(
        n_partitions, "archive", F.floor(F.col("offset") / _CHUNK_BYTES)
    )
    sorted_locations = partitioned.sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        fetch_partition, f"{_FIELDS_SCHEMA}, payload binary"
    )


def parse_page_id(record_id: str) -> Column:
    """Extract the page id from a record id generated by :func:`write_archives`; null for any other id."""
    return F.regexp_extract(record_id, RECORD_ID_PATTERN, 1).try_cast("long")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    large_pages = pages.where(F.octet_length("payload") >= min_bytes)
    digests = write_stage(
        large_pages.select("page_id", F.unhex(F.sha2("payload", 256)).alias("digest"))
    )
    responses = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"))
    return write_stage(
        skew_join(digests, responses, "digest")
        .where("page_id != refers_to")
        .drop("digest")
    )


def _normalize_archive(source: str, folder: str, level: int) -> dict:
    """Decompress one archive and write a seekable copy and its index to the staging directory."""
    stem = posixpath.basename(source).removesuffix(ARCHIVE_SUFFIX)
    # Archives from different subfolders may have the same name.
    name = f"{stem}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:16]}{ARCHIVE_SUFFIX}"
    report = dict(
        draft=uuid.uuid4().hex,
        source=source,
        archive=name,
        n_records=0,
        skipped_bytes=0,
    )
    fs, path = _resolve_location(source)
    with (
        fs.open_input_stream(path, None, _BUFFER_BYTES) as compressed,
        _open_staging_file(folder, report["draft"]) as archive,
        _open_staging_file(folder, report["draft"] + INDEX_SUFFIX) as index,
    ):
        try:
            for record in salvage_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                if isinstance(record, CorruptSpan):
                    report.setdefault("error", record.reason)
                    report["skipped_bytes"] += record.n_bytes
                    continue
                member = gzip.compress(record.to_bytes(), level, mtime=0)
                entry = {
                    "archive": name,
                    "offset": archive.tell(),
                    "length": len(member),
                }
                archive.write(member)
                index.write(
                    f"{json.dumps(entry | _extract_indexed_fields(record))}\n".encode()
                )
                report["n_records"] += 1
        except (EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
    return report


def _read_gzip_members(entries: Iterable[dict]) -> Iterator[Record]:
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        fs, path = _resolve_location(archive)
        with fs.open_input_file(path) as file:
            for entry in archive_entries:
                member = gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                yield from read_records(io.BytesIO(member))


def _extract_indexed_fields(record: Record) -> dict[str, str | None]:
    return {
        column: record.fields.get(header) for column, header in _INDEXED_HEADERS.items()
    }


def _resolve_location(location: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style location (unescaped, with Hadoop S3 schemes) to a file system and path."""
    if location.startswith("file:"):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), "/:@"))


def _prepare_output_dir(spark: SparkSession, location: str) -> str:
    folder = Folder(spark, location)
    if folder.holds_any(f"*{ARCHIVE_SUFFIX}"):
        raise FileExistsError(f"{folder.path} already holds archives")
    fs, path = _resolve_location(folder.path)
    fs.create_dir(f"{path}/{_STAGING_DIR}")
    return folder.path


def _open_staging_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_location(folder)
    return fs.open_output_stream(f"{path}/{_STAGING_DIR}/{name}", None, _BUFFER_BYTES)


def _commit_staged_files(
    written: DataFrame, folder: str, suffixes: list[str]
) -> DataFrame:
    """Materialize the successful task attempts' results, then idempotently move their files into place."""

    def commit_partition(rows: Iterable) -> None:
        fs, path = _resolve_location(folder)
        for row in rows:
            for suffix in suffixes:
                target = f"{path}/{row.archive}{suffix}"
                if fs.get_file_info(target).type == FileType.NotFound:
                    fs.move(f"{path}/{_STAGING_DIR}/{row.draft}{suffix}", target)

    manifest = write_stage(written)
    manifest.foreachPartition(commit_partition)
    return manifest.drop("draft")
