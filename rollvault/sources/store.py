"""Versioned table store that jobs read from and publish to.

Parquet has no transactions, but several tables often have to change atomically. A job therefore never modifies
existing files. It writes new folders, ``<store>/<table>/<unique name>``, and then commits a small manifest to
``<store>/_versions`` that lists the current folders of every table. Readers use the latest manifest, so a job
that fails before committing has no visible effect, and an append writes only the new rows.
"""

import json
from bisect import bisect_left
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from functools import partial, wraps
from itertools import accumulate
from typing import Any, ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.operators.joins import get_latest_per_key, matching, apply_updates
from rollvault.session import JOB_SETTINGS, apply_defaults, run_concurrently
from rollvault.sources.folders import Folder, get_shared_folder, generate_unique_name
from rollvault.sources.layout import (
    RANGE_COLUMNS,
    Layout,
    prune_folders,
    get_range_partitioned_folders,
)
from rollvault.sources.schemas import LOGS, RECORD_TABLES, TABLES, Tables

# By default Spark omits null fields from JSON and truncates timestamps to milliseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# JSON output is several times larger than its source tables, so it is gzipped when the tables a job reads
# exceed this many bytes.
COMPRESS_JSON_ABOVE_SETTING = "spark.rollvault.compressJsonAboveBytes"
COMPRESS_JSON_ABOVE = 16 * 1024 * 1024

# Merge-on-read updates to the publication state of grades; the highest ``cmd_id`` per grade wins. A commit
# that overwrites the grades but not this table is assumed to have applied the updates, and clears them.
PUBLICATION_UPDATES = "publication_updates"
_RECORD_TABLE_NAMES = (*RECORD_TABLES, PUBLICATION_UPDATES)

# Progress key whose value changes with every erasure. Results computed before an erasure cannot be published
# after it.
ERASURE_MARKER = "erasure_marker"

# A stream compacts a table's small folders once the table has more than this many.
MAX_PARTS = 16
# Lookups with up to this many keys are pushed down to the scan, so it can skip row groups and pages.
MAX_LISTED_KEYS = 256
_MAX_ATTEMPTS = 20

P, T = ParamSpec("P"), TypeVar("T")


class PublishConflict(RuntimeError):
    """A concurrent job changed a table that this job depends on. Nothing was published; retry the job."""


def retrying(work: Callable[P, T]) -> Callable[P, T]:
    """Wrap ``work`` so that it is retried against the latest tables on a :class:`PublishConflict`."""

    @wraps(work)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> T:
        for _ in range(_MAX_ATTEMPTS - 1):
            with suppress(PublishConflict):
                return work(*args, **kwargs)
        return work(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class JsonRecords:
    """Rows to write as UTF-8 JSON Lines, including null fields, range-partitioned by ``layout`` if given.

    If ``gzipped`` is None, compression depends on the total size of the tables that the job has read.
    """

    rows: DataFrame
    layout: Layout | None = None
    gzipped: bool | None = None


@dataclass(frozen=True)
class TableFiles:
    """The folders that make up a table. ``base_path`` is set if their paths encode a partition column.

    ``generation`` changes on every overwrite; ``revision`` changes on every overwrite or append.
    """

    paths: list[str]
    schema: str
    file_format: str = "parquet"
    base_path: str | None = None
    last_id: int | None = None
    generation: str = ""
    revision: str = ""
    gzipped: bool = False


Content = DataFrame | JsonRecords | TableFiles


@dataclass(frozen=True)
class PartitionedFiles:
    """Staged files partitioned by a string column."""

    folder: Folder
    column: str
    schema: str

    def part(self, value: str) -> TableFiles:
        """Return the files of one partition, without the partition column."""
        return TableFiles(self.folder.leaves(f"{self.column}={value}"), self.schema)

    def parts(self, values: Sequence[str]) -> TableFiles:
        """Return the files of several partitions, with the partition column last."""
        paths = [
            path
            for value in values
            for path in self.folder.find(f"{self.column}={value}")
        ]
        return TableFiles(
            paths, f"{self.schema}, `{self.column}` string", base_path=self.folder.path
        )


@dataclass(frozen=True)
class _Version:
    number: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: Folder, number: int) -> "_Version":
        manifest = json.loads(folder.read_text(_entry_name(number)))
        tables = {
            name: TableFiles(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return cls(number, tables, manifest["progress"])

    def latest_in(self, folder: Folder) -> "_Version":
        """Find the latest version by exponential search, which relies on consecutive version numbers."""

        def is_missing(offset: int) -> bool:
            return not folder.holds(_entry_name(self.number + offset))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        offset = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        return self.load(folder, self.number + offset) if offset else self

    def add_to(self, folder: Folder) -> bool:
        return folder.create_text(
            _entry_name(self.number), json.dumps(asdict(self), indent=1)
        )


def _entry_name(number: int) -> str:
    return f"{number:012}"


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)


class Store(Mapping[str, DataFrame]):
    """A snapshot of a set of tables, exposed as a mapping from table name to DataFrame.

    A table that the store has not published is read from ``data_dir``, which is either another store or a
    directory of ``<table>.parquet`` files or folders. The record tables must stay consistent, so changing one
    adds all nine to the store's manifest. A store that contains only results keeps tracking its input.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store_dir: str):
        self.spark = spark
        self.path = Folder(spark, store_dir).path
        self._input = Folder(spark, data_dir)
        self._input_versions = Folder(spark, f"{data_dir}/_versions")
        self._versions = Folder(spark, f"{store_dir}/_versions")
        self._inherited = self._version = _Version()
        self._consulted: set[str] = set()
        self.refresh()

    def __getitem__(self, name: str) -> DataFrame:
        df = self.within(name, self.files(name).paths)
        if name in LOGS and name in self._listed():
            # Published log entries take precedence, but new entries keep arriving in the input.
            return df.unionByName(self.new_entries(name))
        return df

    def __contains__(self, name: object) -> bool:
        return name in self._listed() or (
            name in TABLES and self._input.holds(f"{name}.parquet")
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES | self._listed() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def _listed(self) -> dict[str, TableFiles]:
        return self._inherited.tables | self._version.tables

    @property
    def version(self) -> int:
        """The current version number, which is the number of commits to the store."""
        return self._version.number

    @property
    def progress(self) -> Mapping[str, Any]:
        """Metadata that jobs commit with their tables, such as a stream's last completed batch."""
        return self._version.progress

    def refresh(self) -> None:
        """Load the latest version, picking up any commits from other jobs."""
        self._inherited = self._inherited.latest_in(self._input_versions)
        self._version = self._version.latest_in(self._versions)

    def files(self, name: str) -> TableFiles:
        """Return the current files of a table."""
        return self._listed().get(name) or self._input_files(name)

    def _input_files(self, name: str) -> TableFiles:
        return TableFiles([f"{self._input.path}/{name}.parquet"], TABLES[name].ddl)

    def publisher_of(self, name: str) -> str | None:
        """Return the path of the store that published a table (this one or the input), or None if neither."""
        if name in self._version.tables:
            return self.path
        return self._input.path if name in self._inherited.tables else None

    def input_paths(self) -> list[str]:
        """Return the paths of the unversioned input tables, whether or not the store still reads them."""
        return [
            self._input_files(name).paths[0]
            for name in TABLES
            if self._input.holds(f"{name}.parquet")
        ]

    def layout(self, name: str) -> Layout:
        """Return a table's range partitioning, which is empty unless it is a large, loaded record table."""
        return Layout.of(name, self._paths(name) if name in RECORD_TABLES else [])

    def naming_students(self) -> list[str]:
        """Return the names of the published tables that have a ``student_id`` column."""
        return [
            name
            for name, files in self._listed().items()
            if "`student_id`" in files.schema
        ]

    def read(self, files: TableFiles) -> DataFrame:
        """Read files with their recorded schema. Columns missing from a file are null."""
        reader = self.spark.read.format(files.file_format).schema(files.schema)
        if files.base_path:
            return reader.load(files.paths, basePath=files.base_path).drop(
                *RANGE_COLUMNS.values()
            )
        return reader.load(files.paths)

    def or_empty(self, name: str, schema: str) -> DataFrame:
        """Return a table or, if it does not exist, an empty DataFrame whose joins the optimizer removes."""
        return (
            self[name] if name in self else self.read(TableFiles([], schema)).limit(0)
        )

    def new_entries(self, log: str) -> DataFrame:
        """Return the log entries in the input that the store has not published."""
        if not self._input.holds(f"{log}.parquet"):
            return self.read(self.files(log)).limit(0)
        input_df = self.read(self._input_files(log))
        if log not in self._listed():
            return input_df
        return input_df.join(
            self.read(self.files(log)), TABLES[log].id_column, "left_anti"
        )

    def within(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the current rows from the given folders of a table."""
        self._consulted.add(name)
        df = self.read(replace(self.files(name), paths=list(paths)))
        if name == "grades" and self._paths(PUBLICATION_UPDATES):
            updates = get_latest_per_key(
                self[PUBLICATION_UPDATES], "grade_id", "cmd_id"
            )
            return apply_updates(
                df, updates, "grade_id", ["is_published", "published_date"]
            )
        return df

    def around(self, keys: DataFrame) -> Tables:
        """Return all tables, with the record tables pruned to the partitions that may contain ``keys``."""
        prunable = [
            name
            for name in RECORD_TABLES
            if self.layout(name).cuts.keys() & set(keys.columns)
        ]
        pruned = {
            name: self.within(name, prune_folders(name, self.files(name).paths, keys))
            for name in prunable
        }
        return ChainMap(pruned, self)

    def matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys`` on all of its columns, using partition pruning."""
        df = self.within(name, prune_folders(name, self.files(name).paths, keys))
        pushdown_keys = keys.dropna().take(MAX_LISTED_KEYS + 1)
        if len(pushdown_keys) <= MAX_LISTED_KEYS:
            for column in keys.columns:
                df = df.where(
                    F.col(column).isin({key[column] for key in pushdown_keys})
                )
        return matching(df, keys, keys.columns).select(df.columns)

    def last_id(self, name: str) -> int:
        """Return the id high-water mark: the recorded value, else the table's maximum id, else 0."""
        recorded_id = self.files(name).last_id
        if recorded_id is not None:
            return recorded_id
        return self[name].agg(F.max(TABLES[name].id_column)).first()[0] or 0

    def new_path(self, name: str) -> str:
        """Return a unique, unused path in the store for a table."""
        return f"{self.path}/{name}/{generate_unique_name()}"

    def stage(
        self,
        name: str,
        content: Content,
        path: str | None = None,
        layout: Layout | None = None,
    ) -> TableFiles:
        """Write rows that stay invisible to readers until published. Declared tables keep their schema."""
        if isinstance(content, TableFiles):
            return content
        path = path or self.new_path(name)
        if isinstance(content, JsonRecords):
            json_layout = content.layout or Layout(name, {})
            gzipped = (
                self._has_read_much() if content.gzipped is None else content.gzipped
            )
            writer = json_layout.ordered_writer(content.rows).options(**_JSON_OPTIONS)
            writer.json(path, compression="gzip" if gzipped else "none")
            paths = (
                Folder(self.spark, path).leaves("*=*") if json_layout.cuts else [path]
            )
            return TableFiles(paths, _schema_ddl(content.rows), "json", gzipped=gzipped)
        df = TABLES[name].conform(content) if name in TABLES else content
        if layout and layout.cuts:
            layout.write(df, path)
            return TableFiles(Folder(self.spark, path).leaves("*=*"), _schema_ddl(df))
        df.write.parquet(path)
        return TableFiles([path], _schema_ddl(df))

    def _has_read_much(self) -> bool:
        threshold = int(
            self.spark.conf.get(COMPRESS_JSON_ABOVE_SETTING, str(COMPRESS_JSON_ABOVE))
        )
        paths = [
            path for name in sorted(self._consulted) for path in self.files(name).paths
        ]
        return any(
            total > threshold
            for total in accumulate(Folder(self.spark, path).size() for path in paths)
        )

    def stage_split(
        self, name: str, rows: DataFrame, column: str, layout: Layout | None = None
    ) -> PartitionedFiles:
        """Like :meth:`stage`, but partition the output by ``column`` in a single pass."""
        path = self.new_path(name)
        if layout:
            layout.write(rows, path, column)
        else:
            rows.write.partitionBy(column).parquet(path)
        return PartitionedFiles(
            Folder(self.spark, path), column, _schema_ddl(rows.drop(column))
        )

    def publish(
        self,
        replaced: Mapping[str, Content] | None = None,
        appended: Mapping[str, Content] | None = None,
        *,
        last_ids: Mapping[str, int] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Stage all given tables, then commit them atomically.

        Concurrent commits are allowed unless they change this job's dependencies or erase a student, which
        raises :class:`PublishConflict`. A replaced table keeps its layout. Replacing a table with its own
        files leaves it unchanged but includes it in conflict detection.
        """
        replaced, appended, last_ids, metadata = (
            replaced or {},
            appended or {},
            last_ids or {},
            progress or {},
        )
        writes = {
            name: partial(self.stage, name, content)
            for name, content in {**replaced, **appended}.items()
        }
        writes |= {
            name: partial(writes[name], layout=self.layout(name)) for name in replaced
        }
        staged = dict(zip(writes, run_concurrently(self.spark, writes.values())))
        commit_id = generate_unique_name()
        for name, files in staged.items():
            if name not in self or files != self.files(name):
                last_id = last_ids.get(name, files.last_id)
                staged[name] = replace(
                    files, last_id=last_id, generation=commit_id, revision=commit_id
                )

        get_state = partial(
            self._relied_on, replaced, appended, last_ids, ERASURE_MARKER in metadata
        )
        expected = get_state()
        while self._input_was_erased() or not self._add_version(
            self._changed_by(staged, appended), metadata
        ):
            self.refresh()
            if conflicts := [
                name
                for name, actual in get_state().items()
                if expected.get(name) != actual
            ]:
                raise PublishConflict(
                    f"another job changed {', '.join(conflicts)} in {self.path}"
                )

    def _input_was_erased(self) -> bool:
        latest = self._inherited.latest_in(self._input_versions)
        return latest.progress.get(ERASURE_MARKER) != self._inherited.progress.get(
            ERASURE_MARKER
        )

    def _relied_on(
        self, replaced: Mapping, appended: Mapping, last_ids: Mapping, is_erasure: bool
    ) -> dict:
        """Return the erasure markers and table versions that must be unchanged for a commit to succeed.

        Tables that the commit replaces or allocates ids in must not have changed. If it changes records, the
        record tables it read must have had no deletes or updates. If it replaces records, they must have had
        no inserts either, since a new row could reference one being deleted. If it erases students, no table
        with a ``student_id`` column may have been changed or created.
        """
        read_set = [name for name in _RECORD_TABLE_NAMES if name in self._consulted]
        unchanged = [
            *replaced,
            *last_ids,
            *[PUBLICATION_UPDATES] * ("grades" in replaced),
        ]
        unchanged += read_set if replaced.keys() & set(_RECORD_TABLE_NAMES) else []
        unchanged += self.naming_students() if is_erasure else []
        append_only = read_set if appended.keys() & set(_RECORD_TABLE_NAMES) else []
        published = self._listed()
        empty_files = TableFiles([], "")
        return {
            ERASURE_MARKER: [
                version.progress.get(ERASURE_MARKER)
                for version in (self._inherited, self._version)
            ],
            **{
                name: published.get(name, empty_files).generation
                for name in append_only
            },
            **{name: published.get(name, empty_files).revision for name in unchanged},
        }

    def _changed_by(
        self, staged: Mapping[str, TableFiles], appended: Mapping
    ) -> dict[str, TableFiles]:
        changed = dict(staged)
        for name in (name for name in appended if name in self):
            existing, added = self.files(name), staged[name]
            changed[name] = replace(
                added,
                paths=existing.paths + added.paths,
                generation=existing.generation,
            )
        if "grades" in staged.keys() - appended.keys() and self._paths(
            PUBLICATION_UPDATES
        ):
            changed.setdefault(
                PUBLICATION_UPDATES, replace(self.files(PUBLICATION_UPDATES), paths=[])
            )
        return changed

    def _paths(self, name: str) -> list[str]:
        return self.files(name).paths if name in self else []

    def _add_version(
        self, changed: dict[str, TableFiles], progress: Mapping[str, Any]
    ) -> bool:
        tables = self._version.tables
        if changed.keys() & set(_RECORD_TABLE_NAMES):
            tables = {
                name: self.files(name) for name in RECORD_TABLES if name in self
            } | self._listed()
        version = _Version(
            self.version + 1, tables | changed, {**self.progress, **progress}
        )
        if not version.add_to(self._versions):
            return False
        self._version = version
        return True

    def small_folders_from(self, name: str) -> int | None:
        """Return the index of the first folder to compact, or None if no compaction is needed.

        An older folder is included only if it is at most twice the combined size of the newer ones. Each row
        is therefore rewritten a logarithmic number of times, and most of a large table almost never.
        Range-partitioned folders are excluded.
        """
        paths = self.files(name).paths
        num_partitioned = len(get_range_partitioned_folders(paths))
        if len(paths) - num_partitioned <= MAX_PARTS:
            return None
        first = len(paths) - 1
        total_size = Folder(self.spark, paths[-1]).size()
        while (
            first > num_partitioned
            and (size := Folder(self.spark, paths[first - 1]).size()) <= 2 * total_size
        ):
            first, total_size = first - 1, total_size + size
        return first if first < len(paths) - 1 else None

    def merge_folders(
        self,
        name: str,
        first: int,
        compact: Callable[[DataFrame], DataFrame] = lambda rows: rows.hint("rebalance"),
    ) -> None:
        """Compact a table's folders from index ``first`` onward into one. Never conflicts with other jobs."""
        old_paths = self.files(name).paths[first:]
        new_paths = self.stage(
            name, compact(self.read(replace(self.files(name), paths=old_paths)))
        ).paths
        while (files := self.files(name)).paths[
            first : first + len(old_paths)
        ] == old_paths:
            paths = (
                files.paths[:first] + new_paths + files.paths[first + len(old_paths) :]
            )
            if self._add_version({name: replace(files, paths=paths)}, {}):
                return
            self.refresh()

    def save(self, name: str, content: Content) -> DataFrame:
        """Publish one table and read it back."""
        self.publish({name: content})
        return self[name]


def open_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> Store:
    """Configure the session and open a job's store. Without ``store_dir``, results go to a new store."""
    apply_defaults(spark, JOB_SETTINGS)
    return Store(
        spark,
        data_dir,
        store_dir
        or f"{get_shared_folder(spark)}/rollvault-store-{generate_unique_name()}",
    )
