"""Copy-on-write table edits that rewrite only the folders containing affected rows."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.operators.edits import Edit, apply_edits
from rollvault.operators.joins import union_all
from rollvault.session import run_concurrently
from rollvault.sources.folders import enclosing, decode_file_path
from rollvault.sources.layout import (
    Layout,
    prune_folders,
    get_range_partitioned_folders,
)
from rollvault.sources.schemas import TABLES
from rollvault.sources.store import PUBLICATION_UPDATES, JsonRecords, Store, TableFiles


def rewrite_all(
    store: Store, edited: Mapping[str, Sequence[Edit]]
) -> dict[str, TableFiles]:
    """Concurrently rewrite and stage the ``edited`` tables that exist in the store.

    Streamed publication updates are staged along with the grades and continue to overlay them. Updates are
    dropped only for grades whose publication status is overwritten by an edit.
    """
    edited = {name: edits for name, edits in edited.items() if name in store}
    if "grades" in edited and PUBLICATION_UPDATES in store:
        publication_deletes = [
            Edit(edit.keys)
            for edit in edited["grades"]
            if "is_published" in edit.columns
        ]
        edited[PUBLICATION_UPDATES] = [
            *edited.get(PUBLICATION_UPDATES, []),
            *publication_deletes,
        ]
    staged_files = run_concurrently(
        store.spark, [partial(rewrite, store, *item) for item in edited.items()]
    )
    return dict(zip(edited, staged_files))


def rewrite(store: Store, name: str, edits: Sequence[Edit]) -> TableFiles:
    """Apply ``edits`` to a table and stage the result. Return the current files if no rows are affected."""
    files = store.files(name)
    affected_paths = _find_affected_folders(store, name, edits) if edits else []
    if not affected_paths:
        return files
    range_paths = (
        [] if files.base_path else get_range_partitioned_folders(affected_paths)
    )
    paths = files.paths
    for folders, layout in (
        (range_paths, Layout.of(name, paths)),
        (affected_paths[len(range_paths) :], None),
    ):
        if not folders:
            continue
        df = store.read(replace(files, paths=folders))
        df = (
            apply_edits(df, edits)
            if name in TABLES
            else _apply_edits_preserving_order(df, edits)
        )
        content = (
            JsonRecords(df, layout, files.gzipped)
            if files.file_format == "json"
            else df
        )
        insert_index, replaced_paths = paths.index(folders[0]), set(folders)
        trailing_paths = [
            path for path in paths[insert_index:] if path not in replaced_paths
        ]
        paths = (
            paths[:insert_index]
            + store.stage(name, content, layout=layout).paths
            + trailing_paths
        )
    return TableFiles(paths, files.schema, files.file_format, gzipped=files.gzipped)


def _find_affected_folders(store: Store, name: str, edits: Sequence[Edit]) -> list[str]:
    """Return the folders with rows matching ``edits``, scanning only key columns after partition pruning."""
    files = store.files(name)

    def find_matching_rows(edit: Edit) -> DataFrame:
        paths = (
            files.paths
            if files.base_path
            else prune_folders(name, files.paths, edit.keys)
        )
        return edit.touched(
            store.read(replace(files, paths=paths)).select(
                edit.key, "_metadata.file_path"
            )
        )

    matched_files_df = union_all(
        find_matching_rows(edit).select("file_path") for edit in edits
    )
    if len(files.paths) <= 1 or files.base_path:
        return [] if matched_files_df.isEmpty() else files.paths
    by_folder = matched_files_df.distinct().groupBy(
        F.regexp_replace("file_path", "[^/]*$", "")
    )
    sample_files = by_folder.agg(
        decode_file_path(F.max("file_path")).alias("file")
    ).collect()
    ancestor_sets = [enclosing(row.file) for row in sample_files]
    table_paths = set(files.paths)
    if any(table_paths.isdisjoint(ancestors) for ancestors in ancestor_sets):
        raise OSError(f"a file of {name} lies in none of its folders")
    affected_paths = set().union(*ancestor_sets)
    return [path for path in files.paths if path in affected_paths]


def _apply_edits_preserving_order(df: DataFrame, edits: Sequence[Edit]) -> DataFrame:
    """Apply ``edits`` to an extract, preserving row order within each file.

    If all edits are small, they are broadcast to avoid a shuffle. Otherwise the rows are re-sorted afterwards.
    """
    if all(edit.is_small for edit in edits):
        return apply_edits(df, [Edit(F.broadcast(edit.changes)) for edit in edits])
    input_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = df.withColumns(
        {"_split": input_split, "_row": F.monotonically_increasing_id()}
    )
    sorted_df = (
        apply_edits(indexed_df, edits)
        .repartition("_split")
        .sortWithinPartitions("_split", "_row")
    )
    return sorted_df.select(df.columns)
