"""Helpers for inspecting stored job output and injecting failures into running jobs."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollvault.sources.folders import Folder
from tests.support.cipher import TABLE_KEY, decrypt
from tests.support.tables import assert_rows, write_table


def opened(rows, key=TABLE_KEY):
    """Decrypt values where possible so rows can be compared, since encryption is non-deterministic."""

    def try_decrypt(value):
        plaintext = decrypt(value, key) if isinstance(value, bytes) else None
        return value if plaintext is None else plaintext

    return [tuple(map(try_decrypt, row)) for row in rows]


def assert_tables(store, portal, *names):
    """Assert that the stored tables match the reference result of applying the commands sequentially."""
    for name in names:
        parts = [
            pq.read_table(path.removeprefix("file:"))
            for path in store.files(name).paths
        ]
        stored_rows = [row.values() for part in parts for row in part.to_pylist()]
        assert_rows(opened(stored_rows), opened(portal.rows(name)))


def assert_refusals(store, results):
    success_outcomes = ("accepted", "approved", "denied", "deleted")
    expected = [
        (result.command.cmd_id, result.outcome)
        for result in results
        if result.outcome not in success_outcomes
    ]
    assert_rows(store["refused_commands"].select("cmd_id", "outcome"), expected)


def data_files(store, name):
    """Return a table's part files in row order."""
    folders = [Path(path.removeprefix("file:")) for path in store.files(name).paths]
    return [file for folder in folders for file in sorted(folder.glob("part-*"))]


def read_file_contents(file):
    """Return a file's raw bytes, followed for Parquet files by the cell values as pipe-delimited text."""
    rows = pq.ParquetFile(file).read().to_pylist() if file.suffix == ".parquet" else []
    cells = [str(value) for row in rows for value in row.values()]
    return file.read_bytes() + "|".join(["", *cells, ""]).encode()


def read_all_files(folder):
    """Recursively read and concatenate all files in a folder."""
    return b"".join(
        read_file_contents(file) for file in Path(folder).rglob("*") if file.is_file()
    )


def append_input_file(folder, table, rows):
    """Atomically add a file to a table that a streaming query may be reading."""
    source_dir = Path(folder) / f"{table}.parquet"
    source_dir.mkdir(exist_ok=True)
    write_table(source_dir / "_arriving", table, rows)
    (source_dir / "_arriving").rename(
        source_dir / f"delivery-{len(list(source_dir.iterdir()))}.parquet"
    )


@contextmanager
def _inject_failure(replacement):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", replacement)
        yield


def stopped_before_publishing(after=0):
    """Expect the wrapped job to publish ``after`` versions, then fail with files written but unpublished."""
    create_text, published = Folder.create_text, []

    def failing_create_text(folder, name, text):
        if len(published) == after:
            raise OSError("stopped by the test")
        published.append(name)
        return create_text(folder, name, text)

    return _inject_failure(failing_create_text)


def stopped_after_publishing():
    """Expect the wrapped job to fail right after publishing, before a stream can checkpoint the batch."""
    create_text = Folder.create_text

    def failing_create_text(folder, name, text):
        create_text(folder, name, text)
        raise OSError("stopped by the test")

    return _inject_failure(failing_create_text)
