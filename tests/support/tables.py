"""Helpers for reading and writing test tables as Python rows and comparing results with expected rows."""

import re
from collections import Counter, defaultdict, namedtuple
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from rollvault.sources.schemas import LOGS, TABLES
from tests.support.cipher import grade_of

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

ENCRYPTED_TABLES = ("student", "users", "grades")

# A row type for each table. Omitted columns default to null.
ROW_TYPES = {
    name: namedtuple(
        name,
        [field.name for field in table.fields],
        defaults=[None] * len(table.fields),
    )
    for name, table in TABLES.items()
}


def write_table(path, name, rows):
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.data_type]) for field in TABLES[name].fields]
    )
    pq.write_table(
        pa.Table.from_pylist([ROW_TYPES[name](*row)._asdict() for row in rows], schema),
        path,
    )


class Dataset:
    """A folder of Parquet tables. ``data.student`` is a list of rows; log tables are deduplicated by ID."""

    def __init__(self, folder):
        self.path = str(folder)

    @classmethod
    def write(cls, folder, tables):
        """Write ``tables`` as Parquet, skipping any whose value is None."""
        for name, rows in tables.items():
            if rows is not None:
                write_table(Path(folder) / f"{name}.parquet", name, rows)
        return cls(folder)

    def delivered(self, name):
        """Return a table's raw rows in file order, without deduplication."""
        return [
            ROW_TYPES[name](**row)
            for row in pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        ]

    def __getattr__(self, name):
        if name not in TABLES:
            raise AttributeError(name)
        rows = self.delivered(name)
        setattr(
            self,
            name,
            (
                sorted(index_by_id(rows).values(), key=lambda row: row[0])
                if name in LOGS
                else rows
            ),
        )
        return getattr(self, name)

    def query(self, sql):
        """Run a SQL query over the tables in DuckDB and return the column names and rows."""
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{self.path}/{name}.parquet'"
                )
            result = connection.sql(sql)
            return list(result.columns), result.fetchall()


def index_by_id(rows):
    return {row[0]: row for row in rows}


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pair_of(row):
    return row.student_id, row.course_id


def trim(text):
    """Trim Unicode whitespace, keeping the four separator control characters that Python would also strip."""
    return text and re.sub(r"\A[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text)


def normal(text):
    return (trim(text) or "").lower() or None


def within_clearance(level, clearance):
    return level is not None and clearance is not None and level <= clearance


def encrypted_values(data):
    for table in ENCRYPTED_TABLES:
        for row in getattr(data, table):
            for column, value in row._asdict().items():
                if column.endswith("_encrypted"):
                    yield table, column, row, value


def readable_grade_values(grades):
    return [value for value in map(grade_of, grades) if value is not None]


def average(grades):
    values = readable_grade_values(grades)
    return (
        (sum(values) / len(values)).quantize(Decimal("0.000001"), ROUND_HALF_UP)
        if values
        else None
    )


def assert_rows(actual, expected):
    """Assert that the rows match, ignoring order but counting duplicates. Either input may be a DataFrame."""
    actual_counts, expected_counts = (
        Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
        for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
        )
