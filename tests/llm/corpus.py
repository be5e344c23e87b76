"""Small synthetic test corpora generated from random syllables."""

import os
import random
import re
from importlib import resources
from pathlib import Path

import duckdb

from tests.support.tables import assert_rows

# A null id, a duplicate row, an id with conflicting texts, and texts without words.
EDGE_CASE_TEXTS = [
    (None, "no id"),
    (9001, "twice"),
    (9001, "twice"),
    (9002, "a text"),
    (9002, "b text"),
]
EDGE_CASE_TEXTS += [(9003, None), (9004, ""), (9005, " \t\n"), (-9006, "é 😀 \x00")]

# Column names that the operators also use, for detecting name collisions.
CONFLICTING_COLUMNS = [
    "key",
    "count",
    "start",
    "end",
    "size",
    "words",
    "rank",
    "row",
    "score",
    "removed",
    "n_words",
    "a.b",
]
CONFLICTING_COLUMNS += [
    "kept",
    "failures",
    "token_ids",
    "lang_pred",
    "runs",
    "collapsed",
    "decoded",
    "part",
    "position",
]


class TextGenerator(random.Random):
    """Generate random words, sentences and near-duplicate texts."""

    def words(
        self,
        count,
        syllables=("ka", "lo", "mi", "né", "su", "ty", "ro", "be", "za", "wu"),
    ):
        return [
            "".join(self.choices(syllables, k=self.randint(1, 4))) for _ in range(count)
        ]

    def text(self, count, **options):
        return " ".join(self.words(count, **options))

    def sentences(self, count):
        return " ".join(f"{self.text(10).capitalize()}." for _ in range(count))

    def edited(self, text, num_edits):
        words = text.split(" ")
        for pos in self.sample(range(len(words)), num_edits):
            words[pos] = f"x{self.getrandbits(32)}"
        return " ".join(words)


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from ``rows``, adding any ``CONFLICTING_COLUMNS`` not already in the schema."""
    rows = spark.createDataFrame(rows, schema).coalesce(3)
    return rows.selectExpr(
        "*",
        *(
            f"'clash' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in rows.columns
        ),
    )


def normalize_texts_by_id(rows):
    """Map ids to texts as the operators do: drop null ids, keep the max text per id, treat null text as empty."""
    return dict(sorted((row[0], row[1] or "") for row in rows if row[0] is not None))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sample_dir(name="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def query_sample_tables(sql):
    """Run ``sql`` against the sample tables in DuckDB and return the column names and rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings", "pages", "labels", "benchmark"):
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir()}/{table}.parquet'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result, query_name):
    columns, expected = query_sample_tables(
        (resources.files("rollvault.llm") / "sql" / f"{query_name}.sql").read_text()
    )
    assert expected and result.columns[: len(columns)] == columns
    assert_rows(result.select(columns), expected)
