"""Distributed suffix sorting of many texts with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

Two of every three positions are sampled. Their symbol triples are ranked, and the ranks form shorter texts
whose suffixes are sorted recursively. Any two suffixes reach sampled positions within two symbols, which is
enough to merge in the unsampled suffixes. Every step shuffles one row per symbol.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.llm.frames import materialize_and_clean_up, write_stage
from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import number_rows, running

# A suffix is identified by its ``position`` in a ``text_id``. Each recursion level splits a text's samples into
# two subsequences, identified by ``lane``.
_SUFFIX_COLUMNS = ["text_id", "lane", "position"]
_TRIPLE_COLUMNS = ["symbol", "symbol1", "symbol2"]


def rank_suffixes(symbols: DataFrame, depth: int) -> DataFrame:
    """Return the suffix ``rank`` for each ``text_id`` and ``position``, comparing the first ``depth`` symbols.

    Positions must be contiguous from 0, each with a positive ``symbol``. Suffixes that share their first
    ``depth`` symbols are ranked next to each other, in arbitrary order.
    """
    return _compute_suffix_ranks(symbols.withColumn("lane", F.lit(0)), depth).drop(
        "lane"
    )


def _compute_suffix_ranks(symbols: DataFrame, depth: int) -> DataFrame:
    def compute_ranks() -> DataFrame:
        triples = write_stage(_with_lead_values(symbols, "symbol"))
        if depth <= len(_TRIPLE_COLUMNS):
            return _rank_triples(triples)
        sample = _rank_triples(triples.where("position % 3 != 0"))
        reduced_texts = sample.selectExpr(
            "text_id", "2 * lane + position % 3 - 1", "position div 3", "rank"
        )
        reduced_ranks = _compute_suffix_ranks(
            reduced_texts.toDF(*_SUFFIX_COLUMNS, "symbol"), ceil(depth / 3)
        )
        ranks = reduced_ranks.selectExpr(
            "text_id", "lane div 2", "3 * position + lane % 2 + 1", "rank"
        )
        return _merge_suffix_ranks(
            _with_lead_values(
                triples.join(
                    ranks.toDF(*_SUFFIX_COLUMNS, "rank"), _SUFFIX_COLUMNS, "left"
                ),
                "rank",
            )
        )

    return materialize_and_clean_up(symbols.sparkSession, compute_ranks)


def _with_lead_values(df: DataFrame, column: str) -> DataFrame:
    """Add the next two values of ``column``, defaulting to 0 past the end of the text."""
    window = Window.partitionBy("text_id", "lane").orderBy("position")
    return df.withColumns(
        {
            f"{column}{offset}": F.lead(column, offset, 0).over(window)
            for offset in (1, 2)
        }
    )


def _rank_triples(triples: DataFrame) -> DataFrame:
    triple_ranks = number_rows(
        triples.select(_TRIPLE_COLUMNS).distinct(), _TRIPLE_COLUMNS, "rank"
    ).rows
    return skew_join(triples, triple_ranks, _TRIPLE_COLUMNS, "inner").select(
        *_SUFFIX_COLUMNS, "rank"
    )


def _merge_suffix_ranks(suffixes: DataFrame) -> DataFrame:
    """Compute global ranks by sorting each residue class modulo 3 together with the next on a shared key.

    Each suffix appears in two sort groups: as a primary entry (``hosts = 1``) in one and a secondary entry in
    the other. Its rank is 1 plus all entries before its primary entry plus the primaries before its secondary one.
    """
    sort_keys = [
        ("symbol", "rank1", "symbol"),
        ("rank", "symbol", "symbol"),
        ("symbol", "symbol1", "rank2"),
    ]

    def build_sort_entry(sort_group: Column, is_primary: int) -> Column:
        key_columns = [
            F.array(*columns)[sort_group].alias(f"key{i}")
            for i, columns in enumerate(zip(*sort_keys))
        ]
        return F.struct(
            sort_group.alias("sort"), F.lit(is_primary).alias("hosts"), *key_columns
        )

    position = F.col("position")
    entry_columns = F.inline(
        F.array(
            build_sort_entry(position % 3, 1), build_sort_entry((position + 2) % 3, 0)
        )
    )
    entries = write_stage(suffixes.select(*_SUFFIX_COLUMNS, entry_columns))
    totals = {"all": F.lit(1), "host": F.col("hosts")}
    running_counts = running(
        entries, ["sort"], ["key0", "key1", "key2", *_SUFFIX_COLUMNS], totals=totals
    )
    return running_counts.groupBy(_SUFFIX_COLUMNS).agg(
        F.expr("1 + sum(if(hosts = 1, `all`, host))").alias("rank")
    )
