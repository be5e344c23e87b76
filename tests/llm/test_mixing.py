"""Tests that source mixing meets its targets, respects the epoch limit and is deterministic."""

from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from rollvault.llm import mixing, queries
from rollvault.operators.ordering import HOT_GROUP_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    normalize_texts_by_id,
    sample_dir,
    query_sample_tables,
    split_words,
)
from tests.support.tables import assert_rows, group_by

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"large": 1.0, "small": 5.0, None: 2.0, "": 1.0, "unwanted": 0.0}
RECIPE = mixing.MixConfig(volume=1.2, block_words=16, shard_blocks=100)


def reference_targets(sizes, weights, volume):
    targets, active_sources = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights.get(source)
    }
    while active_sources:
        remaining = volume * sum(sizes.values()) - sum(
            targets[source] for source in sizes if source not in active_sources
        )
        shares = {
            source: remaining * weights[source] / sum(map(weights.get, active_sources))
            for source in active_sources
        }
        targets |= {
            source: min(share, 2 * sizes[source]) for source, share in shares.items()
        }
        capped_sources = {
            source for source, share in shares.items() if share > 2 * sizes[source]
        }
        active_sources = active_sources - capped_sources if capped_sources else set()
    return targets


def assert_meets_targets(actual, rows, weights, volume):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes, weights, volume)
    assert_rows(
        [(row.doc_id, row.size) for row in actual],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    for source, source_rows in group_by(actual, lambda row: row.source).items():
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            targets[source], abs=0.501
        )
    assert all(0 <= row.taken <= 2 * row.size for row in actual)


def build_mix_plan(spark, rows, config=RECIPE):
    weights_df = spark.createDataFrame(
        list(WEIGHTS.items()), "source string, weight double"
    )
    return mixing.plan_mix(documents(spark, rows, SCHEMA), weights_df, config)


@pytest.fixture(scope="module")
def rows():
    """Return documents in which each word encodes its document ID and position."""
    generator = TextGenerator(0)
    sources = generator.choices([*WEIGHTS, "unlisted"], [20, 1, 6, 12, 1, 1], k=200)
    sizes = [3000, 0, *(generator.randint(1, 90) for _ in sources[2:])]
    return [
        (n, " ".join(f"{n}.{position}" for position in range(sizes[n])), source)
        for n, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return build_mix_plan(spark, rows)


def test_each_source_meets_its_target(mix, rows):
    assert_meets_targets(mix.documents.collect(), rows, WEIGHTS, RECIPE.volume)


def test_blocks_and_documents_match_planned_word_counts(spark, mix, rows):
    docs_df = documents(spark, rows, SCHEMA)
    blocks = mixing.build_mixed_blocks(docs_df, mix).collect()
    block_word_counts = Counter(
        word.strip() for block in blocks for word in block.words
    )
    mixed_df = mixing.build_mixed_documents(docs_df, mix)
    assert mixed_df.columns == docs_df.columns
    assert (
        Counter(word for row in mixed_df.collect() for word in row.text.split())
        == block_word_counts
    )

    words_per_doc = Counter(
        int(word.partition(".")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter(
        dict(mix.documents.select("doc_id", "taken").collect())
    )
    assert sum(len(block.words) != RECIPE.block_words for block in blocks) <= 2 * len(
        WEIGHTS
    )
    for source_rows in group_by(rows, lambda row: row[2]).values():
        epochs = {
            block_word_counts[word]
            for _, text, _ in source_rows
            for word in text.split()
        }
        assert max(epochs) <= min(min(epochs) + 1, 2)


def test_mixed_rows_contain_contiguous_words_in_slot_order(spark):
    rows = [
        (n, " ".join(f"{n}.{position}" for position in range(400)), "a")
        for n in range(6)
    ]
    docs_df = documents(spark, rows, SCHEMA)
    weights_df = spark.sql("SELECT 'a' AS source, 1 AS weight")
    mix = mixing.plan_mix(
        docs_df,
        weights_df,
        mixing.MixConfig(volume=0.5, block_words=32, shard_blocks=8),
    )
    blocks = sorted(
        mixing.build_mixed_blocks(docs_df, mix).collect(),
        key=lambda block: (block.shard, block.slot),
    )
    sampled_words = [word.strip() for block in blocks for word in block.words]

    mixed_rows = mixing.build_mixed_documents(docs_df, mix).collect()
    assert len(rows) < len(mixed_rows) < len(blocks)
    assert all(row.text in rows[row.doc_id][1] for row in mixed_rows)
    start_positions = [sampled_words.index(row.text.split()[0]) for row in mixed_rows]
    assert start_positions == sorted(start_positions)


def test_shards_sample_sources_randomly_in_mix_proportions(mix):
    slots = mix.pieces.select("shard", "slot", "source").distinct().collect()
    shards = group_by(slots, lambda slot: slot.shard)
    assert all(
        sorted(slot.slot for slot in group) == list(range(len(group)))
        for group in shards.values()
    )
    overall_share = sum(slot.source == "large" for slot in slots) / len(slots)
    shard_shares = [
        sum(slot.source == "large" for slot in shards[n]) / len(shards[n])
        for n in range(len(shards) - 2)
    ]
    assert len(set(shard_shares)) > 1 and all(
        abs(share - overall_share) < 0.2 for share in shard_shares
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, mix, rows, configure):
    expected = mix.pieces.collect()
    assert set(
        build_mix_plan(spark, rows, replace(RECIPE, seed=1)).pieces.collect()
    ) != set(expected)
    configure("spark.sql.shuffle.partitions", "7")
    configure(HOT_GROUP_SETTING, "3")
    assert_rows(build_mix_plan(spark, rows[::-1]).pieces, expected)


def test_permute_index_yields_permutation_for_any_size(spark):
    indices_df = spark.range(1, 70).select(
        "id", F.explode(F.sequence(F.lit(0), F.col("id") - 1)).alias("index")
    )
    actual = indices_df.select(
        "*", mixing.permute_index(F.col("index"), F.col("id"), F.lit(5)).alias("to")
    ).collect()
    assert all(
        sorted(row.to for row in group) == list(range(size))
        for size, group in group_by(actual, lambda row: row.id).items()
    )
    assert sum(row.to == row["index"] for row in actual) < len(actual) / 10


def test_handles_edge_case_rows_and_empty_input(spark):
    actual = build_mix_plan(
        spark, [(*row, None) for row in EDGE_CASE_TEXTS]
    ).documents.collect()
    assert_meets_targets(
        actual,
        [(*row, None) for row in normalize_texts_by_id(EDGE_CASE_TEXTS).items()],
        WEIGHTS,
        RECIPE.volume,
    )
    assert_rows(
        build_mix_plan(spark, [(1, None, "small")]).documents,
        [(1, "small", 0, 0, 0.0, 0)],
    )
    assert build_mix_plan(spark, []).documents.collect() == []


def test_query_assigns_weights_round_robin_in_code_point_order(spark):
    _, rows = query_sample_tables("SELECT doc_id, text, source FROM documents")
    weights = dict(zip(sorted({source for *_, source in rows}), cycle((5, 2, 1))))
    assert_meets_targets(
        queries.source_mix(spark, sample_dir()).collect(), rows, weights, 1.5
    )
    docs_df = documents(
        spark,
        [(n, "", source) for n, source in enumerate([None, "😀", "ｚ", "a", "B"])],
        SCHEMA,
    )
    assert dict(queries.assign_round_robin_weights(docs_df).collect()) == {
        "B": 5,
        "a": 2,
        "ｚ": 1,
        "😀": 5,
        None: 2,
    }
