"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollvault.llm import arrays, components, jaccard, queries
from rollvault.llm.jaccard import SimilarityConfig
from rollvault.llm.shingles import compute_prefix_signatures
from rollvault.operators import tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_matches_sql,
    documents,
    normalize_texts_by_id,
    sample_dir,
)
from tests.support.tables import assert_rows


def shingle_sets(rows, width):
    words_by_id = {
        doc_id: text.encode().lower().split()
        for doc_id, text in normalize_texts_by_id(rows).items()
    }
    return {
        doc_id: frozenset(
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width + 1, bool(words)))
        )
        for doc_id, words in words_by_id.items()
    }


def links_of(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(sets, 2)
        if 0 < len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def groups_by_brute_force(rows, config):
    sets = shingle_sets(rows, config.shingle_words)
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right in links_of(sets, config.share):
        if groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(shingles), min(groups[doc_id]))
        for doc_id, shingles in sets.items()
    ]


def make_near_duplicates(seed):
    """Generate groups near the similarity threshold, a chain of small edits, exact duplicates and very short texts."""
    generator = TextGenerator(seed)
    texts = ["one", "ONE", "one two", "One\ttwo ", "É", "é", generator.text(30_000)]
    for num_words, num_copies in ((12, 6), (60, 25), (200, 40), (3000, 6)):
        original = generator.text(num_words)
        texts += [
            generator.edited(original, generator.randint(0, 1 + num_words // 40))
            for _ in range(num_copies)
        ]
    texts.append(generator.text(150))
    for _ in range(12):
        texts.append(generator.edited(texts[-1], 2))
    generator.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "share", [Fraction(3, 10), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_similar_sets_always_share_a_signature(share):
    generator, sets = TextGenerator(0), {}
    for size in (1, 2, 5, 9, 16, 31, 33, 64, 130):
        for _ in range(25):
            base_tokens = generator.sample(
                range(size), size - generator.randint(0, size // 5)
            )
            sets[len(sets)] = frozenset(
                [
                    *base_tokens,
                    *generator.sample(range(1000), generator.randint(0, size // 8)),
                ]
            )
    counts = Counter(token for token_set in sets.values() for token in token_set)

    def compute_signatures(token_set):
        shared = sorted(
            (counts[token], token) for token in token_set if counts[token] > 1
        )
        frequencies, tokens = np.array(shared).T
        return set(
            compute_prefix_signatures(
                len(token_set), arrays.mix64(tokens), frequencies, share, (3, 40)
            )
        )

    signatures = {
        set_id: compute_signatures(token_set) for set_id, token_set in sets.items()
    }
    links = links_of(sets, share)
    assert links and all(signatures[left] & signatures[right] for left, right in links)


def test_frequent_tokens_are_combined_into_bounded_number_of_signatures():
    tokens = arrays.mix64(np.arange(20_000)).view(np.int64)
    signatures = compute_prefix_signatures(
        len(tokens), tokens, np.full(len(tokens), 10**6), Fraction(4, 5), (32, 1024)
    )
    assert not np.isin(signatures, tokens).any()
    assert len(signatures) < 3 * len(tokens)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(4, 0.85, (2, 8)),
        SimilarityConfig(2, 0.5, (1, 1)),
    ],
)
def test_groups_match_brute_force_connected_components(spark, similarity):
    rows = make_near_duplicates(similarity.shingle_words)
    groups = jaccard.find_near_duplicate_groups(documents(spark, rows), similarity)
    assert_rows(groups, groups_by_brute_force(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rows = make_near_duplicates(7)
    config = SimilarityConfig(class_limits=(2, 8))
    sets = shingle_sets(rows, 5)
    min_ids = {
        shingles: doc_id for doc_id, shingles in reversed(sets.items()) if shingles
    }
    members, links = jaccard.find_similar_pairs(documents(spark, rows), config)
    assert_rows(
        members,
        [
            (doc_id, len(shingles), min_ids.get(shingles, doc_id))
            for doc_id, shingles in sets.items()
        ],
    )
    distinct_sets = {doc_id: sets[doc_id] for doc_id in sorted(min_ids.values())}
    assert_rows(links.drop("jaccard"), links_of(distinct_sets, config.share))


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    deduplicated = jaccard.drop_near_duplicates(
        documents(spark, rows), SimilarityConfig(1, 0.85)
    )
    assert_rows(deduplicated.select("doc_id", "key"), [(1, "clash"), (3, "clash")])


def test_verification_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    original_verify, pair_counts = jaccard._verify, []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_verify(pairs, *args),
    )
    generator = TextGenerator(3)
    original = generator.text(200)
    rows = [(doc_id, generator.edited(original, 1)) for doc_id in range(1500)]
    assert_rows(
        jaccard.find_near_duplicate_groups(documents(spark, rows))
        .select("component_id")
        .distinct(),
        [(0,)],
    )
    assert sum(pair_counts) < 2 * len(rows)


@pytest.mark.parametrize("links_per_task", [100, 1000])
def test_connected_components_match_for_single_and_multiple_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    path = TextGenerator(4).sample(range(300), 300)
    star = range(1000, 1050)
    links = spark.createDataFrame(
        [*pairwise(path), *((1049, node) for node in star[:-1])], "a long, b long"
    )
    assert_rows(
        components.find_connected_components(links),
        [(node, 0) for node in path] + [(node, 1000) for node in star],
    )


def test_empty_table_has_no_groups(spark):
    assert jaccard.find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        queries.ngram_jaccard_join(spark, sample_dir()), "ngram_jaccard_join"
    )


def test_join_partition_size_is_bounded_for_templated_texts(spark, monkeypatch):
    def spy_tiled_join(*args):
        pairs = tiles.tiled_join(*args)
        partition_sizes.extend(
            row["count"]
            for row in pairs.groupBy(F.spark_partition_id()).count().collect()
        )
        return pairs

    generator, partition_sizes = TextGenerator(9), []
    template = [
        f"{word}{pos}" if pos % 25 else "{}"
        for pos, word in enumerate(generator.words(300), 12)
    ]
    rows = [
        (n, " ".join(template).format(*generator.choices("uvwx", k=12)))
        for n in range(300)
    ]
    monkeypatch.setattr(jaccard, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(tiles, "TILE_SIDE", 32)
    config = SimilarityConfig(4, 0.85)
    groups = jaccard.find_near_duplicate_groups(documents(spark, rows), config)
    assert_rows(groups, groups_by_brute_force(rows, config))
    assert (
        max(partition_sizes)
        < 3 * tiles.TILES_PER_TASK * 32**2
        < sum(partition_sizes) / 5
    )
