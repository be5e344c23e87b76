"""Test that lexical search with candidate pruning matches exhaustive BM25 scoring."""

import math
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from rollvault.llm import lexical_search, queries, signatures
from rollvault.llm.frames import read_table
from rollvault.llm.lexical_search import search
from rollvault.llm.signatures import build_index
from rollvault.llm.stored_index import read_index, write_segment
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_matches_sql,
    documents,
    normalize_texts_by_id,
    sample_dir,
)
from tests.support.tables import assert_rows


def extract_terms(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())


def reference_scores(rows, query_rows):
    term_freqs = {
        doc_id: Counter(extract_terms(text))
        for doc_id, text in normalize_texts_by_id(rows).items()
        if extract_terms(text)
    }
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)
    num_docs = len(term_freqs)
    total_terms = sum(tf.total() for tf in term_freqs.values())
    idf = {
        t: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))
        for t, doc_freq in doc_freqs.items()
    }

    def score(terms, tf):
        norm = 75 + 25 * tf.total() * num_docs // total_terms
        return sum(
            idf[t] * (10**9 * tf[t] // (1000 * tf[t] + 12 * norm))
            for t in terms
            if t in tf
        )

    return {
        query_id: {doc_id: score(terms, tf) for doc_id, tf in term_freqs.items()}
        for query_id, terms in (
            (query_id, extract_terms(text))
            for query_id, text in normalize_texts_by_id(query_rows).items()
        )
    }


def reference_top_k(rows, query_rows, k):
    return [
        (query_id, rank, doc_id, scores[doc_id])
        for query_id, scores in reference_scores(rows, query_rows).items()
        for rank, doc_id in enumerate(
            sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k], 1
        )
        if scores[doc_id] > 0
    ]


def make_queries_df(spark, rows):
    return documents(spark, rows, "query_id long, text string")


@pytest.fixture(scope="module")
def corpus():
    """Return texts of varying length (a third are duplicates) and short, long, repetitive and edge-case queries."""
    generator = TextGenerator(7)
    texts = [generator.text(generator.choice([1, 3, 20, 80, 400])) for _ in range(200)]
    texts += [generator.sentences(3)] * 100 + [
        generator.text(60_000),
        "ka " * 5000,
        "Ka-LO, né NÉ_mi 42\x7fx",
    ]
    query_texts = [generator.text(generator.choice([1, 5, 40])) for _ in range(12)]
    query_texts += [
        texts[250],
        generator.text(3000),
        "ka ka ka KA lo",
        "NÉ 42",
        "unheard",
        "?!",
    ]
    return [*enumerate(texts), *EDGE_CASE_TEXTS], [
        *enumerate(query_texts),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize("k", [1, 7, 1000])
def test_top_k_matches_full_scan(spark, corpus, k):
    rows, query_rows = corpus
    assert_rows(
        search(
            build_index(documents(spark, rows)), make_queries_df(spark, query_rows), k
        ),
        reference_top_k(*corpus, k),
    )


def test_top_k_is_unaffected_by_signature_collisions_query_groups_and_shuffle_join(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(signatures, "_BITS_PER_KEY", 1)
    monkeypatch.setattr(signatures, "_BLOCK_DOCUMENTS", 9)
    monkeypatch.setattr(lexical_search, "TERMS_PER_GROUP", 400)
    monkeypatch.setattr(lexical_search, "MAX_BROADCAST_PAIRS", 0)
    rows, query_rows = corpus
    assert_rows(
        search(
            build_index(documents(spark, rows)), make_queries_df(spark, query_rows), 5
        ),
        reference_top_k(*corpus, 5),
    )


def test_stored_segments_match_single_index_ranking(spark, corpus, tmp_path):
    rows, query_rows = corpus
    segments = {
        f"{tmp_path}/{i}": segment_rows
        for i, segment_rows in enumerate([rows[:250], [], rows[250:]])
    }
    for path, segment_rows in segments.items():
        write_segment(documents(spark, segment_rows), path)
    assert_rows(
        search(
            read_index(spark, list(segments)), make_queries_df(spark, query_rows), 7
        ),
        reference_top_k(*corpus, 7),
    )


def test_rejects_overwrites_duplicate_documents_and_incomplete_segments(
    spark, tmp_path
):
    docs = documents(spark, [(1, "a word")])
    paths = [f"{tmp_path}/first", f"{tmp_path}/second"]
    for path in paths:
        write_segment(docs, path)
    with pytest.raises(AnalysisException, match="already exists"):
        write_segment(docs, paths[0])
    with pytest.raises(ValueError, match="document 1 is in several"):
        read_index(spark, paths)
    (tmp_path / "stopped" / "totals" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="not written to its end"):
        read_index(spark, [paths[0], f"{tmp_path}/stopped"])


def test_upper_bounds_never_underestimate_scores(spark, corpus):
    index = build_index(documents(spark, corpus[0]))
    scores = reference_scores(*corpus)
    (group,) = lexical_search._iter_query_groups(
        index, make_queries_df(spark, corpus[1])
    )
    bounds = lexical_search._select_pairs_by_bound(
        index, group, lambda bounds: bounds >= 0
    ).collect()
    assert len(bounds) == len(group.ids) * index.documents
    assert all(bound >= scores[query_id][doc_id] for query_id, doc_id, bound in bounds)


def test_upper_bounds_prune_most_sample_documents(spark):
    index = build_index(read_table(spark, sample_dir(), "documents"))
    queries_df = read_table(spark, sample_dir(), "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    (group,) = lexical_search._iter_query_groups(index, queries_df)
    assert lexical_search._find_candidates(
        index, group, 5
    ).count() < 0.02 * index.documents * len(group.ids)


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], [(1, "word")]), ([(1, None), (2, "?")], [(1, "word")]), ([(1, "word")], [])],
)
def test_empty_index_or_queries_return_no_results(spark, rows, asked):
    result = search(
        build_index(documents(spark, rows)), make_queries_df(spark, asked), 3
    )
    assert (
        result.columns == ["query_id", "rank", "doc_id", "score"] and result.isEmpty()
    )


def test_term_in_every_document_has_zero_idf(spark):
    docs = spark.range(1200).selectExpr(
        "id AS doc_id", "if(id = 7, 'usual rare', 'usual') AS text"
    )
    result = search(
        build_index(docs), make_queries_df(spark, [(1, "usual"), (2, "usual rare")]), 3
    )
    assert_rows(result.drop("score"), [(2, 1, 7)])


def test_query_matches_reference_sql(spark):
    assert_matches_sql(
        queries.ranked_lexical_search(spark, sample_dir()), "ranked_lexical_search"
    )
