"""License scanning by diagonal voting.

Each word n-gram in a document is joined to its occurrences in the templates. Each hit votes for a *diagonal*:
its document position minus its template position. An exact copy of a template puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore
merged into candidates, and each candidate is verified by collinear chaining of its votes.
"""

import re
from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.llm.frames import (
    deduplicate_by_id,
    text_or_empty,
    expand_struct,
    write_stage,
)
from rollvault.llm.license_templates import TEMPLATES, Template
from rollvault.llm.spans import merge_spans

# Matches a word in lowercased text: a run of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Number of consecutive words that must match for a hit. Shorter templates must match in full.
_SEED_WORDS = 3
# Maximum gap between merged diagonals of a fuzzy template, as a fraction of its length.
_MAX_DRIFT_RATIO = 0.25
_MAX_BROADCAST_GRAMS = 500_000


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.7
) -> DataFrame:
    """Find all template matches in each ``text`` and return ``doc_id``, ``n_words`` and ``matches``.

    A match has ``start`` and ``end`` (zero-based word offsets, end exclusive), ``label``, ``template`` (an index
    into ``templates``) and ``score``: the aligned word count divided by the template or span length, whichever
    is greater. Exact templates must score 1, and fuzzy ones at least ``min_score``. When fuzzy matches overlap,
    as notices of related licenses do, the best is kept. Ties go to the longer template, then to the later one.

    Null text is treated as empty, and long text is not truncated. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the greatest text. Other columns are ignored. Empty input yields empty output.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.lower()) for template in templates
    ]
    if not template_words or not all(template_words):
        raise ValueError("there must be a template, and every template needs a word")
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(WORD_PATTERN), 0)
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", words.alias("words")
    )
    ngram_size = min(_SEED_WORDS, *map(len, template_words))
    hits = write_stage(
        _find_ngram_hits(
            texts,
            _build_template_ngrams(docs.sparkSession, templates, template_words),
            ngram_size,
        )
    )
    # All later aggregations are within a document, so the votes only need this one shuffle.
    votes = hits.where("place IS NOT NULL").drop("n_words").repartition("doc_id")
    matches = _resolve_overlapping_matches(
        _verify_candidates(_merge_diagonals(votes), min_score)
    )
    matches_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    word_counts = hits.select("doc_id", "n_words").distinct()
    return word_counts.join(matches_by_doc, "doc_id", "left").withColumn(
        "matches", F.coalesce("matches", F.array())
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], template_words: list[list[str]]
) -> DataFrame:
    rows = [
        {
            "wording": {
                "template": template_id,
                "label": label,
                "exact": exact,
                "length": len(words),
            },
            "place": position,
            "seed": words[position : position + _SEED_WORDS],
        }
        for template_id, ((label, _, exact), words) in enumerate(
            zip(templates, template_words)
        )
        for position in range(max(1, len(words) - _SEED_WORDS + 1))
    ]
    ngrams = spark.createDataFrame(pa.Table.from_pylist(rows))
    return F.broadcast(ngrams) if len(rows) <= _MAX_BROADCAST_GRAMS else ngrams


def _find_ngram_hits(
    texts: DataFrame, template_ngrams: DataFrame, ngram_size: int
) -> DataFrame:
    """Join document and template n-grams on their hashes, then compare the words to drop false positives.

    Each document's first row is kept even without a hit to carry ``n_words``, so texts are tokenized only once.
    """
    exploded = texts.select(
        "doc_id", "words", F.posexplode_outer("words").alias("word", "first")
    )
    lookahead_cols = [f"ahead_{offset}" for offset in range(_SEED_WORDS)]
    exploded = exploded.withColumns(
        {
            name: F.get("words", F.col("word") + offset)
            for offset, name in enumerate(lookahead_cols)
        }
    )
    ngrams = exploded.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "word", *lookahead_cols
    )
    seed_cols = [F.get("seed", offset) for offset in range(_SEED_WORDS)]
    join_condition = F.xxhash64(*lookahead_cols[:ngram_size]) == F.xxhash64(
        *seed_cols[:ngram_size]
    )
    for seed_col, name in zip(seed_cols, lookahead_cols):
        join_condition &= seed_col.isNull() | (seed_col == F.col(name))
    hits = ngrams.join(template_ngrams, join_condition, "left").where(
        "place IS NOT NULL OR coalesce(word, 0) = 0"
    )
    return hits.select("doc_id", "n_words", "wording", "word", "place")


def _merge_diagonals(votes: DataFrame) -> DataFrame:
    diagonals = votes.groupBy(
        "doc_id", "wording", (F.col("word") - F.col("place")).alias("start")
    ).agg(F.collect_list(F.struct("word", "place")).alias("votes"))
    max_drift = F.when(F.col("wording.exact"), 0).otherwise(
        F.ceil(_MAX_DRIFT_RATIO * F.col("wording.length"))
    )
    bands = diagonals.withColumn("end", F.col("start") + max_drift)
    merged = merge_spans(
        bands, ["doc_id", "wording"], F.flatten(F.collect_list("votes")).alias("votes")
    )
    return merged.select("doc_id", "wording.*", "votes")


def _verify_candidates(candidates: DataFrame, min_score: float) -> DataFrame:
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_score)
    length = F.col("length")
    prefiltered = candidates.where(F.size("votes") * _SEED_WORDS >= threshold * length)
    align_udf = F.arrow_udf(_align_all, "start long, end long, aligned long")
    spans = expand_struct(
        prefiltered, align_udf("votes", F.least(length, F.lit(_SEED_WORDS)))
    )
    score = F.col("aligned") / F.greatest(length, F.col("end") - F.col("start"))
    return spans.withColumn("score", score).where(score >= threshold)


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep the best of each group of overlapping fuzzy matches. Exact matches are always kept."""
    match = F.struct("start", "end", "label", "template", "score")
    exact_match_key = F.when(F.col("exact"), F.struct("template", "start"))
    candidates = matches.withColumns({"match": match, "alone": exact_match_key})
    best_match = F.max_by(
        "match", F.struct("score", "length", "template", "start")
    ).alias("match")
    return merge_spans(
        candidates.withColumn("end", F.col("end") - 1), ["doc_id", "alone"], best_match
    )


def _align_all(votes: pa.Array, seed_words: pa.Array) -> pa.Array:
    spans = [
        _align(row_votes, seed_size)
        for row_votes, seed_size in zip(votes.to_pylist(), seed_words.to_pylist())
    ]
    return pa.array(
        spans, pa.struct(dict.fromkeys(["start", "end", "aligned"], pa.int64()))
    )


def _align(votes: list[dict[str, int]], seed_words: int) -> tuple[int, int, int]:
    """Return the start, end and aligned word count of the longest chain of votes increasing in both positions."""
    tail_positions, chains = [], []
    for vote in sorted(votes, key=lambda vote: (vote["word"], -vote["place"])):
        doc_pos = vote["word"]
        template_pos = vote["place"]
        chain_length = bisect_left(tail_positions, template_pos)
        start, aligned = doc_pos, seed_words
        if chain_length:
            start, end, aligned = chains[chain_length - 1]
            aligned += min(
                seed_words,
                doc_pos + seed_words - end,
                template_pos - tail_positions[chain_length - 1],
            )
        if (
            chain_length == len(chains)
            or template_pos < tail_positions[chain_length]
            or start > chains[chain_length][0]
        ):
            tail_positions[chain_length : chain_length + 1] = [template_pos]
            chains[chain_length : chain_length + 1] = [
                (start, doc_pos + seed_words, aligned)
            ]
    return chains[-1]
