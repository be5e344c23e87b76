"""Queries that run each corpus operator with production parameters on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.llm import (
    byte_pairs,
    jaccard,
    languages,
    licenses,
    mixing,
    quality,
    top_k,
    warc,
)
from rollvault.llm.frames import (
    deduplicate_by_id,
    read_table,
    text_or_empty,
    write_stage,
)
from rollvault.llm.lexical_search import search
from rollvault.llm.license_templates import TEMPLATES
from rollvault.llm.line_dedup import remove_repeated_units
from rollvault.llm.signatures import build_index
from rollvault.llm.spans import removed_bytes
from rollvault.llm.suffix_dedup import remove_repeated_bytes
from rollvault.llm.tokenization import encode_texts
from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import number_rows
from rollvault.sources.folders import Folder, get_shared_folder

BASE_LICENSES = ("mit", "apache", "gpl")
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(volume=1.5, max_epochs=2)
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def default_piece_model_path() -> str:
    """Return the path of the default SentencePiece model under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign :data:`SOURCE_WEIGHTS` to sources round-robin, in code point order with nulls last."""
    sources = deduplicate_by_id(docs).select("source").distinct()
    numbered = number_rows(
        sources, [F.asc_nulls_last("source")], "number", after=-1
    ).rows
    weight = F.lit(list(SOURCE_WEIGHTS))[F.col("number") % len(SOURCE_WEIGHTS)]
    return numbered.select("source", weight.alias("weight"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses named or quoted in each document, reporting positions of the three base names separately."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_template_ids = [
        i
        for i, (label, _, exact) in enumerate(TEMPLATES)
        if exact and label in BASE_LICENSES
    ]
    base_matches = F.filter(
        "matches", lambda match: match.template.isin(base_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings that also occur earlier and return per-document removal statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_bytes(docs, length=100)
    return deduplicated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept", F.lit(b"")), 256).alias("kept_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of four-word shingles, with a threshold of 0.85."""
    config = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), config
    )


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document, checking parity with the ``sentencepiece`` library and round-trip decoding."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_texts(docs, model_path or default_piece_model_path(), verify=True)
    return encoded.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and return each document with its removed spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_removed_spans(remove_repeated_units(docs))


def repeated_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur earlier in the corpus, including short ones such as footers."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _with_removed_spans(remove_repeated_units(docs, ["line"], min_words=1))


def _with_removed_spans(deduplicated: DataFrame) -> DataFrame:
    n_spans = F.size("removed").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id", "text", removed_bytes().alias("n_removed"), n_spans, "removed"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with vectors quantized to 1/64."""
    vector = top_k.quantize(F.col("embedding"), 64).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_k_inner_products(
        vectors, vectors.where("vec_id % 20 = 0"), 20, exclude_own_id=True
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled word counts per document for a mix of 150% of the corpus with at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, assign_round_robin_weights(docs), MIX_CONFIG)
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read back each page's record metadata."""
    scratch = Folder(spark, get_shared_folder(spark))
    raw_dir = scratch.make_temporary("archives")
    seekable_dir = scratch.make_temporary("seekable-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), raw_dir.path)
    report = warc.normalize_archives(spark, raw_dir.path, seekable_dir.path)
    if failure := report.where("error is not null").first():
        raise OSError(
            f"{failure.source} was damaged after it was written: {failure.error}"
        )
    raw_dir.remove()

    records = warc.fetch_records(warc.read_index(spark, seekable_dir.path)).select(
        warc.parse_page_id("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )
    records = write_stage(records)
    seekable_dir.remove()
    responses = records.where("record_type = 'response'")
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to"
    )
    return responses.unionByName(skew_join(revisits, payloads, "refers_to"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules and whether it passes the standard policy."""
    evaluated = quality.apply_policy(
        quality.build_quality_ledger(read_table(spark, data_dir, "documents"))
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = (~quality.BASE.keeps()).alias("base_failed")
    return evaluated.select(
        "doc_id", *metric_cols, base_failed, "kept", "failures", "policy"
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rejection and recovery counts for each policy's rules from a single materialized ledger."""
    ledger = quality.build_quality_ledger(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return quality.compute_rule_ablations(write_stage(ledger.drop("text")))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one third of the documents held out."""
    hash_bucket = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", hash_bucket == 1
    )
    model = languages.train_language_model(docs.where("not held_out"))
    return languages.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def byte_pair_tokens(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded output."""
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    vocabulary = byte_pairs.Vocabulary.load(ranks_path)
    encoded = byte_pairs.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return byte_pairs.decode_ids(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2(byte_pairs.pack_token_ids(), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item to find possible contamination."""
    index = build_index(read_table(spark, data_dir, "documents"))
    items = read_table(spark, data_dir, "benchmark").select(
        F.col("item_id").alias("query_id"), "text"
    )
    return search(index, items, 20).withColumnRenamed("query_id", "item_id")
