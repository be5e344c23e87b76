"""Training corpus pipeline: quality filtering, near-duplicate and passage removal, source mixing, tokenization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.llm import jaccard, mixing, quality
from rollvault.llm.frames import write_order_columns, read_table, write_stage
from rollvault.llm.line_dedup import remove_repeated_units
from rollvault.llm.queries import (
    MIX_CONFIG,
    default_piece_model_path,
    assign_round_robin_weights,
)
from rollvault.llm.tokenization import encode_texts

# Every stage reads only these columns, and all but the last return them. Stages never truncate their input
# texts, and return an empty DataFrame for empty input.
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard quality policy to each row, including duplicates. Null and empty texts are dropped."""
    return (
        quality.build_quality_ledger(docs.select(COLUMNS))
        .where(quality.STANDARD.keeps())
        .select(COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping the smallest id per cluster.

    Texts without words are kept. Rows with a null id are dropped, and duplicate ids resolve to the max text.
    """
    return jaccard.drop_near_duplicates(
        docs.select(COLUMNS), jaccard.SimilarityConfig(5, 0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and drop documents left blank as a result.

    Null and empty texts pass through unchanged. Null and duplicate ids are handled as in ``drop_near_copies``.
    """
    deduped_df = remove_repeated_units(docs.select(COLUMNS))
    return _recompute_n_chars(
        deduped_df.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per contiguous word range selected for the mix, in mix order.

    A very long text may be split across rows. Null is treated as a separate source. Texts without words and
    rows with a null id are never selected, and duplicate ids resolve to the max text.
    """
    docs = docs.select(COLUMNS)
    return _recompute_n_chars(
        mixing.build_mixed_documents(
            docs, mixing.plan_mix(docs, assign_round_robin_weights(docs), MIX_CONFIG)
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's full text with token ids, verified by a decode round trip. Null text has no tokens.

    Duplicate rows are kept. ``part`` and ``position`` identify each row and record the input order.
    """
    indexed_df = docs.select(*COLUMNS, *write_order_columns(docs))
    return encode_texts(indexed_df, default_piece_model_path(), verify=True).drop(
        "text"
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage's output is written and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_stage(stage(spark, docs, sf_dir))
    return docs
