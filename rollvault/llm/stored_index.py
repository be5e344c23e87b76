"""Persistent search index that is updated incrementally by indexing only new documents.

Signatures do not depend on corpus statistics, and document frequencies are additive. Each batch of documents
is therefore indexed into its own directory, called a *segment*, and any set of segments produces the same
ranking as a single index over their documents.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.llm.frames import CORPUS_SETTINGS
from rollvault.llm.signatures import SignatureIndex, build_index
from rollvault.session import apply_defaults
from rollvault.sources.scratch import scratch_scope


def write_segment(docs: DataFrame, path: str) -> None:
    """Index documents and write them to a new segment. See :func:`build_index` for null and duplicate handling.

    Texts are also stored, since searches need them for scoring. Existing data is never overwritten. Totals
    are written last, so a partially written segment cannot be read.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        index = build_index(docs)
        tables = {
            "docs": index.docs,
            "blocks": index.blocks,
            "vocabulary": index.vocabulary.groupBy("term").agg(
                F.sum("holders").alias("holders")
            ),
            "totals": spark.createDataFrame(
                [(index.documents, index.terms)], "documents long, terms long"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")


def read_index(spark: SparkSession, paths: Sequence[str]) -> SignatureIndex:
    """Read the segments at ``paths`` as one index. Segments may be empty but must not share a ``doc_id``."""
    if not paths or len(set(paths)) < len(paths):
        raise ValueError("an index needs at least one segment, and each only once")
    apply_defaults(spark, CORPUS_SETTINGS)

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(*(f"{path}/{name}" for path in paths))

    num_segments, num_docs, num_terms = (
        read_table("totals")
        .agg(F.count("*"), F.sum("documents"), F.sum("terms"))
        .first()
    )
    if num_segments != len(paths):
        raise ValueError("a segment was not written to its end")
    docs = read_table("docs")
    if len(paths) > 1 and (
        duplicate := docs.groupBy("doc_id").count().where("count > 1").first()
    ):
        raise ValueError(f"document {duplicate.doc_id} is in several segments")
    return SignatureIndex(
        docs, read_table("blocks"), read_table("vocabulary"), num_docs, num_terms
    )
