"""Weighted sampling of sources in fixed-length blocks of words.

Each source's documents are shuffled and packed into numbered blocks. Each output shard samples the number of
slots it allocates to each source. A source's slots, numbered across all shards, are mapped to block ids by a
per-epoch pseudorandom permutation and then joined to the blocks on that id. Blocks are therefore sampled
without replacement within an epoch, and the plan moves only metadata, not text.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.llm.frames import (
    join_doc_results,
    deduplicate_by_id,
    text_or_empty,
    write_stage,
)
from rollvault.llm.spans import merge_spans
from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import running

# Matches a word and its trailing whitespace.
_WORD_PATTERN = r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
_TICKETS_PER_BUCKET = 1024
_DOCS_PER_SLICE = 256
_SHUFFLE_ROUNDS = 24


@dataclass(frozen=True)
class MixConfig:
    """Sampling and output size settings for a mix.

    Attributes:
        volume: Output word count as a multiple of the input word count.
        max_epochs: Maximum number of times a word is sampled. A source's shortfall is redistributed to the others.
        block_words: Words per block. A source's last block and the last block sampled may be shorter.
        shard_blocks: Approximate number of blocks per output shard.
        seed: Random seed. The same seed produces the same mix regardless of input partitioning.
    """

    volume: float = 1.0
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if (
            self.volume < 0
            or min(self.max_epochs, self.block_words, self.shard_blocks) < 1
        ):
            raise ValueError(
                "the volume must not be negative, and the other sizes must be positive"
            )


class MixPlan(NamedTuple):
    """Sampling plan produced by :func:`plan_mix`.

    Attributes:
        documents: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (per source) and ``taken``.
        pieces: The ``source``, ``epoch`` and ``block`` assigned to each ``shard`` and ``slot``, and the
            document segments in that block: ``doc_id``, ``first_word``, ``n_words`` and ``place``.
    """

    documents: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` that samples words from each ``source`` in proportion to its ``weight``.

    Each source contributes its target, rounded to the nearest word. Null is treated as a regular source.
    Sources without a positive weight contribute nothing, and multiple weights for a source are summed. Null
    text counts as zero words. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    greatest text. Long texts span multiple blocks, other columns are ignored, and empty input yields an empty mix.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long").alias("size")
    )
    docs = deduplicate_by_id(docs).select("doc_id", "source", _source_join_key(), size)
    doc_sizes = write_stage(
        docs.withColumn("shuffled", F.xxhash64(F.lit(config.seed), "doc_id"))
    )
    sources = write_stage(_compute_source_targets(doc_sizes, weights, config))
    slots = _assign_slot_blocks(_assign_slot_sources(sources, config), config)

    blocks = _pack_blocks(_with_word_offsets(doc_sizes, sources), config.block_words)
    # Force a sort-merge join: Spark estimates the slots' size before the explode and would broadcast them.
    joined = blocks.join(slots.hint("merge"), ["key", "block"]).where("place < wanted")
    joined = joined.withColumn(
        "n_words", F.least("n_words", F.col("wanted") - F.col("place"))
    )
    pieces = write_stage(
        joined.select(
            "shard",
            "slot",
            "source",
            "epoch",
            "block",
            "doc_id",
            "first_word",
            "n_words",
            "place",
        )
    )
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    documents = (
        skew_join(doc_sizes, sources, "key")
        .join(sampled_counts, "doc_id", "left")
        .fillna(0, ["taken"])
    )
    return MixPlan(
        documents.select("doc_id", "source", "size", "source_size", "target", "taken"),
        pieces,
    )


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix as training sequences: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``words``."""
    doc_pieces = plan.pieces.groupBy("doc_id").agg(
        F.collect_list(F.struct("*")).alias("pieces")
    )
    joined = (
        deduplicate_by_id(docs.select("doc_id", "text"))
        .join(doc_pieces, "doc_id")
        .select(_split_words(), "pieces")
    )
    words = F.slice("words", F.col("first_word") + 1, F.col("n_words")).alias("words")
    parts = joined.select("words", F.inline("pieces")).withColumn(
        "part", F.struct("place", "doc_id", words)
    )
    blocks = parts.groupBy("shard", "slot", "source").agg(
        F.sort_array(F.collect_list("part")).alias("parts")
    )
    content_cols = {"doc_ids": F.col("parts.doc_id"), "words": F.flatten("parts.words")}
    return blocks.withColumns(content_cols).drop("parts")


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix in the schema of ``docs``, one row per contiguous word span per document and epoch.

    Non-adjacent spans are never merged into one row. Rows are ordered by the slot in which they start.
    """
    spans = plan.pieces.withColumns(
        {"start": F.col("first_word"), "end": F.expr("first_word + n_words")}
    )
    start_position = F.min_by(F.struct("shard", "slot", "place"), "start").alias(
        "opening"
    )
    span_list = F.collect_list(F.struct("start", "end", "opening")).alias("ranges")
    doc_spans = (
        merge_spans(spans, ["doc_id", "epoch"], start_position)
        .groupBy("doc_id")
        .agg(span_list)
    )
    doc_spans = write_stage(
        doc_spans.join(plan.documents.select("doc_id", "size"), "doc_id")
    )
    rows = join_doc_results(
        deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row")),
        doc_spans,
        "inner",
    )

    def is_partial(span: Column) -> Column:
        return span.end - span.start < F.col("size")

    def extract_spans(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_text = F.array_join(
                F.slice(words, span.start + 1, span.end - span.start), ""
            )
            return F.struct(
                span.opening.alias("opening"),
                F.when(is_partial(span), span_text).alias("part"),
            )

        return F.transform("ranges", extract_span)

    # Wrap in a single-element array so the text is split once rather than once per span.
    wrapped_words = F.array(
        F.when(F.exists("ranges", is_partial), _split_words("row.text"))
    )
    sampled = rows.select(
        "row", F.inline_outer(F.transform(wrapped_words, extract_spans)[0])
    )
    sampled = sampled.withColumn(
        "row", F.col("row").withField("text", F.coalesce("part", "row.text"))
    )
    return sampled.orderBy("opening.shard", "opening.slot", "opening.place").select(
        "row.*"
    )


def _split_words(text_col: str = "text") -> Column:
    return F.regexp_extract_all(text_col, F.lit(_WORD_PATTERN), 0).alias("words")


def _source_join_key() -> Column:
    """Return a non-null join key derived from ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size and target: its weight times a shared scale factor, capped at its capacity.

    Uses water-filling. Sources are exhausted in order of capacity per unit weight. Each source gives a candidate
    scale factor by assuming all preceding sources are exhausted, and the largest candidate is the solution.
    """
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("docs")
    )
    sources = write_stage(source_sizes.join(weights.where("weight > 0"), "key", "left"))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capacity = F.col("source_size") * config.max_epochs
    scale = 0.0
    if total_weight:
        capacity_per_weight = capacity / F.col("weight")
        totals = {"given": capacity, "gone": F.col("weight")}
        weighted = sources.where("weight > 0").withColumns(
            {"all": F.lit(0), "lasts": capacity_per_weight}
        )
        prefix_sums = running(weighted, ["all"], ["lasts", "key"], totals=totals)
        remaining_weight = F.greatest(total_weight - F.col("gone"), "weight")
        scale = prefix_sums.agg(
            F.max((config.volume * total_words - F.col("given")) / remaining_weight)
        ).first()[0]
    target = F.least(capacity, scale * F.coalesce("weight", F.lit(0.0)))
    return sources.select("key", "source_size", "docs", target.alias("target"))


def _assign_slot_sources(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per slot with its ``shard``, source and sequence number within that source (``turn``).

    Each slot draws a random ``ticket``, and each source owns a ticket range the size of its block quota, so
    per-shard counts are multinomial. Per-source totals are exact: draws over the quota are discarded, and any
    unfilled quota is distributed across all shards.
    """
    length = config.block_words
    size = F.col("source_size")
    sources = sources.withColumn("words", F.round("target").cast("long")).where(
        "words > 0"
    )
    sources = sources.withColumn("blocks", _integer_divide(size + length - 1, length))
    full_epochs = _integer_divide(F.col("words"), size)
    remainder = F.col("words") % size
    quota = full_epochs * F.col("blocks") + _integer_divide(
        remainder + length - 1, length
    )
    sources = sources.withColumns({"quota": quota, "all": F.lit(0)})
    sources = write_stage(
        running(sources, ["all"], ["key"], totals={"first": F.col("quota")})
    )
    n_slots = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(1, -(-n_slots // config.shard_blocks))

    ticket = F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(max(n_slots, 1))).alias(
        "ticket"
    )
    shard = _integer_divide(F.col("id"), config.shard_blocks).alias("shard")
    draws = sources.sparkSession.range(n_slots).select(shard, ticket)
    first = F.col("first")
    last = F.col("first") + F.col("quota") - 1
    buckets = F.sequence(
        _integer_divide(first, _TICKETS_PER_BUCKET),
        _integer_divide(last, _TICKETS_PER_BUCKET),
    )
    draws = draws.withColumn(
        "bucket", _integer_divide(F.col("ticket"), _TICKETS_PER_BUCKET)
    )
    candidates = draws.join(sources.withColumn("bucket", F.explode(buckets)), "bucket")
    counts = (
        candidates.where(F.col("ticket").between(first, last))
        .groupBy("key", "shard")
        .count()
    )

    fallback_counts = sources.select(
        "key", F.lit(n_shards).alias("shard"), F.col("quota").alias("count")
    )
    counts = write_stage(counts.unionByName(fallback_counts))
    counts = skew_join(
        running(counts, ["key"], ["shard"], totals={"before": F.col("count")}),
        sources,
        "key",
    )
    sequence_numbers = F.sequence(
        "before", F.least(F.col("before") + F.col("count"), "quota") - 1
    )
    n_partitions = min(
        n_shards, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    slots = (
        counts.where("before < quota")
        .repartition(n_partitions)
        .withColumn("turn", F.explode(sequence_numbers))
    )
    fallback_shard = F.pmod(
        F.xxhash64(F.lit(config.seed), "key", "turn"), F.lit(n_shards)
    )
    return slots.withColumn(
        "shard",
        F.when(F.col("shard") < n_shards, F.col("shard")).otherwise(fallback_shard),
    )


def _assign_slot_blocks(slots: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each slot a number, a ``block`` and a limit on the words taken from that block (``wanted``)."""
    slots = slots.withColumns(
        {
            "epoch": _integer_divide(F.col("turn"), F.col("blocks")),
            "index": F.col("turn") % F.col("blocks"),
        }
    )
    # Keep a source's partial block last in every epoch so the word count before each slot is known.
    index = F.col("index")
    full_blocks = _integer_divide(F.col("source_size"), config.block_words)
    epoch_seed = F.xxhash64(F.lit(config.seed), "key", "epoch")
    block = F.when(
        index < full_blocks, permute_index(index, full_blocks, epoch_seed)
    ).otherwise(index)
    remaining_words = (
        F.col("words")
        - F.col("epoch") * F.col("source_size")
        - index * config.block_words
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(epoch_seed, "turn"), "key", "turn"
    )
    slot = F.row_number().over(shard_window) - 1
    slot_cols = {"slot": slot, "block": block, "wanted": remaining_words}
    return slots.withColumns(slot_cols).select("shard", "key", "epoch", *slot_cols)


def permute_index(index: Column, size: Column, seed: Column) -> Column:
    """Pseudorandomly permute ``index`` in ``[0, size)`` with the swap-or-not shuffle (Hoang, Morris, Rogaway)."""

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(seed, round_id), size) - position, size)
        return F.when(
            F.xxhash64(seed, round_id, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _with_word_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's word ``offset`` within its source, summing by slice to spread sources across tasks."""
    keys = ["key", "slice"]
    sliced = skew_join(doc_sizes.where("size > 0"), sources, "key")
    sliced = sliced.withColumn(
        "slice", F.pmod("shuffled", F.ceil(F.col("docs") / _DOCS_PER_SLICE))
    )
    slice_sizes = write_stage(sliced.groupBy(keys).agg(F.sum("size").alias("words")))
    slice_starts = running(
        slice_sizes, ["key"], ["slice"], totals={"slice_start": F.col("words")}
    )
    running_total = F.sum("size").over(
        Window.partitionBy(keys).orderBy("shuffled", "doc_id")
    )
    return sliced.join(slice_starts, keys).withColumn(
        "offset", F.col("slice_start") + running_total - F.col("size")
    )


def _pack_blocks(doc_offsets: DataFrame, length: int) -> DataFrame:
    """Explode each document into one row per block it overlaps."""
    start = F.col("offset")
    end = F.col("offset") + F.col("size")
    block_ids = F.sequence(
        _integer_divide(start, length), _integer_divide(end - 1, length)
    )
    parts = doc_offsets.withColumn("block", F.explode(block_ids))
    block_start = F.col("block") * length
    overlap_start = F.greatest(start, block_start)
    range_cols = {
        "first_word": overlap_start - start,
        "n_words": F.least(end, block_start + length) - overlap_start,
        "place": overlap_start - block_start,
    }
    return parts.withColumns(range_cols).select(
        "key", "source", "block", "doc_id", *range_cols
    )
