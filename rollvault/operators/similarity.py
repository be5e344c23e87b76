"""An exact Jaccard similarity join between sets, without comparing all pairs.

It uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008): with
items sorted by ascending frequency, similar sets must share an item in their prefixes. Very frequent items
sort last and so generate no candidate pairs. Parity bitmaps (Sandes et al., "Bitmap Filter", 2020) then
prune most false positives inside the join. Neither filter produces false negatives.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import running
from rollvault.sources.scratch import materialize

_BITMAP_WORDS = [f"bitmap_{index}" for index in range(4)]


def find_similar_sets(
    memberships: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets with at least ``min_size`` items and Jaccard similarity of at least ``threshold``.

    ``memberships`` has a set column and an item column; duplicate rows count once. The result has the set ids
    (``set_a`` < ``set_b``), the intersection size (``shared``) and the union size (``either``).
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    min_similarity = Fraction(str(threshold))
    memberships = memberships.toDF("set_id", "item").distinct()
    sets = materialize(_with_representatives(memberships, min_size))
    representatives = sets.where("set_id = leader").drop("leader")
    items = memberships.join(representatives, "set_id", "left_semi")
    frequencies = items.groupBy("item").agg(F.count("*").alias("frequency"))
    items = materialize(skew_join(items, frequencies, "item"))

    similar_pairs = (
        _find_candidate_pairs(items, representatives, min_similarity)
        .join(items.select(F.col("set_id").alias("small"), "item"), "small")
        .join(
            items.select(F.col("set_id").alias("large"), "item"),
            ["large", "item"],
            "left_semi",
        )
        .groupBy("small", "large", "both_sizes")
        .agg(F.count("*").alias("shared"))
        .select(
            "small",
            "large",
            "shared",
            (F.col("both_sizes") - F.col("shared")).alias("either"),
        )
        .where(_meets_threshold(F.col("shared"), min_similarity, F.col("either")))
    )
    self_pairs = representatives.select("set_id", "set_id", "size", "size")
    return _expand_duplicate_sets(
        similar_pairs.union(self_pairs), sets.select("leader", "set_id")
    )


def _meets_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _with_representatives(memberships: DataFrame, min_size: int) -> DataFrame:
    """Compute each set's size, bitmap and ``leader``: the lowest set id with the same 128-bit fingerprint."""
    item_hash = F.xxhash64("item")
    word_index = F.pmod(F.shiftright(item_hash, 6), F.lit(len(_BITMAP_WORDS)))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(item_hash, F.lit(64)).cast("int")
    )
    sets = memberships.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.struct(F.bit_xor(item_hash), F.bit_xor(F.xxhash64(item_hash, "item"))).alias(
            "fingerprint"
        ),
        *[
            F.bit_xor(F.when(word_index == i, mask).otherwise(0)).alias(name)
            for i, name in enumerate(_BITMAP_WORDS)
        ],
    )
    sets = sets.where(F.col("size") >= min_size)
    representatives = sets.groupBy("size", "fingerprint").agg(
        F.min("set_id").alias("leader")
    )
    return skew_join(sets, representatives, ["size", "fingerprint"]).drop("fingerprint")


def _find_candidate_pairs(
    items: DataFrame, sets: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return the (``small``, ``large``) set pairs that pass the prefix and bitmap filters."""
    ranked = running(
        items, ["set_id"], ["frequency", "item"], totals={"rarer": F.lit(1)}
    )
    ranked = ranked.where("frequency > 1").join(sets, "set_id")
    size = F.col("size")
    remaining = F.col("size") - F.col("rarer")
    set_summary = F.struct("size", "set_id", *_BITMAP_WORDS)
    # The first shared item must leave room for the required overlap, a larger fraction of the smaller set.
    small_prefixes = ranked.where(
        _meets_threshold(remaining, 2 * min_similarity / (1 + min_similarity), size)
    )
    large_prefixes = ranked.where(_meets_threshold(remaining, min_similarity, size))

    a, b = F.col("a"), F.col("b")
    size_sum = a["size"] + b["size"]
    hamming_distance = sum(
        F.bit_count(a[word].bitwiseXOR(b[word])) for word in _BITMAP_WORDS
    )
    min_difference = F.greatest(hamming_distance, b["size"] - a["size"])
    return (
        small_prefixes.select("item", set_summary.alias("a"))
        .join(large_prefixes.select("item", set_summary.alias("b")), "item")
        .where(
            (a < b)
            & _meets_threshold(
                size_sum - min_difference, min_similarity, size_sum + min_difference
            )
        )
        .select(
            a["set_id"].alias("small"),
            b["set_id"].alias("large"),
            size_sum.alias("both_sizes"),
        )
        .distinct()
    )


def _expand_duplicate_sets(
    pairs: DataFrame, sets_by_representative: DataFrame
) -> DataFrame:
    """Expand pairs of representatives into pairs of all the sets they represent."""
    return (
        pairs.join(sets_by_representative.toDF("small", "x"), "small")
        .join(sets_by_representative.toDF("large", "y"), "large")
        .where("small != large OR x < y")
        .select(
            F.least("x", "y").alias("set_a"),
            F.greatest("x", "y").alias("set_b"),
            "shared",
            "either",
        )
    )
