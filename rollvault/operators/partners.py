"""Group co-membership queries that avoid enumerating every pair in a group.

The operators take two membership tables, such as assistants and students by course. The first column of each
is its id, ``group_col`` is the join key, and duplicate rows count once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join, matching, union_all
from rollvault.operators.ordering import number_rows
from rollvault.operators.tiles import tiled_join
from rollvault.sources.scratch import materialize

# A bitmap of 1,024 partners, stored as 64-bit columns. Spark's built-in bitmaps take 4 KB even for one partner.
_BITMAP_WORDS = [f"_word{index}" for index in range(16)]


def find_shared_groups(
    pairs: DataFrame, left: DataFrame, right: DataFrame, group_col: str
) -> DataFrame:
    """Return one row per distinct id pair in ``pairs`` and group that contains both ids.

    Each pair is expanded to the groups of whichever side has fewer, then semi-joined to the other side. This
    avoids a join explosion for an id that is in both many pairs and many groups.
    """
    left_id = left.columns[0]
    right_id = right.columns[0]
    memberships = union_all(
        side.select(
            F.lit(is_left).alias("is_left"),
            F.col(side.columns[0]).alias("id"),
            group_col,
        )
        for is_left, side in ((True, left), (False, right))
    )
    id_pairs = pairs.select(left_id, right_id).distinct()
    id_pairs = skew_join(
        id_pairs,
        left.groupBy(left_id).agg(F.count("*").alias("left_size")),
        left_id,
        "inner",
    )
    id_pairs = skew_join(
        id_pairs,
        right.groupBy(right_id).agg(F.count("*").alias("right_size")),
        right_id,
        "inner",
    )

    def with_side_key(df: DataFrame, is_left: Column) -> DataFrame:
        side_id = F.when(is_left, F.col(left_id)).otherwise(F.col(right_id))
        return df.withColumns({"is_left": is_left, "id": side_id})

    candidates = with_side_key(
        id_pairs, F.col("left_size") <= F.col("right_size")
    ).join(memberships, ["is_left", "id"])
    matched = matching(
        with_side_key(candidates, ~F.col("is_left")),
        memberships,
        ["is_left", "id", group_col],
    )
    return matched.select(left_id, right_id, group_col).distinct()


def count_partners(
    members: DataFrame, partners: DataFrame, group_col: str
) -> DataFrame:
    """Count the distinct ``partners`` that share at least one group with each member.

    Any additional columns of ``partners`` are treated as partner attributes and added to the grouping keys.
    """
    keys = [members.columns[0], *_get_attribute_columns(partners, group_col)]
    partner_count = _count_set_bits([F.bit_or(word) for word in _BITMAP_WORDS]).alias(
        "partners"
    )
    block_counts = (
        build_partner_bitmaps(members, partners, group_col)
        .groupBy(*keys, "_block")
        .agg(partner_count)
    )
    return block_counts.groupBy(keys).agg(F.sum("partners").alias("partners"))


def count_exclusive_partners(
    members: DataFrame, partners: DataFrame, group_col: str
) -> DataFrame:
    """Count, per member and group, the ``partners`` sharing only that group. Omit groups with no partners."""
    member_id = members.columns[0]
    window = Window.partitionBy(member_id, "_block").orderBy(group_col)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    overlaps = {
        f"{word}_again": F.col(word).bitwiseAND(F.bit_or(word).over(preceding))
        for word in _BITMAP_WORDS
    }
    repeated = [
        F.coalesce(F.bit_or(name).over(unbounded), F.lit(0)) for name in overlaps
    ]
    unique = [
        F.col(word).bitwiseAND(F.bitwise_not(mask))
        for word, mask in zip(_BITMAP_WORDS, repeated, strict=True)
    ]
    return (
        build_partner_bitmaps(
            members, partners.select(partners.columns[0], group_col), group_col
        )
        .withColumns(overlaps)
        .withColumn("partners", _count_set_bits(unique))
        .groupBy(member_id, group_col)
        .agg(F.sum("partners").alias("partners"))
    )


def build_partner_bitmaps(
    members: DataFrame, partners: DataFrame, group_col: str
) -> DataFrame:
    """Return one row per member, group and non-empty ``_block`` of that group's partner bitmap.

    Partners get consecutive indexes, ordered by their attributes and then by group. This keeps the bitmaps
    dense even when the ids are sparse.
    """
    partner_id = partners.columns[0]
    attribute_cols = _get_attribute_columns(partners, group_col)
    distinct_partners = partners.groupBy(partner_id, *attribute_cols).agg(
        F.min(group_col).alias("_first_group")
    )
    numbered = number_rows(
        distinct_partners,
        [*attribute_cols, "_first_group", partner_id],
        "_number",
        after=-1,
    ).rows
    word_index = F.expr("_number div 64") % len(_BITMAP_WORDS)
    mask = F.expr("shiftleft(1L, int(_number % 64))")
    words = [
        F.bit_or(F.when(word_index == i, mask).otherwise(0)).alias(name)
        for i, name in enumerate(_BITMAP_WORDS)
    ]
    block = F.expr(f"_number div {64 * len(_BITMAP_WORDS)}").alias("_block")
    indexed_memberships = partners.select(partner_id, group_col).join(
        numbered, partner_id
    )
    bitmaps = materialize(
        indexed_memberships.groupBy(group_col, *attribute_cols, block).agg(*words)
    )
    return tiled_join(
        members.select(members.columns[0], group_col).distinct(), bitmaps, group_col
    )


def _get_attribute_columns(partners: DataFrame, group_col: str) -> list[str]:
    return [name for name in partners.columns[1:] if name != group_col]


def _count_set_bits(words: list[Column]) -> Column:
    return sum(map(F.bit_count, words))
