"""A salted join for keys that are skewed on both sides."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join, union_all
from rollvault.sources.scratch import materialize

# Approximate number of rows per side in a tile, and approximate maximum number of tiles per task.
TILE_SIDE = 1024
TILES_PER_TASK = 16


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join two DataFrames, bounding how much of one key's output any single task produces.

    A many-to-many hot key has a small input but a very large output, so AQE does not detect the skew. Its rows
    are salted into slices by hash, each pair of left and right slices is joined as a tile, and the partition
    count scales with the number of tiles.
    """
    tagged_keys = left.select(key, F.lit(1).alias("_left")), right.select(
        key, F.lit(1).alias("_right")
    )
    slice_counts = [
        F.ceil(F.count(side) / TILE_SIDE).alias(f"{side}_slices")
        for side in ("_left", "_right")
    ]
    tiles_per_key = F.col("_left_slices") * F.col("_right_slices")
    hot_keys = materialize(
        union_all(tagged_keys).groupBy(key).agg(*slice_counts).where(tiles_per_key > 1)
    )
    num_tiles = hot_keys.agg(F.sum(tiles_per_key)).first()[0]
    if not num_tiles:
        return left.join(right, key)
    num_tasks = max(
        int(left.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ceil(num_tiles / TILES_PER_TASK),
    )
    join_keys = [key, "_left", "_right"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_slice_counts = skew_join(df, hot_keys, key).fillna(
            1, ["_left_slices", "_right_slices"]
        )
        salt = F.pmod(F.xxhash64(*df.columns), F.col(f"{side}_slices")).alias(side)
        other_salts = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}_slices") - 1)
        ).alias(other_side)
        return with_slice_counts.select(*df.columns, salt, other_salts).repartition(
            num_tasks, *join_keys
        )

    return (
        add_salt(left, "_left", "_right")
        .join(add_salt(right, "_right", "_left"), join_keys)
        .drop("_left", "_right")
    )
