"""Pair generation within groups. ``memberships`` must be unique by group and member."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.joins import TILE_ROWS, Keys, to_key_list, tiled_self_join
from scholarspark.session import get_shuffle_partitions


def _combinations(
    memberships: DataFrame, group_keys: Keys, member_col: str
) -> DataFrame:
    group_keys = to_key_list(group_keys)
    return tiled_self_join(
        memberships.select(*group_keys, member_col), group_keys
    ).toDF(*group_keys, "src", "dst")


def ordered_pairs(
    memberships: DataFrame, group_keys: Keys, member_col: str
) -> DataFrame:
    """Return the group keys and ``src, dst`` for each pair of distinct members, in both directions."""
    return _combinations(memberships, group_keys, member_col).where(
        F.col("src") != F.col("dst")
    )


def unordered_pairs(
    memberships: DataFrame, group_keys: Keys, member_col: str
) -> DataFrame:
    """Return the group keys and ``src, dst`` for each pair of distinct members, with ``src < dst``."""
    return _combinations(memberships, group_keys, member_col).where(
        F.col("src") < F.col("dst")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each row plus a copy with ``src`` and ``dst`` swapped, in a single pass over ``pairs``."""
    both_directions = F.expr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )
    return pairs.select(
        both_directions, *(name for name in pairs.columns if name not in ("src", "dst"))
    )


def explode_pairs(df: DataFrame, array_col: str) -> DataFrame:
    """Explode an array column into pairs of distinct elements ``src < dst``. Supports streaming DataFrames.

    Long arrays are split into tiles of ``src`` elements to spread the work across tasks.
    """
    other_cols = [name for name in df.columns if name != array_col]
    tile_start = F.explode(
        F.sequence(F.lit(1), F.size(array_col) - 1, F.lit(TILE_ROWS))
    )
    tiles = (
        df.withColumn(array_col, F.sort_array(F.array_distinct(array_col)))
        .where(F.size(array_col) > 1)
        .withColumn("_first", tile_start)
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    return (
        tiles.withColumn("src", F.explode(F.slice(array_col, "_first", TILE_ROWS)))
        .select(*other_cols, "src", F.explode(array_col).alias("dst"))
        .where(F.col("src") < F.col("dst"))
    )
