"""Set overlap join that uses prefix filtering to avoid self-joining on frequent items."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.bitmaps import (
    BITMAP_COLUMNS,
    bitmap_aggregates,
    overlap_upper_bound,
)
from scholarspark.operators.joins import split_join, tiled_self_join
from scholarspark.operators.ranking import top_per_group
from scholarspark.sources.scratch import materialize

# For an item that appears in at most this many sets, a self-join is cheaper than a deferred lookup.
COMMON_ITEM_THRESHOLD = 32

_PAIR_COLUMNS = ("a", "b", "size_a", "size_b")


def find_overlapping_sets(
    memberships: DataFrame, owner_col: str, item_col: str, min_shared: int
) -> DataFrame:
    """Return ``a, b, size_a, size_b, n_shared`` for all owners ``a < b`` sharing at least ``min_shared`` items.

    ``memberships`` must be unique by owner and item.

    Two sets that share ``t`` items still share one after each defers its ``t - 1`` most frequent
    items (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). Candidate pairs are generated
    from the remaining items, and deferred items are looked up only for those pairs. The result is
    exact, and a very frequent item (say, in a third of all sets) never generates a pair by itself.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    owner_items = materialize(
        memberships.select(owner_col, item_col).toDF("owner", "item")
    )
    set_summaries = materialize(_summarize_sets(owner_items, min_shared - 1))
    candidates = materialize(
        _generate_candidate_pairs(owner_items, set_summaries, min_shared)
    )
    return (
        candidates.select(*_PAIR_COLUMNS, "n_shared")
        .unionByName(
            _find_shared_deferred_items(
                candidates.where("n_aside > 0"), owner_items, set_summaries
            )
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("n_shared").alias("n_shared"))
        .where(F.col("n_shared") >= min_shared)
    )


def jaccard() -> Column:
    """Return the Jaccard index (intersection over union) for a row of ``find_overlapping_sets``."""
    return F.col("n_shared") / (F.col("size_a") + F.col("size_b") - F.col("n_shared"))


def _summarize_sets(owner_items: DataFrame, max_deferred: int) -> DataFrame:
    """Compute each set's ``size``, bitmap, deferred items (``aside``), and bitmasks of deferred and common items."""
    common_items = split_join(
        owner_items,
        owner_items.groupBy("item")
        .count()
        .where(F.col("count") > COMMON_ITEM_THRESHOLD),
        "item",
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("owner").orderBy(F.desc("count"), "item")
    )
    item_bit = F.expr("shiftleft(1L, pmod(hash(item, 1), 64))")
    is_deferred = F.col("place") <= max_deferred
    deferred = (
        common_items.withColumn("place", frequency_rank)
        .groupBy("owner")
        .agg(
            F.collect_list(F.when(is_deferred, F.col("item"))).alias("aside"),
            F.bit_or(F.when(is_deferred, item_bit)).alias("aside_bits"),
            F.bit_or(item_bit).alias("common_bits"),
        )
    )
    set_summaries = (
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"), *bitmap_aggregates("item"))
        .join(deferred, "owner", "left")
    )
    return set_summaries.withColumn("aside", F.coalesce("aside", F.array())).fillna(
        0, ["aside_bits", "common_bits"]
    )


def _generate_candidate_pairs(
    owner_items: DataFrame, set_summaries: DataFrame, min_shared: int
) -> DataFrame:
    """Return candidate pairs with the count of shared items that neither set deferred."""
    prefix_items = (
        split_join(
            owner_items, set_summaries.where(F.col("size") >= min_shared), "owner"
        )
        .where(~F.array_contains("aside", F.col("item")))
        .select(
            "item",
            "owner",
            "size",
            *BITMAP_COLUMNS,
            "aside_bits",
            "common_bits",
            F.size("aside").alias("n_aside"),
        )
    )
    # A deferred item can be shared only if its bit is present in the other set's bitmask.
    deferred_bounds = (
        F.expr(f"n_aside_{a} - bit_count(aside_bits_{a} & ~common_bits_{b})")
        for a, b in ("ab", "ba")
    )
    return (
        tiled_self_join(prefix_items, "item")
        .withColumnsRenamed({"owner_a": "a", "owner_b": "b"})
        .where((F.col("a") < F.col("b")) & (overlap_upper_bound() >= min_shared))
        # Both sets defer items in the same order, so one of the two lists contains all uncounted shared items.
        .groupBy(*_PAIR_COLUMNS, F.greatest(*deferred_bounds).alias("n_aside"))
        .agg(F.count("*").alias("n_shared"))
        .where(F.col("n_shared") + F.col("n_aside") >= min_shared)
    )


def _find_shared_deferred_items(
    candidates: DataFrame, owner_items: DataFrame, set_summaries: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared item that either set deferred."""
    both_directions = F.expr(
        "inline(array(struct(a AS owner, b AS other), struct(b AS owner, a AS other)))"
    )
    deferred_items = set_summaries.select("owner", F.explode("aside").alias("item"))
    probe_items = split_join(
        candidates.select(*_PAIR_COLUMNS, both_directions), deferred_items, "owner"
    )
    shared_items = split_join(
        probe_items,
        owner_items.withColumnRenamed("owner", "other"),
        ["other", "item"],
        "left_semi",
    )
    return (
        shared_items.select(*_PAIR_COLUMNS, "item")
        .distinct()
        .select(*_PAIR_COLUMNS, F.lit(1).alias("n_shared"))
    )
