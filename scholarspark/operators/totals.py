"""Top-1 aggregation by total weight, with early termination to avoid summing every small weight."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.joins import split_join
from scholarspark.operators.ranking import top_per_group
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize, snapshot

# The weight threshold is divided by this factor on each pass.
DEPTH_GROWTH_FACTOR = 12


def top_target_by_total_weight(owner_items: DataFrame, weights: DataFrame) -> DataFrame:
    """Return ``owner, target`` for the target with the highest total weight across each owner's items.

    ``owner_items`` is a materialized table of ``owner, item``. ``weights`` has ``item, target, weight``,
    with unique item-target pairs and non-negative integer weights. Ties go to the smaller target.
    Owners whose items have no weights are omitted.

    The result is exact (based on Fagin, Lotem and Naor, 2001). Each pass reads only the weights at or
    above a threshold, and an item's largest unread weight bounds its remaining contribution to any
    target. Only owners whose top target could still change are reprocessed with a lower threshold.
    """
    entries = F.sort_array(
        F.collect_list(F.struct("weight", "target")), asc=False
    ).alias("entries")
    sorted_weights = (
        weights.groupBy("item")
        .agg(entries)
        .select("item", "entries.weight", "entries.target")
    )
    weight_lists = snapshot(sorted_weights, heaviest=F.max(F.get("weight", 0)))
    threshold = weight_lists.figures["heaviest"] or 0
    results = []
    while True:
        threshold //= DEPTH_GROWTH_FACTOR
        top_targets = snapshot(
            _find_top_targets(
                owner_items, _truncate_lists(weight_lists.rows, threshold)
            ),
            unsure=F.count_if(~F.col("sure")),
        )
        results.append(top_targets.rows.where("sure").select("owner", "target"))
        if not top_targets.figures["unsure"]:
            return reduce(DataFrame.union, results)
        owner_items = materialize(
            split_join(
                owner_items, top_targets.rows.where("NOT sure"), "owner", "left_semi"
            )
        )


def _truncate_lists(weight_lists: DataFrame, threshold: int) -> DataFrame:
    """Drop each item's entries below ``threshold``. ``next`` is the largest dropped weight, or 0 if none."""
    length = F.col("length")
    return weight_lists.withColumn(
        "length", F.size(F.filter("weight", lambda weight: weight >= threshold))
    ).select(
        "item",
        *(F.slice(name, 1, length).alias(name) for name in ("weight", "target")),
        F.coalesce(F.get("weight", length), F.lit(0)).alias("next"),
    )


def _find_top_targets(owner_items: DataFrame, truncated_lists: DataFrame) -> DataFrame:
    """Return ``owner, target, sure``, where ``sure`` indicates that the top target is final.

    The lists are shuffled as arrays and exploded only after repartitioning by owner.
    """
    joined = split_join(owner_items, truncated_lists, "item").repartition(
        get_shuffle_partitions(truncated_lists.sparkSession), "owner"
    )
    totals = (
        joined.withColumn("unread", F.sum("next").over(Window.partitionBy("owner")))
        .select(
            "owner", "unread", "next", F.inline_outer(F.arrays_zip("weight", "target"))
        )
        .groupBy("owner", "unread", "target")
        .agg(
            F.sum("weight").alias("least"),
            F.expr("sum(weight - next) + unread").alias("most"),
        )
    )
    return (
        top_per_group(totals, "owner", [F.desc("most"), "target"], 2)
        .groupBy("owner", "unread")
        .agg(
            *(F.min_by(name, "position").alias(name) for name in ("target", "least")),
            F.max(F.when(F.col("position") == 2, F.col("most"))).alias("rival"),
        )
        .selectExpr(
            "owner",
            "target",
            "least IS NOT NULL AND (unread = 0 OR least > coalesce(rival, unread)) AS sure",
        )
    )
