"""Frequent itemsets of bounded size.

Spark's FP-growth has no maximum itemset size, so three baskets with the same thirty items would
produce a billion itemsets, and it holds the list of frequent items in one process. This module uses
joins to extend itemsets one item at a time instead (based on AprioriTid; Agrawal and Srikant, 1994).
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.numbering import assign_vertex_ids
from scholarspark.operators.joins import split_join, tiled_self_join
from scholarspark.sources.scratch import materialize

# A basket with more items than this has millions of four-item subsets.
LARGE_BASKET_THRESHOLD = 100


def frequent_itemsets(
    memberships: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: int,
    max_size: int,
) -> DataFrame:
    """Return the sorted ``items`` and ``support`` of each itemset of size 2 to ``max_size`` that meets ``min_support``.

    ``memberships`` must not contain duplicate (basket, item) pairs.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("min_support must be at least 1 and max_size at least 2")
    support = F.count("*") + F.bit_count(F.max("giants"))

    def find_frequent(occurrences: DataFrame, *keys: str) -> DataFrame:
        return (
            occurrences.groupBy(*keys)
            .agg(support.alias("support"))
            .where(F.col("support") >= min_support)
        )

    basket_items = _separate_large_baskets(
        materialize(memberships.select(basket_col, item_col).toDF("basket", "last")),
        min_support,
    )
    item_ids = assign_vertex_ids(find_frequent(basket_items, "last").select("last"))
    basket_ids = assign_vertex_ids(basket_items.select("basket"))
    for column, id_lookup in (("basket", basket_ids), ("last", item_ids)):
        basket_items = (
            split_join(basket_items, id_lookup, column)
            .drop(column)
            .withColumnRenamed("vertex", column)
        )

    # An itemset is stored as its sorted item IDs: the ``prefix_cols`` followed by the ``last`` column.
    item_cols = [f"item_{index}" for index in range(max_size)]
    frequent_occurrences, results = basket_items, []
    for size in range(2, max_size + 1):
        prefix_cols = item_cols[: size - 1]
        candidates = tiled_self_join(
            materialize(frequent_occurrences), ["basket", *prefix_cols[:-1]]
        ).where("last_a < last_b")
        occurrences = candidates.selectExpr(
            "basket",
            *prefix_cols[:-1],
            f"last_a AS {prefix_cols[-1]}",
            "last_b AS last",
            "giants_a & giants_b AS giants",
        )
        if size < max_size:
            occurrences = materialize(occurrences)
        frequent = materialize(find_frequent(occurrences, *prefix_cols, "last"))
        frequent_occurrences = split_join(
            occurrences, frequent, [*prefix_cols, "last"], "left_semi"
        )
        results.append(frequent.withColumnRenamed("last", item_cols[size - 1]))
    return _decode_itemsets(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), results),
        item_cols,
        item_ids,
    )


def _decode_itemsets(
    itemsets: DataFrame, item_cols: list[str], item_ids: DataFrame
) -> DataFrame:
    """Map item IDs back to their values and return ``items, support``. Trailing ``item_cols`` may be null."""
    for column in reversed(item_cols):
        itemsets = split_join(
            itemsets, item_ids.toDF(f"{column}_name", column), column, "left"
        ).drop(column)
    return itemsets.select(
        F.array_compact(F.array(*(f"{column}_name" for column in item_cols))).alias(
            "items"
        ),
        "support",
    )


def _separate_large_baskets(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Remove the largest baskets, recording which of them contain each item in the ``giants`` bitmask.

    They are too few to make an itemset frequent by themselves, so their subsets need not be enumerated.
    """
    sizes = (
        basket_items.groupBy("basket")
        .count()
        .where(F.col("count") > LARGE_BASKET_THRESHOLD)
    )
    large_baskets = [
        row.basket
        for row in sizes.orderBy(F.desc("count")).take(min(min_support - 1, 63))
    ]
    if not large_baskets:
        return basket_items.withColumn("giants", F.lit(0))
    indexed = basket_items.withColumn(
        "place", F.array_position(F.lit(large_baskets), F.col("basket"))
    )
    bitmasks = (
        indexed.where("place > 0")
        .groupBy("last")
        .agg(F.expr("bit_or(shiftleft(1L, place - 1)) AS giants"))
    )
    return split_join(
        indexed.where("place = 0").drop("place"), bitmasks, "last", "left"
    ).fillna({"giants": 0})
