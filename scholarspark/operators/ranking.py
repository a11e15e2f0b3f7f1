"""Skew-resistant ranks, row numbers and shares that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.histograms import histogram, n_at_least
from scholarspark.operators.joins import Keys, to_key_list, split_join
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize

Order = Sequence[Column | str]


def rank_descending(df: DataFrame, value_col: str, tiebreakers: Order) -> DataFrame:
    """Sort rows by the count in ``value_col``, descending, and add a ``rank`` shared by equal values.

    ``tiebreakers`` orders equal values, which also lets the sort spread a skewed value across tasks.
    """
    df = materialize(df)
    ranks = histogram(df, [], value_col).select(
        value_col, (n_at_least() - F.col("n") + 1).alias("rank")
    )
    return (
        split_join(df, ranks, value_col)
        .select(*df.columns, "rank")
        .orderBy(F.desc(value_col), *tiebreakers)
    )


def top_per_group(df: DataFrame, keys: Keys, order_by: Order, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position``.

    Spark pushes limits of up to 1,000 below the shuffle, so each input partition emits at most
    ``limit`` rows per group.
    """
    position = F.row_number().over(
        Window.partitionBy(*to_key_list(keys)).orderBy(*order_by)
    )
    return df.withColumn("position", position).where(F.col("position") <= limit)


def first_per_group(df: DataFrame, keys: Keys, order_by: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("position")


def number_rows(df: DataFrame, keys: Keys, order_by: Order) -> DataFrame:
    """Add a 1-based row number within each group as ``position``. ``order_by`` must have no ties.

    The sort range-partitions the rows, so a large group spans many partitions. Each partition numbers
    its rows locally, and a window over one row per group and partition computes the offsets.
    """
    keys = to_key_list(keys)
    partitioned = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    n_preceding = F.sum("n").over(Window.partitionBy(*keys).orderBy("_slice")) - F.col(
        "n"
    )
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("n"), F.min("_serial").alias("first"))
        .select(*keys, "_slice", (n_preceding - F.col("first") + 1).alias("_offset"))
    )
    position = (F.col("_serial") + F.col("_offset")).alias("position")
    return partitioned.join(offsets, [*keys, "_slice"]).select(*df.columns, position)


def assign_group_ids(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Repartition by ``key`` and add a numeric surrogate key, ``id_col``, that is stable across task retries."""
    partitioned = df.repartition(
        get_shuffle_partitions(df.sparkSession), key
    ).sortWithinPartitions(key)
    with_row_ids = partitioned.withColumn(id_col, F.monotonically_increasing_id())
    return with_row_ids.withColumn(id_col, F.min(id_col).over(Window.partitionBy(key)))


def with_shares(df: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Add each row's ``share`` of its group's total and the group's ``concentration``.

    The concentration is the sum of the squared shares (the Herfindahl index).
    """
    df = materialize(df)
    totals = df.groupBy(*to_key_list(keys)).agg(
        F.sum(value_col).alias("_total"),
        (F.sum(F.pow(value_col, 2)) / F.pow(F.sum(value_col), 2)).alias(
            "concentration"
        ),
    )
    share = (F.col(value_col) / F.col("_total")).alias("share")
    return split_join(df, totals, keys).select(*df.columns, share, "concentration")
