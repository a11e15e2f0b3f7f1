"""Exact order statistics of integers, without sorting a group's rows in one task.

Rows are first counted per value. ``d`` distinct counts sum to at least ``d * (d - 1) / 2``,
so a histogram grows only with the square root of their total: even a trillion citations
produce fewer than 1.5 million rows. Window functions run only over those rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.joins import Keys, to_key_list


def histogram(df: DataFrame, keys: Keys, value: str, *aggregates: Column) -> DataFrame:
    """Return one row per group and value, with counts and any additional ``aggregates``.

    ``n`` counts rows with the value, ``n_below`` rows with a smaller one, and ``n_total`` all rows in the group.
    """
    keys = to_key_list(keys)
    ordered_window = Window.partitionBy(*keys).orderBy(value)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value)
        .agg(F.count("*").alias("n"), *aggregates)
        .withColumns(
            {
                "n_below": F.sum("n").over(cumulative_window) - F.col("n"),
                "n_total": F.sum("n").over(group_window),
            }
        )
    )


def n_at_least() -> Column:
    """Return the number of rows in the group with a value at least as large as this histogram row's."""
    return F.col("n_total") - F.col("n_below")


def total(value: str) -> Column:
    """Aggregate a histogram to the sum of its values."""
    return F.sum(F.col(value) * F.col("n"))


def median(value: str) -> Column:
    """Aggregate a histogram to its median: the middle value, or the mean of the middle two."""
    twice_below = 2 * F.col("n_below")
    lower = F.max(F.when(twice_below < F.col("n_total"), F.col(value)))
    upper = F.max(F.when(twice_below <= F.col("n_total"), F.col(value)))
    return lower / 2 + upper / 2


def h_index(value: str) -> Column:
    """Aggregate a histogram to its h-index: the largest ``h`` such that ``h`` values are at least ``h``."""
    return F.greatest(F.max(F.least(value, n_at_least())), F.lit(0))
