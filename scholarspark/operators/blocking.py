"""Candidate pairs for record linkage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.joins import tiled_join


def blocking_keys(rules: Sequence[Sequence[Column]]) -> Column:
    """Return a row's array of blocking keys: one hash for each rule whose columns are all non-null."""

    def build_key(rule_index: int, columns: Sequence[Column]) -> Column:
        return F.when(
            F.least(*map(F.isnotnull, columns), F.lit(True)),
            F.xxhash64(F.lit(rule_index), *columns),
        )

    return F.array_compact(
        F.array(
            *(
                build_key(rule_index, columns)
                for rule_index, columns in enumerate(rules)
            )
        )
    )


def generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct ``left, right`` pairs of ``row`` values that share a key in ``blocks``.

    Both inputs should be materialized. Whether two rows are paired does not depend on any other row.
    Large blocks are split across many tasks.
    """
    sides = {"left": left, "right": right}
    keyed = (
        df.select(F.col("row").alias(side), F.explode("blocks").alias("block"))
        for side, df in sides.items()
    )
    return tiled_join(*keyed, "block").select(*sides).distinct()
