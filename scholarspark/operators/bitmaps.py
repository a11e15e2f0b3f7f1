"""Compact bitmap signatures of sets, used to compute an upper bound on their intersection size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The columns of a bitmap, each holding one 64-bit word.
BITMAP_COLUMNS = tuple(f"word_{index}" for index in range(4))


def bitmap_aggregates(item_col: str) -> list[Column]:
    """Return aggregates that build a group's ``BITMAP_COLUMNS``. Each item sets one bit, chosen by hash."""
    bit_mask = F.expr(f"shiftleft(1L, pmod(hash({item_col}), 64))")
    word_index = F.pmod(F.xxhash64(item_col), F.lit(len(BITMAP_COLUMNS)))
    return [
        F.bit_or(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(BITMAP_COLUMNS)
    ]


def overlap_upper_bound() -> Column:
    """Bound two sets' intersection size, given their ``size`` and ``BITMAP_COLUMNS`` as ``<name>_a`` and ``<name>_b``.

    Each bit set in only one bitmap implies at least one item that is missing from the other set.
    """

    def max_overlap(side: str, other_side: str) -> Column:
        return F.col(f"size_{side}") - sum(
            F.expr(f"bit_count({word}_{side} & ~{word}_{other_side})")
            for word in BITMAP_COLUMNS
        )

    return F.least(max_overlap("a", "b"), max_overlap("b", "a"))
