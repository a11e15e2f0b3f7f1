"""Dividing a corpus into shards of nearly equal bytes, each a range of keys.

Sampled splitters cut the keys into many more ranges than shards. A shard is a run of ranges,
chosen by their exact sizes, and rows are numbered within their range, so no task ever holds a
whole shard. Only built-in functions touch the rows.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.columns import column, nested_literal, pack_row, unpack_row
from scholarspark.llm.splitters import (
    MAX_RANGES,
    KeyRange,
    compute_key_ranges,
    range_index,
    unique_sort_key,
)
from scholarspark.sources.scratch import snapshot

RANGES_PER_SHARD = 128
RANGE_BYTES = 256 << 20

# With more shards than this, each would consist of too few ranges to be balanced.
MAX_SHARDS = MAX_RANGES // 64

# A border between shards may move by this share of a shard to keep equal keys together.
GROUP_TOLERANCE = 0.02


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    text_col: str = "text",
    id_col: str = "doc_id",
    carry: Sequence[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot``, which numbers a shard's rows from 0 in key order.

    ``size`` is the text's UTF-8 bytes plus one for a separator, so a null or empty text weighs 1.
    ``key`` is an integer, with null first. By default it is a hash of the text, which shuffles the
    corpus and makes copies neighbours. Rows with one key share a shard unless that would unbalance
    it; then they are divided by id, and repeated rows as they come. A text is never divided, so
    one that outweighs a shard leaves others light or empty. An empty table stays empty.

    The columns in ``carry`` (all by default) are stored once, shuffled once and returned, except
    that the three results replace their namesakes.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"n_shards must be from 1 to {MAX_SHARDS}; write_shards divides a shard into further files"
        )
    text = column(text_col)
    group = F.xxhash64(F.lit(seed), text) if key is None else key
    size = (F.coalesce(F.octet_length(text).cast("long"), F.lit(0)) + 1).alias("weight")
    keyed = docs.select(
        pack_row(carry or docs.columns),
        unique_sort_key(group, F.xxhash64(column(id_col))),
        size,
    )
    stored = snapshot(keyed, total=F.sum("weight"), largest=F.max("weight"))

    n_ranges = max(
        n_shards * RANGES_PER_SHARD,
        math.ceil((stored.figures["total"] or 0) / RANGE_BYTES),
    )
    ranges = compute_key_ranges(stored.rows, n_ranges, seed)
    places = _assign_ranges_to_shards(
        ranges,
        _compute_shard_boundaries(ranges, n_shards, stored.figures["largest"] or 0),
    )
    place = F.get(
        nested_literal(places, "array<struct<shard: int, first_slot: long>>"),
        F.col("range"),
    )
    slot = (
        place["first_slot"]
        + F.row_number().over(Window.partitionBy("range").orderBy("key"))
        - 1
    )
    numbered = stored.rows.withColumn("range", range_index(ranges))
    return unpack_row(
        numbered, {"size": F.col("weight"), "shard": place["shard"], "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Save the result of ``shard_documents`` as ``path/shard=N/part=M``, each file in slot order.

    ``path`` must not exist. A column named ``part`` is replaced.
    """
    parts = sharded.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _compute_shard_boundaries(
    ranges: list[KeyRange], n_shards: int, largest_row: int
) -> list[int]:
    """The range with which each shard begins, and the number of ranges."""
    bytes_before = [0, *accumulate(each.weight for each in ranges)]
    anywhere = range(len(ranges) + 1)
    inside_group = {
        at + 1
        for at, (left, right) in enumerate(pairwise(ranges))
        if left.last_group == right.first_group
    }
    between_groups = [at for at in anywhere if at not in inside_group]
    share = bytes_before[-1] / n_shards
    tolerance = max(GROUP_TOLERANCE * share, largest_row / 2)

    def nearest(options: Sequence[int], goal: float) -> int:
        after = bisect_left(options, goal, key=bytes_before.__getitem__)
        return min(
            options[max(after - 1, 0) : after + 1],
            key=lambda at: abs(bytes_before[at] - goal),
        )

    def border(goal: float) -> int:
        tidy = nearest(between_groups, goal)
        return (
            tidy
            if abs(bytes_before[tidy] - goal) <= tolerance
            else nearest(anywhere, goal)
        )

    return sorted(
        [0, *(border(shard * share) for shard in range(1, n_shards)), len(ranges)]
    )


def _assign_ranges_to_shards(
    ranges: list[KeyRange], borders: list[int]
) -> list[dict[str, int]]:
    places = []
    for shard, (first, stop) in enumerate(pairwise(borders)):
        slot = 0
        for each in ranges[first:stop]:
            places.append({"shard": shard, "first_slot": slot})
            slot += each.n_rows
    return places
