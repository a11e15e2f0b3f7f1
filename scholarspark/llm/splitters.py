"""Partition a table into key ranges of similar weight using sampled splitters, as in sample sort.

Keys are sampled with probability proportional to their weight, and the sample's quantiles become
splitters. Exact range weights are then computed, and oversized ranges are resampled and split
again. Only the sample and one row per range are collected, regardless of table size, and only
the sample and the keys of oversized ranges are shuffled.

Input tables must have a positive ``weight`` and a unique ``key``, an array of three integers.
Splitters use the shortest sufficient key prefix, so rows that share the first key part stay in
one range unless they would make it oversized.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions.sampling import uniform_hash
from scholarspark.llm.columns import nested_literal, bisect_right

KEY_PARTS = 3
SAMPLES_PER_RANGE = 16
MAX_RANGES = 1 << 16

# A range is oversized if its weight exceeds this multiple of the target weight.
MAX_SKEW_FACTOR = 2

# Appending this to a prefix makes it sort after every key that starts with that prefix.
MAX_KEY_SENTINEL = (2**63 - 1,) * KEY_PARTS


@dataclass(frozen=True)
class KeyRange:
    """A range from ``start`` up to the next range's start. ``shared_parts`` is its keys' common prefix length."""

    start: tuple[int, ...]
    n_rows: int
    weight: int
    shared_parts: int
    first_group: int
    last_group: int


def unique_sort_key(group_key: Column, order_key: Column) -> Column:
    """Build a unique key that sorts by ``group_key``, then ``order_key``, with scan position as the tiebreaker."""
    parts = (
        F.coalesce(part.cast("long"), F.lit(-(2**63)))
        for part in (group_key, order_key)
    )
    return F.array(*parts, F.monotonically_increasing_id()).alias("key")


def compute_key_ranges(
    rows: DataFrame, n_ranges: int, seed: int, least_parts: int = 1
) -> list[KeyRange]:
    """Compute about ``n_ranges`` non-empty ranges in key order. Only a single-row range can be oversized.

    ``least_parts`` is the minimum splitter length; set it above 1 if groups may be split across ranges.
    """
    ranges = _compute_range_weights(rows, [()])
    target_weight = sum(r.weight for r in ranges) / min(n_ranges, MAX_RANGES)
    for attempt in count(1):
        prefix_lengths = [
            (
                max(r.shared_parts + 1, least_parts)
                if r.weight > MAX_SKEW_FACTOR * target_weight and r.n_rows > 1
                else 0
            )
            for r in ranges
        ]
        if not any(prefix_lengths):
            return ranges
        sampler = _sample_rows if attempt == 1 else _sample_prefixes
        sample = sampler(
            _with_prefixes(rows, ranges, prefix_lengths),
            target_weight / SAMPLES_PER_RANGE,
            seed + attempt,
        )
        starts = {r.start for r in ranges}
        for _, range_sample in groupby(
            sorted(sample.collect()), key=lambda row: row.number
        ):
            starts.update(
                _select_splitters(
                    ((tuple(row.prefix), row.weight) for row in range_sample),
                    target_weight,
                )
            )
        ranges = _compute_range_weights(rows, sorted(starts))


def range_index(ranges: list[KeyRange]) -> Column:
    """Return the index in ``ranges`` of the range containing each row's key."""
    return _find_range_index([r.start for r in ranges])


def _find_range_index(starts: list[tuple[int, ...]]) -> Column:
    return (
        bisect_right(
            nested_literal(starts, "array<array<long>>"), F.col("key"), len(starts)
        )
        - 1
    )


def _compute_range_weights(
    rows: DataFrame, starts: list[tuple[int, ...]]
) -> list[KeyRange]:
    parts = [F.col("key")[part] for part in range(KEY_PARTS)]
    range_stats = rows.groupBy(_find_range_index(starts).alias("number")).agg(
        F.count("*"),
        F.sum("weight"),
        F.array(*map(F.min, parts)),
        F.array(*map(F.max, parts)),
    )
    ranges = []
    for index, n_rows, weight, min_parts, max_parts in sorted(range_stats.collect()):
        shared_parts = next(
            (part for part in range(KEY_PARTS) if min_parts[part] != max_parts[part]),
            KEY_PARTS,
        )
        ranges.append(
            KeyRange(
                starts[index], n_rows, weight, shared_parts, min_parts[0], max_parts[0]
            )
        )
    return ranges


def _with_prefixes(
    rows: DataFrame, ranges: list[KeyRange], prefix_lengths: list[int]
) -> DataFrame:
    """Add each row's range index (``number``) and key ``prefix``, dropping ranges whose prefix length is 0."""
    prefix_length = F.get(nested_literal(prefix_lengths, "array<int>"), F.col("number"))
    with_range = rows.withColumn("number", range_index(ranges))
    return with_range.where(prefix_length > 0).withColumn(
        "prefix", F.slice("key", 1, prefix_length)
    )


def _sample_rows(rows: DataFrame, spacing: float, seed: int) -> DataFrame:
    """Sample rows during the scan, ignoring the last key part because it depends on the partitioning."""
    return _sum_weights_by_prefix(
        _sample_by_weight(rows, F.slice("key", 1, KEY_PARTS - 1), spacing, seed)
    )


def _sample_prefixes(rows: DataFrame, spacing: float, seed: int) -> DataFrame:
    """Sample after aggregating by prefix, so a low-weight row with many duplicates cannot be missed."""
    return _sample_by_weight(
        _sum_weights_by_prefix(rows), F.col("prefix"), spacing, seed
    )


def _sample_by_weight(
    rows: DataFrame, sampling_key: Column, spacing: float, seed: int
) -> DataFrame:
    """Sample about one row per ``spacing`` of weight, reweighting sampled rows to account for skipped ones."""
    sample = rows.where(
        uniform_hash(F.lit(seed), sampling_key) * spacing < F.col("weight")
    )
    return sample.withColumn("weight", F.greatest("weight", F.lit(spacing)))


def _sum_weights_by_prefix(rows: DataFrame) -> DataFrame:
    return rows.groupBy("number", "prefix").agg(F.sum("weight").alias("weight"))


def _select_splitters(
    sample: Iterable[tuple[tuple[int, ...], float]], target: float
) -> Iterator[tuple[int, ...]]:
    """Yield a splitter every ``target`` of weight, isolating any prefix that reaches ``target`` on its own."""
    running_weight = 0.0
    for prefix, weight in sample:
        if weight >= target:
            yield from (prefix, prefix + MAX_KEY_SENTINEL)
            running_weight = 0.0
        elif running_weight + weight / 2 > target:
            yield prefix
            running_weight = weight
        else:
            running_weight += weight
