"""Near-duplicate search over 64-bit fingerprints by Hamming distance, with pivot-based pruning.

By the triangle inequality, the distance between two fingerprints is at least the difference of
their distances to any third (Mico, Oncina and Vidal, 1994). Each fingerprint's distances to a set
of pivots are therefore precomputed. A pair is pruned if its largest difference exceeds the
threshold, and exact distances are computed only for the remaining candidates.

Pruning alone would still leave a fraction of all pairs in the corpus, so the search runs in buckets
(cells) of bounded size. If the bits are split into ``d + 1`` bands, fingerprints within ``d`` bits
agree on at least one band and so share its bucket. Oversized buckets are split recursively on the
bits that vary among their members. No close pair is missed, and each task returns a spanning forest
instead of all pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.forests import union_trees
from scholarspark.llm.batches import split_balanced_slices
from scholarspark.llm.columns import nested_literal
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize, snapshot

N_PIVOTS = 32
MAX_BUCKET_ROWS = 1024
ROWS_PER_BATCH = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    n_pivots: int = N_PIVOTS,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return ``src, dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with distinct values in its ``fingerprint`` column. The values
    with the lowest hashes are used as pivots. Neither the pivots nor ``cell_rows`` affect the components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    values_df = fingerprints.select("fingerprint")
    pivots = np.array(
        [
            value
            for (value,) in values_df.orderBy(F.xxhash64("fingerprint")).take(n_pivots)
        ],
        np.int64,
    )

    def find_bucket_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets in (batch.column(0) for batch in batches):
            for chunk in split_balanced_slices(
                buckets.value_lengths().to_numpy(), ROWS_PER_BATCH
            ):
                members = buckets[chunk].flatten().to_numpy()
                bucket_ids = buckets[chunk].value_parent_indices().to_numpy()
                roots = np.arange(len(members))
                for pairs in find_close_pairs(
                    members, bucket_ids, pivots, max_distance
                ):
                    roots = union_trees(roots, pairs)
                yield pa.record_batch({"src": members[roots], "dst": members}).filter(
                    members[roots] != members
                )

    return _bucket_fingerprints(values_df, max_distance, cell_rows).mapInArrow(
        find_bucket_edges, "src long, dst long"
    )


def find_close_pairs(
    values: np.ndarray, bucket_ids: np.ndarray, pivots: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield the indices of same-bucket pairs within ``max_distance`` bits, as arrays of shape ``(2, n)``."""
    pivot_distances = _hamming_distances(values[:, None], pivots)
    # Sort by bucket and distance to the first pivot, so each row's candidates immediately follow it.
    sort_keys = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    pivot_distances = pivot_distances[order]
    rows = np.arange(len(values))
    for offset in range(1, len(values)):
        rows = rows[sort_keys[rows + offset] - sort_keys[rows] <= max_distance]
        if not rows.size:
            return
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        pairs = order[np.stack([candidates, candidates + offset])]
        yield pairs[:, _hamming_distances(*values[pairs]) <= max_distance]


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int8)


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return ``members`` buckets of two to ``cell_rows`` fingerprints, such that every close pair shares a bucket."""
    n_bands = max_distance + 1
    # A bucket with fewer varying bits than bands cannot be split, but has at most 2**max_distance members.
    cell_rows = max(cell_rows, 2**max_distance)
    masks = [
        int(np.bitwise_or.reduce(1 << np.arange(band, 64, n_bands)))
        for band in range(n_bands)
    ]
    pending_df = fingerprints.withColumns(
        {"cell": F.lit(0), "masks": nested_literal(masks, "array<long>")}
    )
    finished_df = None
    while True:
        bucketed_df = pending_df.select(
            "fingerprint", "cell", F.explode("masks").alias("mask")
        ).select(
            "fingerprint",
            F.xxhash64(
                "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
            ).alias("cell"),
        )
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        is_oversized = F.col("size") > cell_rows
        stats_df = (
            bucketed_df.groupBy("cell")
            .agg(F.count("*").alias("size"), varying_bits)
            .where(F.col("size") > 1)
        )
        bucket_stats = snapshot(stats_df, n_large=F.count_if(is_oversized))

        within_limit_df = split_join(
            bucketed_df,
            bucket_stats.rows.where(~is_oversized).select("cell"),
            "cell",
            "left_semi",
        )
        finished_df = (
            within_limit_df
            if finished_df is None
            else finished_df.unionByName(within_limit_df)
        )
        if not bucket_stats.figures["n_large"]:
            return (
                finished_df.groupBy("cell")
                .agg(F.collect_list("fingerprint").alias("members"))
                .select("members")
            )
        oversized_df = bucket_stats.rows.where(is_oversized).select(
            "cell", _split_bitmask(F.col("varying"), n_bands).alias("masks")
        )
        pending_df = materialize(split_join(bucketed_df, oversized_df, "cell"))


def _split_bitmask(bitmask: Column, n_bands: int) -> Column:
    """Distribute the set bits of ``bitmask`` round-robin across ``n_bands`` masks."""
    single_bit_masks = F.expr(
        "array(" + ", ".join(f"shiftleft(1L, {bit})" for bit in range(64)) + ")"
    )
    set_bits = F.filter(single_bit_masks, lambda mask: mask.bitwiseAND(bitmask) != 0)

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % n_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, mask: acc.bitwiseOR(mask)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_band_mask)
