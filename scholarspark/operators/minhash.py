"""Set similarity join using MinHash (Broder, 1997) and locality-sensitive hashing (LSH).

The probability that two sets have the same MinHash value equals their Jaccard index. Each band
combines several MinHash values into a bucket key, and only sets that share a bucket are compared.
Unlike a join on items, this scales almost linearly even when every item appears in many sets.
Spark's built-in ``MinHashLSH`` does not, because it joins on individual hashes.
"""

import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.bitmaps import (
    BITMAP_COLUMNS,
    bitmap_aggregates,
    overlap_upper_bound,
)
from scholarspark.operators.joins import split_join, tiled_join, tiled_self_join
from scholarspark.operators.overlap import jaccard
from scholarspark.operators.pairs import unordered_pairs
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize

# Number of hash values in a MinHash signature.
HASHES = 64

# Using more bands allows wider bands, which reduces false positives and pays off on very large inputs.
N_BANDS = 64

# Maximum false negative rate for a pair at the similarity threshold. It drops quickly for more similar pairs.
MAX_MISS = 0.01


def find_similar_sets(
    memberships: DataFrame,
    owner_col: str,
    item_col: str,
    min_jaccard: float,
    min_size: int,
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Return ``a, b, jaccard`` for owners ``a < b`` whose sets meet ``min_size`` and ``min_jaccard``.

    ``memberships`` may contain duplicates. Jaccard indices are exact, and identical sets are always
    found. Identical sets are deduplicated before the search and represented by one owner, the ``leader``.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    owner_items = memberships.select(owner_col, item_col).toDF("owner", "item")
    # Repartition by owner first to avoid shuffling the wide partial signatures.
    partitioned = owner_items.repartition(
        get_shuffle_partitions(owner_items.sparkSession), "owner"
    ).distinct()
    signatures = materialize(
        _compute_signatures(partitioned).where(F.col("size") >= min_size)
    )
    distinct_sets = signatures.groupBy(
        "digest", "size", "signature", *BITMAP_COLUMNS
    ).agg(F.min("owner").alias("leader"))
    leaders = materialize(
        distinct_sets.sortWithinPartitions("leader").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    bands = _choose_bands(min_jaccard, n_bands)
    similar_pairs = _compute_jaccard(
        _generate_candidate_pairs(leaders, bands, min_jaccard), owner_items
    ).where(F.col("jaccard") >= min_jaccard)

    owners_by_leader = materialize(
        split_join(signatures, leaders, "digest").select("leader", "owner")
    )
    for side in ("src", "dst"):
        leader_pairs = materialize(similar_pairs).withColumnRenamed(side, "leader")
        similar_pairs = tiled_join(
            leader_pairs, owners_by_leader.toDF("leader", side), "leader"
        ).drop("leader")
    identical_pairs = unordered_pairs(owners_by_leader, "leader", "owner").select(
        "src", "dst", F.lit(1.0).alias("jaccard")
    )
    return similar_pairs.unionByName(identical_pairs).selectExpr(
        "least(src, dst) AS a", "greatest(src, dst) AS b", "jaccard"
    )


def miss_probability(similarity: float, width: int, n_bands: int) -> float:
    """Return the probability that two sets match in no band, given ``width`` randomly sampled hashes per band."""
    return sum(
        math.comb(HASHES, n_matches)
        * similarity**n_matches
        * (1 - similarity) ** (HASHES - n_matches)
        * (1 - math.comb(n_matches, width) / math.comb(HASHES, width)) ** n_bands
        for n_matches in range(HASHES + 1)
    )


def _choose_bands(min_jaccard: float, n_bands: int) -> list[list[int]]:
    """Return each band's signature indices, using the widest (most selective) bands that ``MAX_MISS`` allows."""
    widths = [
        width
        for width in range(1, 17)
        if miss_probability(min_jaccard, width, n_bands) <= MAX_MISS
    ]
    if not widths:
        raise ValueError(
            f"hashing cannot reliably find pairs with a Jaccard index of only {min_jaccard}"
        )
    return [
        random.Random(band).sample(range(HASHES), max(widths))
        for band in range(n_bands)
    ]


def _compute_signatures(owner_items: DataFrame) -> DataFrame:
    """Compute the ``size``, MinHash ``signature``, 128-bit ``digest`` and bitmap of each owner's set."""
    min_hashes_sql = ", ".join(f"min(hash({seed}, code))" for seed in range(HASHES))
    return (
        owner_items.withColumn("code", F.xxhash64("item"))
        .groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.expr(f"array({min_hashes_sql})").alias("signature"),
            F.array(F.bit_xor("code"), F.bit_xor(F.xxhash64(F.lit(1), "item"))).alias(
                "digest"
            ),
            *bitmap_aggregates("item"),
        )
    )


def _generate_candidate_pairs(
    leaders: DataFrame, bands: list[list[int]], min_jaccard: float
) -> DataFrame:
    """Return ``src, dst, size_a, size_b`` for candidate leader pairs that share a bucket, smaller set first.

    One frequent item can determine a whole band, putting many of the sets that contain it in the
    same bucket. The bitmap filter prunes these false positives map-side, before they are shuffled.
    """
    bucket_key = F.xxhash64(
        "band", *(F.expr(f"signature[band[{index}]]") for index in range(len(bands[0])))
    )
    band_indices = F.from_json(F.lit(str(bands)), "array<array<int>>")
    buckets = leaders.withColumn("band", F.explode(band_indices)).select(
        "number", bucket_key.alias("key")
    )
    collisions = buckets.withColumn(
        "count", F.count("*").over(Window.partitionBy("key"))
    ).where("count > 1")
    enriched = split_join(
        collisions,
        leaders.select("number", "leader", "size", *BITMAP_COLUMNS),
        "number",
    ).drop("number")
    a, b = (
        F.struct(
            F.col(f"size_{side}").alias("size"), F.col(f"leader_{side}").alias("leader")
        )
        for side in "ab"
    )
    return (
        tiled_self_join(enriched, "key", size="count")
        .withColumn("n_shared", overlap_upper_bound())
        .where((F.col("leader_a") < F.col("leader_b")) & (jaccard() >= min_jaccard))
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .selectExpr(
            "a.leader AS src", "b.leader AS dst", "a.size AS size_a", "b.size AS size_b"
        )
        .distinct()
    )


def _compute_jaccard(candidates: DataFrame, owner_items: DataFrame) -> DataFrame:
    """Return ``src, dst, jaccard``, computed by looking up each item of the smaller set in the larger one."""
    candidates = materialize(candidates)
    candidate_owners = candidates.select(
        F.explode(F.array("src", "dst")).alias("owner")
    ).distinct()
    owner_items = materialize(
        split_join(owner_items, candidate_owners, "owner", "left_semi").distinct()
    )
    probe_items = tiled_join(candidates, owner_items.toDF("src", "item"), "src")
    shared_items = split_join(
        probe_items, owner_items.toDF("dst", "item"), ["dst", "item"], "left_semi"
    )
    overlap_counts = shared_items.groupBy(*candidates.columns).agg(
        F.count("*").alias("n_shared")
    )
    return overlap_counts.select("src", "dst", jaccard().alias("jaccard"))
