"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each
(block, shard) pair is processed in one task. The task sorts the shard once per dimension and scans
the sorted lists, scoring each vector when it is first seen. The values at the current depth give an
upper bound on the score of any unseen vector, so a query terminates once that bound falls below its
kth best score. The per-shard results are then merged by rank.

The bound is tight when a few dimensions dominate the score. With dense, isotropic vectors, most of
a shard is scanned before a query can terminate, and the cost approaches that of brute-force search.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.batches import enumerate_runs
from scholarspark.llm.columns import column
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import snapshot

# Queries batched into one scan of the sorted lists, and the maximum list entries read between bound checks.
QUERIES_PER_PASS = 512
ENTRIES_PER_STEP = 2048

NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or contains a null, NaN or infinity."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "vector",
    block_values: int = 1 << 21,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's ``k`` highest inner products.

    Ties go to the smaller id. Both inputs need an integer id and an integer vector; other columns
    are ignored. A query never matches a row with its own id, and returns fewer than ``k`` rows if
    there are not enough other candidates. Rows with a null id, vector or component are dropped.
    Shorter vectors are zero-padded. Duplicate candidates each take a rank; duplicate queries are
    deduplicated, and different queries with the same id share one ranking. Empty input returns no
    rows. An error is raised if a score or its upper bound could overflow 64 bits.

    Each shard or block holds about ``block_values`` components, which bounds task memory without
    affecting the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    dimensions = F.max(F.size("vector"))
    query_snapshot = snapshot(
        _filter_valid_vectors(queries, id_col, vector_col).distinct(),
        dimensions=dimensions,
    )
    # At most k copies of a row can be ranked, so cap duplicates at k to avoid skewing a shard.
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k)))).alias("copy")
    candidate_counts = (
        _filter_valid_vectors(candidates, id_col, vector_col)
        .groupBy("id", "vector")
        .count()
    )
    candidate_snapshot = snapshot(
        candidate_counts.select("id", "vector", copies).drop("copy"),
        dimensions=dimensions,
    )

    block_rows = block_values / max(
        side.figures["dimensions"] or 1 for side in (query_snapshot, candidate_snapshot)
    )
    n_blocks = max(math.ceil(query_snapshot.count / block_rows), 1)
    n_shards = max(
        math.ceil(candidate_snapshot.count / block_rows),
        spark.sparkContext.defaultParallelism // n_blocks,
        1,
    )

    def group_by_shard_and_block(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, F.pmod(F.hash("id", "vector"), F.lit(n_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        # An explicit partition count stops AQE from coalescing partitions, whose compute cost it cannot estimate.
        return replicated.repartition(
            get_shuffle_partitions(spark), "shard", "block"
        ).groupBy("shard", "block")

    def search_cogroup(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k)

    shard_results = (
        group_by_shard_and_block(
            query_snapshot.rows, "block", n_blocks, "shard", n_shards
        )
        .cogroup(
            group_by_shard_and_block(
                candidate_snapshot.rows, "shard", n_shards, "block", n_blocks
            )
        )
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


class SortedLists:
    """An index of a shard's vectors, sorted in ascending order along each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scores_computed = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top-k ids and scores, in descending score order and padded with ``NO_SCORE``.

        The lists are scanned from both ends: the upper bound comes from the high end for a positive
        query component and from the low end for a negative one.
        """
        n_rows, n_dimensions = self.vectors.shape
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), NO_SCORE)
        active = np.arange(len(queries))
        unseen = np.ones(n_rows, bool)
        depth = 0
        while active.size and unseen.any():
            next_depth = depth + max(
                min(depth, ENTRIES_PER_STEP // (2 * n_dimensions)), 1
            )
            scanned_idx = np.concatenate(
                [self.order[depth:next_depth], self.order[::-1][depth:next_depth]],
                axis=None,
            )
            new_idx = np.unique(scanned_idx[unseen[scanned_idx]])
            unseen[new_idx] = False
            depth = next_depth

            active_queries = queries[active]
            scores = (active_queries @ self.vectors[new_idx].T).astype(np.int64)
            scores[query_ids[active, None] == self.ids[new_idx]] = NO_SCORE
            self.scores_computed += scores.size
            best_ids[active], best_scores[active] = _merge_top_k(
                best_ids[active], best_scores[active], self.ids[new_idx], scores
            )
            if depth < n_rows:
                upper_bound = (
                    active_queries.clip(min=0) @ self.values[-1 - depth]
                    + active_queries.clip(max=0) @ self.values[depth]
                )
                # An unseen vector that ties the kth score could still win the tie-break on id.
                active = active[upper_bound >= best_scores[active, -1]]
        return best_ids, best_scores


def _merge_top_k(
    ids: np.ndarray, scores: np.ndarray, new_ids: np.ndarray, new_scores: np.ndarray
):
    """Merge a matrix of new scores into each query's current top-k results."""
    n_queries, k = ids.shape
    query_idx, candidate_idx = np.nonzero(
        new_scores + (new_ids < ids[:, -1:]) > scores[:, -1:]
    )
    all_query_idx = np.concatenate([np.repeat(np.arange(n_queries), k), query_idx])
    all_ids = np.concatenate([ids, new_ids[candidate_idx]], axis=None)
    all_scores = np.concatenate(
        [scores, new_scores[query_idx, candidate_idx]], axis=None
    )
    order = np.lexsort((all_ids, -all_scores, all_query_idx))
    best_idx = order[
        np.searchsorted(all_query_idx[order], np.arange(n_queries))[:, None]
        + np.arange(k)
    ]
    return all_ids[best_idx], all_scores[best_idx]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("long").alias("id"),
        column(vector_col).cast("array<long>").alias("vector"),
    )
    return vectors.where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    query_ids = block["id"].to_numpy()
    ids = np.zeros((len(block), k), np.int64)
    scores = np.full((len(block), k), NO_SCORE)
    if len(block) and len(shard):
        matrix = _to_padded_matrix(
            pa.concat_arrays(block["vector"].chunks + shard["vector"].chunks)
        )
        matrix = matrix.astype(
            _select_exact_dtype(matrix[: len(block)], matrix[len(block) :])
        )
        queries = matrix[: len(block)]
        sorted_lists = SortedLists(shard["id"].to_numpy(), matrix[len(block) :])
        for start in range(0, len(block), QUERIES_PER_PASS):
            batch = slice(start, start + QUERIES_PER_PASS)
            ids[batch], scores[batch] = sorted_lists.search(
                query_ids[batch], queries[batch], k
            )
    has_score = scores != NO_SCORE
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(has_score)[0]],
            "vec_id": ids[has_score],
            "score": scores[has_score],
        }
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), np.int64)
    matrix[enumerate_runs(lengths)] = values
    return matrix


def _select_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Choose float64 for fast multiplication, or int64 if a score or bound could exceed 53 bits of precision."""
    max_abs_score = (
        np.abs(queries, dtype=np.float64)
        @ np.abs(vectors, dtype=np.float64).max(axis=0)
    ).max()
    if max_abs_score >= 0.999 * 2.0**63:
        raise OverflowError(
            "The vectors are too long for 64-bit scores; quantize them with a smaller scale."
        )
    return np.float64 if max_abs_score < 2.0**52 else np.int64
