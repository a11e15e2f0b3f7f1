"""Tests that top-k search with the threshold algorithm matches brute-force scoring."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PythonException

from scholarspark.llm.topk_search import NO_SCORE, SortedLists, top_k
from tests.comparing import assert_same_rows

SCHEMA = "vec_id long, vector array<long>"
SMALL_MATRICES = arrays(
    np.int64,
    st.tuples(st.integers(1, 30), st.integers(1, 4)),
    elements=st.integers(-3, 3),
)


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


@settings(deadline=None)
@given(SMALL_MATRICES, st.integers(1, 6))
def test_sorted_lists_tie_breaking_matches_brute_force(vectors, k):
    ids = np.arange(len(vectors))[::-1]
    result_ids, scores = SortedLists(ids, vectors).search(ids, vectors, k)
    result = [
        (ids[q], rank + 1, result_ids[q, rank], scores[q, rank])
        for q, rank in np.argwhere(scores != NO_SCORE)
    ]
    rows = list(zip(ids, vectors))
    assert result == list(brute_force_top_k(rows, rows, k))


def test_score_bound_terminates_search_early():
    rng = np.random.default_rng(0)
    vectors = (rng.pareto(2, (20_000, 4)) * 100).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    _, scores = index.search(np.full(10, -1), vectors[:10], 5)
    assert (scores == -np.sort(-vectors[:10] @ vectors.T)[:, :5]).all()
    assert index.scores_computed < 0.1 * 10 * len(vectors)


def test_multiple_shards_and_blocks_with_duplicate_and_variable_length_vectors(spark):
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-4, 4) for _ in range(rng.randint(0, 5))]) for n in range(120)
    ]
    rows += [(500, [4, 4, 4, 4, 4])] * 40
    invalid_rows = [(None, [9]), (600, None), (601, [9, None])]
    queries_df, candidates_df = (
        spark.createDataFrame(subset + invalid_rows, SCHEMA)
        for subset in (rows[::3], rows)
    )
    assert_same_rows(
        top_k(queries_df, candidates_df, 3, block_values=80),
        brute_force_top_k(rows[:121:3], rows, 3),
    )


def test_fewer_candidates_than_k_and_scores_beyond_double_precision(spark):
    rows = [(0, [2**31 - 1, 1]), (1, [2**31 - 1, 0]), (2, [2**31 - 1, 1])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert_same_rows(top_k(vectors, vectors, 5), brute_force_top_k(rows, rows, 5))


def test_large_magnitude_candidate_is_scored_exactly_against_small_queries(spark):
    rows = [(0, [3, 5]), (1, [-2, 1]), (2, [2**58 + 1, 1]), (3, [1, 1])]
    queries_df, candidates_df = (
        spark.createDataFrame(subset, SCHEMA) for subset in (rows[:2], rows)
    )
    assert sorted(top_k(queries_df, candidates_df, 5).collect()) == list(
        brute_force_top_k(rows[:2], rows, 5)
    )


def test_raises_on_score_overflow(spark):
    vectors = spark.createDataFrame([(0, [2**40]), (1, [2**40])], SCHEMA)
    with pytest.raises(PythonException, match="smaller scale"):
        top_k(vectors, vectors, 1).collect()
