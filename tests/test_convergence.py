"""Tests that PageRank converges in few passes over the graph. All graphs and papers are synthetic."""

import pytest

from scholarspark.analytics import citations
from scholarspark.graph import pagerank
from tests import brute_force
from tests.corpora import table

# A 2-cycle with no outgoing edges, a 3-cycle with an outgoing chain, and many edges into both.
CYCLES = [(0, 1), (1, 0), (2, 3), (3, 4), (4, 2), (4, 5), (5, 6), (6, 7)]
EDGES = [*CYCLES, *((vertex, vertex % 3) for vertex in range(8, 200))]


@pytest.fixture
def strides(monkeypatch) -> list:
    """Record each call to ``_after_a_stride``, which propagates rank over the full graph."""
    calls, original = [], pagerank._after_a_stride
    monkeypatch.setattr(
        pagerank, "_after_a_stride", lambda *args: calls.append(args) or original(*args)
    )
    return calls


def assert_converges(spark, edges: list[tuple]) -> None:
    n = max(map(max, edges)) + 2
    ranks = pagerank.converged_pagerank(
        spark.range(n).toDF("vertex"), table(spark, "src long, dst long", edges)
    )
    assert dict(ranks.collect()) == pytest.approx(
        brute_force.pagerank(range(n), edges, 300), rel=1e-9
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_small_cycles_need_no_extra_full_graph_passes(spark, strides):
    assert_converges(spark, EDGES)
    assert len(strides) == 1


def test_high_degree_vertex_is_not_processed_in_a_single_task(spark, strides):
    assert_converges(
        spark,
        [
            *((vertex, vertex + 1) for vertex in range(4)),
            *((4, leaf) for leaf in range(5, 100)),
        ],
    )
    assert len(strides) == 2


def test_rank_leaving_local_subgraph_is_returned_as_residual(spark):
    shares = table(
        spark,
        "src long, dst long, share double",
        [(0, 1, 0.5), (1, 0, 0.4), (1, 2, 0.4)],
    )
    residuals = table(
        spark, "vertex long, pagerank double", [(0, 1.0), (1, 0.0), (3, 2.0)]
    )
    actual = sorted(
        pagerank._propagate_residuals_locally(shares, residuals, 1e-13).collect()
    )
    assert [row.settled for row in actual] == pytest.approx([1.25, 0.625, 0, 2])
    assert [row.pagerank for row in actual] == pytest.approx([0, 0, 0.25, 0])


def test_pagerank_ignores_duplicate_unknown_and_self_references(spark):
    rows = [
        ("a", ["a", "b", "b", None, "unknown"]),
        ("a", ["b", "c"]),
        ("b", None),
        ("c", []),
    ]
    ranks = citations.pagerank(table(spark, "id string, refs array<string>", rows))
    assert dict(ranks.collect()) == pytest.approx(
        {"a": 0.15, "b": 0.21375, "c": 0.21375}
    )
