"""Test that teams with thousands of authors and many papers get exact results without materializing all pairs."""

import math
from contextlib import contextmanager
from itertools import combinations
from pkgutil import resolve_name

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarspark.graph.betweenness import estimate_betweenness
from scholarspark.graph.cores import compute_core_numbers
from scholarspark.graph.labels import propagate_team_labels
from scholarspark.graph.numbering import restore_vertex_names
from scholarspark.graph.teams import TeamGraph
from scholarspark.graph.triangles import count_team_triangles
from scholarspark.models.suggestions import suggest_coauthors, suggest_venues
from scholarspark.operators.homes import cross_team_pairs
from scholarspark.sources import scratch
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.corpora import catalog_row, make_records_df, table

MEMBERS, PAPERS = 3000, 50
NON_MEMBER_ID = MEMBERS


@contextmanager
def at_most_rows(monkeypatch, limit: int, *functions: str):
    """Assert that no scratch table or output of the named join functions exceeds ``limit`` rows."""
    row_counts = []

    def track_row_count(func):
        def wrapper(*args, **kwargs):
            row_counts.append((result_df := func(*args, **kwargs)).count())
            return result_df

        return wrapper

    with monkeypatch.context() as patch:
        patch.setattr(scratch, "_store", track_row_count(scratch._store))
        for name in functions:
            patch.setattr(name, track_row_count(resolve_name(name)))
        yield
    assert max(row_counts) <= limit


@pytest.fixture(scope="module")
def graph(spark) -> TeamGraph:
    """Build a team whose papers each omit a different member, plus one paper by the last member and a non-member."""
    memberships_df = spark.range(MEMBERS * PAPERS).selectExpr(
        f"id DIV {MEMBERS} AS paper", f"id % {MEMBERS} AS member"
    )
    extra_paper_df = table(
        spark, "paper long, member long", [(-1, MEMBERS - 1), (-1, NON_MEMBER_ID)]
    )
    return TeamGraph.build(
        memberships_df.where("paper <> member").union(extra_paper_df), "paper", "member"
    )


def test_cross_team_pair_count_is_below_membership_count(graph):
    assert cross_team_pairs(graph.homes.seats, "team").count() < MEMBERS * PAPERS


def test_triangles_and_degrees(graph):
    triangles_per_member = math.comb(MEMBERS - 1, 2)
    expected = [
        (member, MEMBERS - 1, triangles_per_member) for member in range(MEMBERS - 1)
    ]
    expected += [(MEMBERS - 1, MEMBERS, triangles_per_member), (NON_MEMBER_ID, 1, 0)]
    assert_same_rows(graph.named(count_team_triangles(graph)), expected)
    assert_same_rows(graph.named(graph.degrees()), [row[:2] for row in expected])


def test_core_numbers_and_betweenness_do_not_materialize_clique(graph, monkeypatch):
    with at_most_rows(monkeypatch, MEMBERS * PAPERS):
        cores_df = graph.named(compute_core_numbers(graph.homes)).drop("degree")
        betweenness_df = graph.named(
            estimate_betweenness(graph.homes, max_error=0.5)
        ).where(F.col("betweenness") > 0)
    assert_same_rows(
        cores_df,
        [*((member, MEMBERS - 1) for member in range(MEMBERS)), (NON_MEMBER_ID, 1)],
    )
    assert_same_rows(betweenness_df, [(MEMBERS - 1, 2 / MEMBERS)])


def test_label_propagation_matches_dense_matrix_reference(graph, monkeypatch):
    incidence = np.zeros((MEMBERS + 1, PAPERS + 1), np.float32)
    incidence[:MEMBERS, :PAPERS], incidence[-2:, -1] = 1 - np.eye(MEMBERS, PAPERS), 1
    weights, labels = incidence @ incidence.T, np.arange(MEMBERS + 1)
    np.fill_diagonal(weights, 0)
    for _ in range(2):
        labels = np.array([np.bincount(labels, row).argmax() for row in weights])
    with at_most_rows(
        monkeypatch, 2 * MEMBERS * PAPERS, "scholarspark.graph.labels.tiled_join"
    ):
        result_df = restore_vertex_names(
            graph.named(propagate_team_labels(graph, 2)), "label", graph.vertices
        )
    assert_same_rows(result_df, enumerate(labels.tolist()))


def test_suggestions_scale_to_paper_with_thousands_of_authors(spark, monkeypatch):
    large_team = [f"Member {i:04}" for i in range(MEMBERS)]
    small_teams = [
        [large_team[7], "Ann"],
        ["Ann", "Bob"],
        *([f"Other {i}", f"Other {i + 1}"] for i in range(9)),
    ]
    rows = [
        catalog_row(str(i), names, venue=f"V{i}")
        for i, names in enumerate([large_team, *small_teams])
    ]
    join_functions = [
        f"scholarspark.operators.paths.{name}" for name in ("split_join", "tiled_join")
    ]
    # Each member is joined to at most the top ten candidates from each of three lists: team, field and corpus.
    with at_most_rows(monkeypatch, 30 * MEMBERS, *join_functions):
        coauthors = suggest_coauthors(make_records_df(spark, *rows), 2020, 5).collect()
        venues = suggest_venues(make_records_df(spark, *rows), 2020, 5).collect()

    past_coauthors = brute_force.build_adjacency(
        pair for names in small_teams for pair in combinations(names, 2)
    )
    assert len(coauthors) == len(venues) == 5 * (MEMBERS + 12)
    assert not any(row.author[0] == row.suggested[0] == "M" for row in coauthors)
    assert not any(
        row.suggested in past_coauthors.get(row.author, ()) for row in coauthors
    )
    assert ("Bob", 1, large_team[7]) in coauthors
