"""Tests for graph algorithms on graphs with known results, using the join strategies chosen for large inputs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from scholarspark.graph import components
from scholarspark.graph.betweenness import sample_shortest_paths
from scholarspark.graph.cores import compute_core_numbers
from scholarspark.graph.cycles import strongly_connected_components
from scholarspark.graph.labels import propagate_team_labels
from scholarspark.graph.modularity import improve_communities
from scholarspark.graph.numbering import restore_vertex_names
from scholarspark.graph.property_graph import Graph, GraphMetrics
from scholarspark.graph.teams import TeamGraph
from scholarspark.graph.triangles import estimate_triangles, count_team_triangles
from scholarspark.operators.homes import PrimaryTeamNetwork
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.corpora import table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

CLIQUE = list(combinations("abcd", 2))
RING = list(pairwise("efghie"))
STAR = [("j", leaf) for leaf in "klm"]
ISOLATED_EDGE = [("n", "o")]


@pytest.fixture(autouse=True)
def few_partitions(configure):
    """Use three shuffle partitions instead of eight, which still distributes rows but speeds up iterative jobs."""
    configure({"spark.sql.shuffle.partitions": "3"})


def symmetrize_edges(pairs) -> list[tuple]:
    return [edge for a, b in pairs for edge in ((a, b), (b, a))]


def create_edges_df(spark, pairs):
    return table(
        spark,
        "src long, dst long, weight long",
        [(*edge, 1) for edge in symmetrize_edges(pairs)],
    )


def build_team_graph(spark, teams) -> TeamGraph:
    memberships = [
        (team_id, member) for team_id, team in enumerate(teams) for member in team
    ]
    return TeamGraph.build(
        table(spark, "paper long, member long", memberships), "paper", "member"
    )


@pytest.fixture(scope="module")
def measures(spark) -> GraphMetrics:
    """Metrics for the graphs above, a directed triangle with a parallel edge and self-loop, and isolated vertex z."""
    triangle = [("p", "q"), ("p", "q"), ("q", "r"), ("r", "p"), ("p", "p")]
    edges = [
        *symmetrize_edges(CLIQUE + RING + STAR + ISOLATED_EDGE),
        *triangle,
        ("z", "no vertex"),
        (None, "z"),
    ]
    vertices = table(spark, "id string", "aabcdefghijklmnopqrz")
    return GraphMetrics(Graph(vertices, table(spark, "src string, dst string", edges)))


def test_triangle_count_ignores_direction_parallel_edges_and_self_loops(measures):
    expected = (
        dict.fromkeys("abcd", 3)
        | dict.fromkeys("pqr", 1)
        | dict.fromkeys("efghijklmnoz", 0)
    )
    assert_same_rows(measures.triangle_count().drop("degree"), expected.items())


def test_pagerank_single_iteration(measures):
    contributions = (
        dict.fromkeys("abcdefghinor", 1)
        | dict.fromkeys("klm", 1 / 3)
        | {"j": 3, "p": 4 / 3, "q": 2 / 3}
    )
    expected = [
        (vertex, 0.15 + 0.85 * contribution)
        for vertex, contribution in contributions.items()
    ]
    assert_same_rows(measures.pagerank(iterations=1), [*expected, ("z", 0.15)])


def test_label_propagation_converges_on_clique_and_oscillates_on_isolated_edge(
    measures,
):
    labels = dict(measures.label_propagation().collect())
    assert (
        "".join(labels[vertex] for vertex in "abcd" "jklm" "no" "z") == "aaaa"
        "kjjj"
        "on"
        "z"
    )


def test_components_are_labeled_by_min_vertex_id(measures):
    groups = ["abcd", "efghi", "jklm", "no", "pqr", "z"]
    assert_same_rows(
        measures.components(),
        [(vertex, group[0], len(group)) for group in groups for vertex in group],
    )


def test_connected_components_of_long_chains_spanning_partitions(spark):
    vertex_ids = random.Random(3).sample(range(3000), 3000)
    pairs = [*pairwise(vertex_ids[:2000]), *pairwise(vertex_ids[2000:2990])]
    actual = components.connected_components(
        spark.range(3000).toDF("vertex"), create_edges_df(spark, pairs)
    )
    expected = brute_force.components(brute_force.build_adjacency(pairs), vertex_ids)
    assert_same_rows(
        actual, [(vertex, *component) for vertex, component in expected.items()]
    )


def test_core_numbers_converge_on_clique_with_long_tail(spark):
    graph = build_team_graph(
        spark, [*combinations(range(5), 2), *pairwise(range(4, 16))]
    )
    cores = graph.named(compute_core_numbers(graph.homes)).drop("degree")
    assert_same_rows(cores, [(vertex, 4 if vertex < 5 else 1) for vertex in range(16)])


def test_triangles_and_cores_of_overlapping_and_duplicate_teams(spark):
    rng = random.Random(5)
    teams = [
        rng.sample(range(250), size)
        for size in (150, 100, 70, *(rng.randint(2, 6) for _ in range(150)))
    ]
    graph = build_team_graph(spark, teams + teams[:5])
    adjacency = brute_force.build_adjacency(
        pair for team in teams for pair in combinations(team, 2)
    )
    assert_same_rows(
        graph.named(count_team_triangles(graph)).drop("degree"),
        brute_force.triangles(adjacency).items(),
    )
    assert_same_rows(
        graph.named(compute_core_numbers(graph.homes)).drop("degree"),
        brute_force.core_numbers(adjacency).items(),
    )


@pytest.mark.parametrize("iterations", [1, 3])
def test_large_team_label_propagation_matches_pairwise_result(spark, iterations):
    rng = random.Random(6)
    teams = [
        {
            member: rng.randint(1, 3)
            for member in rng.sample(range(300), rng.randint(2, 7))
        }
        for _ in range(120)
    ]
    teams += [
        dict(list(team.items())[team_id % 2 :])
        for team_id, team in enumerate(teams[:40])
    ]
    memberships = [
        (team_id, *member_weight)
        for team_id, team in enumerate(teams)
        for member_weight in team.items()
    ]
    graph = TeamGraph.build(
        table(spark, "paper long, member long, weight long", memberships),
        "paper",
        "member",
    )
    actual = restore_vertex_names(
        graph.named(propagate_team_labels(graph, iterations, crowd_above=3)),
        "label",
        graph.vertices,
    )
    edges = [
        (a, b)
        for team in teams
        for a, b in combinations(team, 2)
        for _ in range(team[a] * team[b])
    ]
    assert_same_rows(actual, brute_force.labels(edges, iterations).items())


def test_sampled_triangle_estimate_on_dense_graph_is_within_tolerance(spark):
    rng = random.Random(4)
    pairs = [pair for pair in combinations(range(300), 2) if rng.random() < 0.7]
    exact_count = (
        sum(brute_force.triangles(brute_force.build_adjacency(pairs)).values()) // 3
    )
    estimate = (
        estimate_triangles(build_team_graph(spark, pairs), relative_error=0.03)
        .first()
        .n_triangles
    )
    assert estimate != exact_count
    assert estimate == pytest.approx(exact_count, rel=0.09)


def test_shortest_paths_are_sampled_uniformly(spark):
    shortest_paths = [(0, 1, 3, 6), (0, 2, 3, 6), (0, 4, 5, 6)]
    other_paths = [(1, 2), (0, 7, 8, 9, 6), (10, 11)]
    teams = [
        (0, 1, 2),
        (1, 2, 3),
        *(pair for path in shortest_paths + other_paths for pair in pairwise(path)),
    ]
    memberships = [
        (team_id, len(team), vertex)
        for team_id, team in enumerate(teams)
        for vertex in team
    ]
    network = PrimaryTeamNetwork(
        table(spark, "team long, team_size long, vertex long", memberships)
    )
    unreachable = (-1, 0, 10)
    pairs = table(
        spark,
        "pair long, src long, dst long",
        [unreachable, *((pair_id, 0, 6) for pair_id in range(1500))],
    )
    path_counts = Counter(
        tuple(sorted(row.route))
        for row in sample_shortest_paths(
            network.members(), network.edges, pairs
        ).collect()
    )
    assert path_counts == pytest.approx(dict.fromkeys(shortest_paths, 500), abs=75)


def test_communities_separate_two_cliques_joined_by_an_edge(spark):
    pairs = [*combinations(range(6), 2), *combinations(range(6, 12), 2), (5, 6)]
    seeds = table(
        spark,
        "vertex long, community long",
        [(vertex, int(vertex > 3)) for vertex in range(12)],
    )
    actual = improve_communities(create_edges_df(spark, pairs), seeds)
    assert_same_rows(actual, [(vertex, 0 if vertex < 6 else 6) for vertex in range(12)])


def test_communities_merge_across_multiple_levels(spark):
    """Eight-vertex chains are seeded as pairs. Level one yields 64 communities of four; only level two merges those."""
    edge_rows = [
        (vertex - 1, vertex, (12, 100, 30, 100)[vertex % 4])
        for vertex in range(256)
        if vertex % 8
    ]
    edges = table(
        spark,
        "src long, dst long, weight long",
        edge_rows + [(b, a, weight) for a, b, weight in edge_rows],
    )
    seeds = table(
        spark,
        "vertex long, community long",
        [(vertex, vertex // 2) for vertex in range(256)],
    )
    sizes = Counter(
        community for _, community in improve_communities(edges, seeds).collect()
    )
    assert list(sizes.values()).count(8) > 16


@pytest.mark.parametrize("task_edges", [8, 1000])
def test_scc_matches_brute_force_with_and_without_partitioning(spark, task_edges):
    rng = random.Random(7)
    cycles = [
        [vertex, *range(vertex + 1, vertex + rng.randint(2, 5)), vertex]
        for vertex in range(0, 60, 5)
    ]
    edges = [edge for cycle in cycles for edge in pairwise(cycle)] + [
        rng.sample(range(60), 2) for _ in range(16)
    ]
    actual = strongly_connected_components(
        spark.range(62).toDF("vertex"),
        table(spark, "src long, dst long", edges),
        task_edges,
    )
    expected = brute_force.strong_components(edges, range(62))
    assert_same_rows(
        actual, [(vertex, *component) for vertex, component in expected.items()]
    )
