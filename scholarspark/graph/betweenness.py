"""Approximate betweenness centrality by sampling shortest paths (Riondato and Kornaropoulos, 2016).

The sample size depends on the error tolerance, not on the graph. Each path is found by a balanced
bidirectional BFS that always expands the frontier with the lower total degree (Borassi and
Natale, 2016). In a network with hubs, the frontiers usually meet at a hub before either expands it,
so a search visits only a small part of the graph. All searches advance in the same iterations.
Paths are aggregated per primary team before they are extended to the team's other members.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions.sampling import uniform_hash
from scholarspark.graph.components import connected_components, build_star_edges
from scholarspark.graph.messages import Step, sender
from scholarspark.operators.homes import PrimaryTeamNetwork, cross_team_pairs
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize, snapshot

# The error tolerance covers this many standard errors, even at the worst-case proportion of 0.5.
STANDARD_ERRORS = 5


def estimate_betweenness(
    network: PrimaryTeamNetwork, max_error: float = 0.05
) -> DataFrame:
    """Return ``vertex, betweenness`` for a team network, with estimates normalised to between 0 and 1.

    Halving ``max_error`` requires four times as many paths. Only connected, non-adjacent pairs
    have intermediate vertices, so only those are sampled.
    """
    if max_error <= 0:
        raise ValueError("max_error must be positive")
    members = materialize(
        network.members(network.edges).select("vertex", "home", "degree")
    )
    vertices = snapshot(
        connected_components(
            members, build_star_edges(network.seats, "team", "vertex")
        ).join(members, "vertex"),
        distant=F.sum((F.col("component_size") - 1 - F.col("degree")) / 2),
    )
    n_vertices = vertices.count
    n_eligible_pairs = vertices.figures["distant"]
    if not n_eligible_pairs:
        return members.select("vertex", F.lit(0.0).alias("betweenness"))

    target_sample_size = (STANDARD_ERRORS * 0.5 / max_error) ** 2
    pairs = snapshot(
        _sample_pairs(
            vertices.rows, network.edges, target_sample_size / n_eligible_pairs
        )
    )
    inner_vertex = F.explode(F.slice("route", 2, F.size("route") - 2)).alias("vertex")
    visits = (
        sample_shortest_paths(members, network.edges, pairs.rows)
        .select(inner_vertex)
        .groupBy("vertex")
        .count()
    )
    scale_factor = (
        n_eligible_pairs
        / max(pairs.count, 1)
        / ((n_vertices - 1) * (n_vertices - 2) / 2)
    )
    estimate = F.coalesce("count", F.lit(0)) * scale_factor
    return members.join(visits, "vertex", "left").select(
        "vertex", estimate.alias("betweenness")
    )


def _sample_pairs(vertices: DataFrame, edges: DataFrame, rate: float) -> DataFrame:
    """Sample connected, non-adjacent pairs as ``pair, src, dst``, each at least ``rate`` times on average.

    Vertices are hashed into buckets and paired within each bucket.
    """
    bucket = F.pmod(
        F.xxhash64(F.lit("bucket"), "vertex"), F.lit(max(1, math.floor(1 / rate)))
    ).alias("bucket")
    candidates = cross_team_pairs(
        vertices.select("component", bucket, "vertex", "home"), ["component", "bucket"]
    )
    non_adjacent = candidates.selectExpr("vertex_a AS src", "vertex_b AS dst").join(
        edges, ["src", "dst"], "left_anti"
    )
    replicated = non_adjacent.withColumn(
        "draw", F.explode(F.sequence(F.lit(1), F.lit(math.ceil(rate))))
    )
    return replicated.select(
        F.xxhash64("src", "dst", "draw").alias("pair"), "src", "dst"
    )


def sample_shortest_paths(
    members: DataFrame, edges: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return ``pair, route`` with one uniformly sampled shortest path for each connected pair.

    ``members`` has columns ``vertex, home, degree``, and ``edges`` holds the edges between different primary teams.
    """
    members = members.select("vertex", "home", "degree")
    active_count = F.count_if(F.col("role") != "meeting")
    endpoints = pairs.select(
        "pair", F.expr("stack(2, 1, src, -1, dst) AS (side, vertex)")
    ).join(members, "vertex")
    initial_state = endpoints.selectExpr(
        "*", "1D AS paths", "array(vertex) AS route", "'front' AS role"
    )
    state = snapshot(initial_state, searching=active_count)
    destinations = members.withColumnRenamed("vertex", "dst")
    adjacency = split_join(edges.select("src", "dst"), destinations, "dst").unionByName(
        destinations.withColumn("src", _virtual_hub_id())
    )
    with sender(materialize(adjacency)) as send:
        while state.figures["searching"]:
            previous, state = state, snapshot(
                _expand_frontier(send, state.rows), searching=active_count
            )
            previous.discard()
    return state.rows.groupBy("pair").agg(_sample_weighted_path("pair", "vertex"))


def _virtual_hub_id() -> Column:
    """Return the id of the virtual hub linked to every member of a primary team. It is below all real vertex ids."""
    return -1 - F.col("home")


def _sample_weighted_path(*key_columns: str) -> Column:
    """Build an aggregate that samples one row's ``route``, weighted by its ``paths`` count."""
    return F.min_by(
        "route", -F.log1p(-uniform_hash(*key_columns)) / F.col("paths")
    ).alias("route")


def _expand_frontier(send: Step, state: DataFrame) -> DataFrame:
    """Expand one frontier of each active search by one level.

    Each row holds the number of shortest ``paths`` from one ``side`` to a vertex, and one sampled ``route``.
    Its ``role`` is ``front`` (frontier), ``behind`` (previous level) or ``meeting`` (reached from both sides).
    """
    in_frontier = F.col("role") == "front"
    degree_diff = F.sum(F.when(in_frontier, F.col("side") * F.col("degree")))
    has_both_frontiers = F.min(F.when(in_frontier, F.col("side"))) < F.max(
        F.when(in_frontier, F.col("side"))
    )
    search_status = state.groupBy("pair").agg(
        F.when(degree_diff > 0, -1).otherwise(1).alias("turn"),
        (has_both_frontiers & F.bool_and(F.col("role") != "meeting")).alias(
            "unfinished"
        ),
    )
    active = split_join(state, search_status.where("unfinished"), "pair")
    is_expanding = F.col("side") == F.col("turn")

    outgoing = (
        active.where(is_expanding & in_frontier)
        .withColumn("exit", F.explode(F.array("vertex", _virtual_hub_id())))
        .groupBy("pair", "side", "exit")
        .agg(
            F.sum("paths").alias("paths"),
            _sample_weighted_path("pair", "exit", "vertex", "side"),
        )
    )
    reached = (
        send(outgoing.withColumnRenamed("exit", "vertex"))
        .groupBy("pair", F.col("dst").alias("vertex"))
        .agg(
            *(F.max(name).alias(name) for name in ("side", "home", "degree")),
            F.sum("paths").alias("paths"),
            _sample_weighted_path("pair", "src", "dst"),
        )
    )
    visited = active.select(
        "pair", "vertex", F.struct("side", "paths", "route").alias("seen")
    ).hint("merge")
    path_suffix = F.coalesce(F.reverse("seen.route"), F.array("vertex"))
    next_level = (
        reached.join(visited, ["pair", "vertex"], "left")
        .where(~F.col("side").eqNullSafe(F.col("seen.side")))
        .withColumns(
            {
                "paths": F.col("paths") * F.coalesce("seen.paths", F.lit(1.0)),
                "route": F.concat("route", path_suffix),
                "role": F.when(F.isnull("seen"), "front").otherwise("meeting"),
            }
        )
    )
    retained_levels = active.where(~is_expanding | in_frontier).withColumn(
        "role", F.when(is_expanding, "behind").otherwise(F.col("role"))
    )
    return (
        next_level.select(*state.columns)
        .union(retained_levels.select(*state.columns))
        .union(state.where("role = 'meeting'"))
    )
