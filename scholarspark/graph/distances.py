"""Shortest distances and reachability in a team network, computed from memberships rather than pairwise edges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.graph.messages import team_senders
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize, read_snapshots, snapshot

# Key columns of a team group, and the approximate maximum number of teams per group.
TEAM_GROUP_KEYS = ("host", "part")
CIRCLE_TEAMS = 256

# Approximate limit on memberships per task, since a task sorts one sketch per membership.
MEMBERSHIPS_PER_TASK = 100_000


def compute_shortest_distances(
    memberships: DataFrame, source_vertices: DataFrame
) -> DataFrame:
    """Return ``vertex, distance`` for every vertex reachable from any of ``source_vertices`` through shared teams."""
    levels = [snapshot(source_vertices.select("vertex", F.lit(0).alias("distance")))]
    with team_senders(memberships) as senders:
        while levels[-1].count:
            reached = levels[-1].rows
            for send in senders:
                reached = send(reached).select(F.col("dst").alias("vertex")).distinct()
            # The graph is undirected, so any revisited vertex is in one of the last two BFS levels.
            unvisited = reached.join(read_snapshots(levels[-2:]), "vertex", "left_anti")
            levels.append(
                snapshot(unvisited.withColumn("distance", F.lit(len(levels))))
            )
    return read_snapshots(levels)


def estimate_reach(
    memberships: DataFrame, max_hops: int, precision: int = 10
) -> DataFrame:
    """Return ``vertex, reach``: the approximate number of vertices within ``max_hops``, including the vertex itself.

    Each vertex keeps a HyperLogLog sketch of its reachable set, and every hop unions the sketches
    of teammates (Boldi, Rosa and Vigna, 2011). A sketch has ``2 ** precision`` registers regardless
    of cardinality; its standard error is ``1.04 / sqrt(2 ** precision)``.

    Sketches are expensive to shuffle, so each team group is processed in one task. A sketch is shuffled
    once per group instead of once per team, and only for relay vertices.
    """
    member_sketch = F.hll_sketch_agg("vertex", precision)
    merged_sketch = F.hll_union_agg("sketch")
    if max_hops < 1:
        return memberships.groupBy("vertex").agg(
            F.hll_sketch_estimate(member_sketch).alias("reach")
        )
    n_partitions = max(
        get_shuffle_partitions(memberships.sparkSession),
        memberships.count() // MEMBERSHIPS_PER_TASK,
    )

    def merge_team_sketches(group_members: DataFrame, team_agg: Column) -> DataFrame:
        exploded = group_members.repartition(n_partitions, *TEAM_GROUP_KEYS).withColumn(
            "team", F.explode("teams")
        )
        team_sketches = exploded.withColumn(
            "sketch", team_agg.over(Window.partitionBy("team", *TEAM_GROUP_KEYS))
        )
        aggregations = F.collect_list("team").alias("teams"), merged_sketch.alias(
            "sketch"
        )
        return team_sketches.groupBy(
            *TEAM_GROUP_KEYS, "vertex", "is_shared", "relays"
        ).agg(*aggregations)

    members = _group_memberships(memberships)
    sketches = merge_team_sketches(members, member_sketch)
    for hop in range(2, max_hops + 1):
        relay_sketches = sketches.where("relays").repartition(n_partitions, "vertex")
        group_members = relay_sketches.withColumn(
            "sketch", merged_sketch.over(Window.partitionBy("vertex"))
        )
        if hop == max_hops:
            group_members = group_members.unionByName(
                members.where("NOT relays"), allowMissingColumns=True
            )
        sketches = merge_team_sketches(group_members, merged_sketch)

    # A vertex in a single group already has its complete sketch, so shuffle only the estimate.
    partial_results = sketches.selectExpr(
        "vertex",
        "if(is_shared, sketch, NULL) AS sketch",
        "if(is_shared, NULL, hll_sketch_estimate(sketch)) AS reach",
    )
    reach = F.coalesce(F.max("reach"), F.hll_sketch_estimate(merged_sketch))
    return materialize(
        partial_results.repartition(n_partitions, "vertex")
        .groupBy("vertex")
        .agg(reach.alias("reach"))
    )


def _group_memberships(memberships: DataFrame) -> DataFrame:
    """Collect each vertex's teams by team group, returning ``vertex, host, part, teams, is_shared, relays``.

    Teams are grouped by ``host``, their member with the most teams; a host with many teams is salted into
    several groups. ``is_shared`` marks vertices in multiple groups, and ``relays`` marks shared vertices and
    hosts. Shortest paths never need to pass through any other vertex, as its host is adjacent to all its neighbours.
    """
    vertex_window = Window.partitionBy("vertex")
    team_counts = memberships.select(
        "team", "vertex", F.count("*").over(vertex_window).alias("n_teams")
    )
    host = F.max(F.struct("n_teams", "vertex")).over(Window.partitionBy("team"))
    salt = F.pmod(F.hash("team"), F.ceil(host["n_teams"] / CIRCLE_TEAMS))
    assignments = team_counts.select(
        "vertex", "team", host["vertex"].alias("host"), salt.alias("part")
    )
    members = (
        assignments.repartition("vertex")
        .groupBy("vertex", *TEAM_GROUP_KEYS)
        .agg(F.collect_list("team").alias("teams"))
    )
    flagged_members = members.withColumn(
        "is_shared", F.count("*").over(vertex_window) > 1
    )
    return materialize(
        flagged_members.withColumn("relays", F.expr("is_shared OR vertex = host"))
    )
