"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008)."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.functions.sampling import uniform_hash
from scholarspark.graph.components import connected_components
from scholarspark.graph.messages import Step, sender
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import Snapshot, materialize, snapshot

# Fraction of vertices allowed to move per sweep, since simultaneous moves by neighbours can cancel out.
MOVE_FRACTION = 0.75


def improve_communities(
    edges: DataFrame, seeds: DataFrame, min_gain: float = 0.002
) -> DataFrame:
    """Return ``vertex, community`` for symmetric weighted edges, with at least the modularity of ``seeds``.

    ``seeds`` assigns every vertex an initial numeric ``community``. Individual vertices move first,
    while each sweep gains more than ``min_gain``. The graph is then coarsened to one vertex per community
    and the process repeats until no communities merge. Finally, communities are split into connected
    components, which never lowers modularity, and each is labelled with its smallest vertex id.
    """
    strengths = edges.groupBy(F.col("src").alias("vertex")).agg(
        F.sum("weight").alias("strength")
    )
    initial_state = snapshot(strengths.join(seeds, "vertex"), weight=F.sum("strength"))
    if not initial_state.count:
        return initial_state.rows.select("vertex", "community")
    total_weight = initial_state.figures["weight"]

    state = _move_vertices(edges, initial_state, total_weight, min_gain)
    assignment = state.rows.select("vertex", "community")
    level_edges = edges
    while True:
        level_edges, coarse_state = _coarsen(level_edges, state.rows)
        if (
            state := _move_vertices(level_edges, coarse_state, total_weight, min_gain)
        ) is coarse_state:
            break
        mapping = state.rows.selectExpr("vertex AS old", "community")
        assignment = split_join(
            assignment.toDF("vertex", "old"), mapping, "old"
        ).select("vertex", "community")

    assignment = materialize(assignment)
    internal_edges = _with_communities(edges.where("src < dst"), assignment).where(
        "src_community = dst_community"
    )
    return connected_components(assignment, internal_edges).select(
        "vertex", F.col("component").alias("community")
    )


def _coarsen(edges: DataFrame, state: DataFrame) -> tuple[DataFrame, Snapshot]:
    """Collapse each community into a vertex; return the new edges and a state of singleton communities."""
    cross_edges = _with_communities(edges, state).where(
        "src_community <> dst_community"
    )
    weights = (
        cross_edges.groupBy("src_community", "dst_community")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "weight")
    )
    communities = state.groupBy("community").agg(F.sum("strength").alias("strength"))
    return materialize(weights), snapshot(
        communities.withColumn("vertex", F.col("community"))
    )


def _with_communities(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = split_join(
            edges,
            assignment.select("vertex", "community").toDF(
                endpoint, f"{endpoint}_community"
            ),
            endpoint,
        )
    return edges


def _move_vertices(
    edges: DataFrame, initial_state: Snapshot, total_weight: int, min_gain: float
) -> Snapshot:
    """Run the local moving phase and return the best ``vertex, strength, community`` state.

    The result may be ``initial_state``; all other snapshots are discarded. The search stops when the
    estimated gain of all possible moves is at most ``min_gain``. It also stops when a sweep gains at
    most that much, unless sampling excluded the vertices with the most to gain.
    """
    metrics = {
        name: F.sum(name) / total_weight
        for name in ("modularity", "planned", "possible")
    }
    best_state = initial_state
    state = initial_state
    best_modularity = -math.inf
    enough_gain_sampled = False
    with sender(edges) as send:
        for sweep in count():
            next_state = snapshot(
                _run_sweep(send, state.rows.drop(*metrics), total_weight, sweep),
                **metrics,
            )
            modularity, planned, possible = (
                next_state.figures[name] for name in metrics
            )
            gain, stale_state = modularity - best_modularity, state
            if gain > 0:
                best_state, best_modularity, stale_state = state, modularity, best_state
            if stale_state is not best_state:
                stale_state.discard()
            if possible - modularity <= min_gain or (
                enough_gain_sampled and gain <= min_gain
            ):
                next_state.discard()
                return best_state
            state, enough_gain_sampled = (
                next_state,
                planned >= (modularity + possible) / 2,
            )


def _run_sweep(
    send: Step, state: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Return each vertex's next community and three scores (observed minus expected edge weight).

    The scores are for its current (``modularity``), next (``planned``) and best (``possible``) community.
    Excluding a vertex from its own community's volume shifts modularity only by a constant.
    """
    messages = send(state.select("vertex", "community")).selectExpr(
        "dst AS vertex", "community", "weight"
    )
    self_messages = state.selectExpr("vertex", "community", "0L AS weight")
    candidates = (
        messages.unionByName(self_messages)
        .groupBy("vertex", "community")
        .agg(F.sum("weight").alias("pull"))
    )
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    candidates = split_join(candidates, volumes, "community")
    candidates = split_join(
        candidates, state.withColumnRenamed("community", "own"), "vertex"
    )

    is_current = F.col("community") == F.col("own")
    volume_without_vertex = F.col("volume") - F.when(
        is_current, F.col("strength")
    ).otherwise(0)
    score = F.col("pull") - F.col("strength") * (volume_without_vertex / total_weight)
    is_eligible = is_current | (uniform_hash(F.lit(sweep), "vertex") < MOVE_FRACTION)
    selected = F.max(
        F.when(is_eligible, F.struct(score.alias("surplus"), is_current, "community"))
    )
    return candidates.groupBy("vertex", "strength").agg(
        selected["community"].alias("community"),
        F.max(F.when(is_current, score)).alias("modularity"),
        selected["surplus"].alias("planned"),
        F.max(score).alias("possible"),
    )
