"""PageRank (Brin and Page, 1998) in the unnormalised form, where a typical rank is about 1."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.messages import (
    Step,
    iterate_with_checkpoints,
    sender,
    team_senders,
)
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize, read_snapshots, snapshot

# Default damping factor (the fraction of its rank that a vertex propagates) and iteration count.
DAMPING = 0.85
PAGERANK_ITERATIONS = 10

# Number of propagation steps between checkpoints.
STRIDE = 4

# Switch to a single task once the active edges are within both this count and this fraction of all edges.
TAIL_EDGES = 1_000_000
TAIL_SHARE = 0.1


def weighted_pagerank(
    vertices: DataFrame, edges: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Return ``vertex, pagerank`` after a fixed number of synchronous iterations from an initial rank of 1."""
    base_ranks = _initialize_ranks(vertices, 1 - damping)
    with sender(_normalize_edge_weights(edges, damping)) as send:

        def update_ranks(ranks: DataFrame) -> DataFrame:
            return _sum_contributions(
                base_ranks.union(_compute_contributions(send, ranks))
            )

        return iterate_with_checkpoints(
            update_ranks, _initialize_ranks(vertices, 1.0), iterations, STRIDE
        )


def team_pagerank(
    memberships: DataFrame, iterations: int, damping: float = DAMPING
) -> DataFrame:
    """Compute the equivalent of ``weighted_pagerank`` directly from team memberships.

    The edge weight between two members is the number of teams they share, but those edges are never
    materialized. Each member sends its rank per unit of edge weight to each of its teams and receives
    the team totals minus its own contributions, so an iteration is at most linear in the number of
    memberships. Members whose only team is the same have equal ranks and share one proxy vertex.
    """
    members = materialize(
        memberships.groupBy("vertex").agg(
            (1 / F.sum(F.col("team_size") - 1)).alias("pays"),
            F.count("*").alias("n_teams"),
            F.when(F.count("*") == 1, F.min("team")).alias("only_team"),
        )
    )
    multi_team = members.where("n_teams > 1")
    single_team = members.where("n_teams = 1").withColumnRenamed("only_team", "team")
    member_edges = split_join(memberships, multi_team, "vertex").selectExpr(
        "vertex", "team", "pays", "1L AS receives", "0D AS each"
    )
    # Subtract self-contributions via a synthetic one-member team, so each iteration reads the ranks only once.
    self_edges = multi_team.selectExpr(
        "vertex", "-1 - vertex", "pays", "-n_teams", "0D"
    )
    # A team has at most one proxy vertex, so the team's own row can carry that proxy's self-contribution.
    proxy_edges = (
        single_team.groupBy("team", "pays")
        .count()
        .selectExpr("-1 - team", "team", "count * pays", "1L", "pays")
    )
    edges = materialize(member_edges.union(self_edges).union(proxy_edges))

    with team_senders(edges, "pays", "receives", "each") as (
        send_to_teams,
        send_to_members,
    ):

        def update_ranks(ranks: DataFrame) -> DataFrame:
            aggregations = F.expr("sum(pagerank * pays) AS total"), F.expr(
                "sum(pagerank * each) AS deduction"
            )
            totals = (
                send_to_teams(ranks)
                .groupBy(F.col("dst").alias("vertex"))
                .agg(*aggregations)
            )
            rank = (
                1
                - damping
                + damping * F.expr("sum(total * receives - if(each > 0, deduction, 0))")
            )
            return (
                send_to_members(totals)
                .groupBy(F.col("dst").alias("vertex"))
                .agg(rank.alias("pagerank"))
            )

        initial_ranks = edges.where("team < 0 OR vertex < 0").select(
            "vertex", F.lit(1.0).alias("pagerank")
        )
        ranks = iterate_with_checkpoints(
            update_ranks, initial_ranks, iterations, store_every=2
        )
    proxy_ranks = ranks.where("vertex < 0").selectExpr(
        "-1 - vertex AS team", "pagerank"
    )
    return ranks.where("vertex >= 0").union(
        split_join(single_team, proxy_ranks, "team").select("vertex", "pagerank")
    )


def converged_pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return ``vertex, pagerank`` for a directed graph, iterating until convergence.

    The rank of dangling vertices is not redistributed. A rank is the sum of the residuals received
    after 0, 1, 2, ... steps. Each step propagates only the latest residuals, so steps get cheaper as
    paths terminate. Residuals are checkpointed every ``STRIDE`` steps, pruning those at or below
    ``tolerance`` times the base rank; each pruning lowers any rank by at most that fraction. The
    intermediate residuals are recovered at the end by propagating the sum of the checkpoints.

    A few short cycles can stay active for a hundred steps after all other paths have terminated.
    Once few active edges remain, a single task runs those steps on that subgraph. Residuals that
    leave the subgraph are then propagated as usual.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "PageRank converges only for 0 <= damping < 1 and a positive tolerance"
        )
    base_rank = 1 - damping
    threshold = tolerance * base_rank
    transitions = _normalize_edge_weights(edges.withColumn("weight", F.lit(1)), damping)
    initial_ranks = snapshot(_initialize_ranks(vertices, base_rank))
    n_edges = transitions.count()
    max_local_edges = min(TAIL_EDGES, TAIL_SHARE * n_edges)
    mean_degree = n_edges / max(initial_ranks.count, 1)
    with sender(transitions) as send:
        checkpoints = [initial_ranks]
        tail_snapshots = []
        local_ranks = []
        residuals = _after_a_stride(send, initial_ranks.rows)
        while (
            frontier := snapshot(residuals.where(F.col("pagerank") > threshold))
        ).count:
            tail_snapshots.append(frontier)
            active_vertices = read_snapshots(tail_snapshots).select("vertex").distinct()
            may_fit = (
                max(
                    sum(snap.count for snap in tail_snapshots),
                    frontier.count * mean_degree,
                )
                <= max_local_edges
            )
            if (
                may_fit
                and (active_edges := snapshot(send(active_vertices))).count
                <= max_local_edges
            ):
                local_result = materialize(
                    _propagate_residuals_locally(
                        active_edges.rows,
                        frontier.rows.union(_initialize_ranks(active_vertices, 0.0)),
                        threshold,
                    )
                )
                local_ranks.append(
                    local_result.selectExpr("vertex", "settled AS pagerank")
                )
                residuals = local_result.select("vertex", "pagerank")
            else:
                checkpoints.append(frontier)
                tail_snapshots.clear()
                residuals = _after_a_stride(send, frontier.rows)
        ranks = checkpoint_sum = materialize(
            _sum_contributions(read_snapshots(checkpoints))
        )
        for _ in range(STRIDE - 2):
            ranks = _sum_contributions(
                checkpoint_sum.union(_compute_contributions(send, ranks))
            )
        return materialize(
            _sum_contributions(
                reduce(
                    DataFrame.union,
                    [checkpoint_sum, _compute_contributions(send, ranks), *local_ranks],
                )
            )
        )


def _propagate_residuals_locally(
    transitions: DataFrame, amounts: DataFrame, threshold: float
) -> DataFrame:
    """Propagate the residuals of the vertices in ``amounts``, in one task, until none exceeds ``threshold``.

    ``transitions`` must contain all their outgoing edges. Returns ``vertex, settled, pagerank``, where
    ``settled`` is the rank already propagated from the vertex and ``pagerank`` is its remaining residual.
    """

    def propagate(table: pa.Table) -> pa.Table:
        edge_rows = table.filter(table["dst"].is_valid())
        residual_rows = table.filter(table["dst"].is_null())
        id_arrays = [
            column.to_numpy()
            for column in (edge_rows["src"], edge_rows["dst"], residual_rows["src"])
        ]
        vertex_ids, indices = np.unique(np.concatenate(id_arrays), return_inverse=True)
        src_idx, dst_idx, active_idx = np.split(
            indices, [len(edge_rows), 2 * len(edge_rows)]
        )
        weights = edge_rows["share"].to_numpy()
        is_active = np.bincount(active_idx, minlength=len(vertex_ids)) > 0
        propagated = np.zeros(len(vertex_ids))
        residuals = np.bincount(
            active_idx, residual_rows["pagerank"].to_numpy(), len(vertex_ids)
        )
        while (outgoing := residuals * is_active).max() > threshold:
            propagated += outgoing
            residuals = (
                residuals
                - outgoing
                + np.bincount(dst_idx, outgoing[src_idx] * weights, len(vertex_ids))
            )
        return pa.table(
            {"vertex": vertex_ids, "settled": propagated, "pagerank": residuals}
        )

    combined = transitions.unionByName(
        amounts.withColumnRenamed("vertex", "src"), allowMissingColumns=True
    )
    schema = f"vertex {dict(combined.dtypes)['src']}, settled double, pagerank double"
    return combined.groupBy().applyInArrow(propagate, schema)


def _normalize_edge_weights(edges: DataFrame, damping: float) -> DataFrame:
    """Return ``src, dst, share``, where ``share`` is the damped fraction of rank sent along the edge."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    return materialize(split_join(edges, totals, "src").select("src", "dst", share))


def _initialize_ranks(vertices: DataFrame, rank: float) -> DataFrame:
    return vertices.select("vertex", F.lit(rank).alias("pagerank"))


def _compute_contributions(send: Step, ranks: DataFrame) -> DataFrame:
    return send(ranks).selectExpr("dst AS vertex", "pagerank * share AS pagerank")


def _after_a_stride(send: Step, amounts: DataFrame) -> DataFrame:
    for _ in range(STRIDE):
        amounts = _sum_contributions(_compute_contributions(send, amounts))
    return amounts


def _sum_contributions(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("vertex").agg(F.sum("pagerank").alias("pagerank"))
