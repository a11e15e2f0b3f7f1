"""Strongly connected components: maximal sets of mutually reachable vertices.

The graph is split into partitions that no cycle crosses. Each vertex is labelled with the lowest-hashed
vertex that reaches it and the lowest-hashed vertex it reaches. Matching labels identify its component;
the remaining vertices are partitioned by their label pair (after Orzan, 2004). Sources and sinks are
trimmed before each split, and a partition that is small enough is solved in a single task.
"""

from collections import defaultdict
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.messages import sender
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import Snapshot, materialize, snapshot

# A graph partition with at most this many edges is solved in one task, using tens of megabytes of memory.
MAX_EDGES_PER_TASK = 200_000

# Trimming sources and sinks creates new ones. Repeat until a pass removes less than this fraction of the edges.
MIN_TRIM_FRACTION = 0.1


def strongly_connected_components(
    vertices: DataFrame, edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``vertex, component, component_size``, using each component's smallest vertex as its id.

    ``edges`` is a materialised ``src, dst`` table, and vertex ids are non-negative integers. The result
    does not depend on ``task_edges``.
    """
    root_dfs = []
    remaining = edges.select("src", "dst", F.lit(0).cast("long").alias("part"))
    stale_snapshots: list[Snapshot] = []
    while True:
        trimmed = _trim_iteratively(remaining, task_edges)
        large_partitions = snapshot(
            trimmed.rows.groupBy("part").count().where(F.col("count") > task_edges)
        )
        root_dfs.append(
            materialize(
                _run_local_kosaraju(
                    split_join(trimmed.rows, large_partitions.rows, "part", "left_anti")
                )
            )
        )
        for stale_snapshot in stale_snapshots:
            stale_snapshot.discard()
        if not large_partitions.count:
            trimmed.discard()
            break
        edges_to_split = split_join(
            trimmed.rows, large_partitions.rows, "part", "left_semi"
        ).drop("part")
        labels = _propagate_min_labels(edges_to_split)
        root_dfs.append(
            materialize(
                labels.rows.where("source = sink").selectExpr(
                    "vertex", "source AS root"
                )
            )
        )
        partitioned = snapshot(
            _filter_intra_partition_edges(
                edges_to_split, labels.rows.where("source <> sink")
            )
        )
        remaining = partitioned.rows
        stale_snapshots = [trimmed, labels, partitioned]

    roots = vertices.select("vertex").join(
        reduce(DataFrame.union, root_dfs), "vertex", "left"
    )
    roots = roots.withColumn("root", F.coalesce("root", "vertex"))
    components = roots.groupBy("root").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return split_join(roots, components, "root").drop("root")


def _trim_iteratively(edges: DataFrame, task_edges: int) -> Snapshot:
    """Trim sources and sinks for as long as that is cheaper than including them in label propagation."""
    trimmed = snapshot(_drop_sources_and_sinks(edges))
    while trimmed.count > task_edges:
        previous = trimmed
        trimmed = snapshot(_drop_sources_and_sinks(trimmed.rows))
        previous.discard()
        if trimmed.count > (1 - MIN_TRIM_FRACTION) * previous.count:
            break
    return trimmed


def _drop_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Keep only edges between vertices that have both incoming and outgoing edges."""
    endpoints = edges.select(F.posexplode(F.array("src", "dst")).alias("end", "vertex"))
    inner_vertices = (
        endpoints.groupBy("vertex")
        .agg((F.min("end") < F.max("end")).alias("both"))
        .where("both")
        .drop("both")
    )
    for endpoint in ("src", "dst"):
        edges = split_join(edges, inner_vertices.toDF(endpoint), endpoint, "left_semi")
    return edges


def _filter_intra_partition_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = split_join(
            edges,
            labels.select("vertex", F.struct("source", "sink")).toDF(
                endpoint, f"{endpoint}_part"
            ),
            endpoint,
        )
    return edges.where("src_part = dst_part").select(
        "src", "dst", F.xxhash64("src_part").alias("part")
    )


def _propagate_min_labels(edges: DataFrame) -> Snapshot:
    """Label each ``vertex`` with the lowest-hashed vertex that reaches it (``source``) and that it reaches (``sink``).

    Both directions run in the same iterations; the backward pass uses a reversed graph with negative ids.
    Only vertices whose label just changed send messages.
    """
    combined_edges = snapshot(
        edges.selectExpr("stack(2, src, dst, -1 - dst, -1 - src) AS (src, dst)")
    )
    original_id = F.greatest("vertex", -1 - F.col("vertex"))
    vertices = combined_edges.rows.select(
        F.explode(F.array("src", "dst")).alias("vertex")
    ).distinct()
    state = snapshot(
        vertices.withColumns({"lowest": original_id, "is_news": F.lit(True)}),
        news=F.count("*"),
    )
    with sender(combined_edges.rows) as send:
        while state.figures["news"]:
            messages = send(state.rows.where("is_news")).selectExpr(
                "dst AS vertex", "lowest", "is_news"
            )
            candidates = messages.unionByName(
                state.rows.withColumn("is_news", F.lit(False))
            )
            priority = F.xxhash64("lowest")
            min_labels = candidates.groupBy("vertex").agg(
                F.min_by("lowest", priority).alias("lowest"),
                (F.min(priority) < F.min(F.when(~F.col("is_news"), priority))).alias(
                    "is_news"
                ),
            )
            previous, state = state, snapshot(min_labels, news=F.count_if("is_news"))
            previous.discard()
    is_forward = F.col("vertex") >= 0
    labels = snapshot(
        state.rows.groupBy(original_id.alias("vertex")).agg(
            F.max(F.when(is_forward, F.col("lowest"))).alias("source"),
            F.max(F.when(~is_forward, F.col("lowest"))).alias("sink"),
        )
    )
    state.discard()
    combined_edges.discard()
    return labels


def _run_local_kosaraju(edges: DataFrame) -> DataFrame:
    """Run Kosaraju's algorithm on each graph partition and return ``vertex, root``."""

    def find_roots(partition: pa.Table) -> pa.Table:
        successors = defaultdict(list)
        predecessors = defaultdict(list)
        for src, dst in zip(partition["src"].to_pylist(), partition["dst"].to_pylist()):
            successors[src].append(dst)
            predecessors[dst].append(src)

        # Start the first DFS at None, a virtual root that reaches every vertex.
        successors[None] = list(successors)
        postorder, visited, stack = [], set(), [None]
        while stack:
            if not successors[stack[-1]]:
                postorder.append(stack.pop())
            elif (vertex := successors[stack[-1]].pop()) not in visited:
                visited.add(vertex)
                stack.append(vertex)

        roots = {}
        for root in reversed(postorder[:-1]):
            pending = [root]
            while pending:
                if (vertex := pending.pop()) not in roots:
                    roots[vertex] = root
                    pending += predecessors[vertex]
        return pa.table({"vertex": list(roots), "root": list(roots.values())})

    return edges.groupBy("part").applyInArrow(find_roots, "vertex long, root long")
