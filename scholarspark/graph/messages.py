"""Iterative message passing along edges, without reshuffling the edges on every iteration."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.joins import CELLS_PER_PARTITION
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import snapshot

Step = Callable[[DataFrame], DataFrame]

# With fewer edges per partition than this, starting a task costs more than shuffling its edges.
MIN_EDGES_PER_PARTITION = 10_000


def out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree`` for each vertex with at least one outgoing edge."""
    return edges.groupBy(F.col("src").alias("vertex")).agg(F.count("*").alias("degree"))


def _find_skewed_sources(
    edges: DataFrame, n_edges: int, n_partitions: int
) -> dict[int, list[int]]:
    """Return the source vertices whose edges would fill over half a partition, keyed by salt count.

    There are fewer than two per partition. Each salt count is proportional to the vertex's
    out-degree, rounded up to a power of two.
    """
    edges_per_partition = max(n_edges / n_partitions, MIN_EDGES_PER_PARTITION)
    if n_edges <= edges_per_partition / 2:
        return {}
    skewed_sources = defaultdict(list)
    for vertex, degree in (
        out_degrees(edges).where(F.col("degree") > edges_per_partition / 2).collect()
    ):
        skewed_sources[
            2
            ** math.ceil(
                math.log2(CELLS_PER_PARTITION * n_partitions * degree / n_edges)
            )
        ].append(vertex)
    return skewed_sources


@contextmanager
def sender(edges: DataFrame) -> Iterator[Step]:
    """Yield a function that joins rows keyed by ``vertex`` to that vertex's outgoing edges.

    ``edges`` must be materialized, with numeric ``src`` and ``dst``. Unless it is small and unskewed,
    it is partitioned, sorted and cached once, so each call shuffles only the rows passed in. Adaptive
    execution cannot split cached partitions, so skewed sources are salted across all partitions.
    """
    n_partitions = get_shuffle_partitions(edges.sparkSession)
    n_edges = edges.count()
    skewed_sources = _find_skewed_sources(edges, n_edges, n_partitions)
    if not skewed_sources and n_edges < MIN_EDGES_PER_PARTITION * n_partitions:
        yield lambda state: edges.join(state.withColumnRenamed("vertex", "src"), "src")
        return

    n_salts = F.coalesce(
        *(
            F.when(F.col("src").isin(ids), count)
            for count, ids in skewed_sources.items()
        ),
        F.lit(1),
    )
    join_keys = ["src", "_salt"] if skewed_sources else ["src"]
    if skewed_sources:
        edges = edges.withColumn("_salt", F.pmod(F.hash("dst"), n_salts))
    partitioned_edges = edges.repartition(
        n_partitions, *join_keys
    ).sortWithinPartitions(*join_keys)

    def send(state: DataFrame) -> DataFrame:
        state = state.withColumnRenamed("vertex", "src")
        if skewed_sources:
            state = state.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
            )
        return partitioned_edges.join(state.hint("merge"), join_keys).drop("_salt")

    partitioned_edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Populate the cache now: the planner only knows a cached table's partitioning once it is computed.
        partitioned_edges.count()
        yield send
    finally:
        partitioned_edges.unpersist()


@contextmanager
def team_senders(seats: DataFrame, *columns: str) -> Iterator[tuple[Step, Step]]:
    """Yield member-to-team and team-to-member senders, with ``columns`` as edge attributes."""
    member_to_team = seats.selectExpr("vertex AS src", "team AS dst", *columns)
    team_to_member = seats.selectExpr("team AS src", "vertex AS dst", *columns)
    with sender(member_to_team) as send_to_teams, sender(
        team_to_member
    ) as send_to_members:
        yield send_to_teams, send_to_members


def iterate_with_checkpoints(
    step: Step, state: DataFrame, iterations: int, store_every: int
) -> DataFrame:
    """Apply ``step`` repeatedly, checkpointing periodically and at the end to truncate lineage."""
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % store_every == 0 or iteration == iterations:
            previous_checkpoint = checkpoint
            checkpoint = snapshot(state)
            state = checkpoint.rows
            if previous_checkpoint is not None:
                previous_checkpoint.discard()
    return state
