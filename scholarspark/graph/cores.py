"""K-core decomposition by h-index iteration (Lü, Zhou, Zhang and Stanley, 2016)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.graph.messages import Step, sender
from scholarspark.operators.homes import PrimaryTeamNetwork
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import snapshot


def compute_core_numbers(network: PrimaryTeamNetwork) -> DataFrame:
    """Return ``vertex, degree, core`` for a team network.

    The core number is the largest ``k`` for which the vertex belongs to a subgraph of minimum degree
    ``k``. Estimates start at the degree and are repeatedly updated to the h-index of the neighbours'
    estimates. They never increase, and they converge exactly to the core numbers.

    A vertex is recomputed only when a neighbour's estimate has just dropped below its own, and never once it
    reaches the lower bound set by its primary team. Each primary team's estimates are aggregated into one histogram.
    """
    initial_state = network.members(network.edges).withColumns(
        {"core": F.col("degree"), "fell": F.lit(True)}
    )
    state = snapshot(initial_state.drop("n_mates"), fallen=F.count("*"))
    with sender(network.edges.select("src", "dst")) as send:
        while state.figures["fallen"]:
            previous, state = state, snapshot(
                _lower_core_estimates(send, state.rows), fallen=F.count_if("fell")
            )
            previous.discard()
    return state.rows.select("vertex", "degree", "core")


def _lower_core_estimates(send: Step, estimates: DataFrame) -> DataFrame:
    active = _find_active_vertices(send, estimates)
    cross_team = split_join(
        send(active.select("vertex")),
        estimates.selectExpr("vertex AS dst", "core"),
        "dst",
    )
    intra_team = split_join(active, estimates.groupBy("home", "core").count(), "home")
    neighbour_cores = intra_team.select("vertex", "core", "count").union(
        cross_team.select("src", "core", F.lit(1))
    )
    # Subtract one because the primary team's histogram includes the vertex itself.
    cumulative_count = (
        F.sum(F.sum("count")).over(Window.partitionBy("vertex").orderBy(F.desc("core")))
        - 1
    )
    candidates = neighbour_cores.groupBy("vertex", "core").agg(
        F.least("core", cumulative_count).alias("supported")
    )
    with_h_index = estimates.join(
        candidates.groupBy("vertex").agg(F.max("supported").alias("h_index")),
        "vertex",
        "left",
    )
    new_core = F.least("core", "h_index")
    return with_h_index.withColumns(
        {"core": new_core, "fell": new_core < F.col("core")}
    ).drop("h_index")


def _find_active_vertices(send: Step, estimates: DataFrame) -> DataFrame:
    changed = estimates.where("fell")
    cross_team_min = (
        send(changed.select("vertex", "core"))
        .groupBy("dst")
        .agg(F.min("core"))
        .toDF("vertex", "by_edge")
    )
    intra_team_min = changed.groupBy("home").agg(F.min("core").alias("by_home"))
    candidates = split_join(
        estimates.where("core >= team_size").join(cross_team_min, "vertex", "left"),
        intra_team_min,
        "home",
        "left",
    )
    return candidates.where("least(by_edge, by_home) < core").select("vertex", "home")
