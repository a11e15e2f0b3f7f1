"""Community detection by label propagation (Raghavan, Albert and Kumara, 2007)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.messages import iterate_with_checkpoints, sender
from scholarspark.graph.teams import TeamGraph
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.ranking import top_per_group
from scholarspark.sources.scratch import Snapshot, materialize, snapshot

LABEL_ITERATIONS = 5

# Above this team size, votes are aggregated per team instead of sent over pairwise edges.
LARGE_TEAM_THRESHOLD = 500


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Return ``vertex, label`` after a fixed number of synchronous iterations over symmetric weighted edges.

    Each vertex starts with its own id as its label, then adopts the label with the highest total weight
    among its neighbours, breaking ties by smallest label. A vertex does not vote for itself, so two
    vertices connected only to each other swap labels on every iteration.
    """
    with sender(edges) as send:
        return iterate_with_checkpoints(
            lambda labels: _select_top_labels(_sum_votes(send(labels))),
            _initialize_labels(edges, "src"),
            iterations,
            store_every=3,
        )


def propagate_team_labels(
    graph: TeamGraph, iterations: int, crowd_above: int = LARGE_TEAM_THRESHOLD
) -> DataFrame:
    """Run the equivalent of ``propagate_labels`` on a team graph. The result does not depend on ``crowd_above``."""
    edges = graph.edges(crowd_above)
    large_team_memberships = graph.seats.where(F.col("team_size") > crowd_above)
    if large_team_memberships.isEmpty():
        return propagate_labels(edges, iterations)
    large_team_votes = _LargeTeamVotes(large_team_memberships)
    with sender(edges) as send:

        def update_labels(labels: DataFrame) -> DataFrame:
            return _select_top_labels(large_team_votes.tally(send(labels), labels))

        return iterate_with_checkpoints(
            update_labels,
            _initialize_labels(graph.seats, "vertex"),
            iterations,
            store_every=1,
        )


def _initialize_labels(df: DataFrame, vertex_col: str) -> DataFrame:
    return (
        df.select(vertex_col)
        .distinct()
        .select(vertex_col, vertex_col)
        .toDF("vertex", "label")
    )


def _sum_votes(messages: DataFrame) -> DataFrame:
    return messages.groupBy(F.col("dst").alias("vertex"), "label").agg(
        F.sum("weight").alias("votes")
    )


class _LargeTeamVotes:
    """Aggregate the votes in large teams using per-team totals.

    Vertices with identical large-team memberships form a cohort. They receive the same votes from those
    teams, so totals are computed once per cohort; each vertex then subtracts its self-vote (``echo``).
    """

    def __init__(self, memberships: DataFrame):
        self_vote = F.sum(F.col("weight") * F.col("weight")).alias("echo")
        self.members = materialize(
            memberships.groupBy("vertex").agg(
                _hash_row_set("team", "weight").alias("cohort"), self_vote
            )
        )
        cohort_memberships = split_join(memberships, self.members, "vertex").select(
            "cohort", "team", "weight"
        )
        self.seats = materialize(cohort_memberships.distinct())
        self._stored: list[Snapshot] = []

    def tally(self, messages: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``_sum_votes`` plus large-team votes for every label that can win. Valid until the next call.

        A label received only through large teams can win only if it is in the cohort's top two.
        The runner-up is needed for members that subtract their self-vote from the top label.
        """
        for stale_snapshot in self._stored:
            stale_snapshot.discard()
        label_counts = (
            self.members.join(labels, "vertex").groupBy("cohort", "label").count()
        )
        grouped_votes = tiled_join(label_counts, self.seats, "cohort").groupBy(
            "team", "label"
        )
        team_totals = snapshot(
            grouped_votes.agg(F.sum(F.col("count") * F.col("weight")).alias("total"))
        )
        top_labels = split_join(self.members, self._leading(team_totals.rows), "cohort")
        messages = messages.select("dst", "label", "weight").union(
            top_labels.select("vertex", "label", F.lit(0))
        )
        member_labels = self.members.join(
            labels.withColumnRenamed("label", "own"), "vertex"
        )
        candidates = snapshot(
            split_join(_sum_votes(messages), member_labels, "vertex", "left")
        )
        self._stored = [team_totals, candidates]

        candidate_teams = tiled_join(
            candidates.rows.select("cohort", "label").dropna().distinct(),
            self.seats,
            "cohort",
        )
        cohort_votes = _sum_cohort_votes(
            split_join(candidate_teams, team_totals.rows, ["team", "label"])
        )
        teammate_votes = F.col("heard") - F.when(
            F.col("label") == F.col("own"), F.col("echo")
        ).otherwise(0)
        votes = (F.col("votes") + F.coalesce(teammate_votes, F.lit(0))).alias("votes")
        return split_join(
            candidates.rows, cohort_votes, ["cohort", "label"], "left"
        ).select("vertex", "label", votes)

    def _leading(self, team_totals: DataFrame) -> DataFrame:
        """Return each cohort's top two labels. Labels with identical per-team totals are pruned to the two smallest."""
        signatures = team_totals.groupBy("label").agg(
            _hash_row_set("team", "total").alias("profile")
        )
        candidates = split_join(
            team_totals,
            top_per_group(signatures, "profile", ["label"], 2),
            "label",
            "left_semi",
        )
        cohort_votes = _sum_cohort_votes(tiled_join(self.seats, candidates, "team"))
        return top_per_group(cohort_votes, "cohort", [F.desc("heard"), "label"], 2)


def _sum_cohort_votes(membership_totals: DataFrame) -> DataFrame:
    return membership_totals.groupBy("cohort", "label").agg(
        F.sum(F.col("weight") * F.col("total")).alias("heard")
    )


def _hash_row_set(*columns: str) -> Column:
    """Build an aggregate that computes an order-independent 128-bit hash of a set of rows."""
    return F.array(*(F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in range(2)))


def _select_top_labels(vote_totals: DataFrame) -> DataFrame:
    return vote_totals.groupBy("vertex").agg(
        F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
    )
