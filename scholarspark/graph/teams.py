"""Graphs in which the members of each team form a clique."""

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.numbering import assign_vertex_ids
from scholarspark.operators.homes import PrimaryTeamNetwork
from scholarspark.operators.joins import Keys, to_key_list, split_join, tiled_self_join
from scholarspark.operators.pairs import symmetrize_pairs
from scholarspark.sources.scratch import materialize


@dataclass(frozen=True)
class TeamGraph:
    """A graph stored as team memberships, so a team of ``n`` members takes ``n`` rows.

    ``vertices`` maps each member to a numeric ``vertex`` id, in name order. ``seats`` holds the
    memberships as ``team, team_size, vertex, weight`` for teams of two or more. Algorithms use
    ``seats`` or ``homes`` where possible and materialize ``edges`` only when necessary.
    """

    vertices: DataFrame
    seats: DataFrame

    @classmethod
    def build(
        cls, memberships: DataFrame, team_keys: Keys, member_keys: Keys
    ) -> "TeamGraph":
        """Build the graph from one null-free row per team and member, with an optional ``weight`` column."""
        team_keys = to_key_list(team_keys)
        member_keys = to_key_list(member_keys)
        if "weight" not in memberships.columns:
            memberships = memberships.withColumn("weight", F.lit(1))
        memberships = materialize(memberships)
        vertices = assign_vertex_ids(memberships.select(*member_keys))
        teams = (
            memberships.groupBy(*team_keys)
            .agg(F.count("*").alias("team_size"))
            .where(F.col("team_size") > 1)
            .sortWithinPartitions(*team_keys)
            .withColumn("_team", F.monotonically_increasing_id())
        )
        joined = split_join(
            split_join(memberships, teams, team_keys), vertices, member_keys
        )
        return cls(
            vertices,
            materialize(
                joined.selectExpr("_team AS team", "team_size", "vertex", "weight")
            ),
        )

    def edges(self, max_team_size: float = math.inf) -> DataFrame:
        """Return symmetric ``src, dst, weight`` edges from teams of at most ``max_team_size`` members.

        An edge's weight is the product of the two membership weights, summed over shared teams.
        """
        memberships = self.seats.where(F.col("team_size") <= max_team_size)
        pairs = tiled_self_join(memberships, "team", size="team_size").where(
            "vertex_a < vertex_b"
        )
        weights = pairs.groupBy("vertex_a", "vertex_b").agg(
            F.sum(F.col("weight_a").cast("long") * F.col("weight_b"))
        )
        return materialize(symmetrize_pairs(weights.toDF("src", "dst", "weight")))

    @cached_property
    def homes(self) -> PrimaryTeamNetwork:
        """The unweighted graph, with the edges within each member's primary (largest) team left implicit."""
        return PrimaryTeamNetwork(self.seats.drop("weight"))

    def degrees(self) -> DataFrame:
        """Return ``vertex, degree`` for each vertex with at least one neighbour."""
        return self.homes.members().select("vertex", "degree")

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``vertex`` with the member's name in ``df``, which has one row per vertex."""
        return self.vertices.join(df, "vertex").drop("vertex")
