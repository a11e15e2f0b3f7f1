"""Team co-membership graphs that avoid enumerating all pairs within large teams.

Each member's largest team is their *primary team* (the ``home`` column). Members with the same
primary team form a clique, so those edges stay implicit and only edges between different primary
teams are enumerated. The cost of a very large team is then linear in its size. Each further paper
by that team costs its size times the few members who have a different primary team.
"""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.operators.joins import Keys, to_key_list, split_join, tiled_join
from scholarspark.operators.ranking import assign_group_ids
from scholarspark.sources.scratch import materialize


class PrimaryTeamNetwork:
    """A network built from distinct team memberships: ``team, team_size, vertex`` and any other columns."""

    def __init__(self, memberships: DataFrame):
        primary_team = (
            F.max(F.struct("team_size", "team"))
            .over(Window.partitionBy("vertex"))["team"]
            .alias("home")
        )
        self.seats = materialize(
            memberships.select(
                "vertex", *memberships.drop("vertex").columns, primary_team
            )
        )

    @property
    def residents(self) -> DataFrame:
        """``vertex, home, team_size, n_mates``: each primary team, its size, and how many others have it as primary."""
        primary_memberships = self.seats.where("team = home").select(
            "vertex", "home", "team_size"
        )
        return split_join(
            primary_memberships,
            primary_memberships.groupBy("home").agg(
                (F.count("*") - 1).alias("n_mates")
            ),
            "home",
        )

    @cached_property
    def edges(self) -> DataFrame:
        """``src, dst, dst_home`` in both directions, for neighbours with different primary teams."""
        return materialize(self._list_edges())

    def members(self, edges: DataFrame | None = None) -> DataFrame:
        """Return ``residents`` with their ``degree``. Pass already materialized ``edges`` to avoid recomputing them."""
        endpoints = (self._list_edges() if edges is None else edges).select(
            F.col("src").alias("vertex")
        )
        with_counts = self.residents.join(
            endpoints.groupBy("vertex").count(), "vertex", "left"
        )
        return with_counts.withColumn(
            "degree", F.col("n_mates") + F.coalesce("count", F.lit(0))
        ).drop("count")

    def _list_edges(self) -> DataFrame:
        pairs = cross_team_pairs(self.seats.select("team", "vertex", "home"), "team")
        a, b = (
            F.struct(
                F.col(f"vertex_{side}").alias("vertex"),
                F.col(f"home_{side}").alias("home"),
            )
            for side in "ab"
        )
        undirected_edges = pairs.select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        ).distinct()
        both_directions = F.expr(
            "stack(2, a.vertex, b.vertex, b.home, b.vertex, a.vertex, a.home)"
        )
        return undirected_edges.select(both_directions.alias("src", "dst", "dst_home"))


def cross_team_pairs(df: DataFrame, group_keys: Keys) -> DataFrame:
    """Return each unordered pair of a group's rows with different ``home``, as ``<name>_a`` and ``<name>_b``.

    At least one row of each pair is outside the group's most common primary team, so only those
    rows are needed on the left side of the join.
    """
    group_keys = to_key_list(group_keys)
    value_cols = [name for name in df.columns if name not in group_keys]
    group_window = Window.partitionBy(*group_keys)
    with_counts = df.repartition(*group_keys).withColumn(
        "_mates", F.count("*").over(Window.partitionBy(*group_keys, "home"))
    )
    most_common = F.max(F.struct("_mates", "home")).over(group_window)
    group_size = F.count("*").over(group_window)
    flagged = with_counts.select(
        *df.columns,
        (F.col("home") == most_common["home"]).alias("_commonest"),
        (group_size - most_common["_mates"]).alias("_others"),
        group_size.alias("_all"),
    ).where("_others > 0")
    a, b = (
        flagged.withColumnsRenamed(
            {name: f"{name}_{side}" for name in (*value_cols, "_commonest")}
        )
        for side in "ab"
    )
    pairs = tiled_join(
        a.where("NOT _commonest_a"), b, group_keys, sizes=("_others", "_all")
    )
    return pairs.where("_commonest_b OR home_a < home_b").drop(
        "_commonest_a", "_commonest_b"
    )


def count_distinct_partners(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return ``member_col`` and ``n_partners``, the number of distinct other members who share any group with it."""
    indexed = assign_group_ids(
        memberships.select(group_col, member_col).toDF("group", "vertex").dropna(),
        "group",
        "team",
    )
    with_sizes = indexed.select(
        "team",
        "vertex",
        F.count("*").over(Window.partitionBy("group")).alias("team_size"),
    )
    return (
        PrimaryTeamNetwork(with_sizes)
        .members()
        .select("vertex", "degree")
        .toDF(member_col, "n_partners")
    )
