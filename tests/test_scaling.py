"""Scalability tests for efficient query plans, balanced partitions and durable intermediate results."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.analytics.disruption import disruption
from scholarspark.analytics.quality import count_distinct_works
from scholarspark.graph.messages import sender
from scholarspark.graph.teams import TeamGraph
from scholarspark.graph.triangles import count_team_triangles
from scholarspark.operators.homes import count_distinct_partners
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.overlap import find_overlapping_sets
from scholarspark.operators.pairs import ordered_pairs
from scholarspark.plans import bibliometrics, counts, graphs, loading, network
from scholarspark.sources.scratch import get_checkpoint_root, snapshot
from scholarspark.streaming.repeats import deduplicate_within_batches


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    sizes = [size for _, size in partition_ids.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


def test_papers_by_year_uses_no_explode_python_udf_or_join(spark, small_dir):
    assert not re.search(
        "Generate|Python|Join",
        get_physical_plan(counts.papers_by_year(spark, small_dir)),
    )


def test_unify_corpora_explodes_after_single_shuffle(spark, small_dir):
    plan = get_physical_plan(loading.unify_corpora(spark, small_dir))
    assert plan.count("Exchange") == 1
    assert plan.rindex("Generate") < plan.index("Exchange")


def test_scans_prune_columns_and_push_down_filters(spark, small_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(bibliometrics.top_authors_per_field(spark, small_dir))
    assert "IsNotNull(year)" in plan
    assert not re.search("abstract|doi|org:", plan.split("ReadSchema")[1])


def test_top_n_applies_group_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(bibliometrics.top_authors_per_field(spark, small_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_pair_self_join_reuses_exchange(spark, small_dir):
    pairs = network.coauthor_pairs(spark, small_dir)
    pairs.collect()
    plan = get_physical_plan(pairs)
    assert re.search("ReusedExchange .*_low", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "report", [graphs.edge_count_by_relationship, graphs.pairs_with_all_relationships]
)
def test_edge_counts_filter_by_field_before_exploding_authors(spark, small_dir, report):
    def find_author_explodes(node):
        if node.simpleString(100).startswith("Generate explode(authors"):
            yield node.toString()
        for index in range(node.children().size()):
            yield from find_author_explodes(node.children().apply(index))

    subplans = list(
        find_author_explodes(
            report(spark, small_dir)._jdf.queryExecution().optimizedPlan()
        )
    )
    assert subplans and all(re.search("Filter .*Economics", plan) for plan in subplans)


def test_placeholder_doi_does_not_cause_join_explosion(spark):
    def make_papers_df(prefix: str) -> DataFrame:
        columns = (
            "'n/a' AS doi",
            "'' AS title",
            "2000L AS year",
            "array('Ann') AS authors",
        )
        return spark.range(50_000).selectExpr(f"concat('{prefix}', id) AS id", *columns)

    assert count_distinct_works(make_papers_df("c"), make_papers_df("h")).collect() == [
        (2000, 1, 1, 1, 1, 100_000)
    ]


def test_highly_cited_references_do_not_cause_join_explosion(spark):
    papers = spark.range(200_000).selectExpr(
        "string(id) AS id", "id % 2 AS year", "array('one', 'two') AS refs"
    )
    counts = disruption(papers).groupBy("n_bypassing").count()
    assert sorted(counts.collect()) == [(0, 100_000), (100_000, 100_000)]


def test_ordered_pairs_distributes_large_group_across_partitions(spark):
    members = spark.range(1000).withColumn("team", F.col("id") < 1000)
    assert largest_task_share(ordered_pairs(members, "team", "id")) < 0.3


@pytest.mark.parametrize("sizes", [(2000, 2000), (3, 50_000), (50_000, 3)])
def test_tiled_join_distributes_hot_key_across_partitions(spark, sizes):
    left, right = (
        spark.range(n).selectExpr("id >= 0 AS key", f"id AS {name}")
        for name, n in zip("ab", sizes)
    )
    assert largest_task_share(tiled_join(left, right, "key")) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skew_join_splits_hot_key_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(0, 200_000, 1, 16).selectExpr(
        "if(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined = split_join(
        df, df.groupBy("key").agg(F.min("payload").alias("least")), "key"
    )
    assert largest_task_share(joined.where("payload >= least")) < 0.2


def test_sender_distributes_hub_edges_across_partitions(spark):
    edges = spark.range(1, 30_001).selectExpr(
        "if(id % 3 > 0, 0, id) AS src", "id AS dst"
    )
    with sender(edges) as send:
        messages = send(spark.range(30_001).toDF("vertex"))
        assert messages.count() == 30_000
        assert largest_task_share(messages) < 0.3


def test_large_group_does_not_cause_join_explosion(spark):
    members = spark.range(200_000).selectExpr(
        "id AS member", "explode(array(-1, id DIV 2)) AS team"
    )
    assert (
        find_overlapping_sets(members, "member", "team", min_shared=2).count()
        == 100_000
    )
    assert count_distinct_partners(members, "team", "member").select(
        "n_partners"
    ).distinct().collect() == [(199_999,)]


def test_large_team_triangles_are_counted_without_enumeration(spark):
    members = spark.range(100_000).selectExpr(
        "id AS member", "explode(array(-1, id DIV 2)) AS paper"
    )
    counts = (
        count_team_triangles(TeamGraph.build(members, "paper", "member"))
        .drop("vertex")
        .distinct()
    )
    assert counts.collect() == [(99_999, math.comb(99_999, 2))]


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "if(id % 3 > 0, NULL, id) AS key", "array(id) AS payload"
    )
    deduplicated = deduplicate_within_batches(df, "key")
    assert deduplicated.agg(F.count("key"), F.count_if(F.isnull("key"))).first() == (
        10_000,
        3,
    )


def test_snapshot_persists_in_checkpoint_dir_until_discarded(spark):
    stored = snapshot(spark.range(5), total=F.sum("id"))
    snapshot_dir = Path(stored.folder.path)
    assert snapshot_dir.is_dir() and snapshot_dir.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (stored.count, stored.figures["total"], stored.rows.count()) == (5, 10, 5)
    stored.discard()
    assert not snapshot_dir.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
