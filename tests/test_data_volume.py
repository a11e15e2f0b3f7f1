"""Tests that jobs are correct and stay within shuffle and write limits. All papers, names and text are synthetic."""

import random
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.analytics import counts
from scholarspark.analytics.disruption import disruption
from scholarspark.analytics.graphs import (
    AUTHOR_KEYWORD,
    build_graph,
    count_shared_relationships,
)
from scholarspark.graph.cycles import strongly_connected_components
from scholarspark.graph.distances import estimate_reach
from scholarspark.graph.pagerank import team_pagerank
from scholarspark.jobs.catalog_updates import StoredAuthorGraph
from scholarspark.models.fields import predict_fields
from scholarspark.models.linking import link_papers
from scholarspark.models.people import rank_people, resolve_people, score_people
from scholarspark.models.suggestions import suggest_coauthors, suggest_venues
from scholarspark.operators.itemsets import frequent_itemsets
from scholarspark.operators.joins import tiled_join
from scholarspark.operators.minhash import find_similar_sets
from scholarspark.operators.overlap import find_overlapping_sets
from scholarspark.operators.totals import top_target_by_total_weight
from scholarspark.sources.schemas import CATALOG
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.corpora import catalog_row, make_raw_df, table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@contextmanager
def moving_at_most(spark, limit: int, unit: str):
    """Assert that shuffle plus output writes are nonzero and at most ``limit`` ``unit`` (``Records`` or ``Bytes``)."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )

    def get_total_written() -> int:
        return sum(
            metrics.counter(name).getCount()
            for name in (f"shuffle{unit}Written", f"{unit.lower()}Written")
        )

    baseline = get_total_written()
    yield
    written = get_total_written() - baseline
    assert 0 < written <= limit


def text(number_expr: str) -> str:
    """Return a SQL expression that hashes a number to a 64-character string that compresses poorly."""
    return f"sha2(string({number_expr}), 256)"


def create_coauthor_ring_df(spark, n: int) -> DataFrame:
    """Create ``n`` papers, each written by three consecutive authors in a ring of ``n`` authors."""
    return spark.range(n).selectExpr(
        "string(id) AS id",
        "2000L AS year",
        "0L AS n_citation",
        f"concat({text('id')}, ' ', {text('-id')}) AS title",
        f"transform(sequence(id, id + 2), seat -> {text(f'seat % {n}')}) AS authors",
        f"{text('id % 50')} AS venue",
        "array('Field') AS fos",
        "array('keyword') AS keywords",
    )


def test_tiled_join_shuffles_non_skewed_keys_once(spark):
    df = spark.range(20_000).selectExpr("id DIV 10 AS key", "id")
    with moving_at_most(spark, 50_000, "Records"):
        assert (
            tiled_join(df.toDF("key", "a"), df.toDF("key", "b"), "key").count()
            == 200_000
        )


def test_similarity_join_prunes_pairs_sharing_only_frequent_items_before_shuffle(spark):
    rows = [
        (owner, item if item < 6 else 100 * owner + item)
        for owner in range(500)
        for item in range(16)
    ]
    memberships = table(
        spark, "owner long, item long", [*rows, *((-1, item) for item in range(15))]
    )
    with moving_at_most(spark, 100_000, "Records"):
        assert_same_rows(
            find_similar_sets(memberships, "owner", "item", 0.6, 10), [(-1, 0, 15 / 16)]
        )


def test_top_target_by_total_weight_matches_brute_force(spark):
    rng = random.Random(3)
    weights = [
        (item, target, rng.choice([0, 1, 5, 80, 90, 1000]))
        for item in range(40)
        for target in rng.sample(range(12), item % 12)
    ]
    itemsets = {owner: rng.sample(range(45), 1 + owner % 20) for owner in range(300)}
    expected = []
    for owner, items in itemsets.items():
        totals = Counter()
        for item, target, weight in weights:
            if item in items:
                totals[target] += weight
        if totals:
            expected.append((owner, max(sorted(totals), key=totals.get)))
    items_df = table(
        spark,
        "owner long, item long",
        [(owner, item) for owner in itemsets for item in itemsets[owner]],
    )
    assert_same_rows(
        top_target_by_total_weight(
            items_df, table(spark, "item long, target long, weight long", weights)
        ),
        expected,
    )


def test_feature_shared_by_many_fields_is_not_scored_against_all_of_them(spark):
    papers = spark.range(4000).selectExpr(
        "string(id) AS id",
        "if(id BETWEEN 300 AND 1499, 2020, 2000) AS year",
        "if(id < 1500, 'vague', 'other') AS title",
        "array('') AS keywords",
        "if(id < 1500, string(id % 300), 'Other') AS venue",
    )
    with moving_at_most(spark, 150_000, "Records"):
        predictions = predict_fields(papers.withColumn("fos", F.array("venue")), 2020)
        assert_same_rows(
            predictions, [(str(n), "test", str(n % 300)) for n in range(300, 1500)]
        )


def test_coauthor_suggestion_walks_do_not_shuffle_names(spark):
    with moving_at_most(spark, 7_000_000, "Bytes"):
        assert (
            len(
                suggest_coauthors(
                    create_coauthor_ring_df(spark, 1000), 2020, 5
                ).collect()
            )
            == 5000
        )


def test_venue_suggestion_walks_do_not_shuffle_names(spark):
    with moving_at_most(spark, 8_000_000, "Bytes"):
        assert (
            len(suggest_venues(create_coauthor_ring_df(spark, 1000), 2020, 5).collect())
            == 5000
        )


def test_rank_people_counts_coauthors_without_shuffling_id_hashes(spark):
    authorships = create_coauthor_ring_df(spark, 2000).selectExpr(
        "id", "id AS work", "explode(authors) AS author"
    )
    mentions = authorships.selectExpr(
        "*", "md5(author) AS person_id", "author AS person_name"
    )
    with moving_at_most(spark, 3_500_000, "Bytes"):
        assert Counter(row[2:] for row in rank_people(mentions).collect()) == {
            (3, 1, 4, 1): 2000
        }


def test_build_graph_shuffles_titles_once(spark):
    with moving_at_most(spark, 1_500_000, "Bytes"):
        assert (
            build_graph(
                create_coauthor_ring_df(spark, 2000), AUTHOR_KEYWORD
            ).vertices.count()
            == 6000
        )


def test_count_shared_relationships_shuffles_edges_once(spark):
    edges = spark.range(5000).selectExpr(
        "id AS src", "-id AS dst", "explode(sequence(1, if(id = 0, 70, 2)))"
    )
    pair_counts = {
        (a, b): 5000 if b <= 2 else 1 for a in range(1, 71) for b in range(a, 71)
    }
    with moving_at_most(spark, 20_000, "Records"):
        actual = count_shared_relationships(edges.toDF("src", "dst", "relationship"))
        assert_same_rows(
            actual,
            [(a, b, n, n if a == b else 2 * n) for (a, b), n in pair_counts.items()],
        )


def test_link_papers_limits_shuffles_of_full_records(spark):
    papers = create_coauthor_ring_df(spark, 1000).selectExpr(
        "*", "id AS page_start", "id AS page_end"
    )
    labels = table(
        spark,
        "catalog_id string, harvest_id string, same_paper boolean",
        [("1", "1", True)],
    )
    with moving_at_most(spark, 4_000_000, "Bytes"):
        links = link_papers(papers, papers.where("id < 50"), labels, 0.5)
        assert_same_rows(links.drop("score"), [(str(n), str(n)) for n in range(50)])


def test_candidate_itemsets_are_shuffled_without_item_names(spark):
    memberships = spark.range(4800).selectExpr(
        "id DIV 8 AS basket", f"{text('id DIV 24 * 8 + id % 8')} AS item"
    )
    with moving_at_most(spark, 18_000_000, "Bytes"):
        actual = frequent_itemsets(memberships, "basket", "item", 3, 4).collect()
    assert Counter((len(items), support) for items, support in actual) == {
        (2, 3): 5600,
        (3, 3): 11200,
        (4, 3): 14000,
    }


def test_overlap_join_prunes_pairs_with_different_frequent_items(spark):
    items_sql = "id DIV 30, -1 - id % 31, -100 - id % 37"
    memberships = spark.range(1500).selectExpr(
        "id AS owner", f"explode(array({items_sql})) AS item"
    )
    padding = spark.range(30_000).selectExpr("id % 1500", "id + 1000")
    with moving_at_most(spark, 330_000, "Records"):
        assert (
            find_overlapping_sets(
                memberships.union(padding), "owner", "item", 3
            ).collect()
            == []
        )


def test_score_people_materializes_only_labeled_mentions(spark):
    mentions = spark.range(20_000).selectExpr(
        "'s' AS source", "id", "'Ann' AS author", "id DIV 2 AS person_id"
    )
    exprs = (
        f"{value} AS {column}_{side}"
        for side in "ab"
        for column, value in (("source", "'s'"), ("name", "'Ann'"))
    )
    labels = spark.range(1, 3).selectExpr(
        *exprs, "0L AS id_a", "id AS id_b", "true AS same_person"
    )
    with moving_at_most(spark, 28_000, "Records"):
        assert_same_rows(score_people(mentions, labels), [(True, 2, 2, 1.0, 0.5)])


def test_resolve_people_limits_shuffles_of_unambiguous_names(spark):
    authors = F.expr(
        "transform(authors, name -> struct(name AS name, 'Institute' AS org))"
    )
    with moving_at_most(spark, 3_300_000, "Bytes"):
        mentions = resolve_people(
            {
                CATALOG: create_coauthor_ring_df(spark, 2000).withColumn(
                    "authors", authors
                )
            }
        ).collect()
    assert Counter(
        (row.person_name == row.author, row.n_papers) for row in mentions
    ) == {(True, 3): 6000}


def test_disruption_aggregates_pairs_with_shared_refs_before_shuffle(spark):
    refs_sql = "transform(sequence(1, if(id < 4, 300, 2)), ref -> string(-ref)) AS refs"
    papers = spark.range(600).selectExpr("string(id) AS id", "id % 2 AS year", refs_sql)
    with moving_at_most(spark, 100_000, "Records"):
        assert Counter(
            row.n_bypassing for row in disruption(papers, n_classics=0).collect()
        ) == {0: 300, 300: 300}


def test_team_pagerank_collapses_single_team_members(spark):
    memberships = spark.range(10_000).selectExpr(
        "id DIV 100 AS team", "100L AS team_size", "id AS vertex"
    )
    with moving_at_most(spark, 70_000, "Records"):
        assert_same_rows(
            team_pagerank(memberships, 4), [(vertex, 1.0) for vertex in range(10_000)]
        )


def test_cube_partition_size_is_bounded(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    fields = F.array(*map(F.lit, "ABCDEFGHIJ"))
    members = counts._build_cell_members(
        create_coauthor_ring_df(spark, 6000).withColumns(
            {"lang": F.lit("en"), "fos": fields}
        )
    )
    sizes = [
        size
        for _, size in members.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 120_000 and max(sizes) <= 100_000


def test_scc_trims_acyclic_chains_before_partitioning(spark):
    chains = (
        spark.range(30_000)
        .where("id % 10 < 9")
        .selectExpr("id AS src", "id + 1 AS dst")
    )
    edges = chains.union(table(spark, "src long, dst long", [(1, 0)]))
    with moving_at_most(spark, 950_000, "Records"):
        actual = strongly_connected_components(
            spark.range(30_000).toDF("vertex"), edges, task_edges=10_000
        )
        assert_same_rows(actual.where("component_size > 1"), [(0, 0, 2), (1, 0, 2)])


def test_refresh_shuffles_edges_grouped_by_author_pair(spark, tmp_path):
    rng, fields = random.Random(4), list("ABCDEFGH")
    rows = [
        catalog_row(str(n), [rng.randbytes(50).hex() for _ in range(5)], fos=fields)
        for n in range(200)
    ]
    catalog = make_raw_df(spark, rows)
    update = catalog.where("id = '0'").selectExpr(
        "*", "1L AS update_id", "now() AS changed_at", "true AS withdrawn"
    )
    stored_graph = StoredAuthorGraph(spark, str(tmp_path))
    stored_graph.load(catalog)
    with moving_at_most(spark, 2_000_000, "Bytes"):
        assert Counter(
            row[3:] for row in stored_graph.refresh(catalog, update, 1).collect()
        ) == {(1, 0): 160}


def test_sketch_is_shuffled_once_for_all_teams_of_a_hub(spark):
    # 20 hub vertices form a ring. Each has 100 teams, each containing the next hub and 10 of 300 non-hub members.
    memberships = spark.range(24_000).selectExpr(
        "id DIV 12 AS team",
        "if(id % 12 < 2, (id DIV 1200 + id % 12) % 20, 20 + id DIV 1200 * 300 + (id DIV 12 * 10 + id % 12) % 300)"
        " AS vertex",
    )
    with moving_at_most(spark, 2_500_000, "Bytes"):
        reach = dict(estimate_reach(memberships, 3).collect())
    assert reach == pytest.approx(
        {vertex: 1807 if vertex < 20 else 1506 for vertex in range(6020)}, rel=0.15
    )


@pytest.mark.parametrize("steps", [0, 1, 2, 4])
def test_grouping_teams_preserves_reachability(spark, monkeypatch, steps):
    monkeypatch.setattr("scholarspark.graph.distances.CIRCLE_TEAMS", 3)
    rng = random.Random(5)
    teams = [rng.sample(range(90), rng.randint(2, 4)) for _ in range(45)]
    graph = brute_force.build_adjacency(
        [(a, b) for team in teams for a in team for b in team if a != b]
    )
    members = table(
        spark,
        "team long, vertex long",
        [(n, vertex) for n, team in enumerate(teams) for vertex in team],
    )
    # Sketch counts are exact at this low cardinality.
    expected = [
        (vertex, len(brute_force.distances(graph, vertex, limit=steps)))
        for vertex in graph
    ]
    assert_same_rows(estimate_reach(members, steps), expected)
