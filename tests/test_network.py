"""Test network reports that cannot be expressed in SQL against reference implementations."""

from collections import Counter, defaultdict

import pytest

from scholarspark.plans.definitions import SQL_FOLDER
from tests import brute_force
from tests.comparing import assert_same_rows, select
from tests.runs import parametrize_runs


def read_coauthor_adjacency(data_dir: str) -> brute_force.Neighbours:
    return brute_force.build_adjacency(
        select(data_dir, "SELECT src, dst FROM coauthors")
    )


def authors(data_dir: str) -> list[str]:
    return [
        name for (name,) in select(data_dir, "SELECT DISTINCT author FROM catalog_flat")
    ]


@parametrize_runs("citation_pagerank")
def test_citation_pagerank_converges(run):
    paper_ids = [
        key
        for (key,) in select(
            run.data_dir, "SELECT DISTINCT id FROM catalog_papers WHERE id IS NOT NULL"
        )
    ]
    expected = brute_force.pagerank(
        paper_ids, select(run.data_dir, "SELECT id, ref FROM citations"), iterations=200
    )
    assert len(run.rows) == len(expected)
    assert dict(run.rows) == pytest.approx(expected, rel=1e-8)


@parametrize_runs("citation_cycles")
def test_citation_cycles(run):
    paper_ids = [
        key
        for (key,) in select(
            run.data_dir, "SELECT DISTINCT id FROM catalog_papers WHERE id IS NOT NULL"
        )
    ]
    expected = brute_force.strong_components(
        select(run.data_dir, "SELECT id, ref FROM citations"), paper_ids
    )
    assert_same_rows(
        run.rows, [(paper_id, *component) for paper_id, component in expected.items()]
    )
    assert max(row.component_size for row in run.rows) > 1


@parametrize_runs("keyword_communities")
def test_keyword_communities_are_connected_and_beat_field_baseline_modularity(run):
    keywords_sql = "(SELECT DISTINCT id, keyword FROM catalog_flat)"
    cooccurrence_sql = f"""
        SELECT a.keyword, b.keyword, count(*) FROM {keywords_sql} a JOIN {keywords_sql} b USING (id)
        WHERE a.keyword < b.keyword GROUP BY ALL"""
    majority_field_sql = f"""
        SELECT keyword, first(fos ORDER BY n DESC, fos)
        FROM (SELECT keyword, fos, count(*) AS n FROM {keywords_sql} JOIN catalog_paper_fields USING (id) GROUP BY ALL)
        GROUP BY keyword"""
    weights = {
        (a, b): weight for a, b, weight in select(run.data_dir, cooccurrence_sql)
    }

    labels = dict(run.rows)
    assert Counter(row.keyword for row in run.rows) == Counter(
        brute_force.build_adjacency(weights).keys()
    )
    intra_community = brute_force.build_adjacency(
        (a, b) for a, b in weights if labels[a] == labels[b]
    )
    assert labels == {
        keyword: label
        for keyword, (label, _) in brute_force.components(
            intra_community, labels
        ).items()
    }
    field_by_keyword = dict(select(run.data_dir, majority_field_sql))
    assert (
        brute_force.modularity(weights, labels)
        > brute_force.modularity(weights, field_by_keyword) + 0.005
    )


@parametrize_runs("keyword_graph_measures")
def test_keyword_graph_metrics_match_reference(run):
    weighted_edges = select(
        run.data_dir, (SQL_FOLDER / "export_keyword_publisher_graph.sql").read_text()
    )
    edges = [
        (src, dst)
        for src, dst, *_, multiplicity in weighted_edges
        for _ in range(multiplicity)
    ]
    adjacency = brute_force.build_adjacency(edges)
    metrics = (
        brute_force.triangles(adjacency),
        brute_force.pagerank(adjacency, edges, 10),
        brute_force.labels(edges, 5),
    )
    expected = [
        (keyword, len(adjacency[keyword]), *(metric[keyword] for metric in metrics))
        for keyword in adjacency
    ]
    assert_same_rows(run.rows, expected)


@parametrize_runs("distinct_works_by_year")
def test_transitive_matches_count_as_one_work(run):
    rows = select(
        run.data_dir,
        """SELECT id, 'catalog', year FROM catalog_papers WHERE id IS NOT NULL
        UNION SELECT id, 'harvest', year FROM harvest_papers WHERE id IS NOT NULL""",
    )
    matches = select(
        run.data_dir, (SQL_FOLDER / "cross_source_overlap.sql").read_text()
    )
    work_by_id = brute_force.components(
        brute_force.build_adjacency(row[:2] for row in matches),
        {row[0] for row in rows},
    )
    rows_by_work = defaultdict(list)
    counts_by_year = defaultdict(list)
    for row in rows:
        rows_by_work[work_by_id[row[0]]].append(row)
    for work_rows in rows_by_work.values():
        ids, sources, years = map(set, zip(*work_rows))
        counts = (
            1,
            "catalog" in sources,
            "harvest" in sources,
            len(sources) == 2,
            len(ids),
        )
        counts_by_year[min(years - {None}, default=None)].append(counts)
    expected = [
        (year, *map(sum, zip(*counts))) for year, counts in counts_by_year.items()
    ]
    assert_same_rows(run.rows, expected)
