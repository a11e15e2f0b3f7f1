"""Tests against independently computed results for the tiny corpus. Counts are (papers, flattened rows)."""

import pytest

from scholarspark.analytics.disruption import disruption
from scholarspark.analytics.graphs import standard_graph_specs
from scholarspark.corpus.records import load_records
from scholarspark.jobs.graph_export import export_graphs, summarize_graphs
from scholarspark.plans import bibliometrics, counts, graphs, network
from scholarspark.plans.index import REPORTS
from tests.comparing import assert_same_rows
from tests.corpora import CS, catalog_row, make_records_df, write_data_folder

EXPECTED = {
    "stage_row_counts": [
        ("catalog_raw", 8),
        ("catalog_flat", 24),
        ("harvest_raw", 2),
        ("harvest_flat", 4),
        ("unified", 28),
    ],
    "harvest_profile": [("graph", 1, 2), ("mining", 1, 2)],
    "papers_by_field": [
        (CS, 4, 14),
        ("Economics", 2, 8),
        ("Marketing", 1, 2),
        (None, 1, 4),
    ],
    "papers_by_year": [(2015, 2, 14), (2016, 3, 12), (2017, 1, 2)],
    "field_timeline": [(2015, CS, 2, 8), (2016, CS, 1, 4), (2017, CS, 1, 2)],
    "papers_by_venue": [("V1", 3, 20), ("V2", 3, 8)],
    "papers_by_language": [("de", 1, 4), ("en", 4, 22), ("fr", 1, 2)],
    "page_span_histogram": [
        (-10, 1, 2),
        (0, 1, 2),
        (4, 2, 8),
        (9, 1, 12),
        (None, 1, 4),
    ],
    "mean_span_by_language": [
        ("de", None, None),
        ("en", 4.25, 140 / 22),
        ("fr", -10.0, -10.0),
    ],
    "coauthor_triangle_count": [
        ("Ann", 1),
        ("Bob", 1),
        ("Cy", 1),
        ("Dee", 0),
        ("Fay", 0),
    ],
    "coauthor_label_propagation": [
        ("Ann", "Bob"),
        ("Bob", "Ann"),
        ("Cy", "Ann"),
        ("Dee", "Cy"),
        ("Fay", "Cy"),
    ],
    "edge_count_by_relationship": [(16, 8)],
    "pairs_with_all_relationships": [(2,)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, tiny_dir, name):
    assert_same_rows(REPORTS[name](spark, tiny_dir), EXPECTED[name])


def test_pagerank(spark, tiny_dir):
    expected = {"Ann": 1.143409, "Bob": 1.143409, "Cy": 1.217058, "Fay": 0.496123}
    assert dict(network.author_pagerank(spark, tiny_dir).collect()) == pytest.approx(
        expected, abs=1e-6
    )


def test_exported_graph_sizes(spark, tiny_dir, tmp_path):
    export_graphs(load_records(spark, tiny_dir), standard_graph_specs(), str(tmp_path))
    expected = [
        ("author_field", 5, 18, 36),
        ("author_keyword", 6, 24, 44),
        ("keyword_field", 3, 16, 80),
        ("keyword_publisher", 3, 4, 4),
    ]
    assert_same_rows(
        summarize_graphs(spark, str(tmp_path), standard_graph_specs()), expected
    )


def test_rankings_are_sorted_and_ties_share_a_rank(spark, tiny_dir):
    def format_ranking(df) -> str:
        return ", ".join(f"{row.rank} {row[0]}" for row in df.collect())

    assert (
        format_ranking(counts.author_ranking(spark, tiny_dir))
        == "1 Ann, 1 Cy, 3 Bob, 4 Dee, 4 Eve, 4 Fay, 4 Gus"
    )
    assert (
        format_ranking(counts.citation_ranking(spark, tiny_dir))
        == "1 m1, 2 a1, 3 m2, 3 m3, 5 m7, 6 m4"
    )
    ranking_by_rows = counts.keyword_ranking(spark, tiny_dir, by="n_rows")
    assert (
        format_ranking(ranking_by_rows) == "1 graph, 2 spark, 3 price, 3 rank, 5 mining"
    )


def test_field_and_edge_filter_are_configurable(spark, tiny_dir):
    assert counts.papers_in_field(spark, tiny_dir, "Marketing").collect() == [
        ("m3", "Marketing", 2)
    ]
    unsatisfiable_filter = "relationship = 'Economics' AND relationship = 'Marketing'"
    assert graphs.edge_count_by_relationship(
        spark, tiny_dir, unsatisfiable_filter
    ).collect() == [(0, 0)]


def test_invalid_year_does_not_change_author_cohort(spark, tmp_path):
    papers = [
        (["Ann", "Bob"], 2010),
        (["Ann"], 2012),
        (["Ann", "Cy"], 0),
        (["Bob"], 1900),
        (["Bob", "Cy"], 9999),
    ]
    rows = [
        catalog_row(str(index), authors, year=year)
        for index, (authors, year) in enumerate(papers)
    ]
    retention = bibliometrics.author_retention(spark, write_data_folder(tmp_path, rows))
    assert_same_rows(
        retention, [(2010, 0, 2, 1.0), (2010, 2, 1, 0.5), (None, None, 1, 1.0)]
    )


@pytest.mark.parametrize("n_classics", [0, 1, 63])
def test_disruption_of_paper_with_two_references(spark, n_classics):
    citing = {
        "alone": ["p"],
        "alone 2": ["p", "x"],
        "together": ["p", "a", "b"],
        "past 1": ["a", "b"],
        "past 2": ["b"],
    }
    rows = [
        catalog_row(paper_id, refs=refs, year=2001) for paper_id, refs in citing.items()
    ]
    rows += [
        catalog_row(paper_id, refs=["a", "b", "p"], year=2000)
        for paper_id in ("p", "same year")
    ]
    assert disruption(make_records_df(spark, *rows), n_classics).where(
        "id = 'p'"
    ).first() == ("p", 2, 1, 2, 0.2)
