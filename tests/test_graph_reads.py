"""Tests that graphs are built correctly with few input scans. All papers and names are synthetic."""

from collections import defaultdict
from contextlib import contextmanager
from itertools import product

import pytest

from scholarspark.analytics.graphs import (
    AUTHOR_KEYWORD,
    GraphSpec,
    build_graph,
    standard_graph_specs,
)
from scholarspark.corpus.records import ARRAY_COLUMN_BY_ELEMENT
from scholarspark.jobs.graph_export import export_graphs, read_graph
from scholarspark.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.corpora import CS, table

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = (
    "id string, title string, year long, n_citation long, publisher string,"
    " authors array<string>, keywords array<string>, fos array<string>"
)

EDGE_CASE_RECORDS = [
    *[
        (
            "copied",
            "Copied",
            2000,
            1,
            "P",
            ["Ann", "Bob", "Ann"],
            ["a", "b"],
            [CS, "Art"],
        )
    ]
    * 2,
    ("revised", "Revised", 2000, 1, "P", ["Ann", "Bob"], ["a", "b"], [CS]),
    ("revised", "Revised", 2000, 2, "P", ["Bob", "Ann"], ["a", "b"], [CS, "Art"]),
    # This paper has a second author or keyword only in graphs that include both of its records.
    ("halves", "Halves", 2000, 1, "P", ["Cy"], ["c"], [CS]),
    ("halves", "Halves", 2000, 1, None, ["Di"], ["d"], None),
    ("fields", "Fields", 2000, 1, "P", ["Ed"], ["e"], [CS]),
    ("fields", "Fields", 2000, 1, "P", ["Ed"], ["f"], ["Art"]),
    *[
        (f"stock {n % 3}", "Editorial", 2000, 0, "P", ["Ann", ""], ["a", ""], [CS])
        for n in range(5)
    ],
    ("stock 0", "Retitled", 2000, 0, "Q", ["Flo"], ["g"], [CS]),
    (None, "No id", 2000, 1, "P", ["Gus", "Hal"], ["h", "i"], [CS]),
    ("no title", None, 2000, 1, "P", ["Ida", "Jo"], ["j", "k"], [CS]),
    ("no lists", "No lists", None, None, "P", None, [], [CS]),
]


@contextmanager
def reading_at_most(spark, limit: int):
    """Assert that tasks read between 1 and ``limit`` rows from files."""
    metrics = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .metricRegistry()
    )
    baseline = metrics.counter("recordsRead").getCount()
    yield
    assert 0 < metrics.counter("recordsRead").getCount() - baseline <= limit


def materialize_papers(spark, n: int):
    rows = [
        (str(key), f"Title {key}", 2000, 0, "P", ["Ann", "Bob"], ["a", "b"], [CS])
        for key in range(n)
    ]
    return materialize(table(spark, SCHEMA, rows))


def reference_graph(rows, spec: GraphSpec) -> tuple[set, list]:
    """Compute the expected vertices and edges from all ordered pairs of each paper's exploded rows."""
    exploded_rows = set()
    for row in rows:
        if spec.field is None or spec.field in (row.fos or []):
            column_values = (
                (
                    (row[ARRAY_COLUMN_BY_ELEMENT[name]] or [])
                    if name in ARRAY_COLUMN_BY_ELEMENT
                    else [row[name]]
                )
                for name in spec.columns
            )
            exploded_rows |= {
                values
                for values in product([row.id], *column_values)
                if None not in values
            }
    papers_by_edge = defaultdict(list)
    for (paper, src, *payload), (other_paper, dst, *_) in product(
        exploded_rows, repeat=2
    ):
        if paper == other_paper and src != dst:
            papers_by_edge[src, dst, *payload].append(paper)
    vertices = {(src, *attributes) for src, _, _, *attributes in papers_by_edge}
    return vertices, [
        (*edge, len(set(papers)), len(papers))
        for edge, papers in papers_by_edge.items()
    ]


def test_export_shares_input_scan_across_graphs(spark, tmp_path):
    papers = materialize_papers(spark, 100)
    with reading_at_most(spark, 1100):
        assert len(export_graphs(papers, standard_graph_specs(), str(tmp_path))) == 8


def test_export_filters_records_independently_per_graph(spark, tmp_path):
    records = table(spark, SCHEMA, EDGE_CASE_RECORDS)
    export_graphs(records, standard_graph_specs(), str(tmp_path))
    for spec in standard_graph_specs():
        expected_graph = reference_graph(records.collect(), spec)
        for actual, expected in zip(
            read_graph(spark, str(tmp_path), spec.name), expected_graph
        ):
            assert_same_rows(actual, expected)


def test_build_graph_finds_papers_with_equal_attributes_in_one_scan(spark):
    records = materialize(table(spark, SCHEMA, EDGE_CASE_RECORDS))
    with reading_at_most(spark, 2 * len(EDGE_CASE_RECORDS)):
        graph = build_graph(records, AUTHOR_KEYWORD)
    for actual, expected in zip(
        graph, reference_graph(records.collect(), AUTHOR_KEYWORD)
    ):
        assert_same_rows(actual, expected)
