"""Property-based tests of invariants that hold for arbitrary raw rows."""

from collections import Counter, defaultdict
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from scholarspark.analytics.counts import count_papers
from scholarspark.analytics.graphs import AUTHOR_KEYWORD, build_graph
from tests.comparing import assert_same_rows
from tests.corpora import catalog_row, make_records_df

ELEMENTS = st.lists(st.sampled_from(["a", "b", "A", "", None]), max_size=4).map(tuple)
ROWS = st.sets(
    st.tuples(
        st.sampled_from("pqrstuvw"), st.integers(1, 6), ELEMENTS, ELEMENTS, ELEMENTS
    ),
    min_size=12,
    max_size=30,
)

few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


def create_duplicated_records(spark, rows):
    raw_rows = [
        catalog_row(
            paper_id,
            authors,
            title="T",
            year=year,
            fos=list(fields),
            keywords=list(keywords),
        )
        for paper_id, year, fields, keywords, authors in rows
    ]
    return make_records_df(spark, *raw_rows, *raw_rows)


def flat_rows(rows) -> list[tuple]:
    return [
        (key, year, *values)
        for key, year, *arrays in rows
        for values in product(*arrays)
        if None not in values
    ]


@few_examples
@given(ROWS)
def test_paper_counts_match_flattened_rows_and_ignore_duplicates(spark, rows):
    groups = defaultdict(list)
    for paper_id, year, _, keyword, _ in flat_rows(rows):
        groups[year, keyword].append(paper_id)
    expected = [(*group, len(set(ids)), len(ids)) for group, ids in groups.items()]
    assert_same_rows(
        count_papers(create_duplicated_records(spark, rows), "year", "keyword"),
        expected,
    )


@few_examples
@given(ROWS)
def test_graph_contains_all_edges_and_their_source_vertices(spark, rows):
    occurrences = {
        (paper_id, author, keyword, year)
        for paper_id, year, _, keyword, author in flat_rows(rows)
    }
    edge_counts = Counter(
        (src, dst, keyword, year)
        for (src_paper_id, src, keyword, year), (dst_paper_id, dst, _, _) in product(
            occurrences, repeat=2
        )
        if src_paper_id == dst_paper_id and src != dst
    )
    vertices_df, edges_df = build_graph(
        create_duplicated_records(spark, rows), AUTHOR_KEYWORD
    )
    result_df = edges_df.select("src", "dst", "relationship", "year", "multiplicity")
    assert_same_rows(result_df, [(*edge, count) for edge, count in edge_counts.items()])
    assert_same_rows(
        vertices_df.select("id", "year"),
        {(src, year) for src, _, _, year in edge_counts},
    )
