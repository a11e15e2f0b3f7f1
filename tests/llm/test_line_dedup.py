"""Tests that a line is removed if and only if it appears on at least ``min_sites`` distinct sites."""

import pytest
from pyspark.sql import functions as F

from scholarspark.llm.line_dedup import remove_boilerplate, find_boilerplate_lines
from tests.comparing import assert_same_rows
from tests.llm.documents import make_document, create_documents_df

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [0, 100_000], ids=["shuffled", "broadcast"]
)


@pytest.mark.usefixtures("as_on_a_cluster")
@parametrize_join_strategy
def test_removes_lines_meeting_site_threshold(spark, limit):
    rows = [
        make_document(1, "Menu\nfirst\n\nOur motto\nMenu\n", source="a"),
        make_document(2, "Our motto\n\n menu\nOn two sites", source="a"),
        make_document(2, "On two sites\n\t Menu\r\n\nsecond", source="b"),
        *[make_document(None, "Menu", source=None)] * 2,
        *[make_document(3, "Our motto", source="a")] * 3,
        make_document(4, None, source="c"),
    ]
    result = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=3, max_broadcast_lines=limit
    )
    expected = [
        (1, "first\n\nOur motto\n", 6, 2),
        (2, "Our motto\n\n menu\nOn two sites", 4, 0),
        (2, "On two sites\n\nsecond", 4, 1),
        *[(None, "", 1, 1)] * 2,
        *[(3, "Our motto", 1, 0)] * 3,
        (4, None, 0, 0),
    ]
    assert_same_rows(result.select("doc_id", "text", "n_lines", "n_removed"), expected)


@parametrize_join_strategy
def test_keep_copied_texts_preserves_fully_duplicated_texts(spark, limit):
    rows = [
        make_document(1, "x\n\ny", source="a"),
        make_document(2, "x\nown\ny", source="b"),
        make_document(3, None),
    ]
    result = remove_boilerplate(
        create_documents_df(spark, rows),
        min_sites=2,
        keep_copied_texts=True,
        max_broadcast_lines=limit,
    )
    assert_same_rows(
        result.select("doc_id", "text", "n_removed"),
        [(1, "x\n\ny", 0), (2, "own", 2), (3, None, 0)],
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    site_counts = [10, 1000, *range(1990, 2010), 4000]
    lines = spark.createDataFrame([(n_sites,) for n_sites in site_counts], "line long")
    line_sites = lines.select(
        "line", F.explode(F.sequence(F.lit(1), "line")).alias("site")
    )
    occurrences = line_sites.withColumn("site", F.xxhash64("line", "site"))
    estimates = (
        occurrences.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", 10)))
        .collect()
    )
    assert any((line >= 2000) != (estimate >= 2000) for line, estimate in estimates)

    *near_threshold, far_above_threshold = sorted(
        find_boilerplate_lines(occurrences, 2000, 10).collect()
    )
    assert near_threshold == [(n_sites, n_sites, True) for n_sites in range(2000, 2010)]
    assert (far_above_threshold.line, far_above_threshold.is_exact) == (4000, False)


@parametrize_join_strategy
def test_removes_many_lines_from_single_document(spark, limit):
    shared_lines = [f"shared {n}" for n in range(50_000)]
    rows = [
        make_document(1, "\n".join(shared_lines), source="a"),
        make_document(2, "\nown\n".join(shared_lines), source="b"),
    ]
    result = remove_boilerplate(
        create_documents_df(spark, rows), min_sites=2, max_broadcast_lines=limit
    ).select("doc_id", "text")
    assert sorted(result.collect()) == [(1, ""), (2, "\n".join(["own"] * 49_999))]
    assert result.where("text <> ''").count() == 1
