"""Tests that sketches and approximate quantiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from scholarspark.analytics import fields
from scholarspark.plans import bibliometrics
from tests.comparing import select
from tests.runs import parametrize_runs


@parametrize_runs("approx_authors_by_field_year")
def test_approx_author_counts_are_within_tolerance(run):
    counts_sql = """
        SELECT fos, year, count(DISTINCT author) FROM flat_rows GROUP BY GROUPING SETS ((fos, year), (fos))"""
    expected = {
        (fos, year): count for fos, year, count in select(run.data_dir, counts_sql)
    }
    assert len(run.rows) == len(expected) == len({row[:2] for row in run.rows})
    assert all(
        abs(row.n_authors - expected[row[:2]]) <= max(0.05 * expected[row[:2]], 2)
        for row in run.rows
    )


def test_saved_sketches_can_be_merged_across_years(spark, tiny_dir, tmp_path):
    bibliometrics.approx_authors_by_field_year(spark, tiny_dir, str(tmp_path))
    sketches = spark.read.parquet(str(tmp_path / "author_sketches"))
    assert (
        fields.estimate_authors(sketches.where("year >= 2016")).first().n_authors == 6
    )


@parametrize_runs("approx_citation_quantiles")
def test_citation_quantiles_are_within_rank_error(run):
    citations_sql = "SELECT fos, list(n_citation ORDER BY n_citation) FROM catalog_paper_fields GROUP BY fos"
    expected = dict(select(run.data_dir, citations_sql))
    assert sorted(row.fos for row in run.rows) == sorted(expected)
    for fos, n_papers, *quantiles in run.rows:
        assert n_papers == len(expected[fos])
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(expected[fos], value) + 1,
                bisect_right(expected[fos], value) + 1,
            )
            assert any(
                abs(rank - probability * n_papers) <= 1 + 0.001 * n_papers
                for rank in ranks
            )


@parametrize_runs("approx_similar_authors")
def test_similar_authors_have_no_false_positives_and_high_recall(run):
    expected = set(select(run.data_dir, "SELECT * FROM similar_authors"))
    actual = [tuple(row) for row in run.rows]
    assert len(actual) == len(expected.intersection(actual))
    false_negatives = expected.difference(actual)
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(jaccard < 1 for _, _, jaccard in false_negatives)
