"""Tests for the correctness and shuffle volume of the disruption index. All papers are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from scholarspark.analytics.disruption import disruption
from tests.comparing import assert_same_rows
from tests.corpora import table
from tests.test_data_volume import moving_at_most

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def reference_disruption(rows):
    years, refs = {}, defaultdict(set)
    for paper, year, raw_refs in (row for row in rows if row[0] is not None):
        refs[paper] |= set(raw_refs or []) - {paper, None}
        if year is not None:
            years[paper] = min(year, years.get(paper, year))
    for paper, focal_refs in refs.items():
        later_refs = [
            refs[other]
            for other in years
            if paper in years and years[other] > years[paper]
        ]
        counts = Counter(
            (paper in other_refs, bool(focal_refs & other_refs))
            for other_refs in later_refs
        )
        n_focal_only = counts[True, False]
        n_both = counts[True, True]
        n_refs_only = counts[False, True]
        total = n_focal_only + n_both + n_refs_only
        yield paper, n_focal_only, n_both, n_refs_only, (
            (n_focal_only - n_both) / total if focal_refs and total else None
        )


@pytest.mark.parametrize("n_classics", [0, 5])
def test_matches_reference_with_edge_cases_highly_cited_refs_and_long_ref_lists(
    spark, monkeypatch, n_classics
):
    monkeypatch.setattr("scholarspark.analytics.disruption.CARRIED_REFS", 8)
    rng = random.Random(6)
    paper_ids = [None, "", *map(str, range(120))]
    rows = [
        (
            rng.choice(paper_ids[:100]),
            rng.choice([None, *range(6)]),
            rng.choices(paper_ids, k=rng.randrange(9)),
        )
        for _ in range(160)
    ]
    rows += [
        *rows[:9],
        ("no refs", 0, None),
        ("lone ref", 0, ["unknown"]),
        ("late", 9999, ["no refs", "lone ref"]),
    ]
    papers = table(spark, "id string, year long, refs array<string>", rows)
    assert_same_rows(disruption(papers, n_classics), reference_disruption(rows))


def test_citation_is_not_shuffled_once_per_reference(spark):
    rows = [(str(n), n, [str(ref) for ref in range(n - 20, n)]) for n in range(500)]
    papers = table(spark, "id string, year long, refs array<string>", rows)
    with moving_at_most(spark, 100_000, "Records"):
        assert_same_rows(disruption(papers), reference_disruption(rows))
