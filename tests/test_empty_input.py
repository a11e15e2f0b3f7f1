"""Tests that every report handles empty input tables."""

from scholarspark.plans.index import REPORTS
from tests.runs import parametrize_runs

STAGES = ("catalog_raw", "catalog_flat", "harvest_raw", "harvest_flat", "unified")

TOTALS = {
    "stage_row_counts": [(stage, 0) for stage in STAGES],
    "edge_count_by_relationship": [(0, 0)],
    "pairs_with_all_relationships": [(0,)],
    "approx_triangle_total": [(0, 0, None)],
}


@parametrize_runs(*REPORTS, on=["empty"])
def test_report_is_empty_or_all_zeros(run):
    assert sorted(run.rows) == sorted(TOTALS.get(run.name, []))
