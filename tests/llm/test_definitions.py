"""Tests that each report with a SQL definition returns the same result as that query."""

import pytest

from scholarspark.llm import queries
from scholarspark.plans.definitions import read_definitions
from tests.comparing import assert_matches_sql
from tests.runs import Run

DEFINITIONS = read_definitions(queries.SQL_FOLDER)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_report_matches_sql_definition(spark, any_dir, name):
    assert_matches_sql(
        Run.of(name, any_dir, getattr(queries, name)(spark, any_dir)), DEFINITIONS[name]
    )
