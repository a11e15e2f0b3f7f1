"""Helpers for running reports end to end so that tests can check their results."""

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, Row


class Run(NamedTuple):
    """The schema and collected rows of a report run on a data directory."""

    name: str
    data_dir: str
    dtypes: list[tuple[str, str]]
    rows: list[Row]

    @classmethod
    def of(cls, name: str, data_dir: str, result: DataFrame) -> "Run":
        return cls(name, data_dir, result.dtypes, result.collect())


def parametrize_runs(*reports: str, on: Sequence[str] = ("odd", "sample")):
    """Parametrize a test's ``run`` fixture over every combination of ``reports`` and the corpora in ``on``."""
    return pytest.mark.parametrize(
        "run", list(product(reports, on)), indirect=True, ids="-".join
    )
