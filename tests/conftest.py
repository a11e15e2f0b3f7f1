"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from scholarspark.plans.index import REPORTS
from scholarspark.session import build_session
from tests import corpora
from tests.runs import Run

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # One test triggers executor loss far more often than a real cluster would see it.
        "spark.stage.maxConsecutiveAttempts": "100",
        # The jobs are too small to benefit from large memory pages or the optimising JIT compiler.
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn512m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session config for the duration of the test."""
    previous_conf = {}

    def set_conf(conf: dict[str, str]) -> None:
        for key, value in conf.items():
            previous_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in previous_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure, monkeypatch):
    """Disable automatic broadcast joins and partition coalescing to get the plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("scholarspark.graph.messages.MIN_EDGES_PER_PARTITION", 0)


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset of a few hundred sample papers."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Dataset of a few thousand sample papers, enough to evaluate estimates and models."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """Ten-row dataset whose expected results can be computed by hand."""
    return corpora.write_data_folder(
        tmp_path_factory.mktemp("tiny"), **corpora.tiny_corpus()
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Dataset with nulls, duplicates, conflicting revisions, hot keys and edge-case strings across its tables."""
    return corpora.write_data_folder(
        tmp_path_factory.mktemp("odd"), **corpora.generate_edge_case_corpus()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Dataset in which every table is empty."""
    return corpora.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def started_runs(request, spark):
    """Submit the report runs needed by the module's selected tests and yield their futures.

    The jobs run concurrently because each is too small to use all cores.
    """

    def run_report(name: str, data_dir: str) -> Run:
        return Run.of(name, data_dir, REPORTS[name](spark, data_dir))

    test_items = [
        item
        for item in request.session.items
        if item.module is request.module and "run" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, corpus): pool.submit(
            run_report, name, request.getfixturevalue(f"{corpus}_dir")
        )
        for name, corpus in dict.fromkeys(
            item.callspec.params["run"] for item in test_items
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, started_runs) -> Run:
    """Return the completed run for a test decorated with ``parametrize_runs``."""
    return started_runs[request.param].result()
