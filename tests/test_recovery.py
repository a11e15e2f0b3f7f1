"""Test that jobs produce the same results after simulated executor loss."""

from contextlib import contextmanager
from threading import Event, Thread

import pytest

from scholarspark.plans.definitions import SQL_FOLDER, read_definitions
from scholarspark.plans.index import REPORTS
from tests.comparing import assert_matches_sql
from tests.runs import Run


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by dropping all shuffle outputs and cached blocks at increasing intervals."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = Event()

    def drop_executor_state() -> None:
        interval_seconds = 1.0
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(java_context.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)
            interval_seconds *= 1.2

    thread = Thread(target=drop_executor_state)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.filterwarnings("error::pytest.PytestUnhandledThreadExceptionWarning")
@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["coauthor_label_propagation", "export_author_keyword_graph"]
)
def test_report_recovers_from_executor_loss(spark, odd_dir, name):
    with losing_executors(spark):
        run = Run.of(name, odd_dir, REPORTS[name](spark, odd_dir))
    assert_matches_sql(run, read_definitions(SQL_FOLDER)[name])
