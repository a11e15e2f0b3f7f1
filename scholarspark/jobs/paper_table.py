"""Materialize the cleaned sources once as the paper table and build reports from it."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.corpus.records import deduplicate_records, unify, with_page_span
from scholarspark.sources.outputs import OutputRun, SaveMode, run_concurrently
from scholarspark.sources.paper_table import PAPER_TABLE, has_only_paper_table
from scholarspark.sources.schemas import PAPER_SCHEMA
from scholarspark.sources.tables import read_sources

Report = Callable[[SparkSession, str], DataFrame]


def publish_papers(spark: SparkSession, data_dir: str, run: OutputRun) -> None:
    """Deduplicate the raw records and write the paper table, unless the run has already written it.

    The rebalance hint splits skewed year partitions across tasks and coalesces small ones.
    """
    if run.is_pending(PAPER_TABLE, data_dir):
        papers_df = deduplicate_records(
            with_page_span(unify(read_sources(spark, data_dir))), *PAPER_SCHEMA.names
        )
        run.save(
            PAPER_TABLE,
            papers_df.hint("rebalance", "year"),
            data_dir,
            partition_by=["year"],
        )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    reports: Mapping[str, Report],
    mode: SaveMode,
    settings: str = "",
) -> DataFrame:
    """Write each report to ``<output_dir>/reports/<name>`` and return their union with a ``report`` column.

    Reports read only the paper table, which is first written to ``<output_dir>/papers`` unless
    ``data_dir`` already contains one instead of raw tables. A resumed run uses ``settings`` to check
    that completed reports match the requested configuration.
    """
    outputs = {f"reports/{name}": name for name in reports}
    reuse_papers = has_only_paper_table(spark, data_dir)
    run = OutputRun(
        spark, output_dir, outputs if reuse_papers else [PAPER_TABLE, *outputs], mode
    )
    if not reuse_papers:
        publish_papers(spark, data_dir, run)
    provenance = f"{data_dir} {settings}"

    def publish_report(output: str) -> None:
        if run.is_pending(output, provenance):
            run.save(
                output,
                reports[outputs[output]](
                    spark, data_dir if reuse_papers else output_dir
                ),
                provenance,
            )

    run_concurrently(spark, publish_report, outputs)
    report_dfs = (
        spark.read.parquet(f"{output_dir}/{path}").withColumn("report", F.lit(name))
        for path, name in outputs.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)
