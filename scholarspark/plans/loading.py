"""Ingestion plans: cleaning and unifying the sources, with data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import counts, quality
from scholarspark.corpus.records import union_sources, flatten, load_rows, unify
from scholarspark.jobs import audits
from scholarspark.jobs.paper_table import publish_papers
from scholarspark.sources.json_shapes import profile_json_schema
from scholarspark.sources.outputs import OutputRun, SaveMode, resolve_output_folder
from scholarspark.sources.paper_table import (
    PAPER_TABLE,
    is_managed_paper_table,
    read_papers,
)
from scholarspark.sources.schemas import CATALOG, HARVEST, SOURCES
from scholarspark.sources.tables import read_source_lines, read_sources


def unify_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten both cleaned sources into one table with a row per record, field, keyword and author."""
    return flatten(unify(read_sources(spark, data_dir)))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's raw and flattened rows for load reconciliation."""
    return counts.count_rows_by_stage(read_sources(spark, data_dir))


def json_schema_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the paths and JSON types in the raw input, and count malformed lines.

    Each source is read from the JSON Lines folder with its name, falling back to its table of archived lines.
    """
    lines_by_source = {
        source: read_source_lines(spark, data_dir, source) for source in SOURCES
    }
    return union_sources(
        {source: profile_json_schema(lines_by_source[source]) for source in SOURCES}
    )


def duplicate_record_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Write both sources with exact duplicates removed, and return the ids that had more than one row."""
    return audits.deduplicate_sources(
        read_sources(spark, data_dir), resolve_output_folder(spark, output_dir), mode
    )


def incomplete_record_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Quarantine the rows rejected during cleaning, and count rows by their missing columns."""
    return audits.quarantine_incomplete(
        read_sources(spark, data_dir), resolve_output_folder(spark, output_dir), mode
    )


def build_paper_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both sources' cleaned records to ``<output_dir>/papers``, partitioned by year, and read them back.

    A rerun overwrites the table, but never unrelated data at the same path. ``output_dir`` can then
    be used as the ``data_dir`` of any report on cleaned records.
    """
    folder = resolve_output_folder(spark, output_dir)
    mode = "overwrite" if is_managed_paper_table(spark, folder) else "error"
    publish_papers(spark, data_dir, OutputRun(spark, folder, [PAPER_TABLE], mode))
    return read_papers(spark, folder)


def cross_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match catalog and harvest papers on DOI, or on title, year and at least one shared author."""
    return quality.find_source_overlap(
        load_rows(spark, data_dir, CATALOG), load_rows(spark, data_dir, HARVEST)
    )


def distinct_works_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count works per year, deduplicated across sources, and report each source's coverage."""
    return quality.count_distinct_works(
        load_rows(spark, data_dir, CATALOG), load_rows(spark, data_dir, HARVEST)
    )
