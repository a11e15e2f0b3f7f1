"""Productivity and impact metrics for authors, organisations, fields and venues."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import authors, fields, organisations, venues
from scholarspark.corpus.records import load_records, with_plausible_years
from scholarspark.defaults import EARLIEST_YEAR, LATEST_YEAR
from scholarspark.sources.outputs import SaveMode, resolve_output_folder, save_outputs
from scholarspark.sources.schemas import CATALOG
from scholarspark.sources.tables import read_sources


def top_authors_per_field(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the authors with the most papers in each field."""
    return authors.rank_top_authors(load_records(spark, data_dir, CATALOG), count)


def author_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's paper, citation and co-author counts, h-index, and first and last year."""
    return authors.compute_author_impact(load_records(spark, data_dir))


def team_size_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of authors per paper by year."""
    return authors.summarize_team_sizes(load_records(spark, data_dir))


def new_collaborations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first-time and repeat co-author pairs per year."""
    return authors.count_new_collaborations(load_records(spark, data_dir))


def author_retention(
    spark: SparkSession,
    data_dir: str,
    earliest_year: int = EARLIEST_YEAR,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Compute yearly retention rates for author cohorts, grouped by first publication year.

    Years outside the given range are treated as unknown. Authors with no valid year form the null cohort.
    """
    return authors.compute_cohort_retention(
        with_plausible_years(load_records(spark, data_dir), earliest_year, latest_year)
    )


def organisation_collaborations(
    spark: SparkSession, data_dir: str, min_papers: int = 2
) -> DataFrame:
    """Find pairs of organisations whose members co-authored at least ``min_papers`` papers."""
    return organisations.count_collaborations(read_sources(spark, data_dir), min_papers)


def top_cited_per_field_year(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the most cited papers for each field and year."""
    return fields.rank_most_cited(load_records(spark, data_dir, CATALOG), count)


def field_normalized_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each paper's citation count by field and year to allow comparison across fields."""
    return fields.normalize_citations(load_records(spark, data_dir, CATALOG))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile citation counts for each field."""
    return fields.estimate_citation_quantiles(load_records(spark, data_dir, CATALOG))


def field_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's yearly paper count, growth and share of that year's papers."""
    return fields.compute_field_growth(load_records(spark, data_dir, CATALOG))


def publisher_share_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each publisher's share of the papers in each field."""
    return fields.compute_publisher_shares(load_records(spark, data_dir, CATALOG))


def approx_authors_by_field_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Estimate distinct authors per field and year. Each field's overall total has a null year.

    Both estimates come from sketches saved in ``<output_dir>/author_sketches``, which can later be
    merged over any range of years without rescanning the papers.
    """
    folder = resolve_output_folder(spark, output_dir)
    records = load_records(spark, data_dir)
    save_outputs(
        spark,
        folder,
        {"author_sketches": lambda: fields.author_sketches(records)},
        mode,
    )
    sketches = spark.read.parquet(f"{folder}/author_sketches")
    per_year = fields.estimate_authors(sketches, "fos", "year")
    all_years = fields.estimate_authors(sketches, "fos")
    return per_year.unionByName(all_years, allowMissingColumns=True)


def venue_citation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's paper and author counts, total and median citations, and h-index."""
    return venues.summarize_venue_citations(load_records(spark, data_dir))
