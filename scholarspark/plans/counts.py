"""Paper counts by field, year, author, keyword, venue, language and length.

``n_papers`` counts distinct ids. ``n_rows`` counts exploded rows, one per combination of a record's
fields, keywords and authors. Harvest papers have no field of study and fall into the null group.
The data directory may contain the saved paper table instead of the raw tables, which is much cheaper to query.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import counts
from scholarspark.corpus.records import filter_by_field, load_records
from scholarspark.defaults import FIELD
from scholarspark.jobs.paper_table import publish_reports
from scholarspark.sources.outputs import SaveMode, resolve_output_folder
from scholarspark.sources.schemas import CATALOG, HARVEST


def catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned catalog by field of study and by keyword."""
    return counts.profile_dimensions(
        load_records(spark, data_dir, CATALOG), "fos", "keyword"
    )


def harvest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the cleaned harvest by keyword."""
    return counts.count_papers(load_records(spark, data_dir, HARVEST), "keyword")


def papers_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per field of study; a paper counts in each of its fields."""
    return counts.count_papers(load_records(spark, data_dir), "fos")


def papers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per year, keeping implausible years to expose data quality issues."""
    return counts.count_papers(load_records(spark, data_dir), "year")


def papers_by_year_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers for each combination of year and field in the data."""
    return counts.count_papers(load_records(spark, data_dir), "year", "fos")


def papers_in_field(
    spark: SparkSession, data_dir: str, field: str = FIELD
) -> DataFrame:
    """List the papers with a field of study that exactly matches ``field``."""
    records = filter_by_field(load_records(spark, data_dir, CATALOG), field)
    return counts.count_papers(records, "id", "fos").drop("n_papers")


def field_timeline(spark: SparkSession, data_dir: str, field: str = FIELD) -> DataFrame:
    """Count papers per year for the given field."""
    return counts.count_papers(
        filter_by_field(load_records(spark, data_dir, CATALOG), field), "year", "fos"
    )


def papers_by_author_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per author name and field."""
    return counts.count_papers(load_records(spark, data_dir), "author", "fos")


def citation_histogram_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per field and citation count."""
    return counts.count_papers(load_records(spark, data_dir), "fos", "n_citation")


def papers_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per journal or conference name."""
    return counts.count_papers(load_records(spark, data_dir), "venue")


def papers_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers per language code."""
    return counts.count_papers(load_records(spark, data_dir), "lang")


def author_ranking(
    spark: SparkSession, data_dir: str, by: str = "n_papers"
) -> DataFrame:
    """Rank every author name by publication count, most productive first."""
    return counts.rank_by_papers(load_records(spark, data_dir), "author", by)


def keyword_ranking(
    spark: SparkSession, data_dir: str, by: str = "n_papers"
) -> DataFrame:
    """Rank every keyword by frequency, most frequent first."""
    return counts.rank_by_papers(load_records(spark, data_dir), "keyword", by)


def citation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every paper by its reported citations, most cited first."""
    return counts.rank_by_citations(load_records(spark, data_dir))


def page_span_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by page span (last page minus first page)."""
    return counts.count_page_spans(load_records(spark, data_dir))


def mean_span_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean page span per language."""
    return counts.mean_page_span(load_records(spark, data_dir), "lang")


def mean_span_by_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean page span per field."""
    return counts.mean_page_span(load_records(spark, data_dir), "fos")


def corpus_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers and authors by year, field and language, with all subtotals."""
    return counts.build_cube(load_records(spark, data_dir))


def corpus_to_reports_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
    field: str = FIELD,
) -> DataFrame:
    """Clean the sources once, then save the paper table and fifteen count, ranking and page reports derived from it.

    Returns the union of all reports, with missing columns filled with nulls.
    """
    corpus_reports = [
        papers_by_field,
        papers_by_year,
        papers_by_year_field,
        papers_by_author_field,
        papers_by_venue,
        papers_by_language,
        citation_histogram_by_field,
        author_ranking,
        citation_ranking,
        keyword_ranking,
        page_span_histogram,
        mean_span_by_language,
        mean_span_by_field,
    ]
    reports = {report.__name__: report for report in corpus_reports}
    reports |= {
        report.__name__: partial(report, field=field)
        for report in (papers_in_field, field_timeline)
    }
    published = publish_reports(
        spark,
        data_dir,
        resolve_output_folder(spark, output_dir),
        reports,
        mode,
        settings=field,
    )
    keys = (
        "fos",
        "year",
        "id",
        "title",
        "author",
        "keyword",
        "venue",
        "lang",
        "n_citation",
        "page_span",
    )
    return published.select(
        "report", *keys, "n_papers", "n_rows", "rank", "avg_span", "avg_span_rows"
    )
