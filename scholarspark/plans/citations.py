"""Citation graph reports for the catalog. All rows with an id are included, even incomplete ones."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import citations, disruption, venues
from scholarspark.corpus.records import load_rows, with_plausible_years
from scholarspark.defaults import EARLIEST_YEAR, LATEST_YEAR
from scholarspark.jobs.citation_export import export_citations, reconcile_citations
from scholarspark.sources.outputs import SaveMode, resolve_output_folder
from scholarspark.sources.schemas import CATALOG


def export_citation_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Save the citation graph and reconcile each paper's in-graph citation count with its reported count."""
    folder = resolve_output_folder(spark, output_dir)
    export_citations(load_rows(spark, data_dir, CATALOG), folder, mode, data_dir)
    return reconcile_citations(spark, folder)


def venue_impact_factor(
    spark: SparkSession, data_dir: str, window_years: int = 2
) -> DataFrame:
    """Compute each venue's yearly impact factor (citations per recent paper) within the catalog."""
    return venues.compute_impact_factors(
        load_rows(spark, data_dir, CATALOG), window_years
    )


def field_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations by citing field and cited field."""
    return citations.compute_field_citation_flows(load_rows(spark, data_dir, CATALOG))


def citation_age_by_field(
    spark: SparkSession,
    data_dir: str,
    recent_years: int = 5,
    earliest_year: int = EARLIEST_YEAR,
    latest_year: int = LATEST_YEAR,
) -> DataFrame:
    """Summarize the age of the papers cited by each field. Implausible years are treated as unknown."""
    papers = with_plausible_years(
        load_rows(spark, data_dir, CATALOG), earliest_year, latest_year
    )
    return citations.summarize_citation_ages(papers, recent_years)


def cocitation_pairs(
    spark: SparkSession, data_dir: str, min_together: int = 2
) -> DataFrame:
    """Find pairs of papers that are co-cited at least ``min_together`` times."""
    return citations.find_cocitations(load_rows(spark, data_dir, CATALOG), min_together)


def bibliographic_coupling(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Find pairs of papers that share at least ``min_shared`` references."""
    return citations.find_bibliographic_couplings(
        load_rows(spark, data_dir, CATALOG), min_shared
    )


def author_self_citation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each author's citations that come from their own papers."""
    return citations.count_self_citations(load_rows(spark, data_dir, CATALOG))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score papers by PageRank, which gives more weight to citations from influential papers."""
    return citations.pagerank(load_rows(spark, data_dir, CATALOG))


def paper_disruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's disruption index, from -1 (cited with its references) to 1 (cited instead of them)."""
    return disruption.disruption(load_rows(spark, data_dir, CATALOG))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group papers that form citation cycles, which suggest incorrect references or joint publication."""
    return citations.find_citation_cycles(load_rows(spark, data_dir, CATALOG))
