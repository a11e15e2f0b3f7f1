"""Citation metrics for venues (journals and conferences)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.analytics.citations import extract_references
from scholarspark.corpus.papers import aggregate_paper_values
from scholarspark.corpus.records import explode_lists
from scholarspark.operators.histograms import h_index, histogram, median, total
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize


def summarize_venue_citations(records: DataFrame) -> DataFrame:
    """Return each venue's paper and author counts, and the total, median and h-index of its reported citations.

    A paper counts toward every venue in its records, using its maximum citation count for that venue.
    """
    papers = records.groupBy("venue", "id").agg(F.max("n_citation").alias("n_citation"))
    citation_stats = (
        histogram(papers, "venue", "n_citation")
        .groupBy("venue")
        .agg(
            F.sum("n").alias("n_papers"),
            total("n_citation").alias("total_citations"),
            median("n_citation").alias("median_citations"),
            h_index("n_citation").alias("h_index"),
        )
    )
    authorships = explode_lists(records, "author")
    author_counts = authorships.groupBy("venue").agg(
        F.count_distinct("author").alias("n_authors")
    )
    return citation_stats.join(author_counts, "venue").select(
        "venue",
        "n_papers",
        "n_authors",
        "total_citations",
        "median_citations",
        "h_index",
    )


def compute_impact_factors(df: DataFrame, window_years: int) -> DataFrame:
    """Compute each venue's yearly citations per paper published in the preceding ``window_years`` years.

    Citations are counted from ``refs``. A venue has a row for every year with a paper in that window.
    """
    papers = materialize(
        aggregate_paper_values(df, "year", "venue").where(F.col("year").isNotNull())
    )
    references = split_join(extract_references(df), papers.select("id", "year"), "id")
    citation_counts = references.groupBy(F.col("ref").alias("id"), "year").count()
    citation_years = F.sequence(F.col("year") + 1, F.col("year") + window_years)
    citable_items = papers.where(F.col("venue").isNotNull()).withColumn(
        "year", F.explode(citation_years)
    )
    return (
        citable_items.join(citation_counts, ["id", "year"], "left")
        .groupBy("venue", "year")
        .agg(
            F.count("*").alias("n_items"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("n_citations"),
        )
        .withColumn("impact_factor", F.col("n_citations") / F.col("n_items"))
    )
