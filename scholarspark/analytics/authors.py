"""Author and collaboration reports. Authors are keyed by exact name, with no disambiguation or variant matching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.papers import (
    elements_with_values,
    explode_paper_elements,
    aggregate_paper_values,
    count_papers_per_group,
)
from scholarspark.operators.histograms import h_index, histogram, median, total
from scholarspark.operators.homes import count_distinct_partners
from scholarspark.operators.pairs import unordered_pairs
from scholarspark.operators.ranking import top_per_group
from scholarspark.sources.scratch import materialize


def rank_top_authors(records: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` authors by paper count in each field, breaking ties by ascending name."""
    top_authors = top_per_group(
        count_papers_per_group(records, "fos", "author"),
        "fos",
        [F.desc("n_papers"), "author"],
        top_n,
    )
    return top_authors.select("fos", "position", "author", "n_papers")


def compute_author_impact(records: DataFrame) -> DataFrame:
    """Compute each author's paper count, total citations, h-index, active years and co-author count.

    Every author of a paper is credited with all its citations.
    """
    authorships = materialize(
        elements_with_values(records, "author", "year", "n_citation")
    )
    year_bounds = F.min("year").alias("first_year"), F.max("year").alias("last_year")
    author_metrics = (
        histogram(authorships, "author", "n_citation", *year_bounds)
        .groupBy("author")
        .agg(
            F.sum("n").alias("n_papers"),
            total("n_citation").alias("total_citations"),
            h_index("n_citation").alias("h_index"),
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
        )
    )
    coauthor_counts = count_distinct_partners(
        authorships.select("id", "author"), "id", "author"
    )
    return author_metrics.join(
        coauthor_counts.withColumnRenamed("n_partners", "n_coauthors"), "author"
    )


def summarize_team_sizes(records: DataFrame) -> DataFrame:
    """Compute the paper count, mean, median and maximum team size, and single-author share per year."""
    team_sizes = (
        explode_paper_elements(records, "author")
        .groupBy("id")
        .agg(F.count("*").alias("size"))
    )
    papers = aggregate_paper_values(records, "year").join(team_sizes, "id")
    return (
        histogram(papers, "year", "size")
        .groupBy("year")
        .agg(
            F.sum("n").alias("n_papers"),
            (total("size") / F.sum("n")).alias("mean_authors"),
            median("size").alias("median_authors"),
            F.max("size").alias("max_authors"),
            (
                F.sum(F.when(F.col("size") == 1, F.col("n")).otherwise(0)) / F.sum("n")
            ).alias("solo_share"),
        )
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Group authors by first publication year and count those active at each ``years_later`` offset.

    Papers with a null year do not affect an author's first year. Authors with no dated paper form the null cohort.
    """
    author_years = (
        elements_with_values(records, "author", "year")
        .select("author", "year")
        .distinct()
    )
    # Both windows have at most one row per year in each partition.
    first_year = F.min("year").over(Window.partitionBy("author"))
    cohort_size = F.max("n_authors").over(Window.partitionBy("first_year"))
    return (
        author_years.select(
            first_year.alias("first_year"),
            (F.col("year") - first_year).alias("years_later"),
        )
        .where("years_later IS NOT NULL OR first_year IS NULL")
        .groupBy("first_year", "years_later")
        .agg(F.count("*").alias("n_authors"))
        .withColumn("active_share", F.col("n_authors") / cohort_size)
    )


def count_new_collaborations(records: DataFrame) -> DataFrame:
    """Count active, new and repeated co-author pairs per year, with a running total of distinct pairs."""
    authorships = materialize(elements_with_values(records, "author", "year"))
    pair_years = (
        unordered_pairs(authorships, ["id", "year"], "author")
        .select("src", "dst", "year")
        .distinct()
    )
    # Both windows have at most one row per year in each partition.
    is_new = F.col("year") == F.min("year").over(Window.partitionBy("src", "dst"))
    return (
        pair_years.withColumn("is_new", is_new)
        .groupBy("year")
        .agg(
            F.count("*").alias("n_pairs"),
            F.count_if("is_new").alias("n_new"),
            F.count_if(~F.col("is_new")).alias("n_repeated"),
        )
        .withColumn("network_pairs", F.sum("n_new").over(Window.orderBy("year")))
    )
