"""Growth, publisher and citation reports by field of study."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.papers import elements_with_values, count_papers_per_group
from scholarspark.corpus.records import explode_lists
from scholarspark.operators.histograms import histogram
from scholarspark.operators.joins import split_join
from scholarspark.operators.ranking import top_per_group, with_shares
from scholarspark.sources.scratch import materialize

# Each HyperLogLog sketch has 2 ** 14 registers (at most 8 KiB) and a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def compute_field_growth(records: DataFrame) -> DataFrame:
    """Compute paper count, year-over-year growth, share of the year's papers and running total per field and year."""
    by_year = Window.partitionBy("fos").orderBy("year")
    is_consecutive_year = F.lag("year").over(by_year) + 1 == F.col("year")
    previous_count = F.when(
        is_consecutive_year, F.lag("n_papers").over(by_year)
    ).otherwise(0)
    yearly_totals = count_papers_per_group(records, "year").withColumnRenamed(
        "n_papers", "n_in_year"
    )
    return split_join(
        count_papers_per_group(records, "fos", "year"), yearly_totals, "year"
    ).select(
        "fos",
        "year",
        "n_papers",
        previous_count.alias("previous_papers"),
        (F.try_divide("n_papers", previous_count) - 1).alias("growth"),
        (F.col("n_papers") / F.col("n_in_year")).alias("year_share"),
        F.sum("n_papers").over(by_year).alias("cumulative_papers"),
    )


def compute_publisher_shares(records: DataFrame) -> DataFrame:
    """Compute each publisher's paper count and ``share`` per field, and the field's ``concentration``."""
    return with_shares(
        count_papers_per_group(records, "fos", "publisher"), "fos", "n_papers"
    )


def rank_most_cited(records: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most cited papers per field and year, breaking ties by ascending id."""
    papers = elements_with_values(records, "fos", "year", "title", "n_citation")
    top_papers = top_per_group(
        papers, ["fos", "year"], [F.desc("n_citation"), "id"], top_n
    )
    return top_papers.select("fos", "year", "position", "id", "title", "n_citation")


def normalize_citations(records: DataFrame) -> DataFrame:
    """Normalize each paper's citation count against its cohort (papers of the same field and year).

    ``relative_citations`` is the count divided by the cohort mean, or null if the mean is 0. ``share_below`` is
    the fraction of the cohort with strictly fewer citations.
    """
    papers = materialize(elements_with_values(records, "fos", "year", "n_citation"))
    cohort_keys = ["fos", "year"]
    cohort_citations = F.sum(F.col("n_citation").cast("double") * F.col("n")).over(
        Window.partitionBy(*cohort_keys)
    )
    scores = histogram(papers, cohort_keys, "n_citation").select(
        *cohort_keys,
        "n_citation",
        F.try_divide("n_citation", cohort_citations / F.col("n_total")).alias(
            "relative_citations"
        ),
        (F.col("n_below") / F.col("n_total")).alias("share_below"),
    )
    return split_join(papers, scores, [*cohort_keys, "n_citation"]).select(
        "id", *scores.columns
    )


def estimate_citation_quantiles(records: DataFrame) -> DataFrame:
    """Compute the paper count and approximate 50th, 90th and 99th citation percentiles per field."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "n_citation",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    quantile_columns = [
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]
    papers = elements_with_values(records, "fos", "n_citation")
    return papers.groupBy("fos").agg(F.count("*").alias("n_papers"), *quantile_columns)


def author_sketches(records: DataFrame) -> DataFrame:
    """Return ``fos, year, sketch`` with a mergeable HyperLogLog sketch of author names per field and year."""
    authors = explode_lists(records, "fos", "author")
    return authors.groupBy("fos", "year").agg(
        F.hll_sketch_agg("author", SKETCH_PRECISION).alias("sketch")
    )


def estimate_authors(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches from ``author_sketches`` by any subset of their keys and estimate ``n_authors``."""
    return sketches.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_authors")
    )
