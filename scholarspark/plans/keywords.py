"""Keyword-based reports on research topics and author similarity."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import keywords, network
from scholarspark.corpus.records import load_records
from scholarspark.operators.minhash import N_BANDS
from scholarspark.sources.schemas import CATALOG


def keyword_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all ordered pairs of distinct keywords for each paper, across both sources."""
    return network.build_cooccurrence_pairs(load_records(spark, data_dir), "keyword")


def rising_keywords(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each year's fastest-growing keywords relative to the previous three years."""
    return keywords.find_trending_keywords(load_records(spark, data_dir), count)


def keyword_association(
    spark: SparkSession, data_dir: str, min_papers: int = 2
) -> DataFrame:
    """Compute the lift and Jaccard index of co-occurring keyword pairs."""
    return keywords.find_keyword_associations(load_records(spark, data_dir), min_papers)


def frequent_keyword_sets(
    spark: SparkSession, data_dir: str, min_papers: int = 3, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of up to ``max_size`` keywords that appear in at least ``min_papers`` papers."""
    return keywords.find_frequent_itemsets(
        load_records(spark, data_dir), min_papers, max_size
    )


def approx_frequent_keyword_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter keyword pairs with support above ``min_share``, using a bounded number of counters."""
    return keywords.find_heavy_hitter_pairs(load_records(spark, data_dir), min_share)


def keyword_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the catalog's keywords into research topics using community detection."""
    return keywords.detect_keyword_communities(load_records(spark, data_dir, CATALOG))


def approx_similar_authors(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: float = 0.6,
    min_interests: int = 10,
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Find pairs of authors with similar keyword sets. The false negative rate is below 1%."""
    return keywords.find_similar_authors(
        load_records(spark, data_dir), min_jaccard, min_interests, n_bands
    )
