"""Organisation analytics. Organisations are identified by their exact author affiliation string."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.records import union_sources
from scholarspark.operators.overlap import jaccard, find_overlapping_sets
from scholarspark.sources.schemas import Source


def extract_affiliations(raw: Mapping[Source, DataFrame]) -> DataFrame:
    """Return distinct ``id, org`` pairs from all raw rows, including incomplete ones. Empty orgs are dropped."""
    affiliations = {
        source: df.select("id", F.explode("authors.org").alias("org"))
        for source, df in raw.items()
    }
    return (
        union_sources(affiliations)
        .where("id IS NOT NULL AND org <> ''")
        .select("id", "org")
        .distinct()
    )


def count_collaborations(raw: Mapping[Source, DataFrame], min_papers: int) -> DataFrame:
    """Return organisation pairs with at least ``min_papers`` joint papers, with their Jaccard index."""
    return find_overlapping_sets(
        extract_affiliations(raw), "org", "id", min_papers
    ).select(
        F.col("a").alias("org_a"),
        F.col("b").alias("org_b"),
        F.col("n_shared").alias("n_papers"),
        jaccard().alias("jaccard"),
    )
