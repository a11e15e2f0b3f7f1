"""Keyword analytics: trends, co-occurrence, communities and author similarity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.papers import explode_paper_elements, count_papers_per_group
from scholarspark.corpus.records import explode_lists
from scholarspark.graph.modularity import improve_communities
from scholarspark.graph.numbering import restore_vertex_names
from scholarspark.graph.teams import TeamGraph
from scholarspark.operators.itemsets import frequent_itemsets
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.minhash import find_similar_sets
from scholarspark.operators.overlap import jaccard, find_overlapping_sets
from scholarspark.operators.pairs import unordered_pairs
from scholarspark.operators.ranking import first_per_group, top_per_group
from scholarspark.sources.scratch import materialize


def _total_paper_count(records: DataFrame) -> Column:
    return records.agg(F.count_distinct("id")).scalar()


def find_trending_keywords(
    records: DataFrame, top_n: int, lookback_years: int = 3
) -> DataFrame:
    """Return each year's ``top_n`` keywords by paper count relative to the preceding ``lookback_years`` years."""
    lookback_window = (
        Window.partitionBy("keyword").orderBy("year").rangeBetween(-lookback_years, -1)
    )
    yearly_counts = (
        count_papers_per_group(records, "keyword", "year")
        .withColumn(
            "n_before", F.coalesce(F.sum("n_papers").over(lookback_window), F.lit(0))
        )
        .withColumn("rise", F.col("n_papers") / (1 + F.col("n_before")))
    )
    top_keywords = top_per_group(
        yearly_counts, "year", [F.desc("rise"), F.desc("n_papers"), "keyword"], top_n
    )
    return top_keywords.select(
        "year", "position", "keyword", "n_papers", "n_before", "rise"
    )


def find_keyword_associations(records: DataFrame, min_papers: int) -> DataFrame:
    """Return keyword pairs that co-occur in at least ``min_papers`` papers, with their lift and Jaccard index."""
    pairs = find_overlapping_sets(
        explode_paper_elements(records, "keyword"), "keyword", "id", min_papers
    )
    support_product = F.col("size_a").cast("double") * F.col("size_b")
    return pairs.select(
        F.col("a").alias("keyword_a"),
        F.col("b").alias("keyword_b"),
        F.col("n_shared").alias("n_both"),
        (
            F.col("n_shared").cast("double")
            * _total_paper_count(records)
            / support_product
        ).alias("lift"),
        jaccard().alias("jaccard"),
    )


def find_frequent_itemsets(
    records: DataFrame, min_papers: int, max_size: int
) -> DataFrame:
    """Return sorted itemsets of two to ``max_size`` keywords that occur in at least ``min_papers`` papers."""
    itemsets = frequent_itemsets(
        explode_paper_elements(records, "keyword"),
        "id",
        "keyword",
        min_papers,
        max_size,
    )
    return itemsets.selectExpr(
        "items AS keywords", "size(items) AS set_size", "support AS n_papers"
    )


def find_heavy_hitter_pairs(records: DataFrame, min_share: float) -> DataFrame:
    """Return keyword pairs that occur in more than ``min_share`` of all papers, with exact counts.

    Both keywords of such a pair must exceed the threshold individually, and at most
    ``1 / min_share`` times the mean number of keywords per paper can do so. Only pairs of these
    frequent keywords are counted, so the number of counters does not grow with the corpus.
    """
    paper_keywords = materialize(explode_paper_elements(records, "keyword"))
    is_frequent = (
        F.col("count") > min_share * paper_keywords.select("id").distinct().count()
    )
    frequent_keywords = paper_keywords.groupBy("keyword").count().where(is_frequent)
    candidates = materialize(
        split_join(paper_keywords, frequent_keywords, "keyword", "left_semi")
    )
    pair_counts = (
        unordered_pairs(candidates, "id", "keyword").groupBy("src", "dst").count()
    )
    return pair_counts.where(is_frequent).toDF("keyword_a", "keyword_b", "n_papers")


def find_similar_authors(
    records: DataFrame, min_jaccard: float, min_keywords: int, n_bands: int
) -> DataFrame:
    """Use MinHash LSH to find author pairs with similar keyword sets of at least ``min_keywords`` each."""
    author_keywords = explode_lists(records, "author", "keyword")
    pairs = find_similar_sets(
        author_keywords, "author", "keyword", min_jaccard, min_keywords, n_bands
    )
    return pairs.toDF("author_a", "author_b", "jaccard")


def detect_keyword_communities(records: DataFrame) -> DataFrame:
    """Return ``keyword, community``, grouping keywords that co-occur far more often than expected by chance.

    Modularity optimization is seeded with each keyword's most frequent field and accepts only
    improvements. Each community is connected and is labelled with its smallest keyword.
    """
    paper_keywords = materialize(explode_paper_elements(records, "keyword"))
    graph = TeamGraph.build(paper_keywords, "id", "keyword")
    field_counts = (
        tiled_join(paper_keywords, explode_paper_elements(records, "fos"), "id")
        .groupBy("keyword", "fos")
        .count()
    )
    top_fields = first_per_group(field_counts, "keyword", [F.desc("count"), "fos"])
    seeds = graph.vertices.join(top_fields, "keyword", "left")
    communities = improve_communities(
        graph.edges(), seeds.select("vertex", F.xxhash64("fos").alias("community"))
    )
    return restore_vertex_names(graph.named(communities), "community", graph.vertices)
