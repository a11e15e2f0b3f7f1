"""Co-author graph analytics: PageRank, triangles, communities, k-cores and shortest paths."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics import network
from scholarspark.corpus.records import filter_by_field, load_records
from scholarspark.defaults import FIELD
from scholarspark.graph.labels import LABEL_ITERATIONS
from scholarspark.graph.pagerank import PAGERANK_ITERATIONS
from scholarspark.sources.schemas import CATALOG


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of distinct authors on each paper in either source."""
    return network.build_cooccurrence_pairs(load_records(spark, data_dir), "author")


def coauthor_pairs_in_field(
    spark: SparkSession, data_dir: str, field: str = FIELD
) -> DataFrame:
    """Return the ordered author pairs on one field's papers, which are the edges used for its PageRank."""
    return network.build_cooccurrence_pairs(
        filter_by_field(load_records(spark, data_dir, CATALOG), field), "author"
    )


def coauthor_adjacency(
    spark: SparkSession, data_dir: str, field: str = FIELD
) -> DataFrame:
    """Build a sorted adjacency list for each author in one field, listing a co-author once per shared paper."""
    return network.build_adjacency_lists(
        filter_by_field(load_records(spark, data_dir, CATALOG), field)
    )


def author_pagerank(
    spark: SparkSession,
    data_dir: str,
    field: str = FIELD,
    iterations: int = PAGERANK_ITERATIONS,
) -> DataFrame:
    """Compute PageRank for one field's authors, with co-authors linked by their shared papers."""
    return network.pagerank(
        filter_by_field(load_records(spark, data_dir, CATALOG), field),
        iterations=iterations,
    )


def pagerank_in_every_field(
    spark: SparkSession, data_dir: str, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute author PageRank separately on each field's subgraph, all in a single job."""
    return network.pagerank(
        load_records(spark, data_dir, CATALOG), "fos", iterations=iterations
    )


def coauthor_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles each author belongs to in the co-author graph."""
    return network.count_author_triangles(load_records(spark, data_dir, CATALOG))


def approx_triangle_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the global triangle count and transitivity, with a standard error of 1%."""
    return network.estimate_total_triangles(load_records(spark, data_dir, CATALOG))


def coauthor_degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution and the mean clustering coefficient for each degree."""
    return network.compute_degree_distribution(load_records(spark, data_dir, CATALOG))


def coauthor_label_propagation(
    spark: SparkSession, data_dir: str, iterations: int = LABEL_ITERATIONS
) -> DataFrame:
    """Detect author communities using label propagation."""
    return network.detect_communities(
        load_records(spark, data_dir, CATALOG), iterations
    )


def community_profiles(
    spark: SparkSession, data_dir: str, iterations: int = LABEL_ITERATIONS
) -> DataFrame:
    """Summarize each author community by its members, papers and most frequent field."""
    records = load_records(spark, data_dir, CATALOG)
    return network.summarize_communities(
        records, network.detect_communities(records, iterations)
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-author graph and their sizes."""
    return network.components(load_records(spark, data_dir, CATALOG))


def collaboration_distance(
    spark: SparkSession, data_dir: str, origin: str | None = None
) -> DataFrame:
    """Compute shortest path lengths from ``origin``, by default the highest-degree author, to all others."""
    return network.distances(load_records(spark, data_dir, CATALOG), origin)


def coauthor_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's core number in the k-core decomposition of the co-author graph."""
    return network.compute_author_core_numbers(load_records(spark, data_dir, CATALOG))


def approx_coauthor_reach(
    spark: SparkSession, data_dir: str, steps: int = 3
) -> DataFrame:
    """Estimate the number of authors within ``steps`` hops of each author."""
    return network.reach(load_records(spark, data_dir, CATALOG), steps)


def approx_broker_authors(
    spark: SparkSession, data_dir: str, max_error: float = 0.05
) -> DataFrame:
    """Estimate each author's betweenness centrality, which is high for authors who bridge distant groups."""
    return network.estimate_author_betweenness(
        load_records(spark, data_dir, CATALOG), max_error
    )
