"""Co-author network analytics. Two authors are co-authors if they share a paper id, even across records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.papers import explode_paper_elements
from scholarspark.corpus.records import explode_lists
from scholarspark.graph.betweenness import estimate_betweenness
from scholarspark.graph.components import connected_components, build_star_edges
from scholarspark.graph.cores import compute_core_numbers
from scholarspark.graph.distances import compute_shortest_distances, estimate_reach
from scholarspark.graph.labels import LABEL_ITERATIONS, propagate_team_labels
from scholarspark.graph.numbering import restore_vertex_names
from scholarspark.graph.pagerank import PAGERANK_ITERATIONS, team_pagerank
from scholarspark.graph.teams import TeamGraph
from scholarspark.graph.triangles import estimate_triangles, count_team_triangles
from scholarspark.operators.histograms import histogram, n_at_least
from scholarspark.operators.joins import split_join
from scholarspark.operators.pairs import ordered_pairs
from scholarspark.operators.ranking import first_per_group
from scholarspark.sources.scratch import materialize


def build_coauthor_graph(records: DataFrame) -> TeamGraph:
    return TeamGraph.build(explode_paper_elements(records, "author"), "id", "author")


def build_cooccurrence_pairs(records: DataFrame, element: str) -> DataFrame:
    """Return ``id, src, dst`` for each paper's ordered pairs of distinct authors, keywords or fields."""
    return ordered_pairs(explode_paper_elements(records, element), "id", element)


def build_adjacency_lists(records: DataFrame) -> DataFrame:
    """Return ``author, links, out_degree``, where the sorted ``links`` lists each co-author once per shared paper.

    Each adjacency list is a single array, so it must fit in one task's memory. Repeated co-authors
    are pre-aggregated and only expanded at the end. For hubs too large for a single array, use
    ``build_cooccurrence_pairs``.
    """
    pair_counts = (
        build_cooccurrence_pairs(records, "author")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )
    coauthors = F.sort_array(
        F.collect_list(F.struct("dst", F.col("n").cast("int").alias("n")))
    )
    links = F.flatten(
        F.transform(
            coauthors, lambda coauthor: F.array_repeat(coauthor["dst"], coauthor["n"])
        )
    )
    per_author = pair_counts.groupBy(F.col("src").alias("author"))
    return per_author.agg(links.alias("links"), F.sum("n").alias("out_degree"))


def pagerank(
    records: DataFrame, *group_columns: str, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute PageRank for each author with a co-author, using a separate network per ``group_columns`` group."""
    memberships = explode_paper_elements(records, *group_columns, "author")
    graph = TeamGraph.build(
        memberships, [*group_columns, "id"], [*group_columns, "author"]
    )
    return graph.named(team_pagerank(graph.seats, iterations))


def count_author_triangles(records: DataFrame) -> DataFrame:
    """Return ``author, n_triangles``, counting the pairs of an author's co-authors who are co-authors themselves."""
    graph = build_coauthor_graph(records)
    return graph.named(count_team_triangles(graph).drop("degree"))


def estimate_total_triangles(records: DataFrame) -> DataFrame:
    """Return one row with ``n_wedges``, estimated ``n_triangles`` and the network's ``transitivity``."""
    return estimate_triangles(build_coauthor_graph(records))


def compute_degree_distribution(records: DataFrame) -> DataFrame:
    """Return, per degree, the number of authors with exactly and at least that degree, and the
    mean clustering coefficient, which is null for degree 1."""
    clustering = F.try_divide(
        2 * F.col("n_triangles"), F.col("degree") * (F.col("degree") - 1)
    )
    triangle_counts = count_team_triangles(build_coauthor_graph(records))
    return histogram(
        triangle_counts, [], "degree", F.avg(clustering).alias("mean_clustering")
    ).select(
        "degree",
        F.col("n").alias("n_authors"),
        n_at_least().alias("n_at_least"),
        "mean_clustering",
    )


def detect_communities(
    records: DataFrame, iterations: int = LABEL_ITERATIONS
) -> DataFrame:
    """Run label propagation and return ``author, label``, where each label is an author name.

    Each link in the author-field graph counts as one vote. A shared paper's weight is therefore
    the product of the two authors' field counts on that paper.
    """
    fields_by_authorship = explode_paper_elements(records, "author", "fos").groupBy(
        "id", "author"
    )
    graph = TeamGraph.build(
        fields_by_authorship.agg(F.count("*").alias("weight")), "id", "author"
    )
    return restore_vertex_names(
        graph.named(propagate_team_labels(graph, iterations)), "label", graph.vertices
    )


def summarize_communities(records: DataFrame, members: DataFrame) -> DataFrame:
    """Return the author count, paper count and top field of each community in ``members`` (``author, label``)."""
    members = materialize(members)
    authorships = split_join(
        explode_lists(records, "author").select("id", "author", "fos"),
        members,
        "author",
    )
    papers = materialize(
        explode_lists(authorships, "fos").select("label", "id", "fos").distinct()
    )
    field_counts = (
        papers.dropna().groupBy("label", F.col("fos").alias("top_fos")).count()
    )
    top_fields = first_per_group(field_counts, "label", [F.desc("count"), "top_fos"])
    return (
        members.groupBy("label")
        .agg(F.count("*").alias("n_authors"))
        .join(
            papers.groupBy("label").agg(F.count_distinct("id").alias("n_papers")),
            "label",
        )
        .join(top_fields.withColumnRenamed("count", "top_fos_papers"), "label", "left")
    )


def components(records: DataFrame) -> DataFrame:
    """Return ``author, component, component_size``, labelling each connected component by its smallest author name."""
    authorships = materialize(explode_paper_elements(records, "author"))
    authors = authorships.select(F.col("author").alias("vertex")).distinct()
    author_components = connected_components(
        authors, build_star_edges(authorships, "id", "author")
    )
    return author_components.withColumnRenamed("vertex", "author")


def distances(records: DataFrame, origin: str | None = None) -> DataFrame:
    """Return ``author, origin, distance``, with the shortest distance in hops, or null if unreachable.

    The origin defaults to the author with the highest degree, with ties broken by smallest name.
    """
    graph = build_coauthor_graph(records)
    if origin is None:
        degrees = graph.vertices.join(graph.degrees(), "vertex", "left")
        top_author = degrees.orderBy(F.desc_nulls_last("degree"), "author").first()
        origin = None if top_author is None else top_author.author
    origin_name = F.lit(origin).cast("string")
    reachable = compute_shortest_distances(
        graph.seats, graph.vertices.where(F.col("author") == origin_name)
    )
    return graph.vertices.join(reachable, "vertex", "left").select(
        "author", origin_name.alias("origin"), "distance"
    )


def compute_author_core_numbers(records: DataFrame) -> DataFrame:
    """Return ``author, degree, core`` (the k-core number) for each author with a co-author."""
    graph = build_coauthor_graph(records)
    return graph.named(compute_core_numbers(graph.homes))


def reach(records: DataFrame, max_hops: int) -> DataFrame:
    """Return ``author``, exact ``degree`` and estimated ``reach`` within ``max_hops`` hops."""
    graph = build_coauthor_graph(records)
    return graph.named(
        graph.degrees().join(estimate_reach(graph.seats, max_hops), "vertex")
    )


def estimate_author_betweenness(records: DataFrame, max_error: float) -> DataFrame:
    """Return ``author, betweenness``, the estimated fraction of shortest paths that pass through each author."""
    graph = build_coauthor_graph(records)
    return graph.named(estimate_betweenness(graph.homes, max_error))
