"""Triangle counting. ``edges`` must be distinct and symmetric, with no self-loops.

Each edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii, 2011). This bounds
every out-degree by ``sqrt(2 * edges)``, regardless of the original degree, so adjacency lists fit in
an array. The triangles on an edge are found by intersecting its endpoints' adjacency lists.

In a team graph, this would enumerate ``n ** 3 / 6`` triangles for a team of ``n``. However, members
with the same primary team form a clique, so triangles with two or three vertices in one primary team
are derived from counts. Only triangles that span three different primary teams are enumerated.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.functions.sampling import uniform_hash
from scholarspark.graph.messages import out_degrees
from scholarspark.graph.teams import TeamGraph
from scholarspark.operators.joins import split_join
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize, snapshot


def count_triangles_per_vertex(edges: DataFrame) -> DataFrame:
    """Return ``vertex, degree, n_triangles`` with exact counts."""
    return _sum_partial_counts(
        _select_partial_counts(edges, "src", degree=1), _count_edge_contributions(edges)
    )


def count_team_triangles(graph: TeamGraph) -> DataFrame:
    """Compute the equivalent of ``count_triangles_per_vertex`` for a team graph."""
    return _sum_partial_counts(
        *_count_team_contributions(graph), _count_edge_contributions(graph.homes.edges)
    )


def estimate_triangles(graph: TeamGraph, relative_error: float = 0.01) -> DataFrame:
    """Return one row with exact ``n_wedges``, estimated ``n_triangles`` and the resulting ``transitivity``.

    Each edge is sampled with probability ``rate`` times the maximum number of triangles it can close.
    The variance of the estimate is then at most ``triangles / rate``. The rate is increased until the
    relative standard error is within ``relative_error`` or every edge is sampled.
    """
    out_degree = F.size("above").cast("double")
    adjacency = snapshot(
        _build_oriented_adjacency(graph.homes.edges),
        wedges=F.sum(out_degree * (out_degree - 1) / 2),
    )

    def estimate_from_sample(rate: float) -> float:
        probability = F.least(F.lit(1.0), rate * (out_degree - 1))
        sample = _explode_oriented_edges(adjacency.rows).where(
            uniform_hash("src", "dst") < probability
        )
        return (
            _with_common_neighbours(sample, adjacency.rows)
            .agg(F.sum(F.size("apexes") / probability))
            .first()[0]
            or 0.0
        )

    min_samples = relative_error**-2
    rate, estimate = 0.0, adjacency.figures["wedges"] or 0.0
    while rate < 1 and rate * estimate < min_samples:
        rate = min(1.0, 2 * min_samples / max(estimate, 1.0))
        estimate = estimate_from_sample(rate)

    totals = _sum_partial_counts(*_count_team_contributions(graph)).agg(
        F.sum(_pair_count("degree")).alias("n_wedges"),
        (F.expr("sum(n_triangles) DIV 3") + round(estimate)).alias("n_triangles"),
    )
    return totals.fillna(0).withColumn(
        "transitivity", F.try_divide(3 * F.col("n_triangles"), "n_wedges")
    )


def _pair_count(count_col: str) -> Column:
    return F.expr(f"{count_col} * ({count_col} - 1) DIV 2")


def _select_partial_counts(
    df: DataFrame,
    vertex_col: str,
    degree: Column | int = 0,
    triangles: Column | int = 0,
) -> DataFrame:
    return df.select(vertex_col, F.lit(degree), F.lit(triangles)).toDF(
        "vertex", "degree", "n_triangles"
    )


def _sum_partial_counts(*partial_counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("degree", "n_triangles"))
    return reduce(DataFrame.union, partial_counts).groupBy("vertex").agg(*sums)


def _count_team_contributions(graph: TeamGraph) -> list[DataFrame]:
    """Return partial counts for all degrees and for triangles with at least two vertices in one primary team."""
    edges = graph.homes.edges
    neighbour_counts = edges.groupBy("src", "dst_home").agg(
        F.count("*").alias("contacts")
    )
    triangle_edges = split_join(
        edges, neighbour_counts.where("contacts > 1"), ["src", "dst_home"]
    )
    return [
        _select_partial_counts(
            graph.homes.residents, "vertex", F.col("n_mates"), _pair_count("n_mates")
        ),
        # A vertex forms a triangle with any two of its neighbours that share another primary team.
        _select_partial_counts(
            neighbour_counts, "src", F.col("contacts"), _pair_count("contacts")
        ),
        _select_partial_counts(triangle_edges, "dst", triangles=F.col("contacts") - 1),
    ]


def _count_edge_contributions(edges: DataFrame) -> DataFrame:
    """Return partial counts for the vertices of every triangle in ``edges``."""
    adjacency = materialize(_build_oriented_adjacency(edges))
    triangle_vertices = _with_common_neighbours(
        _explode_oriented_edges(adjacency), adjacency
    ).select(
        F.size("apexes").alias("on_edge"),
        F.posexplode(F.concat(F.array("src", "dst"), "apexes")).alias(
            "corner", "vertex"
        ),
    )
    return _select_partial_counts(
        triangle_vertices,
        "vertex",
        triangles=F.when(F.col("corner") < 2, F.col("on_edge")).otherwise(1),
    )


def _build_oriented_adjacency(edges: DataFrame) -> DataFrame:
    """Return ``src, above``, listing each vertex's higher-degree neighbours with ties broken by vertex id."""
    degrees = materialize(out_degrees(edges))
    pairs = edges.where(F.col("src") < F.col("dst"))
    for endpoint in ("src", "dst"):
        pairs = split_join(
            pairs, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    src_is_lower = F.col("src_degree") <= F.col("dst_degree")
    lower = F.when(src_is_lower, F.col("src")).otherwise(F.col("dst"))
    upper = F.when(src_is_lower, F.col("dst")).otherwise(F.col("src"))
    return pairs.groupBy(lower.alias("src")).agg(F.collect_list(upper).alias("above"))


def _explode_oriented_edges(adjacency: DataFrame) -> DataFrame:
    repartitioned = adjacency.repartition(
        get_shuffle_partitions(adjacency.sparkSession), "src"
    )
    return repartitioned.where(F.size("above") > 1).withColumn(
        "dst", F.explode("above")
    )


def _with_common_neighbours(
    oriented_edges: DataFrame, adjacency: DataFrame
) -> DataFrame:
    """Add ``apexes``, the common out-neighbours of ``src`` and ``dst``, each of which closes a triangle."""
    joined = split_join(oriented_edges, adjacency.toDF("dst", "above_dst"), "dst")
    return joined.withColumn("apexes", F.array_intersect("above", "above_dst"))
