"""Build, save and query the author, keyword and year graphs.

Exports write to ``<output_dir>/<graph>/vertices`` and ``.../edges``, and fail if the output already
exists unless ``mode`` is ``overwrite`` or ``resume``. Queries accept ``<output_dir>/<graph>`` as
their data directory, in which case they read the saved graph instead of building one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.analytics import graphs
from scholarspark.corpus.records import load_records
from scholarspark.defaults import EDGE_FILTER, FIELD, SHARED_FIELDS
from scholarspark.graph.property_graph import GraphMetrics
from scholarspark.jobs.graph_export import (
    export_graphs,
    graph_exists,
    read_graph,
    read_vertices,
    save_graph,
)
from scholarspark.sources.outputs import SaveMode, resolve_output_folder
from scholarspark.sources.schemas import CATALOG, Source


def _export_graph(
    spark: SparkSession,
    data_dir: str,
    spec: graphs.GraphSpec,
    output_dir: str | None,
    mode: SaveMode,
    *sources: Source
) -> DataFrame:
    folder = resolve_output_folder(spark, output_dir)
    export_graphs(
        load_records(spark, data_dir, *sources),
        [spec],
        folder,
        mode,
        made_from=data_dir,
    )
    return read_graph(spark, folder, spec.name).edges


def export_author_field_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Save the co-authorship graph by field of study, and return its edges."""
    return _export_graph(
        spark, data_dir, graphs.AUTHOR_FIELD, output_dir, mode, CATALOG
    )


def export_author_keyword_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Save the co-authorship graph by keyword and paper, and return its edges."""
    return _export_graph(spark, data_dir, graphs.AUTHOR_KEYWORD, output_dir, mode)


def export_keyword_field_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Save the keyword co-occurrence graph by field, author and paper, and return its edges."""
    return _export_graph(
        spark, data_dir, graphs.KEYWORD_FIELD, output_dir, mode, CATALOG
    )


def export_keyword_publisher_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
    field: str = FIELD,
) -> DataFrame:
    """Save the given field's keyword co-occurrence graph by publisher, and return its edges."""
    return _export_graph(
        spark, data_dir, graphs.keyword_publisher(field), output_dir, mode, CATALOG
    )


def export_graph_vertices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
    field: str = FIELD,
) -> DataFrame:
    """Save only the vertices of the four standard graphs, and return their union."""
    folder = resolve_output_folder(spark, output_dir)
    specs = graphs.standard_graph_specs(field)
    export_graphs(
        load_records(spark, data_dir),
        specs,
        folder,
        mode,
        parts=["vertices"],
        made_from=data_dir,
    )
    return read_vertices(spark, folder, specs).select(
        "graph", "id", "author", "title", "year", "n_citation"
    )


def year_volume_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: SaveMode = "error",
) -> DataFrame:
    """Save a graph with one vertex per year and its publication volume on a self-loop, and return the edges."""
    folder = resolve_output_folder(spark, output_dir)
    save_graph(
        graphs.build_year_volume_graph(load_records(spark, data_dir)),
        folder,
        "year_volume",
        mode,
        data_dir,
    )
    return read_graph(spark, folder, "year_volume").edges


def year_volume_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertices of the year volume graph, one per year with at least one paper."""
    return graphs.build_year_volume_graph(load_records(spark, data_dir)).vertices


def _author_edges(
    spark: SparkSession, data_dir: str, condition: Column | str
) -> DataFrame:
    if graph_exists(spark, data_dir):
        return read_graph(spark, data_dir).edges.where(condition)
    return graphs.build_filtered_edges(
        load_records(spark, data_dir, CATALOG), graphs.AUTHOR_FIELD, condition
    )


def edge_count_by_relationship(
    spark: SparkSession, data_dir: str, condition: str = EDGE_FILTER
) -> DataFrame:
    """Count the edges and vertex pairs matching a SQL predicate, in a saved graph or the author-field graph."""
    return graphs.count_edges(_author_edges(spark, data_dir, condition))


def pairs_with_all_relationships(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = SHARED_FIELDS
) -> DataFrame:
    """Count the ordered vertex pairs connected in all of ``fields``, in a saved graph or the author-field graph."""
    return graphs.count_pairs_with_all(
        _author_edges(spark, data_dir, F.col("relationship").isin(*fields)), fields
    )


def saved_graph_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a saved graph's edges per label, and report which labels connect the same vertex pairs.

    If ``data_dir`` contains papers instead, their author-field graph is first saved to session-scoped storage.
    """
    if graph_exists(spark, data_dir):
        return graphs.count_shared_relationships(read_graph(spark, data_dir).edges)
    return graphs.count_shared_relationships(export_author_field_graph(spark, data_dir))


def keyword_graph_measures(
    spark: SparkSession, data_dir: str, field: str = FIELD
) -> DataFrame:
    """Compute each keyword's degree, triangle count, PageRank and community.

    Uses the saved graph in ``data_dir`` if there is one, otherwise the keyword-publisher graph for ``field``.
    """
    if graph_exists(spark, data_dir):
        graph = read_graph(spark, data_dir)
    else:
        graph = graphs.build_graph(
            load_records(spark, data_dir, CATALOG), graphs.keyword_publisher(field)
        )
    metrics = GraphMetrics(graph)
    joined = (
        metrics.triangle_count()
        .join(metrics.pagerank(), "id")
        .join(metrics.label_propagation(), "id")
    )
    return joined.withColumnRenamed("id", "keyword")
