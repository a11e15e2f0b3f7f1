"""Vertex metrics for any property graph given as vertex and edge tables, such as an exported graph."""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.components import connected_components
from scholarspark.graph.labels import LABEL_ITERATIONS, propagate_labels
from scholarspark.graph.numbering import restore_vertex_names, assign_vertex_ids
from scholarspark.graph.pagerank import PAGERANK_ITERATIONS, weighted_pagerank
from scholarspark.graph.triangles import count_triangles_per_vertex
from scholarspark.operators.joins import split_join
from scholarspark.operators.pairs import symmetrize_pairs
from scholarspark.sources.scratch import materialize


class Graph(NamedTuple):
    """Vertices have ``id``; edges have ``src``, ``dst``, ``relationship`` and optionally ``multiplicity``."""

    vertices: DataFrame
    edges: DataFrame


class GraphMetrics:
    """Preprocesses a graph once for several metrics, each of which returns one row per distinct ``id``.

    An edge counts as ``multiplicity`` parallel edges. Edges that reference a missing vertex are ignored.
    """

    def __init__(self, graph: Graph):
        self._vertices = assign_vertex_ids(graph.vertices.select("id").dropna())
        weight = (
            F.col("multiplicity") if "multiplicity" in graph.edges.columns else F.lit(1)
        )
        edges = graph.edges.groupBy("src", "dst").agg(F.sum(weight).alias("weight"))
        for endpoint in ("src", "dst"):
            edges = split_join(
                edges.withColumnRenamed(endpoint, "id"),
                self._vertices.toDF("id", endpoint),
                "id",
            ).drop("id")
        self._edges = materialize(edges)

    def pagerank(self, iterations: int = PAGERANK_ITERATIONS) -> DataFrame:
        """Return ``id, pagerank`` for the directed graph. Vertices with no incoming edges have rank 0.15."""
        return self._named(
            weighted_pagerank(self._vertices, self._edges, iterations)
        ).drop("vertex")

    def triangle_count(self) -> DataFrame:
        """Return ``id, degree, n_triangles``, ignoring direction, parallel edges and self-loops."""
        counts = count_triangles_per_vertex(self._undirected)
        return self._named(counts).drop("vertex").fillna(0, ["degree", "n_triangles"])

    def label_propagation(self, iterations: int = LABEL_ITERATIONS) -> DataFrame:
        """Return ``id, label``, treating edges as undirected. Isolated vertices are labelled with their own id."""
        labels = self._named(propagate_labels(self._undirected, iterations))
        return restore_vertex_names(
            labels.select("id", F.coalesce("label", "vertex").alias("label")),
            "label",
            self._vertices,
        )

    def components(self) -> DataFrame:
        """Return ``id, component, component_size`` for weakly connected components, labelled by smallest id."""
        components = self._named(
            connected_components(self._vertices, self._edges)
        ).drop("vertex")
        return restore_vertex_names(components, "component", self._vertices)

    @cached_property
    def _undirected(self) -> DataFrame:
        endpoints = F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias(
            "dst"
        )
        pairs = (
            self._edges.where("src <> dst")
            .groupBy(*endpoints)
            .agg(F.sum("weight").alias("weight"))
        )
        return materialize(symmetrize_pairs(pairs))

    def _named(self, metrics: DataFrame) -> DataFrame:
        return self._vertices.join(metrics, "vertex", "left")
