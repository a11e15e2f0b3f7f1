"""Write and read graphs stored as ``<graph>/vertices`` and ``<graph>/edges``."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.analytics.graphs import (
    GraphSpec,
    build_graph,
    standard_graph_specs,
    materialize_records,
)
from scholarspark.corpus.records import unify
from scholarspark.defaults import FIELD
from scholarspark.graph.property_graph import Graph
from scholarspark.jobs.ingest import ingest
from scholarspark.sources.folders import Folder
from scholarspark.sources.outputs import (
    OutputRun,
    SaveMode,
    validate_save_mode,
    save_outputs,
    run_concurrently,
)
from scholarspark.sources.schemas import CATALOG, HARVEST


def export_graphs(
    records: DataFrame,
    specs: Sequence[GraphSpec],
    output_dir: str,
    mode: SaveMode = "error",
    parts: Sequence[str] = Graph._fields,
    made_from: str = "",
) -> list[str]:
    """Build and write the graphs, and return the names of the outputs written by this call.

    ``mode="resume"`` skips the outputs completed by an interrupted run, provided that the graph
    spec and ``made_from``, which identifies the input, are unchanged. All other outputs are
    rewritten, including stale ones from an earlier run.
    """
    spark = records.sparkSession
    run = OutputRun(
        spark,
        output_dir,
        [f"{spec.name}/{part}" for spec in specs for part in parts],
        mode,
    )
    provenance = {spec: f"{spec} of {made_from}" for spec in specs}
    pending_parts = {
        spec: [
            part
            for part in parts
            if run.is_pending(f"{spec.name}/{part}", provenance[spec])
        ]
        for spec in specs
    }
    pending_specs = [spec for spec in specs if pending_parts[spec]]
    if pending_specs:
        records = materialize_records(records, pending_specs)

    def export_graph(spec: GraphSpec) -> None:
        graph = build_graph(records, spec, stored=True)._asdict()
        run_concurrently(
            spark,
            lambda part: run.save(f"{spec.name}/{part}", graph[part], provenance[spec]),
            pending_parts[spec],
        )

    run_concurrently(spark, export_graph, pending_specs)
    return [f"{spec.name}/{part}" for spec in specs for part in pending_parts[spec]]


def save_graph(
    graph: Graph,
    output_dir: str,
    name: str,
    mode: SaveMode = "error",
    made_from: str = "",
) -> None:
    """Write a graph's vertex and edge tables."""
    builders = {
        f"{name}/{part}": partial(getattr, graph, part) for part in Graph._fields
    }
    save_outputs(graph.edges.sparkSession, output_dir, builders, mode, made_from)


def read_graph(spark: SparkSession, graph_dir: str, name: str = ".") -> Graph:
    """Read the graph at ``<graph_dir>/<name>``, or at ``graph_dir`` itself by default."""
    return Graph(
        *(spark.read.parquet(f"{graph_dir}/{name}/{part}") for part in Graph._fields)
    )


def graph_exists(spark: SparkSession, graph_dir: str) -> bool:
    return all(Folder(spark, f"{graph_dir}/{part}").exists() for part in Graph._fields)


def read_vertices(
    spark: SparkSession, graph_dir: str, specs: Sequence[GraphSpec]
) -> DataFrame:
    """Union the saved vertex tables of several graphs, filling missing attributes with nulls."""
    tables = (
        spark.read.parquet(f"{graph_dir}/{spec.name}/vertices").select(
            F.lit(spec.name).alias("graph"), "*"
        )
        for spec in specs
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def summarize_graphs(
    spark: SparkSession, graph_dir: str, specs: Sequence[GraphSpec]
) -> DataFrame:
    """Return ``graph, n_nodes, n_edges, n_links``, computed from the saved tables."""

    def build_summary_input(spec: GraphSpec) -> DataFrame:
        vertices, edges = read_graph(spark, graph_dir, spec.name)
        edge_totals = edges.agg(
            F.count("*").alias("n_edges"), F.sum("multiplicity").alias("n_links")
        )
        combined = vertices.select("id").unionByName(
            edge_totals, allowMissingColumns=True
        )
        return combined.withColumn("graph", F.lit(spec.name))

    return (
        reduce(DataFrame.unionByName, map(build_summary_input, specs))
        .groupBy("graph")
        .agg(
            F.count_distinct("id").alias("n_nodes"),
            F.sum("n_edges").alias("n_edges"),
            F.coalesce(F.sum("n_links"), F.lit(0)).alias("n_links"),
        )
    )


def corpus_to_graphs(
    spark: SparkSession,
    catalog_dir: str,
    harvest_dir: str,
    output_dir: str,
    field: str = FIELD,
    mode: SaveMode = "error",
) -> DataFrame:
    """Run the full pipeline: ingest both JSON Lines directories, clean and unify them, and export four graphs.

    The parsed tables and their row counts are written to ``<output_dir>/corpus``, and the graphs to
    ``<output_dir>/graphs``. Returns a summary of the graph sizes.
    """
    specs = standard_graph_specs(field)
    graph_dir = f"{output_dir}/graphs"
    # Fail fast: validate the save mode before ingestion starts.
    validate_save_mode(spark, graph_dir, [spec.name for spec in specs], mode)
    ingest_result = ingest(
        spark,
        {CATALOG: catalog_dir, HARVEST: harvest_dir},
        f"{output_dir}/corpus",
        mode,
    )
    export_graphs(
        unify(ingest_result.raw),
        specs,
        graph_dir,
        mode,
        made_from=f"{catalog_dir} {harvest_dir} {ingest_result.run_id}",
    )
    return summarize_graphs(spark, graph_dir, specs)
