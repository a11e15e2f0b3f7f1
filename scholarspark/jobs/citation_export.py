"""Export the citation graph, writing unresolved references to a separate table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.analytics.citations import resolve_references
from scholarspark.corpus.papers import aggregate_paper_values
from scholarspark.sources.outputs import OutputRun, SaveMode, run_concurrently
from scholarspark.sources.scratch import materialize

OUTPUTS = ["citation/vertices", "citation/edges", "citation/unresolved"]


def export_citations(
    records: DataFrame, output_dir: str, mode: SaveMode = "error", made_from: str = ""
) -> None:
    """Write papers as vertices, citations as edges, and ``id, ref`` for each unresolved reference."""
    run = OutputRun(records.sparkSession, output_dir, OUTPUTS, mode)
    if not (pending := [name for name in OUTPUTS if run.is_pending(name, made_from)]):
        return
    references = materialize(resolve_references(records))
    tables = (
        aggregate_paper_values(records, "year", "n_citation"),
        references.where("known").selectExpr(
            "id AS src", "ref AS dst", "'cites' AS relationship"
        ),
        references.where("NOT known").select("id", "ref"),
    )
    run_concurrently(
        records.sparkSession,
        lambda name: run.save(name, tables[OUTPUTS.index(name)], made_from),
        pending,
    )


def reconcile_citations(spark: SparkSession, graph_dir: str) -> DataFrame:
    """Return the outgoing, incoming, unresolved and reported citation counts for each exported paper."""
    vertices, edges, unresolved = (
        spark.read.parquet(f"{graph_dir}/{name}") for name in OUTPUTS
    )
    count_specs = {
        "n_citing": (edges, "src"),
        "n_cited_by": (edges, "dst"),
        "n_unresolved": (unresolved, "id"),
    }
    for name, (df, id_col) in count_specs.items():
        counts = df.groupBy(F.col(id_col).alias("id")).agg(F.count("*").alias(name))
        vertices = vertices.join(counts, "id", "left")
    return vertices.fillna(0, list(count_specs)).select(
        "id", *count_specs, F.col("n_citation").alias("n_reported")
    )
