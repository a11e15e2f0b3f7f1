"""Reports on the citation graph built from each paper's ``refs``.

These reports take all conformed catalog rows, since an incomplete paper can still cite and be
cited. A citation is a distinct pair of different papers in which the first references the second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.papers import explode_paper_elements, aggregate_paper_values
from scholarspark.graph.cycles import strongly_connected_components
from scholarspark.graph.numbering import restore_vertex_names, assign_vertex_ids
from scholarspark.graph.pagerank import converged_pagerank
from scholarspark.operators.histograms import histogram, median
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.overlap import jaccard, find_overlapping_sets
from scholarspark.operators.ranking import with_shares
from scholarspark.sources.scratch import materialize


def extract_references(catalog: DataFrame) -> DataFrame:
    """Return distinct ``id, ref`` pairs, excluding self-references but keeping refs to unknown papers."""
    return (
        catalog.select("id", F.explode("refs").alias("ref"))
        .where(F.col("ref") != F.col("id"))
        .distinct()
    )


def resolve_references(catalog: DataFrame) -> DataFrame:
    """Return ``extract_references`` with a ``known`` flag for whether ``ref`` matches a paper id."""
    papers = catalog.select(
        F.col("id").alias("ref"), F.lit(True).alias("known")
    ).distinct()
    return split_join(extract_references(catalog), papers, "ref", "left").withColumn(
        "known", F.isnotnull("known")
    )


def build_citation_edges(catalog: DataFrame) -> DataFrame:
    """Return one ``id, ref`` edge per citation between known papers."""
    return resolve_references(catalog).where("known").select("id", "ref")


def compute_field_citation_flows(catalog: DataFrame) -> DataFrame:
    """Count citations per citing and cited field, with their share of the citing field's total."""
    fields = materialize(explode_paper_elements(catalog, "fos"))
    # Pre-aggregating by cited paper reduces a highly cited paper to one row per citing field.
    outgoing_refs = tiled_join(
        extract_references(catalog), fields.toDF("id", "citing_fos"), "id"
    )
    flows = (
        split_join(
            outgoing_refs.groupBy("ref", "citing_fos").count(),
            fields.toDF("ref", "cited_fos"),
            "ref",
        )
        .groupBy("citing_fos", "cited_fos")
        .agg(F.sum("count").alias("n_citations"))
    )
    return with_shares(flows, "citing_fos", "n_citations").drop("concentration")


def summarize_citation_ages(catalog: DataFrame, recent_years: int) -> DataFrame:
    """Compute the median citation age and the share of ages below ``recent_years`` per citing field.

    That share is known as Price's index. Citations of later papers are data errors and are excluded.
    """
    years = materialize(aggregate_paper_values(catalog, "year").dropna())
    dated_citations = split_join(
        split_join(extract_references(catalog), years.toDF("ref", "cited_year"), "ref"),
        years,
        "id",
    )
    ages = dated_citations.select(
        "id", (F.col("year") - F.col("cited_year")).alias("age")
    ).where("age >= 0")
    n_recent = F.sum(F.when(F.col("age") < recent_years, F.col("n")).otherwise(0))
    return (
        histogram(
            split_join(ages, explode_paper_elements(catalog, "fos"), "id"), "fos", "age"
        )
        .groupBy("fos")
        .agg(
            F.sum("n").alias("n_citations"),
            median("age").alias("median_age"),
            (n_recent / F.sum("n")).alias("recent_share"),
        )
    )


def count_self_citations(catalog: DataFrame) -> DataFrame:
    """Compute citations received, self-citations and the self-citation share per cited author.

    For each citation, the names in the shorter of the two author lists are looked up in the longer.
    """
    authorships = materialize(explode_paper_elements(catalog, "author"))
    author_counts = authorships.groupBy("id").count()
    citations = split_join(
        extract_references(catalog), author_counts.toDF("ref", "ref_length"), "ref"
    )
    citations = materialize(
        split_join(
            citations, author_counts.toDF("id", "id_length"), "id", "left"
        ).fillna(0)
    )
    received_citations = split_join(
        authorships.withColumnRenamed("id", "ref"),
        citations.groupBy("ref").count(),
        "ref",
    )

    paper_pairs = citations.selectExpr(
        "if(id_length < ref_length, id, ref) AS shorter",
        "if(id_length < ref_length, ref, id) AS longer",
    )
    candidates = split_join(
        paper_pairs, authorships.toDF("shorter", "author"), "shorter"
    )
    self_citations = split_join(
        candidates,
        authorships.toDF("longer", "author"),
        ["longer", "author"],
        "left_semi",
    )
    return (
        received_citations.selectExpr("author", "count AS n_citations", "0 AS n_self")
        .union(self_citations.selectExpr("author", "0", "1"))
        .groupBy("author")
        .agg(F.sum("n_citations").alias("n_citations"), F.sum("n_self").alias("n_self"))
        .withColumn("self_share", F.col("n_self") / F.col("n_citations"))
    )


def find_cocitations(catalog: DataFrame, min_cocitations: int) -> DataFrame:
    """Find pairs of papers co-cited by at least ``min_cocitations`` papers, with their cosine similarity."""
    return find_overlapping_sets(
        build_citation_edges(catalog), "ref", "id", min_cocitations
    ).select(
        F.col("a").alias("id_a"),
        F.col("b").alias("id_b"),
        F.col("n_shared").alias("n_together"),
        (
            F.col("n_shared") / F.sqrt(F.col("size_a").cast("double") * F.col("size_b"))
        ).alias("cosine"),
    )


def find_bibliographic_couplings(catalog: DataFrame, min_shared: int) -> DataFrame:
    """Find pairs of papers whose ``refs`` share at least ``min_shared`` ids, including unresolved ids."""
    return find_overlapping_sets(
        extract_references(catalog), "id", "ref", min_shared
    ).select(
        F.col("a").alias("id_a"),
        F.col("b").alias("id_b"),
        "n_shared",
        jaccard().alias("jaccard"),
    )


def pagerank(catalog: DataFrame) -> DataFrame:
    """Run PageRank to convergence and return ``id, pagerank``. An uncited paper scores 0.15."""
    papers, edges = _build_indexed_graph(catalog)
    return papers.join(converged_pagerank(papers, edges), "vertex").drop("vertex")


def find_citation_cycles(catalog: DataFrame) -> DataFrame:
    """Return strongly connected components as ``id, component, component_size``, labeled by their smallest id."""
    papers, edges = _build_indexed_graph(catalog)
    return restore_vertex_names(
        papers.join(strongly_connected_components(papers, edges), "vertex").drop(
            "vertex"
        ),
        "component",
        papers,
    )


def _build_indexed_graph(catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the paper vertices (``id, vertex``) and citation edges (``src, dst``)."""
    papers = assign_vertex_ids(catalog.select("id"))
    # Join the source vertex id before exploding refs, and deduplicate edges on the numeric ids.
    ref_lists = split_join(catalog.select("id", "refs"), papers.toDF("id", "src"), "id")
    references = ref_lists.select("src", F.explode("refs").alias("ref"))
    edges = split_join(references, papers.toDF("ref", "dst"), "ref").select(
        "src", "dst"
    )
    return papers, materialize(edges.where("src <> dst").distinct())
