"""Author and keyword property graphs, represented as vertex and edge DataFrames.

In a co-occurrence graph, an occurrence is a distinct combination of paper, node, relationship and
attributes. A link is an ordered pair of occurrences with the same paper and different nodes, and
takes its relationship and attributes from the source occurrence. Links are aggregated by edge key
into edges, where ``multiplicity`` is the link count and ``n_papers`` is the distinct paper count.
"""

import operator
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from scholarspark.analytics.counts import count_papers
from scholarspark.corpus.papers import explode_paper_elements
from scholarspark.corpus.records import (
    ARRAY_COLUMN_BY_ELEMENT,
    explode_lists,
    filter_by_field,
)
from scholarspark.defaults import FIELD
from scholarspark.graph.property_graph import Graph
from scholarspark.operators.joins import grouped_self_join, split_join, tiled_join
from scholarspark.operators.pairs import symmetrize_pairs, explode_pairs
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize

_COUNT_COLUMNS = ("n_papers", "multiplicity")


@dataclass(frozen=True)
class GraphSpec:
    """The columns that define a graph's nodes, edge labels and shared vertex and edge attributes."""

    name: str
    node: str
    relationship: str
    attributes: tuple[str, ...] = ()
    field: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.node, self.relationship, *self.attributes)

    @property
    def paper_attributes(self) -> list[str]:
        """The attributes that come from scalar rather than array columns."""
        return [name for name in self.attributes if name not in ARRAY_COLUMN_BY_ELEMENT]

    @property
    def edge_key(self) -> list[str]:
        return ["src", "dst", "relationship", *self.attributes]


AUTHOR_FIELD = GraphSpec("author_field", "author", "fos")
AUTHOR_KEYWORD = GraphSpec(
    "author_keyword", "author", "keyword", ("title", "year", "n_citation")
)
KEYWORD_FIELD = GraphSpec(
    "keyword_field", "keyword", "fos", ("author", "title", "year", "n_citation")
)


def keyword_publisher(field: str = FIELD) -> GraphSpec:
    return GraphSpec("keyword_publisher", "keyword", "publisher", field=field)


def standard_graph_specs(field: str = FIELD) -> list[GraphSpec]:
    """Return the four graph specs of a full export; ``field`` filters only the publisher graph."""
    return [AUTHOR_FIELD, AUTHOR_KEYWORD, KEYWORD_FIELD, keyword_publisher(field)]


def build_graph(records: DataFrame, spec: GraphSpec, stored: bool = False) -> Graph:
    """Build a graph with one vertex per distinct edge source (``id``) and attribute combination.

    Nearly every record is unique: no other record shares its id or, if the graph has any, its paper
    attributes. Its links are symmetric and are generated from its own arrays without a join. With
    paper attributes, its vertices and edges also skip aggregation, since no other record can
    produce duplicates of them. Only the remaining records are grouped by id.

    Set ``stored`` if the records come from a ``materialize_records`` call that included this spec.
    """
    graph_records = _filter_graph_records(
        records if stored else materialize_records(records, [spec]), spec
    )
    is_unique = (
        F.col("alone") & ~F.col("shares_attributes")
        if spec.paper_attributes
        else F.col("alone")
    )
    unique = graph_records.where(is_unique)
    non_unique = graph_records.where(~is_unique)
    unique_links = _build_unique_record_links(unique, spec)
    non_unique_links = _canonicalize_directed_links(
        _build_multi_record_links(non_unique, spec)
    )
    if spec.paper_attributes:
        edges = symmetrize_pairs(unique_links).union(
            _aggregate_links(non_unique_links, spec)
        )
        return Graph(
            _vertices(unique, spec).union(_vertices(non_unique, spec).distinct()), edges
        )
    edges = _aggregate_links(
        _with_symmetric_counts(unique_links).unionByName(non_unique_links), spec
    )
    return Graph(_vertices(graph_records, spec).distinct(), edges)


def materialize_records(records: DataFrame, specs: Sequence[GraphSpec]) -> DataFrame:
    """Materialize the rows and columns that ``specs`` need, with arrays deduplicated and sorted.

    All the graphs share a single shuffle by id.
    """
    columns = {name for spec in specs for name in spec.columns}
    if any(spec.field is not None for spec in specs):
        columns.add("fos")
    array_columns = sorted(
        ARRAY_COLUMN_BY_ELEMENT[name]
        for name in columns
        if name in ARRAY_COLUMN_BY_ELEMENT
    )
    scalar_columns = sorted(
        name for name in columns if name not in ARRAY_COLUMN_BY_ELEMENT
    )
    normalized_arrays = [
        F.sort_array(F.array_distinct(name)).alias(name) for name in array_columns
    ]
    projected = records.where(reduce(operator.or_, map(_is_in_graph, specs))).select(
        "id", *scalar_columns, *normalized_arrays
    )
    return materialize(
        _flag_unique_records(projected, specs),
        partition_by=["alone", "shares_attributes"],
    )


def _is_in_graph(spec: GraphSpec) -> Column:
    """Check that a record has an id, has values for all graph columns and matches any field filter."""
    conditions = [
        (
            F.array_size(ARRAY_COLUMN_BY_ELEMENT[name]) > 0
            if name in ARRAY_COLUMN_BY_ELEMENT
            else F.isnotnull(name)
        )
        for name in spec.columns
    ]
    if spec.field is not None:
        conditions.append(F.array_contains("fos", spec.field))
    return reduce(operator.and_, conditions, F.isnotnull("id"))


def _filter_graph_records(stored: DataFrame, spec: GraphSpec) -> DataFrame:
    """Filter the materialized records to those that belong to one graph."""
    return (
        stored if spec.field is None else filter_by_field(stored, spec.field)
    ).where(_is_in_graph(spec))


def _flag_unique_records(records: DataFrame, specs: Sequence[GraphSpec]) -> DataFrame:
    """Deduplicate records and add ``alone``, ``shares_attributes`` and per-graph ``linked_in_<name>`` flags.

    Ids that share paper attributes are flagged by unioning in marker rows, so the wide rows are
    shuffled only once. Deduplication and the per-id window share the same sort.
    """
    with_markers = records.withColumn("marker", F.lit(False))
    for attributes in sorted(
        {tuple(spec.paper_attributes) for spec in specs if spec.paper_attributes}
    ):
        markers = _find_ids_sharing_attributes(records, attributes).withColumn(
            "marker", F.lit(True)
        )
        with_markers = with_markers.unionByName(markers, allowMissingColumns=True)
    paper_window = Window.partitionBy("id")
    dedup_window = Window.partitionBy(*with_markers.columns).orderBy("id")
    deduplicated = (
        _repartition_by_keys(with_markers, "id")
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
    )
    flags = {
        "alone": F.count_if(~F.col("marker")).over(paper_window) == 1,
        "shares_attributes": F.bool_or("marker").over(paper_window),
        **{
            f"linked_in_{spec.name}": _has_two_nodes(spec, paper_window)
            for spec in specs
        },
    }
    return deduplicated.withColumns(flags).where("NOT marker").drop("marker", "copy")


def _find_ids_sharing_attributes(
    records: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return the ids whose attribute values match those of another id.

    A hash collision is harmless: it only routes a record through the slower join path. The count
    and the join reuse the same shuffle of distinct keys, so the records are scanned once.
    """
    hashed = records.select("id", F.xxhash64(*attributes).alias("key")).distinct()
    duplicate_keys = hashed.groupBy("key").count().where("count > 1")
    return split_join(hashed, duplicate_keys, "key").select("id")


def _has_two_nodes(spec: GraphSpec, paper_window: WindowSpec) -> Column:
    """Check whether a paper has at least two distinct nodes in the graph, without generating pairs."""
    nodes = F.when(_is_in_graph(spec), F.col(ARRAY_COLUMN_BY_ELEMENT[spec.node]))
    return F.min(F.array_min(nodes)).over(paper_window) < F.max(
        F.array_max(nodes)
    ).over(paper_window)


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by a subset of the next grouping key, so repeated long strings stay adjacent and compress well."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _filter_linked_papers(records: DataFrame, spec: GraphSpec) -> DataFrame:
    """Filter the materialized records to papers with at least two distinct nodes."""
    return records.where(F.col(f"`linked_in_{spec.name}`"))


def _vertices(records: DataFrame, spec: GraphSpec) -> DataFrame:
    exploded = explode_lists(
        _filter_linked_papers(records, spec), spec.node, *spec.attributes
    )
    return exploded.select(F.col(spec.node).alias("id"), *spec.attributes)


def _build_unique_record_links(records: DataFrame, spec: GraphSpec) -> DataFrame:
    """Build the links and counts of each unique record, in the ``src < dst`` direction only."""
    array_sizes = (
        F.array_size(ARRAY_COLUMN_BY_ELEMENT[name])
        for name in spec.columns[1:]
        if name in ARRAY_COLUMN_BY_ELEMENT
    )
    one = F.lit(1).cast("long")
    with_counts = records.withColumns(
        {"n_papers": one, "multiplicity": reduce(operator.mul, array_sizes, one)}
    )
    links = explode_lists(
        explode_pairs(with_counts, ARRAY_COLUMN_BY_ELEMENT[spec.node]),
        *spec.columns[1:],
    )
    return links.withColumnRenamed(spec.relationship, "relationship").select(
        *spec.edge_key, *_COUNT_COLUMNS
    )


def _build_multi_record_links(records: DataFrame, spec: GraphSpec) -> DataFrame:
    """Build each paper's directed links and counts, which may be asymmetric if its records differ."""
    occurrences = explode_paper_elements(
        _repartition_by_keys(records, "id"), *spec.columns
    )
    return _join_occurrences(
        occurrences.withColumnRenamed(spec.relationship, "relationship"),
        occurrences,
        spec,
    )


def _join_occurrences(
    sources: DataFrame, occurrences: DataFrame, spec: GraphSpec
) -> DataFrame:
    """Link each source occurrence to its paper's other nodes. ``sources`` must have a ``relationship`` column."""
    sources = sources.withColumnRenamed(spec.node, "src")
    targets = occurrences.groupBy("id", F.col(spec.node).alias("dst")).agg(
        F.count("*").alias("multiplicity")
    )
    links = tiled_join(sources, targets, "id").where(F.col("src") != F.col("dst"))
    return links.withColumn("n_papers", F.lit(1).cast("long")).select(
        *spec.edge_key, *_COUNT_COLUMNS
    )


def _with_symmetric_counts(links: DataFrame) -> DataFrame:
    """Add reverse counts equal to the forward counts of ``src < dst`` links."""
    return links.withColumns({f"{name}_back": F.col(name) for name in _COUNT_COLUMNS})


def _canonicalize_directed_links(links: DataFrame) -> DataFrame:
    """Orient links as ``src < dst``, preserving their direction in the forward or reverse count columns."""
    is_forward = F.col("src") < F.col("dst")
    return links.withColumns(
        {"src": F.least("src", "dst"), "dst": F.greatest("src", "dst")}
        | {
            name: F.when(is_forward, F.col(name)).otherwise(0)
            for name in _COUNT_COLUMNS
        }
        | {
            f"{name}_back": F.when(is_forward, 0).otherwise(F.col(name))
            for name in _COUNT_COLUMNS
        }
    )


def _aggregate_links(links: DataFrame, spec: GraphSpec) -> DataFrame:
    """Aggregate links into edges. Each input row holds the counts for both directions, which halves the shuffle."""
    sums = (
        F.sum(name).alias(name) for name in links.columns if name not in spec.edge_key
    )
    directions = F.expr(
        "stack(2, src, dst, n_papers, multiplicity, dst, src, n_papers_back, multiplicity_back)"
    )
    return (
        _repartition_by_keys(links, "src", *(spec.paper_attributes or ["dst"]))
        .groupBy(*spec.edge_key)
        .agg(*sums)
        .select(
            directions.alias("src", "dst", *_COUNT_COLUMNS),
            "relationship",
            *spec.attributes,
        )
        .where(F.col("n_papers") > 0)
        .select(*spec.edge_key, *_COUNT_COLUMNS)
    )


def build_year_volume_graph(records: DataFrame) -> Graph:
    """Build a graph with one vertex per year and a self-loop labelled with that year's flattened row count."""
    edges = count_papers(records, "year").selectExpr(
        "year AS src", "year AS dst", "n_rows AS relationship", "n_papers"
    )
    return Graph(
        records.select(F.col("year").alias("id")).distinct().dropna(), edges.dropna()
    )


def build_filtered_edges(
    records: DataFrame, spec: GraphSpec, condition: Column | str
) -> DataFrame:
    """Return the edges of ``build_graph`` that satisfy ``condition``.

    A predicate on ``relationship`` alone is pushed down before the nodes are exploded. Pairs are
    then generated only for matching papers, but from all their records, since each contributes to
    the multiplicity. Any other predicate is applied after the full graph is built.
    """
    if _may_reference_columns(
        condition, {*spec.edge_key, *_COUNT_COLUMNS} - {"relationship"}
    ):
        return build_graph(records, spec).edges.where(condition)
    in_scope = records if spec.field is None else filter_by_field(records, spec.field)
    labelled = explode_lists(in_scope, spec.relationship).withColumnRenamed(
        spec.relationship, "relationship"
    )
    matching = labelled.where(condition)
    sources = explode_paper_elements(
        matching, spec.node, "relationship", *spec.attributes
    )
    occurrences = explode_paper_elements(
        split_join(in_scope, matching.select("id"), "id", "left_semi"), *spec.columns
    )
    links = _join_occurrences(sources, occurrences, spec)
    return links.groupBy(*spec.edge_key).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _may_reference_columns(condition: Column | str, columns: set[str]) -> bool:
    """Check whether the condition's text contains ``*`` or any of ``columns``, even inside a string literal."""
    return not {"*", *columns}.isdisjoint(re.findall(r"\w+|\*", str(condition).lower()))


def count_edges(edges: DataFrame) -> DataFrame:
    """Return one row with the total edge multiplicity (``n_edges``) and the number of distinct ordered pairs."""
    return edges.agg(
        F.coalesce(F.sum("multiplicity"), F.lit(0)).alias("n_edges"),
        F.count_distinct("src", "dst").alias("n_pairs"),
    )


def count_pairs_with_all(edges: DataFrame, relationships: Sequence[str]) -> DataFrame:
    """Return one row with the number of ordered pairs that have an edge for each of ``relationships``."""
    required_labels = sorted(set(relationships))
    label_checks = [
        F.bool_or(F.col("relationship") == label) for label in required_labels
    ]
    return (
        edges.where(F.col("relationship").isin(required_labels))
        .groupBy("src", "dst")
        .agg(reduce(operator.and_, label_checks).alias("has_all"))
        .agg(F.count_if("has_all").alias("n_pairs"))
    )


def count_shared_relationships(edges: DataFrame) -> DataFrame:
    """Count how often two edge labels co-occur on the same ordered pair of nodes.

    Returns ``relationship_a, relationship_b, n_pairs, n_edges`` with
    ``relationship_a <= relationship_b``. A label paired with itself gives that label's totals.
    ``n_edges`` sums the multiplicity of the matching pairs' edges with either label.
    """
    weight = F.col("multiplicity") if "multiplicity" in edges.columns else F.lit(1)
    label_weights = (
        _repartition_by_keys(edges, "src", "dst")
        .groupBy("src", "dst", "relationship")
        .agg(F.sum(weight).alias("n"))
    )
    combined_weight = F.col("n_a") + F.when(
        F.col("relationship_a") != F.col("relationship_b"), F.col("n_b")
    ).otherwise(0)
    return (
        grouped_self_join(label_weights, ["src", "dst"])
        .where("relationship_a <= relationship_b")
        .groupBy("relationship_a", "relationship_b")
        .agg(F.count("*").alias("n_pairs"), F.sum(combined_weight).alias("n_edges"))
    )
