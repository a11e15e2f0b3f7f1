"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each vertex merges into the lowest-hashed vertex among itself and its neighbours. Each iteration removes
a constant fraction of the vertices, so the iteration count is logarithmic even for one long chain, and
the graph shrinks every time. Before each iteration, every task contracts the edges in its own
partition, which eliminates most of the later iterations.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.graph.forests import union_trees
from scholarspark.operators.joins import Keys, to_key_list, split_join
from scholarspark.operators.pairs import symmetrize_pairs
from scholarspark.sources.scratch import materialize, snapshot

# Arrow batches a task holds in memory at once: a million edges with Spark's default batch size.
BATCHES_PER_CHUNK = 100


def build_star_edges(
    memberships: DataFrame, group_keys: Keys, member_col: str
) -> DataFrame:
    """Connect each group with edges from its smallest member to the others, rather than between all pairs."""
    centres = memberships.groupBy(*to_key_list(group_keys)).agg(
        F.min(member_col).alias("src"), F.count("*").alias("n")
    )
    star_edges = split_join(memberships, centres.where(F.col("n") > 1), group_keys)
    return star_edges.select("src", F.col(member_col).alias("dst"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``vertex, component, component_size``, using each component's smallest vertex as its id.

    Vertex ids may be numbers or strings. Edge direction, duplicate edges and self-loops are ignored.
    """
    roots = vertices.select("vertex").join(
        find_component_roots(edges), "vertex", "left"
    )
    roots = materialize(roots.withColumn("root", F.coalesce("root", "vertex")))
    components = roots.groupBy("root").agg(
        F.min("vertex").alias("component"), F.count("*").alias("component_size")
    )
    return split_join(roots, components, "root").drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``vertex, root`` for non-isolated vertices, where ``root`` is the component's representative."""
    mappings = []
    remaining = snapshot(_contract_local_edges(edges, seed=0))
    while remaining.count:
        seed = len(mappings)
        min_endpoint_sql = (
            f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst)"
        )
        root_expr = F.expr(
            f"min_by({min_endpoint_sql}, xxhash64({seed}, {min_endpoint_sql}))"
        ).alias("root")
        mapping = materialize(
            symmetrize_pairs(remaining.rows)
            .groupBy(F.col("src").alias("vertex"))
            .agg(root_expr)
        )
        mappings.append(mapping)
        remapped = remaining.rows
        for endpoint in ("src", "dst"):
            remapped = split_join(
                remapped.withColumnRenamed(endpoint, "old"),
                mapping.toDF("old", endpoint),
                "old",
            ).drop("old")
        previous = remaining
        remaining = snapshot(_contract_local_edges(remapped, seed + 1))
        previous.discard()

    # Compose the mappings in reverse order to keep all but the final joins small.
    roots = mappings.pop() if mappings else remaining.rows.toDF("vertex", "root")
    for mapping in reversed(mappings):
        composed = split_join(mapping, roots.toDF("root", "final"), "root", "left")
        roots = composed.select("vertex", F.coalesce("final", "root").alias("root"))
    return roots


def _contract_local_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Replace each task's edges with stars centred on the lowest-hashed vertices, preserving connectivity."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            table = pa.Table.from_batches(chunk)
            hashes = np.concatenate([table["src_hash"], table["dst_hash"]])
            endpoints = pa.chunked_array(
                table["src"].chunks + table["dst"].chunks
            ).combine_chunks()
            # Assign vertex indices in hash order.
            order = np.argsort(hashes)
            encoded = endpoints.take(order).dictionary_encode()
            vertex_indices = np.empty_like(order)
            vertex_indices[order] = encoded.indices
            roots = union_trees(
                np.arange(len(encoded.dictionary)), vertex_indices.reshape(2, -1)
            )
            star_edges = pa.record_batch(
                {"src": encoded.dictionary.take(roots), "dst": encoded.dictionary}
            )
            yield star_edges.filter(roots != np.arange(len(roots)))

    canonical = edges.where("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    hash_columns = {
        f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("src", "dst")
    }
    return (
        canonical.distinct()
        .withColumns(hash_columns)
        .mapInArrow(contract_partition, canonical.schema.toNullable())
    )
