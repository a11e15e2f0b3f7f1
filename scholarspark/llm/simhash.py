"""Near-duplicate detection with SimHash (Charikar, 2002).

Each text is hashed to a 64-bit fingerprint, similar fingerprints are linked, and each connected
component forms a group. Fingerprints are deduplicated before the search, so any number of exact
duplicates costs a single row there, and no text is shuffled to find the groups.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scholarspark.graph.components import find_component_roots
from scholarspark.llm import batches
from scholarspark.llm.columns import (
    column,
    pack_row,
    row_digest,
    sanitize_text,
    unpack_row,
)
from scholarspark.llm.pivot_search import find_spanning_edges
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize, snapshot

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BATCH_BYTES = 256 << 10


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row, where ``component_id`` is the group's smallest id.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null, empty and blank
    texts have fingerprint 0 and are linked as usual. Rows with null ids are linked too, but
    ``component_id`` is null only if every id in the group is null. Sharing an id does not link rows.
    Duplicate rows are all returned, other columns are ignored, and empty input yields empty output.
    Long texts are not truncated: every shingle contributes to the fingerprint.
    """
    batches.limit_batch_bytes(docs.sparkSession)
    fingerprints = docs.select(
        column(id_col).alias("doc_id"),
        fingerprint(sanitize_text(text_col), shingle_words),
    )
    grouped = _with_group_minimum(materialize(fingerprints), "doc_id", max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("minimum").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    text_col: str = "text",
    id_col: str = "doc_id",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each group found by ``find_near_duplicate_groups``.

    The row with the smallest id is kept, nulls last. Ties are broken by a hash of the text, and
    then arbitrarily. Empty input yields empty output.

    The digests of up to ``max_broadcast_rows`` duplicates (tens of bytes each) are broadcast.
    Above that threshold, the texts are shuffled once for the join, with the same result.
    """
    digest = row_digest(id_col, text_col).alias("document")
    precedence = F.struct(
        column(id_col).isNull().alias("no_id"), column(id_col).alias("id"), digest
    )
    batches.limit_batch_bytes(docs.sparkSession)
    fingerprints = docs.select(
        precedence.alias("precedence"),
        fingerprint(sanitize_text(text_col), shingle_words),
    )
    grouped = _with_group_minimum(materialize(fingerprints), "precedence", max_distance)
    counts = grouped.groupBy(
        "precedence.document", F.expr("precedence = minimum AS is_first")
    ).count()
    # The lookup only needs rows to drop and first-ranked rows that have exact duplicates.
    duplicates = snapshot(
        counts.where("NOT is_first OR count > 1").drop("count"),
        n_repeated=F.count_if("is_first"),
    )
    lookup = (
        F.broadcast(duplicates.rows)
        if duplicates.count <= max_broadcast_rows
        else duplicates.rows
    )

    flagged = split_join(
        docs.select(pack_row(docs.columns), digest), lookup, "document", "left"
    )
    deduplicated = flagged.where(F.isnull("is_first"))
    if duplicates.figures["n_repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged.where("is_first").dropDuplicates(["document"])
        )
    return unpack_row(deduplicated, {})


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half the shingles, counting duplicates. A shingle
    is ``shingle_words`` consecutive words (or all words if there are fewer), after ASCII lowercasing.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    @F.arrow_udf("long")
    def simhash(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.rebatch_by_bytes(text_batches, BATCH_BYTES):
            yield pa.array(
                _compute_fingerprints(*_hash_shingles(texts, shingle_words)).view(
                    np.int64
                )
            )

    return simhash(text).alias("fingerprint")


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count per text."""
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    text_bytes = (
        pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = batches.counts_to_offsets(pc.binary_length(words).to_numpy() + 1)
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_indices, positions = batches.enumerate_runs(counts)
    first = offsets[text_indices] + positions
    starts = word_starts[first]
    stops = (
        word_starts[np.minimum(first + shingle_words, offsets[text_indices + 1])] - 1
    )
    shingles = (text_bytes[start:stop] for start, stop in zip(starts.data, stops.data))
    return (
        np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
        ),
        counts,
    )


def _compute_fingerprints(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = np.flatnonzero(counts)
    starts = batches.counts_to_offsets(counts)[non_empty]
    thresholds = counts[non_empty] // 2
    bit_counts = np.array(
        [np.add.reduceat(hashes >> bit & 1, starts) for bit in range(64)]
    )
    fingerprints = np.zeros(len(counts), np.uint64)
    fingerprints[non_empty] = (1 << np.arange(64, dtype=np.uint64)) @ (
        bit_counts > thresholds
    )
    return fingerprints


def _with_group_minimum(df: DataFrame, value_col: str, max_distance: int) -> DataFrame:
    """Add each group's ``minimum`` of ``value_col`` to a materialized DataFrame with a ``fingerprint`` column."""
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min(value_col).alias("minimum"))
    )
    roots = find_component_roots(
        find_spanning_edges(distinct, max_distance)
    ).withColumnRenamed("vertex", "fingerprint")
    with_root = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_root = materialize(with_root)
    minima = with_root.groupBy("root").agg(F.min("minimum").alias("minimum"))
    return split_join(
        df,
        split_join(with_root.drop("minimum"), minima, "root").drop("root"),
        "fingerprint",
    )
