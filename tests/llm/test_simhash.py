"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from scholarspark.llm import queries
from scholarspark.llm.pivot_search import find_close_pairs, find_spanning_edges
from scholarspark.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    make_edge_case_documents,
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
    split_words,
)


def reference_fingerprint(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if a not in components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def brute_force_simhash_clusters(rows, shingle_words=3, max_distance=2):
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text, shingle_words))
        for doc_id, text, *_ in rows
    ]
    fingerprints = {value for _, value in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other_value in doc_fingerprints
            if other_id is not None and other_value in components[value]
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def generate_clustered_fingerprints(seed):
    """Generate fingerprints from random walks (1-4 bit flips per step) plus a dense cluster around one value."""
    rng, fingerprints = random.Random(seed), set()
    for _ in range(10):
        value = rng.getrandbits(64)
        for _ in range(30):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(30, 64), rng.randint(0, 5)))
        for _ in range(500)
    }
    return sorted(value - 2**63 for value in fingerprints)


def test_report_matches_brute_force(spark, any_dir):
    assert_same_rows(
        queries.simhash_groups(spark, any_dir),
        brute_force_simhash_clusters(read_documents(any_dir)),
    )


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    assert (
        spark.range(1)
        .select(fingerprint(F.lit(" One\tÉ\n two")) == F.xxhash64(F.lit("one É two")))
        .first()[0]
    )


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_pivot_pruning_preserves_all_close_pairs(max_distance):
    fingerprints = np.array(generate_clustered_fingerprints(0))
    index_batches = find_close_pairs(
        fingerprints,
        np.zeros(len(fingerprints), np.int64),
        fingerprints[::40],
        max_distance,
    )
    pairs = [
        tuple(sorted(pair))
        for indices in index_batches
        for pair in fingerprints[indices].T.tolist()
    ]
    assert sorted(pairs) == find_near_duplicate_pairs(
        fingerprints.tolist(), max_distance
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(("max_distance", "cell_rows"), [(2, 40), (3, 1024)])
def test_splitting_large_cells_preserves_connected_components(
    spark, max_distance, cell_rows
):
    fingerprints = generate_clustered_fingerprints(1)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, max_distance, cell_rows=cell_rows
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, max_distance)
    )


def test_successive_edits_are_grouped_transitively(spark):
    words = split_words(generate_text(7, 1500))
    rows = []
    for step in range(60):
        words[step * 20] = "edited"
        rows.append(make_document(100 - step, " ".join(words)))
    result = find_near_duplicate_groups(
        create_documents_df(spark, rows), shingle_words=2, max_distance=4
    ).collect()
    assert_same_rows(
        [
            (doc_id, f"{value % 2**64:016x}", component_id)
            for doc_id, value, component_id in result
        ],
        brute_force_simhash_clusters(rows, 2, 4),
    )
    assert {row.component_id for row in result} == {41}
    assert (
        len(find_near_duplicate_pairs([row.fingerprint for row in result], 4))
        < 60 * 59 / 2
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [0, 1000], ids=["shuffled", "broadcast"])
def test_deduplication_keeps_exactly_one_row_per_group(spark, limit):
    rows = [
        *make_edge_case_documents(),
        make_document(4000, generate_text(4000), source="elsewhere"),
    ]
    deduplicated = drop_near_duplicates(
        create_documents_df(spark, rows), max_broadcast_rows=limit
    ).collect()
    expected = {
        (component_id, value)
        for doc_id, value, component_id in brute_force_simhash_clusters(rows)
        if doc_id == component_id
    }
    assert_same_rows(
        [
            (row.doc_id, f"{reference_fingerprint(row.text):016x}")
            for row in deduplicated
        ],
        expected,
    )
    assert set(deduplicated) <= set(rows)
