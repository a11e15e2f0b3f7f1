"""Test relational operators against brute-force results on skewed input."""

import random
import statistics
from collections import Counter
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarspark.operators import histograms
from scholarspark.operators.blocking import blocking_keys, generate_candidate_pairs
from scholarspark.operators.homes import count_distinct_partners
from scholarspark.operators.itemsets import frequent_itemsets
from scholarspark.operators.joins import tiled_join
from scholarspark.operators.minhash import MAX_MISS, miss_probability, find_similar_sets
from scholarspark.operators.overlap import find_overlapping_sets
from scholarspark.operators.pairs import ordered_pairs, explode_pairs
from scholarspark.operators.paths import top_k_two_hop_targets
from scholarspark.operators.ranking import number_rows
from tests.comparing import assert_same_rows
from tests.corpora import table


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Generate small sets skewed toward low item IDs, plus two identical sets and one with nearly all items."""
    rng = random.Random(1)
    random_sets = {
        owner: {int(150 * rng.random() ** 3) for _ in range(rng.randint(1, 9))}
        for owner in range(200)
    }
    return random_sets | {
        200: set(range(140)),
        201: {1, 2, 3, 99},
        202: {1, 2, 3, 99},
        203: {1, 2, 3, 98, 99},
    }


@pytest.fixture
def memberships(spark, sets):
    return table(
        spark,
        "owner long, item long",
        [(owner, item) for owner in sets for item in sets[owner]],
    )


def test_tiled_join_matches_inner_join(spark):
    sizes = {
        "both": (150, 200),
        "left": (300, 1),
        "right": (2, 300),
        "small": (3, 3),
        "unmatched": (99, 0),
    }
    left, right = (
        [(key, i % 140) for key in sizes for i in range(sizes[key][side])]
        for side in (0, 1)
    )
    joined_df = tiled_join(
        table(spark, "key string, a long", left),
        table(spark, "key string, b long", right),
        "key",
    )
    assert_same_rows(
        joined_df,
        [(key, a, b) for key, a in left for right_key, b in right if key == right_key],
    )


def test_ordered_pairs(memberships, sets):
    expected = [
        (owner, *pair) for owner in sets for pair in permutations(sets[owner], 2)
    ]
    assert_same_rows(ordered_pairs(memberships, "owner", "item"), expected)


def test_explode_pairs_ignores_duplicates(spark):
    arrays = {
        0: [],
        1: None,
        2: [5, 5],
        3: [3, 1, 3],
        **{size: list(range(size)) for size in (64, 65, 66, 130)},
    }
    expected = [
        (key, *pair)
        for key in arrays
        for pair in combinations(sorted(set(arrays[key] or [])), 2)
    ]
    assert_same_rows(
        explode_pairs(
            table(spark, "key long, items array<long>", arrays.items()), "items"
        ),
        expected,
    )


def test_count_distinct_partners(memberships, sets):
    items = set().union(*sets.values())
    expected = [
        (
            item,
            len(set().union(*(group for group in sets.values() if item in group))) - 1,
        )
        for item in items
    ]
    assert_same_rows(count_distinct_partners(memberships, "owner", "item"), expected)


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_find_overlapping_sets(memberships, sets, min_shared):
    pairs = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
    ]
    result_df = find_overlapping_sets(memberships, "owner", "item", min_shared)
    assert_same_rows(result_df, [pair for pair in pairs if pair[-1] >= min_shared])


def test_find_similar_sets(memberships, sets):
    eligible_owners = [owner for owner in sets if len(sets[owner]) >= 2]
    pairs = {
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    }
    result_df = find_similar_sets(
        memberships, "owner", "item", min_jaccard=0.5, min_size=2
    )
    assert_same_rows(result_df, [pair for pair in pairs if pair[-1] >= 0.5])


def test_lsh_never_misses_identical_sets_and_rarely_pairs_dissimilar_sets():
    assert miss_probability(1.0, width=4, n_bands=64) == 0
    assert miss_probability(0.6, width=4, n_bands=64) < MAX_MISS
    assert miss_probability(0.05, width=4, n_bands=64) > 0.999


def test_frequent_itemsets(memberships, sets):
    itemset_groups = (
        combinations(sorted(items), size) for items in sets.values() for size in (2, 3)
    )
    support = Counter(itemset for group in itemset_groups for itemset in group)
    result_df = frequent_itemsets(
        memberships, "owner", "item", min_support=3, max_size=3
    )
    assert_same_rows(
        result_df,
        [(list(items), count) for items, count in support.items() if count >= 3],
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-3, 12), min_size=1), min_size=10))
def test_histogram_order_statistics(spark, groups):
    df = table(
        spark,
        "key long, value long",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    aggregates = (
        agg_func("value")
        for agg_func in (histograms.total, histograms.median, histograms.h_index)
    )

    def h_index(values: list[int]) -> int:
        return sum(
            value >= rank
            for rank, value in enumerate(sorted(values, reverse=True), start=1)
        )

    expected = [
        (key, sum(group), float(statistics.median(group)), h_index(group))
        for key, group in enumerate(groups)
    ]
    assert_same_rows(
        histograms.histogram(df, "key", "value").groupBy("key").agg(*aggregates),
        expected,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_row_numbers_are_consecutive_across_partitions(memberships, sets):
    expected = [
        (owner, item, i + 1)
        for owner in sets
        for i, item in enumerate(sorted(sets[owner])[::-1])
    ]
    assert_same_rows(number_rows(memberships, "owner", [F.desc("item")]), expected)


def test_top_k_two_hop_targets_excludes_known_targets(spark):
    rng = random.Random(2)
    first_hops = [
        (owner, via, rng.choice([0.5, 1.0]))
        for owner in range(30)
        for via in rng.sample(range(7), 3)
    ]
    first_hops += [(owner, 7, rng.choice([0.25, 1.0])) for owner in range(30)]
    second_hops = [
        (via, target, rng.randint(1, 9) / 8)
        for via in range(8)
        for target in range(1 + 9 * via)
    ]
    known = {
        (owner, target)
        for owner in range(30)
        for target in rng.sample(range(64), 2 * owner + 6)
    }
    expected = []
    for owner in range(30):
        weights = {via: strength for src, via, strength in first_hops if src == owner}
        paths = [
            (-weights[via] * strength, target)
            for via, target, strength in second_hops
            if via in weights
        ]
        top_targets = {}
        for neg_score, target in sorted(paths):
            if (owner, target) not in known and len(top_targets) < 3:
                top_targets.setdefault(
                    target, (owner, target, -neg_score, len(top_targets) + 1)
                )
        expected += top_targets.values()

    result_df = top_k_two_hop_targets(
        table(spark, "owner long, via long, strength double", first_hops),
        table(spark, "via long, target long, strength double", second_hops),
        catch_all=7,
        unknown=lambda df: df.join(
            table(spark, "owner long, target long", known), ["owner", "target"], "anti"
        ),
        count=3,
    )
    assert_same_rows(result_df, expected)


def test_blocking_pairs_rows_on_any_non_null_key_regardless_of_block_size(spark):
    right = [
        *((i, "crowded", 7) for i in range(300)),
        (300, "small", 7),
        (301, "small", None),
        (302, None, None),
    ]
    left = [(0, "crowded", 7), (1, "small", None), (2, None, None), (3, "other", 7)]
    block_keys = blocking_keys(
        [[F.col("title"), F.col("year")], [F.when(F.col("title") == "small", 1)]]
    )
    dfs = (
        table(spark, "row long, title string, year long", rows)
        for rows in (left, right)
    )
    pairs_df = generate_candidate_pairs(
        *(df.withColumn("blocks", block_keys) for df in dfs)
    )
    assert_same_rows(pairs_df, [*((0, i) for i in range(300)), (1, 300), (1, 301)])
