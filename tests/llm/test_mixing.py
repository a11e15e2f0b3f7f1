"""Tests that source mixing meets its per-source targets in every shard using whole blocks."""

from collections import Counter
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarspark.llm import queries
from scholarspark.llm.apportionment import allocate_capped_shares, sainte_lague
from scholarspark.llm.mixing import MixConfig, mix_documents, mix_spans
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
    split_words,
)

# "big" has 40,000 words, a quarter of them from duplicates of one row; "small" has 5,000 and the others 10,000 each.
ROWS = [
    *(make_document(n, generate_text(n, 100), source="big") for n in range(300)),
    *[make_document(300, generate_text(300, 100), source="big")] * 100,
    *(
        make_document(400 + n, generate_text(400 + n, 50), source="small")
        for n in range(100)
    ),
    *(
        make_document(500 + n, generate_text(500 + n, 200), source=None)
        for n in range(50)
    ),
    *(
        make_document(600 + n, generate_text(600 + n, 500), source="unwanted")
        for n in range(20)
    ),
]
RECIPE = MixConfig(
    {"big": 7, "small": 9, None: 4},
    budget=1,
    max_epochs=2,
    n_shards=4,
    max_block_words=20,
)
TARGETS = {"big": 35_000, "small": 10_000, None: 20_000}


def reference_capped_targets(budget, weights, caps):
    capped = set()
    while True:
        remaining_budget = budget - sum(caps[source] for source in capped)
        uncapped_weight = sum(
            weights[source] for source in weights if source not in capped
        )
        targets = {
            source: (
                caps[source]
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source in weights
        }
        if not (
            over_cap := {source for source in weights if targets[source] > caps[source]}
        ):
            return targets
        capped |= over_cap


def test_textbook_apportionment():
    assert sainte_lague([100_000, 80_000, 30_000, 20_000], 8, [8] * 4) == [3, 3, 1, 1]
    assert allocate_capped_shares(100, [1, 1, 2, 0], [10, 99, 99, 99]) == [
        10,
        30,
        60,
        0,
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 50), st.integers(0, 60)), max_size=6),
    st.integers(0, 150),
)
def test_sainte_lague_matches_sequential_allocation(parties, seats):
    votes = [vote for vote, _ in parties]
    limits = [limit for _, limit in parties]
    allocated = [0] * len(parties)
    for _ in range(seats):
        if eligible := [
            party
            for party in range(len(allocated))
            if votes[party] and allocated[party] < limits[party]
        ]:
            allocated[
                max(
                    eligible,
                    key=lambda party: votes[party] / (2 * allocated[party] + 1),
                )
            ] += 1
    assert sainte_lague(votes, seats, limits) == allocated


def test_report_meets_source_targets(spark, any_dir):
    rows = [
        (doc_id, len(split_words(text)), source)
        for doc_id, text, _, source, _ in read_documents(any_dir)
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets = reference_capped_targets(
        1.5 * sizes.total(),
        weights,
        {source: 2 * size for source, size in sizes.items()},
    )

    result = queries.source_mix(spark, any_dir).collect()
    assert_same_rows(
        [row[:4] for row in result],
        [(n, size, sizes[s], float(targets[s])) for n, size, s in rows],
    )
    assert all(0 <= row.taken <= 2 * row.size for row in result)
    for size in set(sizes.values()):
        expected_words = sum(
            targets[source] for source in sizes if sizes[source] == size
        )
        assert sum(
            row.taken for row in result if row.source_size == size
        ) == pytest.approx(expected_words, rel=0.005, abs=1)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_every_shard_has_whole_blocks_in_target_proportions(spark):
    word_counts, times_sampled = Counter(), Counter()
    result = mix_spans(create_documents_df(spark, ROWS), RECIPE).collect()
    for row_index, row in enumerate(result):
        for span in row.spans:
            assert 0 <= span.first_word < span.first_word + span.n_words <= row.size
            word_counts[row.source, span.shard] += span.n_words
            times_sampled.update(
                (row.source, row_index, span.first_word + offset)
                for offset in range(span.n_words)
            )
    assert len(result) == len(ROWS) and word_counts.total() == 65_000
    assert set(word_counts) == {
        (source, shard) for source in TARGETS for shard in range(4)
    }
    assert all(
        count % 20 == 0 and abs(count - TARGETS[source] / 4) <= 20
        for (source, _), count in word_counts.items()
    )
    assert {(key[0], times) for key, times in times_sampled.items()} == {
        ("big", 1),
        ("small", 2),
        (None, 2),
    }


def test_sampling_depends_on_seed_not_partitioning(spark, configure):
    docs = create_documents_df(spark, ROWS)
    baseline = mix_spans(docs, RECIPE, carry=["doc_id"]).collect()
    configure({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(mix_spans(docs.repartition(5), RECIPE, carry=["doc_id"]), baseline)
    reseeded = mix_spans(
        docs, MixConfig(**vars(RECIPE) | {"seed": 1}), carry=["doc_id"]
    ).collect()
    assert {row.doc_id for row in reseeded if row.spans} != {
        row.doc_id for row in baseline if row.spans
    }


def test_mix_documents_meets_targets_within_one_document(spark):
    result = mix_documents(create_documents_df(spark, ROWS), RECIPE).collect()
    word_counts = Counter()
    for row in result:
        word_counts[row.source] += len(split_words(row.text))
    assert {row[:5] for row in result} <= set(ROWS)
    assert dict(word_counts) == pytest.approx(TARGETS, abs=100)


def test_rejects_invalid_mix_config():
    for kwargs in ({"weights": {"a": -1}}, {"weights": {}, "max_epochs": 0}):
        with pytest.raises(ValueError):
            MixConfig(**kwargs)


def test_mix_documents_assigns_shards_by_middle_word_without_shuffle(spark):
    docs = create_documents_df(
        spark,
        [
            *ROWS,
            make_document(700, " ", source="small"),
            make_document(701, None, source="small"),
        ],
    )
    expected = [
        (row.doc_id, span.shard)
        for row in mix_spans(docs, RECIPE).collect()
        for span in row.spans
        if span.first_word <= row.size // 2 < span.first_word + span.n_words
    ]
    mixed = mix_documents(docs, RECIPE)
    assert_same_rows(mixed.select("doc_id", "shard"), expected)
    assert "Exchange" not in mixed._jdf.queryExecution().executedPlan().toString()
