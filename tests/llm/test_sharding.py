"""Tests that each row is assigned to exactly one shard and that shard byte sizes stay balanced under key skew."""

import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from scholarspark.llm import queries
from scholarspark.llm.sharding import shard_documents, write_shards
from scholarspark.llm.splitters import MAX_SKEW_FACTOR, compute_key_ranges
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    make_clean_documents,
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
)


def assert_contiguous_and_balanced(rows, n_shards):
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert set(slots) <= set(range(n_shards))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    target_size = sizes.total() / n_shards
    max_row_size = max((row.size for row in rows), default=0)
    assert all(
        abs(sizes[shard] - target_size) <= max(0.04 * target_size, max_row_size)
        for shard in range(n_shards)
    )


def test_manifest(spark, any_dir):
    result = queries.document_shards(spark, any_dir).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in read_documents(any_dir)
    ]
    expected = [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "bytes", None)
        for doc_id, text_bytes in encoded
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in result], expected)
    assert_contiguous_and_balanced(result, 16)


def test_splits_hot_keys_and_colocates_small_groups(spark):
    same_text_rows = [make_document(10_000 + n, generate_text(-1)) for n in range(1500)]
    duplicate_rows = [make_document(None, generate_text(-2))] * 1500
    small_group_rows = [
        make_document(n, generate_text(5000 + n // 3)) for n in range(1500)
    ]
    docs = create_documents_df(
        spark, same_text_rows + duplicate_rows + small_group_rows
    )
    result = shard_documents(docs, 8).collect()
    assert_contiguous_and_balanced(result, 8)
    assert (
        len({(row.text, row.shard) for row in result if row.doc_id in range(1500)})
        == 500
    )
    assert_same_rows(
        shard_documents(docs.repartition(5), 8).drop("shard", "slot"),
        [row[:-2] for row in result],
    )


def test_shards_are_key_ranges_regardless_of_input_partitioning(spark):
    docs = create_documents_df(spark, make_clean_documents())
    result = sorted(
        shard_documents(docs, 5, key=-F.col("doc_id")).collect(),
        key=lambda row: (row.shard, row.slot),
    )
    assert [row.doc_id for row in result] == list(range(149, -1, -1))
    assert_same_rows(
        shard_documents(docs.repartition(7), 5, key=-F.col("doc_id")), result
    )


def test_key_ranges_respect_max_skew_factor(spark):
    bucket = F.col("id") % 3
    key = F.array(
        F.when(bucket < 2, bucket).otherwise(F.xxhash64("id")),
        F.col("id") * bucket,
        "id",
    )
    ranges = compute_key_ranges(
        spark.range(30_000).select(
            key.alias("key"), (F.col("id") % 10 + 1).alias("weight")
        ),
        50,
        0,
    )
    assert sum(key_range.n_rows for key_range in ranges) == 30_000
    assert (
        max(key_range.weight for key_range in ranges) <= MAX_SKEW_FACTOR * 165_000 / 50
    )
    assert len(ranges) < 100


def test_write_shards_preserves_rows_and_slot_order(spark, tmp_path):
    rows = make_clean_documents()
    write_shards(
        shard_documents(create_documents_df(spark, rows), 3),
        str(tmp_path / "shards"),
        rows_per_file=20,
    )
    assert_same_rows(
        [row[:5] for row in spark.read.parquet(str(tmp_path / "shards")).collect()],
        rows,
    )
    second_file = spark.read.parquet(str(tmp_path / "shards/shard=2/part=1"))
    assert [row.slot for row in second_file.collect()] == list(range(20, 40))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        shard_documents(create_documents_df(spark, []), 0)
