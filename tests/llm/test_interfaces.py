"""Tests common to all operators: handling of extra input columns and expected physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from scholarspark.llm import queries
from scholarspark.llm.__main__ import main
from scholarspark.llm.batches import limit_batch_bytes
from scholarspark.llm.language_id import identify_languages, train_language_model
from scholarspark.llm.license_scan import scan_licenses
from scholarspark.llm.line_dedup import remove_boilerplate
from scholarspark.llm.mixing import MixConfig, mix_documents, mix_spans
from scholarspark.llm.quality_cascade import apply_quality_rules
from scholarspark.llm.sentence_pieces import encode_texts
from scholarspark.llm.sharding import shard_documents
from scholarspark.llm.simhash import drop_near_duplicates
from scholarspark.llm.token_counts import TokenCounter, count_tokens
from scholarspark.llm.topk_search import top_k
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    CONFLICTING_COLUMN_NAMES,
    make_clean_documents,
    create_documents_df,
    with_conflicting_columns,
)

RECIPE = MixConfig({"s1": 1, "s2": 2})

OPERATORS = {
    "languages": lambda docs, _: identify_languages(docs, train_language_model(docs)),
    "licenses": lambda docs, _: scan_licenses(docs),
    "shards": lambda docs, _: shard_documents(docs, 2),
    "boilerplate": lambda docs, _: remove_boilerplate(docs),
    "pieces": lambda docs, tokenizer_dir: encode_texts(
        docs, queries.load_sentencepiece_model(tokenizer_dir), decode=True
    ),
    "quality": lambda docs, _: apply_quality_rules(docs, report=["n_words"]),
    "spans": lambda docs, _: mix_spans(docs, RECIPE),
    "mix": lambda docs, _: mix_documents(docs, RECIPE),
    "duplicates": lambda docs, _: drop_near_duplicates(docs),
    "tokens": lambda docs, tokenizer_dir: count_tokens(
        docs, TokenCounter.from_file(tokenizer_dir / queries.PIECE_MODEL)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_output_columns_and_preserves_other_columns(
    spark, tokenizer_dir, name
):
    docs = create_documents_df(spark, make_clean_documents(20))
    baseline, result = (
        OPERATORS[name](df, tokenizer_dir)
        for df in (docs, with_conflicting_columns(docs))
    )
    passthrough_columns = [
        name
        for name in CONFLICTING_COLUMN_NAMES
        if name.lower() not in baseline.columns
    ]
    assert sorted(result.columns) == sorted(baseline.columns + passthrough_columns)
    rows = result.collect()
    assert_same_rows(
        [[row[name] for name in baseline.columns] for row in rows], baseline
    )
    assert {row[name] for row in rows for name in passthrough_columns} == {"foreign"}


def test_top_k_ignores_extra_columns(spark):
    vectors = with_conflicting_columns(
        spark.range(2).select(F.col("id").alias("n"), F.array("id").alias("v"))
    )
    assert_same_rows(
        top_k(vectors, vectors, 1, id_col="n", vector_col="v"),
        [(0, 1, 1, 0), (1, 1, 0, 0)],
    )


@pytest.mark.parametrize(
    ("report", "absent"),
    [
        (queries.document_licenses, "Python|Arrow|Exchange|Join"),
        (queries.document_shards, "Python|Arrow|SinglePartition|Join"),
        (queries.documents_without_boilerplate, "Python|Arrow|SinglePartition"),
        (queries.source_mix, "Python|Arrow|SinglePartition"),
        (queries.document_languages, "Exchange"),
        (queries.piece_round_trips, "Exchange"),
        (queries.document_quality, "Exchange"),
        (queries.document_token_counts, "Exchange"),
    ],
)
def test_physical_plan_avoids_expensive_operators(spark, small_dir, report, absent):
    plan = report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(f"{absent}|Cartesian|NestedLoop|ExistingRDD", plan)
    assert plan.count("EvalPython") <= 1


def test_cli_writes_report(spark, small_dir, tmp_path):
    main(["document_shards", small_dir, str(tmp_path / "manifest")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "manifest")),
        queries.document_shards(spark, small_dir),
    )


def test_limit_batch_bytes_respects_session_config(spark, configure):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    configure({conf_key: "9m"})
    limit_batch_bytes(spark)
    assert spark.conf.get(conf_key) == "9m"
    spark.conf.unset(conf_key)
    limit_batch_bytes(spark)
    assert spark.conf.get(conf_key) == "2m"
