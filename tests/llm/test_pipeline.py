"""Tests that each pipeline stage takes effect and that the final stage encodes the remaining documents."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from scholarspark.llm import queries
from scholarspark.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.documents import (
    SCHEMA,
    make_edge_case_documents,
    make_clean_documents,
    make_document,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.test_recovery import losing_executors


@pytest.fixture(scope="module")
def after(spark, awkward_dir):
    """Return each stage's output rows, keyed by stage name."""
    docs = queries.read_documents(spark, awkward_dir)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.toArrow().schema == SCHEMA
        docs = materialize(stage(spark, docs, awkward_dir))
        results[name] = docs.collect()
    return results


def test_clean_documents_pass_every_filter_unchanged(after):
    assert set(make_clean_documents()) <= set(after["simhash_dedup"])


def test_drops_texts_without_letters(after):
    assert all(any(map(str.isalpha, row.text)) for row in after["language_id"])


def test_removes_boilerplate_and_updates_n_chars(after):
    texts = {row.doc_id: row.text for row in after["line_dedup"]}
    assert [texts[2000 + n] for n in range(11)] == [
        generate_text(2000 + n) for n in range(11)
    ]
    assert all(row.n_chars == len(row.text) for row in after["line_dedup"])


def test_deduplication_keeps_one_copy(after):
    id_counts = Counter(row.doc_id for row in after["simhash_dedup"])
    assert [id_counts[doc_id] for doc_id in (3000, 3001, 4000, 4001, None)] == [
        1,
        0,
        1,
        2,
        1,
    ]


def test_keeps_one_copy_of_text_duplicated_across_sources(spark, awkward_dir):
    duplicate_text = f"{generate_text(1)}\n\n{generate_text(2)}"
    rows = [
        *(make_document(n, duplicate_text, source=f"s{n}") for n in range(12)),
        make_document(20, f"{generate_text(3)}\n{generate_text(1)}"),
    ]
    stripped = corpus_pipeline.strip_boilerplate(
        spark,
        create_documents_df(spark, [*rows, make_document(21, " \n")]),
        awkward_dir,
    )
    assert_same_rows(
        corpus_pipeline.deduplicate(spark, stripped, awkward_dir),
        [rows[0], make_document(20, generate_text(3))],
    )


def test_mixing_samples_each_document_at_most_twice(after):
    row_counts = Counter(after["source_mixing"])
    assert (
        set(row_counts) <= set(after["simhash_dedup"]) and max(row_counts.values()) == 2
    )
    input_sizes, mixed_sizes = (
        [len(split_words(row.text)) for row in after[name]]
        for name in ("simhash_dedup", "source_mixing")
    )
    assert sum(mixed_sizes) == pytest.approx(
        1.5 * sum(input_sizes), abs=max(input_sizes)
    )


def test_token_ids_match_library_encoding_of_mixed_texts(after, tokenizer_dir):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL)
    )
    expected = [
        (row.doc_id, processor.encode(row.text)) for row in after["source_mixing"]
    ]
    assert_same_rows(
        [(row.doc_id, row.ids) for row in after["sentencepiece"]], expected
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_output_is_unchanged_by_executor_loss(spark, awkward_dir, after):
    with losing_executors(spark):
        assert_same_rows(
            corpus_pipeline.run_pipeline(spark, awkward_dir), after["sentencepiece"]
        )


def test_no_documents(spark, no_documents_dir):
    assert corpus_pipeline.run_pipeline(spark, no_documents_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, awkward_dir, name, stage
):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    result = materialize(stage(spark, docs, awkward_dir))
    assert result.count() >= len(make_clean_documents())
    assert name == "sentencepiece" or result.dtypes == docs.dtypes
