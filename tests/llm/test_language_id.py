"""Tests that the language classifier learns only from the training split and scores the full text."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from scholarspark.llm import queries
from scholarspark.llm.byte_cnn import ByteCNN, ByteCNNConfig
from scholarspark.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.documents import (
    make_clean_documents,
    make_document,
    create_documents_df,
    generate_text,
    read_documents,
    create_df_from_texts,
    write_dataset,
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_probabilities(network, window):
    """Compute class probabilities with a naive forward pass over each position and kernel offset."""
    conv_outputs = [
        sum(
            network.kernel[offset, window[position + offset]]
            for offset in range(network.design.reach)
        )
        for position in range(network.design.window)
    ]
    features = np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0).astype(
        np.float64
    )
    exp_logits = np.exp(features @ network.output + network.class_bias)
    return exp_logits / exp_logits.sum()


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_documents_df(spark, make_clean_documents()))


def test_pair_tables_match_reference_convolution():
    network = ByteCNN(
        3, ByteCNNConfig(widths=(1, 2, 5), filters_per_width=3, window=12), seed=0
    )
    actual = network.probabilities(pa.array(["Grüße"]), network.pair_tables())
    assert actual[0] == pytest.approx(
        reference_probabilities(network, " grüße".encode().ljust(17)), rel=1e-5
    )


def test_gradients_match_finite_differences():
    network = ByteCNN(3, ByteCNNConfig(filters_per_width=2, window=5), seed=0)
    window = np.frombuffer(b"abcdefgh", np.uint8)
    weights = [network.kernel, network.filter_bias, network.output, network.class_bias]
    for weight, gradient in zip(
        weights, network.gradients(window[None], np.array([1]))
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        initial_loss = -np.log(reference_probabilities(network, window)[1])
        weight[max_index] += 1e-4
        numerical_gradient = (
            -np.log(reference_probabilities(network, window)[1]) - initial_loss
        ) / 1e-4
        assert numerical_gradient == pytest.approx(gradient[max_index], rel=0.01)


def test_held_out_accuracy(spark, sample_dir):
    labels = {doc_id: lang for doc_id, _, lang, _, _ in read_documents(sample_dir)}
    held_out = queries.document_languages(spark, sample_dir).where("held_out").collect()
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 0
    )


def test_predicts_training_language_or_undetermined_for_every_row(spark, any_dir):
    rows = read_documents(any_dir)
    result = queries.document_languages(spark, any_dir).collect()
    training_langs = {
        lang for doc_id, _, lang, _, _ in rows if lang and not is_held_out(doc_id)
    }
    assert [(row.doc_id, row.held_out) for row in result] == [
        (row[0], is_held_out(row[0])) for row in rows
    ]
    for (_, text, *_), row in zip(rows, result):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in training_langs and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predictions_ignore_held_out_labels_and_source_column(spark, tmp_path_factory):
    rows = make_clean_documents()
    corrupted_rows = [
        make_document(n, text, "zz" if is_held_out(n) else lang, None)
        for n, text, lang, _, _ in reversed(rows)
    ]
    original_result, corrupted_result = (
        sorted(
            queries.document_languages(
                spark, write_dataset(tmp_path_factory.mktemp("docs"), input_rows)
            ).collect()
        )
        for input_rows in (rows, corrupted_rows)
    )
    assert original_result == corrupted_result


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(1, 50_000, "aa")
        + " "
        + generate_text(2, 150_000, "bb")
        + " 0123456789" * 100_000
    )
    assert (
        identify_languages(create_df_from_texts(spark, [text]), model).first().lang_pred
        == "bb"
    )


def test_filter_drops_texts_with_low_language_score(spark, model):
    mixed_text = " ".join(generate_text(1, 200, lang) for lang in ("aa", "bb", "cc"))
    docs = create_df_from_texts(
        spark,
        [generate_text(900), generate_text(901, 5, "cc"), None, "1 2 3", mixed_text],
    )
    assert filter_by_language_score(docs, model).collect() == docs.take(2)


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = create_documents_df(
        spark, [make_document(0, "some words", None), make_document(1, "42", "aa")]
    )
    untrained_model = train_language_model(docs)
    assert [
        row.lang_pred for row in identify_languages(docs, untrained_model).collect()
    ] == ["und", "und"]
    assert [
        row.doc_id for row in filter_by_language_score(docs, untrained_model).collect()
    ] == [0]
