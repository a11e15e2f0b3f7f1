"""Tests that token counts over chunked texts match the tokenizer libraries' counts for the full texts."""

from base64 import b64encode

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, normalizers

from scholarspark.llm import queries
from scholarspark.llm.batches import split_balanced_slices
from scholarspark.llm.token_counts import PART_CHARS, TokenCounter, count_tokens
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_documents,
    create_df_from_texts,
)

TOKENIZERS = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def reference_token_counts(path, texts):
    texts = [text or "" for text in texts]
    if path.suffix == ".model":
        return list(
            map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
        )
    return list(
        map(
            len,
            Tokenizer.from_file(str(path)).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


def test_report_matches_library(spark, any_dir, tokenizer_dir):
    rows = read_documents(any_dir)
    counts = reference_token_counts(
        tokenizer_dir / queries.TOKEN_COUNT_TOKENIZER, [row[1] for row in rows]
    )
    expected = [
        (row[0], len((row[1] or "").encode()), count, count > 512)
        for row, count in zip(rows, counts)
    ]
    assert queries.document_token_counts(spark, any_dir).collect() == expected


@pytest.mark.parametrize("name", TOKENIZERS)
def test_chunking_preserves_token_counts(spark, tokenizer_dir, name):
    fragments = [
        *" \t\n\r\x0b\x1c\x85\xa0  　▁.;'sé7中́",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(6)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        "z" * 50_000,
        *("".join(rng.choice(fragments, 12)) for _ in range(20_000)),
    ]
    counter = TokenCounter.from_file(tokenizer_dir / name)
    assert b" " in counter.separators
    result = (
        count_tokens(create_df_from_texts(spark, texts), counter)
        .orderBy("doc_id")
        .select("n_tokens")
        .collect()
    )
    assert [count for (count,) in result] == reference_token_counts(
        tokenizer_dir / name, texts
    )


@pytest.mark.parametrize("name", TOKENIZERS)
def test_long_texts_without_spaces_are_counted_in_small_chunks(
    spark, tokenizer_dir, name
):
    rng = np.random.default_rng(7)
    fragments = [
        *"中文かな。、，İΣé́_²½٣7+/'’🙂",
        "42",
        "the",
        "'ll",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<s>",
        "<0x41>",
    ]
    texts = [
        b64encode(rng.bytes(100_000)).decode(),
        *("".join(rng.choice(fragments, 20_000)) for _ in range(10)),
    ]
    counter = TokenCounter.from_file(tokenizer_dir / name)
    assert all(
        np.diff([0, *counter.run_cuts(text, PART_CHARS), len(text)]).max()
        < 2 * PART_CHARS
        for text in texts
    )
    result = (
        count_tokens(create_df_from_texts(spark, texts), counter)
        .orderBy("doc_id")
        .select("n_tokens")
        .collect()
    )
    assert [count for (count,) in result] == reference_token_counts(
        tokenizer_dir / name, texts
    )


def test_does_not_split_at_run_boundary_spanned_by_token_or_normalizer(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"x": 0, "1": 1, "x1": 2, "a": 3, "7": 4}, [("x", "1")])
    )
    tokenizer.save(str(tmp_path / "spanning.json"))
    assert list(
        TokenCounter.from_file(tmp_path / "spanning.json").run_cuts("x1x1x1", 1)
    ) == [2, 4]
    tokenizer.normalizer = normalizers.Replace("aa7", "x")
    tokenizer.save(str(tmp_path / "rewriting.json"))
    assert not TokenCounter.from_file(tmp_path / "rewriting.json").cuts_runs


def test_skips_chunking_when_tokens_span_spaces_and_disables_truncation(
    spark, tmp_path
):
    tokenizer = Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(str(tmp_path / "spanning.json"))
    counter = TokenCounter.from_file(tmp_path / "spanning.json")
    assert (
        count_tokens(create_df_from_texts(spark, ["aa a a a"]), counter)
        .first()
        .n_tokens
        == 5
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 100)), st.integers(1, 200))
def test_batches_cover_all_items_with_bounded_size(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in split_balanced_slices(np.array(sizes, np.int64), limit)
    ]
    assert sum(batches, []) == sizes
    assert all(batch and sum(batch) <= limit + max(batch) for batch in batches)
