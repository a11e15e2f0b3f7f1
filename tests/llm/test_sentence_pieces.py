"""Tests that prefix-table encoding and token decoding match the SentencePiece library."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scholarspark.llm import batches, queries
from scholarspark.llm.prefix_table import MergeVocabulary, PrefixTableEncoder
from scholarspark.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.documents import EDGE_CASE_TEXTS, read_documents, create_df_from_texts


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(model_file=str(tokenizer_dir / queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def assert_agrees(piece_model, library):
    encoder = PrefixTableEncoder(piece_model.vocabulary)

    def assert_matches_library(texts):
        ids = piece_model.encode(pa.array(texts, pa.string()), encoder)
        assert ids.to_pylist() == library.encode(texts)
        assert piece_model.decode(ids).to_pylist() == [
            library.decode(token_ids) for token_ids in ids.to_pylist()
        ]

    return assert_matches_library


def merge_by_rank(text, ranks):
    symbols = list(text)
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
        if a + b in ranks
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=8
    ),
    st.text("ab", min_size=1, max_size=40),
    st.sampled_from([1, 30]),
)
def test_prefix_table_matches_reference_bpe_with_tied_and_inverted_ranks(
    ranks, pattern, repeats
):
    ids = {text: 256 + n for n, text in enumerate(["a", "b", *ranks])}
    encoder = PrefixTableEncoder(
        MergeVocabulary(ids, ranks, range(256), 256 + len(ids))
    )
    text = (pattern * repeats)[:200]
    actual_ids, _ = encoder.encode(*batches.to_bytes(pa.array([text])))
    assert actual_ids.tolist() == [ids[symbol] for symbol in merge_by_rank(text, ranks)]


@settings(deadline=None)
@given(texts=st.lists(st.text() | st.text(" ▁\n\r=-.*aeht中é"), min_size=1))
def test_arbitrary_text_matches_library(assert_agrees, texts):
    assert_agrees(texts)


def test_all_pieces_and_random_concatenations_match_library(assert_agrees, library):
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    rng = random.Random(4)
    assert_agrees(pieces + ["".join(rng.choices(pieces, k=4)) for _ in range(20_000)])


def test_repeated_patterns_and_long_unsplittable_texts_match_library(assert_agrees):
    runs = [
        f"{padding}{pattern * n}{padding}"
        for pattern in (" ", "a", "=", "ha")
        for n in range(130)
        for padding in ("", "x")
    ]
    letters = "".join(random.Random(5).choices("etaoins", k=100_000))
    assert_agrees([*runs, " " * 100_001, "a" * 100_001, letters])


def test_report_matches_library(spark, any_dir, library):
    expected = []
    for doc_id, text, *_ in read_documents(any_dir):
        ids = library.encode(text or "")
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc_id, len(ids), *digests))
    assert queries.piece_round_trips(spark, any_dir).collect() == expected


def test_encode_then_decode_round_trip(spark, piece_model):
    result = decode_ids(
        encode_texts(create_df_from_texts(spark, EDGE_CASE_TEXTS), piece_model),
        piece_model,
    ).collect()
    assert [row.decoded for row in result] == [
        (text or "").replace("▁", " ") for text in EDGE_CASE_TEXTS
    ]


def test_decodes_id_sequences_the_encoder_never_produces(spark, piece_model, library):
    word_id, space_id, lead_byte_id = (
        library.piece_to_id(piece) for piece in ("▁the", "<0x20>", "<0xE2>")
    )
    id_sequences = [
        [1, word_id, word_id, 2],
        [0, word_id],
        [space_id, word_id],
        [lead_byte_id, lead_byte_id, word_id],
        [1],
        [],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, word_id]]], "ids array<int>"
    )
    decoded = [row.decoded for row in decode_ids(ids_df, piece_model).collect()]
    assert decoded == [*(library.decode(ids) for ids in id_sequences), "", "the"]
