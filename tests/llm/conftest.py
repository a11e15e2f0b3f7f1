"""Shared dataset and tokenizer fixtures for the LLM tests."""

import math
import os
import random
from pathlib import Path

import pytest

from scholarspark.llm import queries
from tests.llm import documents


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Dataset of edge-case documents, plus embeddings with many ties and some invalid vectors."""
    rng = random.Random(1)
    vectors = [(n, [rng.randint(-3, 3) / 7 for _ in range(3)]) for n in range(-60, 140)]
    invalid_vectors = [
        None,
        [1, None, 1],
        [math.nan, 1, 1],
        [1, 1, math.inf],
        [-math.inf, 1, 1],
    ]
    vectors += [(150 + 25 * n, vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [9, 9, 9])
    ]
    return documents.write_dataset(
        tmp_path_factory.mktemp("awkward"),
        documents.make_edge_case_documents(),
        vectors,
    )


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory) -> str:
    return documents.write_dataset(tmp_path_factory.mktemp("no_documents"), [])


@pytest.fixture(params=["awkward", "small", "no_documents"])
def any_dir(request) -> str:
    """Parametrize a test over the edge-case, small sample and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def piece_model(tokenizer_dir):
    return queries.load_sentencepiece_model(tokenizer_dir)
