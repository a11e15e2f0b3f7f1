"""Helpers for processing Arrow text batches in size-bounded slices within a Spark task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB, unless the session already configures a limit.

    The default is tens of megabytes, and each task holds several off-heap copies of a batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")


def split_balanced_slices(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices of similar total size, each exceeding ``max_size`` by at most one item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    total_size = int(sizes.sum())
    n_slices = max(-(-total_size // max_size), 1)
    split_points = np.searchsorted(
        cumulative_sizes, np.arange(1, n_slices) * (total_size / n_slices), side="right"
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(sorted({0, *split_points.tolist(), len(sizes)}))
    ]


def rebatch_by_bytes(batches: Iterable[pa.Array], max_bytes: int) -> Iterator[pa.Array]:
    """Yield the texts in batches of at most roughly ``max_bytes`` bytes, preserving order."""
    for texts in batches:
        for batch_slice in split_balanced_slices(
            pc.binary_length(texts).to_numpy() + 1, max_bytes
        ):
            yield texts[batch_slice].cast(pa.string())


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the text offsets, from 0 to the view's length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    lookup_table = np.bincount(
        np.frombuffer(characters, np.uint8), minlength=256
    ).astype(bool)
    return np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), bool)


def segment_texts(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each byte set in ``split_mask``. Return dictionary-encoded segments and per-text offsets."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_bytes(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def with_leading_space(texts: pa.Array) -> pa.Array:
    """Prepend a space to each non-empty text."""
    return pc.binary_join_element_wise(
        pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and per-text offsets into it."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.values, word_lists.offsets.to_numpy().astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading 0."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def enumerate_runs(run_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(run_lengths)), run_lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(run_lengths)[run_indices],
    )
