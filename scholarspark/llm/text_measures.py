"""Text quality metrics, each vectorized over a batch of texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarspark.llm import batches
from scholarspark.llm.columns import WHITE_SPACE

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5


class TextBatch:
    """A batch of texts whose metrics, such as ``batch["n_words"]``, are computed lazily and cached."""

    def __init__(
        self, texts: pa.Array, cached_metrics: dict[str, np.ndarray] | None = None
    ):
        self.texts = texts
        self.known = cached_metrics or {}
        self.data, self.offsets = batches.to_bytes(texts)

    def __getitem__(self, metric: str) -> np.ndarray:
        if metric not in self.known:
            self.known[metric] = METRICS[metric](self).astype(np.int64)
        return self.known[metric]

    def where(self, mask: np.ndarray) -> "TextBatch":
        """Filter the texts and their cached metrics by a boolean mask."""
        return TextBatch(
            self.texts.filter(mask),
            {metric: values[mask] for metric, values in self.known.items()},
        )

    def count_marked(self, byte_mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``byte_mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self.offsets))


MetricFn = Callable[[TextBatch], np.ndarray]


def _make_char_counter(characters: bytes) -> MetricFn:
    return lambda batch: batch.count_marked(batches.is_any_of(batch.data, characters))


def _make_regex_counter(pattern: str) -> MetricFn:
    return lambda batch: pc.count_substring_regex(batch.texts, pattern).to_numpy()


def _count_words(batch: TextBatch) -> np.ndarray:
    is_space = batches.is_any_of(batch.data, WHITE_SPACE.encode())
    follows_boundary = np.append(True, is_space)
    follows_boundary[batch.offsets] = True
    return batch.count_marked(follows_boundary[:-1] & ~is_space)


def _count_word_chars(batch: TextBatch) -> np.ndarray:
    return pc.utf8_length(batch.texts).to_numpy() - _make_char_counter(
        WHITE_SPACE.encode()
    )(batch)


def _get_non_blank_lines(batch: TextBatch) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines and the index of the text each belongs to."""
    line_lists = pc.split_pattern(batch.texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(line_lists.values), "")
    return (
        line_lists.values.filter(has_word),
        line_lists.value_parent_indices().filter(has_word).to_numpy(),
    )


def _count_lines(batch: TextBatch) -> np.ndarray:
    return np.bincount(_get_non_blank_lines(batch)[1], minlength=len(batch.texts))


def _count_duplicate_lines(batch: TextBatch) -> np.ndarray:
    lines, text_indices = _get_non_blank_lines(batch)
    _, first_occurrences = np.unique(
        text_indices << 32 | _dictionary_encode(lines), return_index=True
    )
    return np.bincount(
        np.delete(text_indices, first_occurrences), minlength=len(batch.texts)
    )


def _count_repeated_words(batch: TextBatch) -> np.ndarray:
    """Count the words covered by a repeated n-gram in each text.

    N-grams are extended one word at a time, keeping only those that still repeat. Matching is
    exact, so hash collisions cannot affect the result.
    """
    words, offsets = batches.split_words(batch.texts)
    word_ids = _dictionary_encode(words)
    group_ids, positions = batches.enumerate_runs(
        np.maximum(np.diff(offsets) - REPEAT_WINDOW + 1, 0)
    )
    starts = offsets[group_ids] + positions
    for word_offset in range(REPEAT_WINDOW):
        group_ids = _dictionary_encode(
            pa.array(group_ids << 32 | word_ids[starts + word_offset])
        )
        repeated_indices = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)
        group_ids = group_ids[repeated_indices]
        starts = starts[repeated_indices]
    is_covered = np.zeros(len(words), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return batches.sum_segments(is_covered, offsets)


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as small integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


METRICS: dict[str, MetricFn] = {
    "n_words": _count_words,
    # Code points inside words.
    "word_chars": _count_word_chars,
    "n_symbols": _make_char_counter(SYMBOLS),
    "n_digits": _make_char_counter(b"0123456789"),
    "n_capitals": _make_char_counter(bytes(range(ord("A"), ord("Z") + 1))),
    # Replacement and control characters, which indicate an encoding error or binary data.
    "n_garbled": _make_regex_counter(r"[\x{FFFD}\x00-\x08\x0E-\x1F]"),
    "n_filler_phrases": _make_regex_counter(r"(?i)lorem ipsum"),
    # Non-blank lines.
    "n_lines": _count_lines,
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": _make_regex_counter(r"(?:\A|\n)[ \t]*[-*•‣◦][ \t][^\n]*"),
    "n_ellipsis_lines": _make_regex_counter(r"(?m)(?:\.\.\.|…)[ \t\r]*$"),
    # Words inside a 5-gram that occurs at least twice in the text, including its first occurrence.
    "n_repeat_words": _count_repeated_words,
}
