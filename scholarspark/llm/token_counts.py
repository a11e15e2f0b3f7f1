"""Count the tokens in full texts using a ``tokenizers`` or SentencePiece file.

An Arrow UDF rebatches its texts by byte size and splits them at boundaries that no token can
span. The tokenizer encodes the segments in bulk, and only their token counts are kept. This avoids
holding a long text's encoding in memory, and a repeated segment (most words) is encoded only once.

Text without spaces, such as Chinese or encoded data, produces long segments. These are split
again at the end of a run of letters or digits.
"""

import os
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product, repeat
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from scholarspark.llm import batches
from scholarspark.llm.columns import sanitize_text

BATCH_BYTES = 4 << 20
BYTES_PER_CALL = 2 << 10

# Longer segments are encoded in parts of about this many characters; tokenizers use hundreds of bytes per character.
PART_CHARS = 4 << 10

# Matches the last character of a run of letters or of digits.
RUN_END = re.compile(r"[^\W\d](?=[\W\d])|\d(?=\D)")

# Limits on the per-task token count cache: number of segments, and bytes per segment.
MAX_CACHED_SEGMENTS = 600_000
MAX_CACHED_SEGMENT_BYTES = 32

# Candidate sets of characters to split before, from most aggressive to most conservative.
SEPARATOR_CHOICES = (b" \t\n\r.,;:!?)", b" \t\n\r", b" ", b"")

# Every sequence of three of these forms a probe text used to validate a separator set.
PROBE_PARTS = ["The", "'s", ";:", "!?", "  ", "\r\n", *"a7.,)+é中。 \n\t\xa0\u3000▁"]


@dataclass(frozen=True)
class TokenCounter:
    """A serialized tokenizer, shipped with each task, and the rules for safely splitting its input.

    Texts are split before ``separators``; see ``find_safe_split_points`` for the exact rules. With ``cuts_runs``,
    long segments are also split after a run of letters or digits, unless the character pair at that boundary is
    in ``spanned``, meaning it occurs inside a token.
    """

    content: bytes
    is_sentencepiece: bool
    separators: bytes = b""
    cuts_runs: bool = False
    spanned: frozenset[str] = frozenset()

    @classmethod
    def from_file(cls, path: str) -> "TokenCounter":
        """Load a ``.json`` or ``.model`` file and pick the most aggressive splitting that preserves probe counts."""
        suffix = Path(path).suffix
        if suffix not in (".json", ".model"):
            raise ValueError(
                f"{path} is neither a tokenizers file (.json) nor a SentencePiece file (.model)"
            )
        base = cls(Path(path).read_bytes(), suffix == ".model")
        added_tokens = (
            {}
            if base.is_sentencepiece
            else Tokenizer.from_buffer(base.content).get_added_tokens_decoder()
        )
        added_token_probes = [f"a {token.content} a" for token in added_tokens.values()]
        probes = [*map("".join, product(PROBE_PARTS, repeat=3)), *added_token_probes]
        count_fn = base.load_library()
        expected = count_fn(probes)

        def preserves_counts(
            counter: TokenCounter, part_chars: int = PART_CHARS
        ) -> bool:
            return (
                _CachingTokenCounter(counter, count_fn, part_chars)
                .count(pa.array(probes))
                .tolist()
                == expected
            )

        split_by_words = next(
            filter(
                preserves_counts,
                (replace(base, separators=seps) for seps in SEPARATOR_CHOICES),
            )
        )
        spanned_pairs = {
            _get_boundary_chars(token, match.end()).lower()
            for token in base.tokens()
            for match in RUN_END.finditer(token)
        }
        split_by_runs = replace(
            split_by_words, cuts_runs=True, spanned=frozenset(spanned_pairs)
        )
        return (
            split_by_runs
            if preserves_counts(split_by_runs, part_chars=1)
            else split_by_words
        )

    def tokens(self) -> list[str]:
        """Return the text of every token in the vocabulary, including special tokens."""
        if self.is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=self.content)
            return processor.id_to_piece(list(range(processor.get_piece_size())))
        tokenizer = Tokenizer.from_buffer(self.content)
        return [
            tokenizer.decode([token_id], skip_special_tokens=False)
            for token_id in tokenizer.get_vocab().values()
        ]

    def run_cuts(self, segment: str, part_chars: int) -> Iterator[int]:
        """Yield the earliest safe split points in a segment that are at least ``part_chars`` apart."""
        min_pos = part_chars
        while self.cuts_runs and (match := RUN_END.search(segment, min_pos - 1)):
            pos = match.end()
            is_safe = (
                _is_char_class_boundary(pair := _get_boundary_chars(segment, pos))
                and pair.lower() not in self.spanned
            )
            if is_safe:
                yield pos
            min_pos = pos + (part_chars if is_safe else 1)

    def load_library(self) -> Callable[[list[str]], list[int]]:
        """Load the tokenizer and return a function that counts tokens per text.

        No special tokens are added, and truncation and padding are disabled.
        """
        if self.is_sentencepiece:
            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: list(
            map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
        )


def count_tokens(
    docs: DataFrame, counter: TokenCounter, *, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 size) and ``n_tokens`` (the tokenizer's count for the unsplit text).

    Special token strings inside a text get the tokenizer's default handling. Both values are 0 for
    null or empty text. Very long texts are counted in full; a span with no safe split point, such
    as a single run of letters, is encoded in one piece. All rows are kept, including duplicates,
    and existing columns with either name are overwritten. Empty input returns no rows.
    """

    @F.arrow_udf("long")
    def token_count(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Spark allocates one core per task, so the tokenizer must not start a thread for every core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        caching_counter = _CachingTokenCounter(counter, counter.load_library())
        for texts in batches.rebatch_by_bytes(text_batches, BATCH_BYTES):
            yield pa.array(caching_counter.count(texts))

    batches.limit_batch_bytes(docs.sparkSession)
    text = sanitize_text(text_col)
    return docs.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": token_count(text)}
    )


class _CachingTokenCounter:
    """Token counter that caches the counts of short segments across batches."""

    def __init__(
        self,
        counter: TokenCounter,
        count_fn: Callable[[list[str]], list[int]],
        part_chars: int = PART_CHARS,
    ):
        self.counter = counter
        self.encoded_lengths = count_fn
        self.part_chars = part_chars
        self.known: dict[bytes, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        # SentencePiece prepends a space to its input, so strip one from each segment before encoding.
        prefix_len = int(self.counter.is_sentencepiece)
        data, offsets = batches.to_bytes(
            batches.with_leading_space(texts) if prefix_len else texts
        )
        segments, segment_offsets = batches.segment_texts(
            data,
            offsets,
            find_safe_split_points(data, offsets, self.counter.separators),
        )
        unique_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self.known.get, unique_segments, repeat(-1)),
            np.int64,
            len(unique_segments),
        )

        miss_idx = np.flatnonzero(counts < 0)
        byte_sizes = np.diff(batches.to_bytes(segments.dictionary)[1])[miss_idx]
        is_long = byte_sizes > self.part_chars
        short_idx = miss_idx[~is_long]
        long_idx = miss_idx[is_long]
        for chunk in batches.split_balanced_slices(
            byte_sizes[~is_long], BYTES_PER_CALL
        ):
            counts[short_idx[chunk]] = self.encoded_lengths(
                [
                    segment[prefix_len:].decode()
                    for segment in unique_segments[short_idx[chunk]]
                ]
            )
        counts[long_idx] = [
            self._count_in_parts(segment[prefix_len:].decode())
            for segment in unique_segments[long_idx]
        ]
        cacheable_idx = miss_idx[byte_sizes <= MAX_CACHED_SEGMENT_BYTES][
            : MAX_CACHED_SEGMENTS - len(self.known)
        ]
        self.known.update(
            zip(
                unique_segments[cacheable_idx],
                counts[cacheable_idx].tolist(),
                strict=True,
            )
        )
        return batches.sum_segments(
            counts[segments.indices.to_numpy()], segment_offsets
        )

    def _count_in_parts(self, segment: str) -> int:
        """Count a long segment's tokens in parts that overlap by one character.

        Subtracting each overlap's own token count cancels any prefix the tokenizer adds to its input.
        """
        split_points = list(self.counter.run_cuts(segment, self.part_chars))
        parts = (
            segment[start - 1 : stop]
            for start, stop in pairwise([1, *split_points, len(segment)])
        )
        overlap_counts = self.encoded_lengths(
            [segment[pos - 1] for pos in split_points]
        )
        return sum(self.encoded_lengths([part])[0] for part in parts) - sum(
            overlap_counts
        )


def _get_boundary_chars(text: str, pos: int) -> str:
    return text[pos - 1 : pos + 1]


def _is_char_class_boundary(pair: str) -> bool:
    """Check whether a letter or number is followed by a visible character of another Unicode category.

    Uses the Unicode 3.2 tables, which are old enough for every tokenizer library to support.
    """
    before, after = (unicodedata.ucd_3_2_0.category(character)[0] for character in pair)
    return before in "LN" and after in "LNPS" and before != after


def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of byte pairs that can end a whitespace character or SentencePiece's space marker."""
    table = np.zeros((256, 256), bool)
    for space in [*filter(str.isspace, map(chr, range(0x10000))), "\u180e", "▁"]:
        *leading_bytes, last_byte = space.encode()
        table[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return table


WHITESPACE_END_TABLE = _build_whitespace_end_table()


def find_safe_split_points(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> np.ndarray:
    """Return a mask of word-ending separators: whitespace after non-whitespace, and punctuation after a letter.

    The last byte of a text is excluded, so a trailing space never becomes its own segment.
    """
    is_separator = batches.is_any_of(data, separators).copy()
    is_separator[:2] = is_separator[offsets[offsets > 0] - 1] = False
    idx = np.flatnonzero(is_separator)
    after_letter = batches.is_any_of(data[idx - 1], ascii_letters.encode())
    is_separator[idx] = np.where(
        data[idx] <= ord(" "),
        ~WHITESPACE_END_TABLE[data[idx - 2], data[idx - 1]],
        after_letter,
    )
    return is_separator
