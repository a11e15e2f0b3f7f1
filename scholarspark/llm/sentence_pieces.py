"""SentencePiece BPE encoding and decoding that matches the output of the ``sentencepiece`` library.

The library is only used to load the model file. The vocabulary (a few megabytes) is serialized with
the tasks, so executors need neither the library nor the file. Each task splits its texts between
bytes that are never adjacent in a piece, since no merge can cross such a boundary, and encodes each
distinct segment once per batch with the prefix table encoder.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from scholarspark.llm import batches
from scholarspark.llm.columns import column, sanitize_text, with_struct_fields
from scholarspark.llm.prefix_table import MergeVocabulary, PrefixTableEncoder

# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"

BATCH_BYTES = 3 << 20


class SentencePieceModel:
    """A BPE model with byte fallback and no normalization other than a leading space.

    Other model types raise ``ValueError`` rather than produce incorrect encodings.
    """

    def __init__(self, model_path: str):
        processor = SentencePieceProcessor(model_file=str(model_path))
        all_ids = range(processor.get_piece_size())
        pieces = [
            piece.replace(SPACE_MARKER, " ")
            for piece in processor.id_to_piece(list(all_ids))
        ]
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.is_control = np.array([processor.is_control(token) for token in all_ids])
        special_ids = {
            processor.unk_id(),
            *byte_ids,
            *np.flatnonzero(self.is_control).tolist(),
        }
        ids = {pieces[token]: token for token in all_ids if token not in special_ids}
        if (
            not all(map(processor.is_byte, byte_ids))
            or not set(" ".join(ids)) <= ids.keys()
        ):
            raise ValueError(
                f"{model_path} lacks byte fallback or a piece for one of its characters"
            )

        ranks = {piece: -processor.get_score(token) for piece, token in ids.items()}
        self.vocabulary = MergeVocabulary(ids, ranks, byte_ids, len(pieces))
        self.adds_space = processor.normalize("a") != "a"
        self.loses_space = np.array(
            [self.adds_space and piece.startswith(" ") for piece in pieces]
        )

        surfaces = [piece.encode() for piece in pieces]
        self.may_cut = _build_safe_split_table(
            [surfaces[token] for token in ids.values()]
        )
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for byte, token in enumerate(byte_ids):
            surfaces[token] = bytes((byte,))
        self.surfaces = pa.array(surfaces, pa.large_binary())

        # Normalization, user-defined symbols or unigram scores would each cause a mismatch on this probe.
        probe = "  Ａ ﬁ é\t\n" + "".join(pieces[:1000] + pieces[::50]) + " "
        if self.encode(
            pa.array([probe]), PrefixTableEncoder(self.vocabulary)
        ).to_pylist() != [processor.encode(probe)]:
            raise ValueError(
                f"{model_path} is not a plain BPE model without normalisation"
            )

    def encode(self, texts: pa.Array, encoder: PrefixTableEncoder) -> pa.ListArray:
        """Encode each text to token ids, without BOS or EOS tokens."""
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
        data, offsets = batches.to_bytes(
            batches.with_leading_space(normalized) if self.adds_space else normalized
        )
        split_before = np.zeros(len(data), bool)
        split_before[1:] = self.may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        segments, segment_offsets = batches.segment_texts(data, offsets, split_before)
        ids, id_offsets = encoder.encode(*batches.to_bytes(segments.dictionary))
        ids_per_segment = pa.ListArray.from_arrays(id_offsets, ids).take(
            segments.indices
        )
        return pa.ListArray.from_arrays(
            ids_per_segment.offsets.take(segment_offsets), ids_per_segment.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Raises ``IndexError`` for an out-of-vocabulary id."""
        ids = id_lists.flatten().to_numpy()
        offsets = batches.counts_to_offsets(id_lists.value_lengths().to_numpy())
        if (is_control := self.is_control[ids]).any():
            ids = ids[~is_control]
            offsets = batches.counts_to_offsets(~is_control)[offsets]
        data, byte_offsets = batches.to_bytes(self.surfaces.take(ids))
        text_bytes = batches.from_bytes(data, byte_offsets[offsets])
        has_prefix_space = np.diff(offsets) > 0
        has_prefix_space[has_prefix_space] = self.loses_space[
            ids[offsets[:-1][has_prefix_space]]
        ]
        text_bytes = pc.if_else(
            has_prefix_space, pc.binary_replace_slice(text_bytes, 0, 1, b""), text_bytes
        )
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                raw.decode(errors="surrogateescape") for raw in text_bytes.to_pylist()
            )
            return pa.array(
                [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )


def encode_texts(
    docs: DataFrame,
    model: SentencePieceModel,
    *,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Add each text's untruncated token ``ids`` and, if ``decode`` is set, the round-tripped text as ``decoded``.

    Null or empty text yields no ids and decodes to an empty string. Other text round-trips unchanged,
    except that U+2581 becomes a space. Time and memory are linear in text length. All rows are returned,
    including duplicates, and existing output columns are overwritten. Empty input yields empty output.
    """

    @F.arrow_udf(
        "struct<ids: array<int>, decoded: string>"
        if decode
        else "struct<ids: array<int>>"
    )
    def encode_pieces(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PrefixTableEncoder(model.vocabulary)
        for texts in batches.rebatch_by_bytes(text_batches, BATCH_BYTES):
            ids = model.encode(texts, encoder)
            fields = (
                {"ids": ids, "decoded": model.decode(ids)} if decode else {"ids": ids}
            )
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    batches.limit_batch_bytes(docs.sparkSession)
    return with_struct_fields(docs, encode_pieces(sanitize_text(text_col)))


def decode_ids(
    df: DataFrame, model: SentencePieceModel, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, overwriting it if present.

    Null lists, null ids and control ids produce no text. Each byte token that is not part of a
    valid UTF-8 sequence decodes to U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_pieces(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in id_batches:
            for chunk in batches.split_balanced_slices(
                4 * id_lists.value_lengths().to_numpy().astype(np.int64), BATCH_BYTES
            ):
                yield model.decode(id_lists[chunk])

    batches.limit_batch_bytes(df.sparkSession)
    ids = F.coalesce(F.array_compact(column(ids_col).cast("array<int>")), F.array())
    return df.withColumn("decoded", decode_pieces(ids))


def _build_safe_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a mask indexed by ``256 * first + second``: true if the pair is in no piece and at a UTF-8 boundary."""
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for first, second in {pair for piece in pieces for pair in pairwise(piece)}:
        can_split[first, second] = False
    return can_split.ravel()
