"""Language identification with a byte-level convolutional network.

The network is trained on a bounded, class-balanced sample of labelled text collected with Spark. Its
weights (about 200 kB) are then shipped with every task, which scores each full text in fixed-length windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.functions.sampling import uniform_hash
from scholarspark.llm.batches import rebatch_by_bytes, limit_batch_bytes
from scholarspark.llm.byte_cnn import ByteCNN, ByteCNNConfig
from scholarspark.llm.columns import (
    column,
    nested_literal,
    sanitize_text,
    with_struct_fields,
)

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_LANGUAGES = 500
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier. Without training data, ``languages`` is empty and ``network`` is None."""

    languages: list[str]
    network: ByteCNN | None

    def prediction(self, text: Column) -> Column:
        """Return a struct of ``lang_pred``, ``score`` and ``has_letter`` for a non-null text column."""
        languages, network = self.languages, self.network

        @F.arrow_udf("lang_pred string, score double, has_letter boolean")
        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pair_tables = network.pair_tables() if network else None
            labels = pa.array([UNDETERMINED, *languages])
            for texts in rebatch_by_bytes(batches, BATCH_BYTES):
                has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                    zero_copy_only=False
                )
                probs = np.zeros((len(texts), len(labels)))
                if network:
                    probs[:, 1:] = (
                        network.probabilities(texts, pair_tables) * has_letter[:, None]
                    )
                # Round away floating-point noise, which varies with a text's position in its batch.
                fields = [
                    labels.take(probs.argmax(axis=1)),
                    probs.max(axis=1).round(9),
                    has_letter,
                ]
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "has_letter"]
                )

        return predict(text)


def train_language_model(
    docs_df: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    texts_per_language: int = 2_000,
    excerpt_chars: int = 384,
    config: ByteCNNConfig = ByteCNNConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Train the classifier on at most ``texts_per_language`` distinct texts per label.

    Each sampled text contributes ``excerpt_chars`` characters from a random offset, so these two
    parameters bound the data collected to the driver. Rows with a null label or no letters are skipped.
    Training is deterministic for the same rows and seed, regardless of partitioning.
    """
    labelled_df = docs_df.select(
        column(label_col).cast("string").alias("label"),
        sanitize_text(text_col).alias("text"),
    )
    sample_df = _sample_balanced_excerpts(
        labelled_df.where(F.col("label").isNotNull()),
        texts_per_language,
        excerpt_chars,
        seed,
    )
    examples = sorted(sample_df.collect())
    if not examples:
        return LanguageModel([], None)
    labels, excerpts = zip(*examples, strict=True)
    encoded_labels = pa.array(labels).dictionary_encode()
    network = ByteCNN(len(encoded_labels.dictionary), config, seed)
    network.fit(pa.array(excerpts), encoded_labels.indices.to_numpy())
    return LanguageModel(encoded_labels.dictionary.to_pylist(), network)


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``score``, based only on the untruncated text.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
    the model has no languages. Ties go to the language that sorts first. All rows are kept, including
    duplicates, and existing ``lang_pred`` and ``score`` columns are replaced. Empty input gives empty output.
    """
    limit_batch_bytes(docs_df.sparkSession)
    return with_struct_fields(
        docs_df, model.prediction(sanitize_text(text_col)).dropFields("has_letter")
    )


def filter_by_language_score(
    docs_df: DataFrame,
    model: LanguageModel,
    *,
    text_col: str = "text",
    min_score: float = 0.5,
) -> DataFrame:
    """Return the unmodified rows whose predicted language has a probability of at least ``min_score``.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    limit_batch_bytes(docs_df.sparkSession)
    prediction = model.prediction(sanitize_text(text_col))
    return docs_df.where(
        prediction["has_letter"]
        & (prediction["score"] >= (min_score if model.languages else 0))
    )


def _sample_balanced_excerpts(
    labelled_df: DataFrame, max_per_label: int, excerpt_chars: int, seed: int
) -> DataFrame:
    """Return a stratified ``label, excerpt`` sample, downsampling frequent labels first to bound window partitions."""
    counts = dict(
        labelled_df.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The label column holds more than {MAX_LANGUAGES} values; is it really a language?"
        )
    fractions = nested_literal(
        {label: 2 * max_per_label / count for label, count in counts.items()},
        "map<string, double>",
    )
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    start = F.pmod(F.hash(F.lit(seed), "text"), max_offset + 1) + 1
    sample_df = (
        labelled_df.withColumn("draw", uniform_hash(F.lit(seed), F.col("text")))
        .where(
            (F.col("draw") < fractions[F.col("label")])
            & F.col("text").rlike(LETTER_PATTERN)
        )
        .select(
            "label", "draw", F.substring("text", start, excerpt_chars).alias("excerpt")
        )
        .distinct()
    )
    row_num = F.row_number().over(
        Window.partitionBy("label").orderBy("draw", "excerpt")
    )
    return (
        sample_df.withColumn("place", row_num)
        .where(F.col("place") <= max_per_label)
        .select("label", "excerpt")
    )
