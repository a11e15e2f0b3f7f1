"""Report queries that run each corpus operator on a data directory with production settings.

The directory contains ``documents.parquet`` (``doc_id, text, lang, source, n_chars``) and
``embeddings.parquet`` (``vec_id, embedding``).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from scholarspark.llm.license_scan import scan_licenses
from scholarspark.llm.line_dedup import remove_boilerplate
from scholarspark.llm.mixing import MixConfig, mix_spans, assign_cyclic_weights
from scholarspark.llm.quality_cascade import BASE_RULES, apply_quality_rules
from scholarspark.llm.sentence_pieces import SentencePieceModel, encode_texts
from scholarspark.llm.sharding import shard_documents
from scholarspark.llm.simhash import find_near_duplicate_groups
from scholarspark.llm.token_counts import TokenCounter, count_tokens
from scholarspark.llm.topk_search import quantize, top_k

SQL_FOLDER = Path(__file__).parent / "sql"
PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_COUNT_TOKENIZER = "byte_bpe_50k.json"
BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return top-k inner product matches for ids divisible by ``query_every``, with vectors quantized to 1/256."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where(F.col("vec_id") % query_every == 0), vectors, k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the held-out rows, which can be used to evaluate accuracy."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, language_model(docs))
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the passage that best matches a license template."""
    scanned = scan_licenses(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.get("matches", 0)["passage"].alias("passage"),
        F.col("matches.license").alias("all_licenses"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 16
) -> DataFrame:
    """Return a manifest of size-balanced shards with each document's size, checksum, shard and slot."""
    docs = read_documents(spark, data_dir)
    with_checksum = docs.withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    sharded = shard_documents(with_checksum, n_shards, carry=["doc_id", "text_crc32"])
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    return remove_boilerplate(read_documents(spark, data_dir)).select(
        "doc_id", "text", "n_lines", "n_removed"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        load_sentencepiece_model(tokenizer_dir),
        decode=True,
    )
    return encoded.select("doc_id", *encoding_digest_columns())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails a base rule, and whether it passes all rules."""
    evaluated = apply_quality_rules(
        read_documents(spark, data_dir), report=BASE_METRICS
    )
    too_short, repetitive = (rule.rejects(evaluated) for rule in BASE_RULES)
    return evaluated.select(
        "doc_id", *BASE_METRICS, (too_short | repetitive).alias("base_failed"), "kept"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repetitions."""
    docs = read_documents(spark, data_dir)
    n_sampled_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["n_words"]
    )
    mixed = mix_spans(docs, build_training_recipe(docs), carry=["doc_id"])
    return mixed.select(
        "doc_id", "size", "source_size", "target", n_sampled_words.alias("taken")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 512,
) -> DataFrame:
    """Return each document's byte and token counts, and whether the token count exceeds ``limit``."""
    counter = TokenCounter.from_file(
        _tokenizer_path(tokenizer_dir, TOKEN_COUNT_TOKENIZER)
    )
    token_counts = count_tokens(read_documents(spark, data_dir), counter)
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


REPORTS = (
    nearest_vectors,
    document_languages,
    document_licenses,
    document_shards,
    documents_without_boilerplate,
    piece_round_trips,
    document_quality,
    source_mix,
    simhash_groups,
    document_token_counts,
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the 75% training split, using ``lang`` as the label."""
    return train_language_model(docs.where(~_is_held_out()))


def build_training_recipe(docs: DataFrame) -> MixConfig:
    """Build a mix config with a budget of 1.5x the corpus, source weights cycling 3, 1, 2, and at most two epochs."""
    return MixConfig(assign_cyclic_weights(docs, (3, 1, 2)), budget=1.5, max_epochs=2)


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> SentencePieceModel:
    return SentencePieceModel(_tokenizer_path(tokenizer_dir, PIECE_MODEL))


def encoding_digest_columns() -> list[Column]:
    """Return the ``n_tokens, ids_sha256, decoded_sha256`` columns used to compare encodings."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
