"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
recomputes at most part of one stage. All stages except the last preserve their input columns, and
every stage returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm import queries
from scholarspark.llm.columns import WORD_PATTERN
from scholarspark.llm.language_id import filter_by_language_score
from scholarspark.llm.line_dedup import remove_boilerplate
from scholarspark.llm.mixing import mix_documents
from scholarspark.llm.sentence_pieces import encode_texts
from scholarspark.llm.simhash import drop_near_duplicates
from scholarspark.session import build_session
from scholarspark.sources.scratch import snapshot


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or score below 0.5 for every language in the model.

    ``lang`` is only used as the training label and is passed through unchanged. If it is null in
    every row, the model has no languages and only documents without letters are dropped.
    """
    return filter_by_language_score(docs, queries.language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, recompute ``n_chars``, and drop documents with no words.

    A document made up entirely of shared lines is left intact, so deduplication can keep one copy.
    """
    stripped = remove_boilerplate(docs, with_counts=False, keep_copied_texts=True)
    return stripped.where(F.col("text").rlike(WORD_PATTERN)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id (nulls last) in each group."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the training recipe."""
    return mix_documents(docs, queries.build_training_recipe(docs), shard_col=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ``ids`` and digests of the ids and decoded text. Null text yields no ids."""
    encoded = encode_texts(docs, queries.load_sentencepiece_model(), decode=True)
    return encoded.select(
        "doc_id", "lang", "source", "ids", *queries.encoding_digest_columns()
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", strip_boilerplate),
    ("simhash_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, discarding each snapshot once the next is written."""
    docs = queries.read_documents(spark, sf_dir)
    current_snapshot = None
    for _, stage in STAGES:
        previous_snapshot = current_snapshot
        current_snapshot = snapshot(stage(spark, docs, sf_dir))
        docs = current_snapshot.rows
        if previous_snapshot is not None:
            previous_snapshot.discard()
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder with documents.parquet")
    parser.add_argument("output_dir", help="a folder that does not exist yet")
    options = parser.parse_args()
    run_pipeline(build_session(), options.data_dir).write.parquet(options.output_dir)
