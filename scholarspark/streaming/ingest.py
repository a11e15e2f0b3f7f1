"""Streaming ingestion of JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scholarspark.corpus.records import is_complete, build_record_columns
from scholarspark.sources.json_lines import classify_source_lines, unreadable_lines
from scholarspark.sources.schemas import CATALOG, LINE_SCHEMA, Source
from scholarspark.streaming.repeats import deduplicate_stream
from scholarspark.streaming.running import AVAILABLE_NOW, RunOptions, start


def start_ingest(
    lines: DataFrame,
    source: Source,
    output_dir: str,
    options: RunOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append new clean records and malformed lines to separate partitions of ``<output_dir>/loaded``.

    ``lines`` comes from ``stream_lines``, and each file is read once. The state holds one digest per
    row. Spark's file sink commits each batch exactly once, so restarting with the same directory
    neither loses nor duplicates rows.
    """
    writer = deduplicate_stream(
        _parse_records_and_rejects(lines, source), "record_key"
    ).writeStream.format("parquet")
    writer = writer.partitionBy("readable").option("path", f"{output_dir}/loaded")
    return start(lines.sparkSession, writer, f"{output_dir}/checkpoint", options)


def read_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the ingested records for use in any report. They are already deduplicated, so the key is dropped."""
    return (
        _read_loaded(spark, output_dir)
        .where("readable")
        .drop("record_key", "reject", "readable")
    )


def read_unreadable(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return ``file_name, json_text`` for the lines rejected so far."""
    return unreadable_lines(_read_loaded(spark, output_dir))


def _parse_records_and_rejects(lines: DataFrame, source: Source) -> DataFrame:
    readable = F.col("readable")
    classified = classify_source_lines(lines, source).select(
        "row.*", "reject", readable
    )
    filtered = classified.where(
        ~readable | (is_complete(source) & F.col("id").isNotNull())
    )
    # Give each malformed line a unique key so that deduplication does not drop it.
    dedup_key = F.when(readable, F.col("record_key")).otherwise(
        F.expr("binary(uuid())")
    )
    return filtered.select(
        *build_record_columns(source.schema.names, source), "reject", readable
    ).withColumn("record_key", dedup_key)


def _read_loaded(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = _parse_records_and_rejects(
        spark.createDataFrame([], LINE_SCHEMA), CATALOG
    ).schema
    return spark.read.schema(schema).parquet(f"{output_dir}/loaded")
