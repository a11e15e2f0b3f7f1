"""Readers for a data folder, which holds each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scholarspark.sources.folders import Folder
from scholarspark.sources.json_lines import read_lines
from scholarspark.sources.schemas import (
    LINE_SCHEMA,
    MATCH_LABEL_SCHEMA,
    MENTION_LABEL_SCHEMA,
    SOURCES,
    UPDATE_SCHEMA,
    Source,
)


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read one source's rows, parsed but not cleaned."""
    return _read(spark, data_dir, source.table, source.schema)


def read_sources(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    """Read the raw rows of every source."""
    return {source: read_raw(spark, data_dir, source) for source in SOURCES}


def read_archived_lines(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    """Read one source's archive table, which has one row per unparsed line."""
    return _read(spark, data_dir, f"{source.name}_lines", LINE_SCHEMA)


def read_source_lines(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read one source's unparsed lines from ``<data_dir>/<source>``, falling back to its archive table."""
    folder = Folder(spark, f"{data_dir}/{source.name}")
    return (
        read_lines(spark, folder.path)
        if folder.exists()
        else read_archived_lines(spark, data_dir, source)
    )


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new, updated and withdrawn catalog records."""
    return _read(spark, data_dir, "catalog_updates", UPDATE_SCHEMA)


def read_match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual labels indicating whether a catalog record and a harvest record are the same paper."""
    return _read(spark, data_dir, "match_labels", MATCH_LABEL_SCHEMA)


def read_mention_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read manual labels indicating whether two author mentions refer to the same person."""
    return _read(spark, data_dir, "mention_labels", MENTION_LABEL_SCHEMA)
