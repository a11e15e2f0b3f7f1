"""Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def landing_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader. ``files_per_batch`` caps the micro-batch size, so a restart reprocesses less data."""
    reader = spark.readStream
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )


def stream_rows(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files in a landing folder."""
    return landing_reader(spark, files_per_batch).schema(schema).parquet(str(path))
