"""The table of cleaned records from both sources: plain Parquet in ``<folder>/papers``, partitioned by year.

Each distinct record is stored once, so downstream reports can skip cleaning and deduplication.
"""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.sources.folders import Folder
from scholarspark.sources.outputs import RUN_MARKER_FILE, STAMP_FILE
from scholarspark.sources.schemas import PAPER_SCHEMA, SOURCES

PAPER_TABLE = "papers"


def read_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the paper table. Filters on ``year`` benefit from partition pruning."""
    table = Folder(spark, f"{folder}/{PAPER_TABLE}")
    if not table.child(STAMP_FILE).exists():
        raise FileNotFoundError(f"{table.path} holds no finished paper table")
    return (
        spark.read.schema(PAPER_SCHEMA).parquet(table.path).select(*PAPER_SCHEMA.names)
    )


def is_managed_paper_table(spark: SparkSession, folder: str) -> bool:
    """Return whether ``<folder>/papers`` came from an earlier run, complete or not, and is safe to overwrite."""
    root = Folder(spark, folder)
    entries = root.child(PAPER_TABLE).names()
    return root.child(RUN_MARKER_FILE).exists() and all(
        name.startswith(("year=", "_", ".")) for name in entries
    )


def has_only_paper_table(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a paper table and no raw tables, which might be newer."""
    root = Folder(spark, folder)
    raw_tables = (root.child(f"{source.table}.parquet") for source in SOURCES)
    return root.child(PAPER_TABLE).exists() and not any(
        table.exists() for table in raw_tables
    )
