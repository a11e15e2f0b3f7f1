"""Paper-level aggregations over records that share an id.

The number of records per id is unbounded, so their elements stay as rows and are never collected into an array.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.records import explode_lists
from scholarspark.operators.joins import split_join

# Aggregate functions that resolve conflicting values across a paper's records.
_AGGREGATE_BY_COLUMN = {
    "title": F.min,
    "venue": F.min,
    "year": F.min,
    "n_citation": F.max,
}


def aggregate_paper_values(records: DataFrame, *columns: str) -> DataFrame:
    """Aggregate ``columns`` to one row per id, taking the minimum title, venue or year and maximum citation count."""
    return records.groupBy("id").agg(
        *(_AGGREGATE_BY_COLUMN[name](name).alias(name) for name in columns)
    )


def explode_paper_elements(records: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct non-null combinations of ``id`` and ``columns`` that occur within a single record.

    ``fos``, ``keyword`` and ``author`` are exploded from their array columns.
    """
    return explode_lists(records, *columns).select("id", *columns).dropna().distinct()


def elements_with_values(records: DataFrame, element: str, *columns: str) -> DataFrame:
    """Join each paper's distinct fields, keywords or authors to its aggregated ``columns``."""
    return split_join(
        explode_paper_elements(records, element),
        aggregate_paper_values(records, *columns),
        "id",
    )


def count_papers_per_group(records: DataFrame, *columns: str) -> DataFrame:
    """Count distinct ids (``n_papers``) per combination of ``columns`` that occurs within a single record."""
    return (
        explode_paper_elements(records, *columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("n_papers"))
    )
