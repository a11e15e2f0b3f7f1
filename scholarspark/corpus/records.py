"""Clean raw rows into records with a common schema across sources.

Records keep their array columns, and a report explodes only those it groups by. Exact duplicates are
retained but share a ``record_key``. Reports that count distinct ids never use that key, so they avoid
shuffling on it and reading the wide columns it is derived from; the others call ``deduplicate_records``.
Records without the key, such as those in the saved paper table, are already deduplicated.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.functions.records import fingerprint, has_element, page_span
from scholarspark.sources.paper_table import has_only_paper_table, read_papers
from scholarspark.sources.schemas import CATALOG, SOURCES, Source
from scholarspark.sources.tables import read_raw

RECORD_COLUMNS = (
    "id",
    "title",
    "authors",
    "fos",
    "keywords",
    "lang",
    "n_citation",
    "publisher",
    "refs",
    "venue",
    "year",
    "page_start",
    "page_end",
    "doi",
)

FLAT_COLUMNS = (
    "source",
    "id",
    "title",
    "fos",
    "keyword",
    "author",
    "lang",
    "n_citation",
    "publisher",
    "refs",
    "venue",
    "year",
    "page_start",
    "page_end",
)

# Maps each exploded column in a flattened row to its source array column.
ARRAY_COLUMN_BY_ELEMENT = {"fos": "fos", "keyword": "keywords", "author": "authors"}


def _is_present(column: str, source: Source) -> Column:
    if column == "authors":
        return has_element("authors.name")
    if column in ARRAY_COLUMN_BY_ELEMENT.values():
        return has_element(column)
    return F.col(source.venue_name if column == "venue" else column).isNotNull()


def is_complete(source: Source) -> Column:
    """Check that a raw row has every value ``source`` requires. Empty strings and empty ``refs`` count as present."""
    return reduce(
        operator.and_,
        (_is_present(column, source) for column in source.required),
        F.lit(True),
    )


def missing_columns(source: Source) -> Column:
    """Return a raw row's missing required columns as a sorted, comma-separated string."""
    return F.concat_ws(
        ",",
        *(F.when(~_is_present(name, source), name) for name in sorted(source.required))
    )


def build_record_columns(raw_columns: Sequence[str], source: Source) -> list[Column]:
    """Build the expressions that map ``raw_columns`` to the record schema.

    Authors are reduced to their names, nulls are removed from the arrays in
    ``ARRAY_COLUMN_BY_ELEMENT``, and columns missing from the source are filled with null.
    """
    derived_columns = {
        "authors": F.array_compact("authors.name"),
        "fos": F.array_compact("fos"),
        "keywords": F.array_compact("keywords"),
        "venue": F.col(source.venue_name),
    }

    def build_column(name: str) -> Column:
        if name not in raw_columns:
            return F.lit(None).cast(CATALOG.schema[name].dataType).alias(name)
        return (
            derived_columns[name].alias(name)
            if name in derived_columns
            else F.col(name)
        )

    return [
        F.lit(source.name).alias("source"),
        *map(build_column, RECORD_COLUMNS),
        fingerprint(raw_columns).alias("record_key"),
    ]


def conform(raw_df: DataFrame, source: Source) -> DataFrame:
    """Map every raw row with an id to the record schema, including incomplete rows."""
    return raw_df.where(F.col("id").isNotNull()).select(
        *build_record_columns(raw_df.columns, source)
    )


def clean(raw_df: DataFrame, source: Source) -> DataFrame:
    """Return one source's complete rows as records. ``raw_df`` may be a streaming DataFrame."""
    return conform(raw_df.where(is_complete(source)), source)


def unify(raw_tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Clean each source and union the records, without deduplicating across sources."""
    return reduce(
        DataFrame.unionByName, (clean(df, source) for source, df in raw_tables.items())
    )


def union_sources(tables: Mapping[Source, DataFrame]) -> DataFrame:
    """Union one table per source, adding the source name as the first column."""
    tagged_dfs = (
        df.select(F.lit(source.name).alias("source"), "*")
        for source, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def load_records(spark: SparkSession, data_dir: str, *sources: Source) -> DataFrame:
    """Load records for ``sources`` (default: all) from the raw tables, falling back to the paper table."""
    if has_only_paper_table(spark, data_dir):
        papers = read_papers(spark, data_dir)
        return (
            papers.where(F.col("source").isin([source.name for source in sources]))
            if sources
            else papers
        )
    return unify(
        {source: read_raw(spark, data_dir, source) for source in sources or SOURCES}
    )


def load_rows(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Load one source's conformed rows from ``data_dir``, including incomplete rows."""
    return conform(read_raw(spark, data_dir, source), source)


def deduplicate_records(records: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per distinct raw row. Rows that differ only in other columns are all kept."""
    if "record_key" not in records.columns:
        return records.select(*columns)
    return records.select("record_key", *columns).distinct().drop("record_key")


def with_page_span(records: DataFrame) -> DataFrame:
    """Add ``page_span`` if it is missing. Saved records already have it instead of the page columns."""
    return (
        records
        if "page_span" in records.columns
        else records.withColumn("page_span", page_span())
    )


def with_plausible_years(records: DataFrame, min_year: int, max_year: int) -> DataFrame:
    """Set ``year`` to null where it is outside the inclusive range, keeping all records."""
    return records.withColumn(
        "year", F.when(F.col("year").between(min_year, max_year), F.col("year"))
    )


def filter_by_field(records: DataFrame, field: str) -> DataFrame:
    """Filter records to one field of study and remove all other fields from ``fos``."""
    matching_records = records.where(F.array_contains("fos", field))
    return matching_records.withColumn("fos", F.filter("fos", lambda x: x == field))


def explode_lists(records: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per combination of the ``columns`` that name array elements, ignoring the rest.

    A record with no fields of study is kept with a null ``fos``.
    """
    for element in filter(ARRAY_COLUMN_BY_ELEMENT.__contains__, columns):
        explode = F.explode_outer if element == "fos" else F.explode
        records = records.withColumn(element, explode(ARRAY_COLUMN_BY_ELEMENT[element]))
    return records


def flatten(records: DataFrame) -> DataFrame:
    """Flatten to one row per distinct record, field, keyword and author, keeping duplicate array elements."""
    deduplicated = deduplicate_records(
        records, *(ARRAY_COLUMN_BY_ELEMENT.get(name, name) for name in FLAT_COLUMNS)
    )
    return explode_lists(deduplicated, *ARRAY_COLUMN_BY_ELEMENT).select(*FLAT_COLUMNS)


def flat_row_count(*exploded_columns: str) -> Column:
    """Count the flattened rows a record produces per combination of ``exploded_columns``."""
    array_columns = [
        column
        for element, column in ARRAY_COLUMN_BY_ELEMENT.items()
        if element not in exploded_columns
    ]
    sizes = [
        F.greatest(F.array_size(column), F.lit(1 if column == "fos" else 0))
        for column in array_columns
    ]
    return reduce(operator.mul, sizes, F.lit(1).cast("long"))
