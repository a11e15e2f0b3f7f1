"""Counts, rankings and page lengths of papers.

Counts come in two units: ``n_papers`` is the number of distinct ids, and ``n_rows`` the number of
flat rows (record x field x keyword x author). The flat rows are never materialized; their count is
a product of array sizes.
"""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.records import (
    ARRAY_COLUMN_BY_ELEMENT,
    deduplicate_records,
    explode_lists,
    flat_row_count,
    unify,
    with_page_span,
)
from scholarspark.operators.ranking import rank_descending
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.schemas import Source

CUBE_DIMENSIONS = ("year", "fos", "lang")

# Target number of rows that each cube task groups and sorts, regardless of corpus size.
MEMBERS_PER_TASK = 100_000


def _build_weighted_rows(records: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct record and combination of ``keys``, with its flat row count as ``n_rows``."""
    columns = dict.fromkeys(
        ARRAY_COLUMN_BY_ELEMENT.get(key, key) for key in ("id", *keys)
    )
    return explode_lists(
        deduplicate_records(records, *columns, flat_row_count(*keys).alias("n_rows")),
        *keys,
    )


def _aggregate_counts(weighted_rows: DataFrame, *keys: str) -> DataFrame:
    counts = F.count_distinct("id").alias("n_papers"), F.sum("n_rows").alias("n_rows")
    return weighted_rows.groupBy(*keys).agg(*counts)


def count_papers(records: DataFrame, *keys: str) -> DataFrame:
    """Compute ``n_papers`` and ``n_rows`` grouped by any record columns, ``fos``, ``keyword`` or ``author``."""
    return _aggregate_counts(_build_weighted_rows(records, *keys), *keys)


def profile_dimensions(records: DataFrame, *elements: str) -> DataFrame:
    """Compute ``count_papers`` for several array dimensions in one pass, keyed by ``dimension, value``."""
    dimensions = F.array(
        *(
            F.struct(
                F.lit(element).alias("dimension"),
                F.col(ARRAY_COLUMN_BY_ELEMENT[element]).alias("elements"),
                flat_row_count(element).alias("n_rows"),
            )
            for element in elements
        )
    )
    weighted_rows = (
        deduplicate_records(records, "id", dimensions.alias("dimensions"))
        .select("id", F.inline("dimensions"))
        .withColumn("value", F.explode("elements"))
    )
    return _aggregate_counts(weighted_rows, "dimension", "value")


def rank_by_papers(records: DataFrame, key: str, by: str = "n_papers") -> DataFrame:
    """Return ``count_papers`` for one key, ranked by descending ``n_papers`` or ``n_rows``."""
    return rank_descending(count_papers(records, key), by, [key])


def rank_by_citations(records: DataFrame) -> DataFrame:
    """Rank distinct ``id, title, n_citation`` rows by descending citation count."""
    papers = records.select("id", "title", "n_citation").distinct()
    return rank_descending(papers, "n_citation", ["id", "title"])


def count_page_spans(records: DataFrame) -> DataFrame:
    """Return ``count_papers`` by page span; records without a valid page range form the null group."""
    return count_papers(with_page_span(records), "page_span")


def mean_page_span(records: DataFrame, key: str) -> DataFrame:
    """Compute the mean page span per group: ``avg_span`` over papers, ``avg_span_rows`` over flat rows.

    A paper with conflicting records is counted once per distinct page span.
    """
    span = F.col("page_span").cast("double")
    n_rows_with_span = F.sum(F.when(span.isNotNull(), F.col("n_rows")))
    return (
        _build_weighted_rows(with_page_span(records), key, "page_span")
        .groupBy(key, "id", "page_span")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(key)
        .agg(
            F.avg(span).alias("avg_span"),
            F.try_divide(F.sum(span * F.col("n_rows")), n_rows_with_span).alias(
                "avg_span_rows"
            ),
        )
    )


def count_rows_by_stage(raw_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Count rows per ``stage``: ``<source>_raw``, ``<source>_flat`` and ``unified``. Empty stages report 0."""
    spark = next(iter(raw_by_source.values())).sparkSession
    stages = [
        f"{source.name}_{step}" for source in raw_by_source for step in ("raw", "flat")
    ] + ["unified"]
    zero_counts = spark.range(0, 1, 1, 1).select(
        F.explode(F.lit(stages)).alias("stage"), F.lit(0).alias("n_rows")
    )
    raw_counts = [
        df.select(F.lit(f"{source.name}_raw").alias("stage"), F.lit(1).alias("n_rows"))
        for source, df in raw_by_source.items()
    ]
    flat_counts = deduplicate_records(
        unify(raw_by_source), "source", flat_row_count().alias("n_rows")
    ).select(
        F.explode(F.array(F.concat("source", F.lit("_flat")), F.lit("unified"))).alias(
            "stage"
        ),
        "n_rows",
    )
    all_counts = reduce(DataFrame.unionByName, [zero_counts, *raw_counts, flat_counts])
    return all_counts.groupBy("stage").agg(F.sum("n_rows").alias("n_rows"))


def build_cube(records: DataFrame) -> DataFrame:
    """Count distinct papers, distinct authors and flat rows for every grouping set of year, field and language.

    Papers and authors are separate members of the finest-grained cells, which avoids paper-author pairs.
    Within each coarser group, a member is counted only in its first cell. That makes the counts
    additive, so the eight grouping sets expand the aggregated cells instead of the member rows.
    """
    first_flags = _build_first_in_group_flags(member=["id", "author"])
    flag_names = [f"first_{index}" for index in range(len(first_flags))]
    cells = (
        _build_cell_members(records)
        .withColumns(dict(zip(flag_names, first_flags.values())))
        .groupBy(*CUBE_DIMENSIONS, *flag_names)
        .agg(
            F.count("id").alias("n_papers"),
            F.count("author").alias("n_authors"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    groups = [
        F.struct(
            F.lit(",".join(grouping_set)).alias("grouped_by"),
            *(
                F.when(F.lit(name in grouping_set), F.col(name)).alias(name)
                for name in CUBE_DIMENSIONS
            ),
            *(
                F.when(F.col(flag_name), F.col(name)).alias(name)
                for name in ("n_papers", "n_authors")
            ),
        )
        for grouping_set, flag_name in zip(first_flags, flag_names)
    ]
    totals = (F.sum(name).alias(name) for name in ("n_papers", "n_authors", "n_rows"))
    return (
        cells.select(F.inline(F.array(*groups)), "n_rows")
        .groupBy("grouped_by", *CUBE_DIMENSIONS)
        .agg(*totals)
    )


def _build_cell_members(records: DataFrame) -> DataFrame:
    """Return one row per cube cell and member: either a paper ``id``, with its ``n_rows``, or an ``author``.

    Rows are repartitioned by member with an explicit partition count to keep each partition small.
    AQE would size partitions by shuffle bytes, which greatly underestimates the cost of sorting them.
    """
    deduplicated = deduplicate_records(
        records,
        "id",
        "authors",
        *CUBE_DIMENSIONS,
        flat_row_count("fos").alias("n_rows"),
    )
    author_or_null = F.explode(F.array_prepend("authors", F.lit(None).cast("string")))
    n_members = records.agg(
        F.sum(flat_row_count("author", "keyword") * (F.array_size("authors") + 1))
    ).first()[0]
    n_partitions = max(
        get_shuffle_partitions(records.sparkSession),
        math.ceil((n_members or 0) / MEMBERS_PER_TASK),
    )
    return (
        explode_lists(deduplicated, "fos")
        .withColumn("author", author_or_null)
        .withColumns(
            {name: F.when(F.isnull("author"), F.col(name)) for name in ("id", "n_rows")}
        )
        .repartition(n_partitions, "id", "author")
        .groupBy(*CUBE_DIMENSIONS, "id", "author")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _build_first_in_group_flags(member: list[str]) -> dict[tuple[str, ...], Column]:
    """Map each grouping set to a flag that marks a member's first row in each group.

    Every subset of three dimensions is a prefix of one of their three rotations. Each window
    partition has at most one row per cell.
    """
    first_flags = {}
    for start in range(len(CUBE_DIMENSIONS)):
        sort_columns = CUBE_DIMENSIONS[start:] + CUBE_DIMENSIONS[:start]
        window = Window.partitionBy(*member).orderBy(*sort_columns)
        is_first = F.row_number().over(window) == 1
        first_flags.setdefault((), is_first)
        for prefix_length, name in enumerate(sort_columns, start=1):
            is_first = is_first | ~F.col(name).eqNullSafe(F.lag(name).over(window))
            first_flags.setdefault(
                tuple(sorted(sort_columns[:prefix_length], key=CUBE_DIMENSIONS.index)),
                is_first,
            )
    return first_flags
