"""Record linkage across sources: find matching papers and resolve them into distinct works."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.papers import aggregate_paper_values
from scholarspark.corpus.records import union_sources, explode_lists
from scholarspark.functions.records import fingerprint
from scholarspark.functions.text import keep_alphanumeric
from scholarspark.graph.components import find_component_roots
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.sources.schemas import CATALOG, HARVEST, SOURCES
from scholarspark.sources.scratch import materialize


def find_source_overlap(catalog: DataFrame, harvest: DataFrame) -> DataFrame:
    """Return ``catalog_id, harvest_id, by_doi, by_title`` for the conformed rows that match exactly.

    Rows match on lowercased DOI, or on year, an author name and the title's alphanumeric
    characters. All three are part of the join key, so generic titles such as ``Editorial`` are
    joined only when the year and author also match.
    """
    match_keys = _build_match_keys(catalog, "catalog_id"), _build_match_keys(
        harvest, "harvest_id"
    )
    matches = tiled_join(
        *(materialize(keys.distinct()) for keys in match_keys), ["key", "is_doi"]
    )
    by_doi = F.col("is_doi")
    return matches.groupBy("catalog_id", "harvest_id").agg(
        F.bool_or(by_doi).alias("by_doi"), F.bool_or(~by_doi).alias("by_title")
    )


def with_work_id(df: DataFrame, catalog: DataFrame, harvest: DataFrame) -> DataFrame:
    """Add ``work``, a canonical id shared by all ``id`` values that ``find_source_overlap`` links transitively.

    Matching pairs are never enumerated. For each key present in both sources, its ids are linked
    to one representative, so the cost stays linear even for a widely shared placeholder DOI.
    """
    keys = materialize(
        union_sources(
            {
                CATALOG: _build_match_keys(catalog, "dst"),
                HARVEST: _build_match_keys(harvest, "dst"),
            }
        )
    )
    representatives = keys.groupBy("key").agg(
        F.min("dst").alias("src"), (F.min("source") < F.max("source")).alias("in_both")
    )
    works = find_component_roots(
        split_join(keys, representatives.where("in_both"), "key").select("src", "dst")
    )
    return split_join(df, works.toDF("id", "work"), "id", "left").withColumn(
        "work", F.coalesce("work", "id")
    )


def count_distinct_works(catalog: DataFrame, harvest: DataFrame) -> DataFrame:
    """Count works per year (in total, in each source and in both), along with their paper ids.

    A work is assigned to the earliest year of its papers.
    """
    papers = union_sources(
        {
            CATALOG: aggregate_paper_values(catalog, "year"),
            HARVEST: aggregate_paper_values(harvest, "year"),
        }
    )
    source_flags = (
        F.bool_or(F.col("source") == source.name).alias(source.name)
        for source in SOURCES
    )
    works = (
        with_work_id(papers, catalog, harvest)
        .groupBy("work")
        .agg(
            F.min("year").alias("year"),
            F.count_distinct("id").alias("n_ids"),
            *source_flags
        )
    )
    return works.groupBy("year").agg(
        F.count("*").alias("n_works"),
        F.count_if("catalog").alias("n_in_catalog"),
        F.count_if("harvest").alias("n_in_harvest"),
        F.count_if(F.col("catalog") & F.col("harvest")).alias("n_in_both"),
        F.sum("n_ids").alias("n_ids"),
    )


def _build_match_keys(df: DataFrame, id_alias: str) -> DataFrame:
    dois = df.where(F.col("doi") != "").select("id", F.lower("doi").alias("doi"))
    normalized = df.select(
        "id", keep_alphanumeric("title").alias("title"), "year", "authors"
    )
    titles = explode_lists(normalized, "author").where(
        "title <> '' AND author <> '' AND year IS NOT NULL"
    )
    keys = dois.unionByName(titles, allowMissingColumns=True)
    key = fingerprint(["doi", "title", "year", "author"]).alias("key")
    return keys.select(
        F.col("id").alias(id_alias), key, F.isnotnull("doi").alias("is_doi")
    )
