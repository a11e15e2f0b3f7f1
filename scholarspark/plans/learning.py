"""Machine learning plans: prediction, recommendation and entity resolution on the corpus."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics.quality import with_work_id
from scholarspark.corpus.records import load_records, load_rows
from scholarspark.defaults import HOLDOUT_YEAR
from scholarspark.models import citations, fields, linking, people, suggestions, topics
from scholarspark.sources.schemas import CATALOG, HARVEST
from scholarspark.sources.tables import (
    read_match_labels,
    read_mention_labels,
    read_sources,
)


def predict_paper_field(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict the field of study for unlabelled papers, and for recent papers as a holdout set."""
    return fields.predict_fields(load_records(spark, data_dir), holdout_year)


def predict_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each paper's actual citation count with the count predicted from similar papers."""
    return citations.predict_citations(load_records(spark, data_dir, CATALOG))


def cluster_paper_topics(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Cluster all papers into topics using the terms in their titles and keywords."""
    return topics.cluster_topics(load_records(spark, data_dir), count)


def predict_collaborations(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR, count: int = 5
) -> DataFrame:
    """Recommend co-authors for each author, based on the co-author graph before ``holdout_year``."""
    return suggestions.suggest_coauthors(
        load_records(spark, data_dir), holdout_year, count
    )


def recommend_venues(
    spark: SparkSession, data_dir: str, holdout_year: int = HOLDOUT_YEAR, count: int = 5
) -> DataFrame:
    """Recommend venues for each author, based on papers published before ``holdout_year``."""
    return suggestions.suggest_venues(
        load_records(spark, data_dir), holdout_year, count
    )


def link_sources(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Link each harvest paper to its matching catalog record, if one exists."""
    catalog, harvest = (
        load_rows(spark, data_dir, source) for source in (CATALOG, HARVEST)
    )
    return linking.link_papers(
        catalog, harvest, read_match_labels(spark, data_dir), min_score
    )


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each author mention to a person, separating people who share a name and merging name variants."""
    return people.resolve_people(read_sources(spark, data_dir))


def person_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank disambiguated authors by distinct works, so shared names and duplicate papers do not inflate counts."""
    catalog, harvest = (
        load_rows(spark, data_dir, source) for source in (CATALOG, HARVEST)
    )
    return people.rank_people(
        with_work_id(disambiguate_authors(spark, data_dir), catalog, harvest)
    )


def disambiguation_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of author disambiguation against manually labelled mention pairs."""
    return people.score_people(
        disambiguate_authors(spark, data_dir), read_mention_labels(spark, data_dir)
    )
