"""Author name disambiguation: resolve author mentions to people.

A mention is an author name on a paper. Most names are unambiguous: all their mentions, abbreviated
or not, have one full spelling and one organisation, so they resolve to one person. Ambiguous names
are clustered by features: organisation, co-authors, venue and keywords. Mentions of a name are
linked if they share a feature far more often than expected by chance, and namesakes who share none
stay in separate clusters. A cluster with only an abbreviated name is then merged into the full-name
cluster with which it shares the most features. No step compares the mentions of a name pairwise.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.records import union_sources
from scholarspark.functions.text import (
    normalize_text,
    normalize_name,
    initial_and_family,
    is_abbreviated,
)
from scholarspark.graph.components import connected_components, build_star_edges
from scholarspark.graph.numbering import assign_vertex_ids
from scholarspark.operators.homes import count_distinct_partners
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.ranking import (
    first_per_group,
    assign_group_ids,
    rank_descending,
)
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.schemas import Source
from scholarspark.sources.scratch import materialize

# Minimum lift (observed / expected co-occurrence among a name's mentions) for each feature kind.
MIN_LIFT = {"org": 3, "coauthor": 3, "venue": 50, "keyword": 100}

_PAPER_KEY = ["source", "id"]
_MENTION_KEY = [*_PAPER_KEY, "author"]
_NAME_FORM_COLUMNS = ["name", "short", "abbreviated"]


def resolve_people(raw_by_source: Mapping[Source, DataFrame]) -> DataFrame:
    """Return ``source, id, author, person_id, person_name, n_papers`` for each author mention.

    All rows with a non-null id are used. ``person_name`` is the person's most frequent full
    spelling, and ``person_id`` is a hash that is stable across runs.
    """
    papers = union_sources(
        {
            source: df.select(
                "id", "authors", "keywords", F.col(source.venue_name).alias("venue")
            )
            for source, df in raw_by_source.items()
        }
    ).where(F.col("id").isNotNull())
    mentions = materialize(
        _extract_mentions(papers).withColumn("doubt", _is_ambiguous("short")),
        partition_by=["doubt"],
    )
    clustered = _cluster_mentions(
        mentions.where("doubt"), materialize(_extract_paper_features(papers, mentions))
    )
    unambiguous = mentions.where("NOT doubt").select(
        *_MENTION_KEY, "abbreviated", F.col("short").alias("known_as")
    )
    return _assign_person_identities(unambiguous.unionByName(clustered))


def rank_people(mentions: DataFrame) -> DataFrame:
    """Rank the people from ``resolve_people`` by descending work count, with spelling and co-author counts.

    Each mention needs the ``work`` of its paper, so that a paper present in both sources counts once.
    """
    indexed = assign_group_ids(mentions, "person_id", "person")
    counts = {
        "n_works": _n_distinct("work", "person_id"),
        "n_spellings": _n_distinct("author", "person_id"),
    }
    columns = ["person", "person_id", "person_name", *counts]
    authorships = materialize(
        indexed.withColumns(counts).select("id", *columns).distinct()
    )
    coauthor_counts = count_distinct_partners(
        authorships, "id", "person"
    ).withColumnRenamed("n_partners", "n_coauthors")
    person_stats = (
        authorships.select(*columns)
        .dropDuplicates(["person"])
        .join(coauthor_counts, "person")
        .drop("person")
    )
    return rank_descending(person_stats, "n_works", ["person_name", "person_id"])


def score_people(mentions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute precision and recall on labelled mention pairs, separately for equal and different spellings.

    Each pair's label is decided by majority vote. Ties and unknown mentions are excluded.
    """
    a, b = (
        F.struct(
            *(F.col(f"{field}_{side}").alias(field) for field in (*_PAPER_KEY, "name"))
        )
        for side in "ab"
    )
    positive_rate = F.avg(F.col("same_person").cast("double")).alias("share")
    pairs = (
        labels.groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .agg(positive_rate)
        .where("share <> 0.5")
    )
    keyed = mentions.select(
        F.struct(*_PAPER_KEY, F.col("author").alias("name")).alias("key"), "person_id"
    )
    person_ids = materialize(
        split_join(
            keyed,
            labels.select(F.explode(F.array(a, b)).alias("key")),
            "key",
            "left_semi",
        )
    )
    for side in "ab":
        pairs = split_join(pairs, person_ids.toDF(side, f"person_{side}"), side)
    actual_match = F.col("share") > 0.5
    predicted_match = F.col("person_a") == F.col("person_b")
    return pairs.groupBy(F.expr("a.name = b.name AS same_spelling")).agg(
        F.count("*").alias("n_pairs"),
        F.count_if(actual_match).alias("n_same"),
        F.try_divide(
            F.count_if(actual_match & predicted_match), F.count_if(predicted_match)
        ).alias("precision"),
        F.try_divide(
            F.count_if(actual_match & predicted_match), F.count_if(actual_match)
        ).alias("recall"),
    )


def _extract_mentions(papers: DataFrame) -> DataFrame:
    """Return each distinct mention and ``org`` with the normalized ``name``, partitioned by its ``short`` form."""
    return (
        papers.select(*_PAPER_KEY, F.inline("authors").alias("author", "org"))
        .where(F.col("author").rlike(r"[\p{L}\p{Nd}]"))
        .withColumn("name", normalize_name("author"))
        .withColumn("short", initial_and_family("name"))
        .repartition(get_shuffle_partitions(papers.sparkSession), "short")
        .distinct()
        .withColumns(
            {
                "org": F.nullif(normalize_text("org"), F.lit("")),
                "abbreviated": is_abbreviated("name"),
            }
        )
    )


def _is_ambiguous(name_col: str) -> Column:
    """Check whether mentions with the same ``name_col`` (``name`` or ``short``) differ in org or full name."""
    name_window = Window.partitionBy(name_col)

    def has_multiple_values(text: Column) -> Column:
        text_hash = F.when(text.isNotNull(), F.xxhash64(text))
        return (
            ~F.min(text_hash)
            .over(name_window)
            .eqNullSafe(F.max(text_hash).over(name_window))
        )

    return has_multiple_values(F.col("org")) | has_multiple_values(
        F.when(~F.col("abbreviated"), F.col("name"))
    )


def _n_distinct(value_col: str, group_col: str) -> Column:
    """Count the distinct values of ``value_col`` in each row's group. The column must not contain nulls."""
    window = Window.partitionBy(group_col)
    asc_rank, desc_rank = (
        F.dense_rank().over(window.orderBy(order(value_col)))
        for order in (F.asc, F.desc)
    )
    return asc_rank.cast("long") + desc_rank - 1


def _feature_columns(kind: str, text: Column | str) -> tuple[Column, Column]:
    return F.lit(kind).alias("kind"), F.xxhash64(F.lit(kind), text).alias("clue")


def _extract_paper_features(papers: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each paper's distinct features as ``source, id, kind, clue``, where ``clue`` is the feature hash."""
    values_by_kind = {
        "org": mentions.select(*_PAPER_KEY, "org"),
        "coauthor": mentions.select(*_PAPER_KEY, "short"),
        "venue": papers.select(*_PAPER_KEY, normalize_text("venue")),
        "keyword": papers.withColumn("keyword", F.explode("keywords")).select(
            *_PAPER_KEY, F.lower(F.trim("keyword"))
        ),
    }
    feature_dfs = (
        df.toDF(*_PAPER_KEY, "text")
        .where("text <> ''")
        .select(*_PAPER_KEY, *_feature_columns(kind, "text"))
        for kind, df in values_by_kind.items()
    )
    return (
        reduce(DataFrame.union, feature_dfs)
        .repartition(get_shuffle_partitions(papers.sparkSession), *_PAPER_KEY)
        .distinct()
    )


def _cluster_mentions(mentions: DataFrame, paper_features: DataFrame) -> DataFrame:
    """Cluster ``mentions`` by person. The cluster key ``known_as`` is the JSON key of its first mention."""
    vertices = assign_vertex_ids(mentions.select(*_MENTION_KEY, *_NAME_FORM_COLUMNS))
    own_name_hash = _feature_columns("coauthor", "short")[1]
    context_features = tiled_join(
        vertices, paper_features.where("kind <> 'org'"), _PAPER_KEY
    ).where(F.col("clue") != own_name_hash)
    org_features = split_join(
        mentions.dropna().select(*_MENTION_KEY, *_feature_columns("org", "org")),
        vertices,
        _MENTION_KEY,
    )
    features = materialize(
        context_features.unionByName(org_features).select(
            "vertex", *_NAME_FORM_COLUMNS, "kind", "clue"
        )
    )
    informative = materialize(
        _filter_informative_features(features, vertices, paper_features)
    )

    ambiguous_names = (
        mentions.select("name", _is_ambiguous("name").alias("doubt"))
        .where("doubt")
        .distinct()
    )
    unambiguous = split_join(
        vertices.where("NOT abbreviated"), ambiguous_names, "name", "left_anti"
    )
    edges = build_star_edges(informative, ["name", "clue"], "vertex").union(
        build_star_edges(unambiguous, "name", "vertex")
    )
    components = materialize(
        connected_components(vertices, edges).drop("component_size")
    )
    full_name_matches = _resolve_abbreviated_names(
        split_join(informative, components, "vertex")
    )
    assignments = split_join(components, full_name_matches, "component", "left")
    assignments = assignments.select(
        "vertex", F.coalesce("person", "component").alias("person")
    )
    cluster_keys = vertices.select(
        F.col("vertex").alias("person"),
        F.to_json(F.struct(*_MENTION_KEY)).alias("known_as"),
    )
    return vertices.join(
        split_join(assignments, cluster_keys, "person"), "vertex"
    ).select(*_MENTION_KEY, "abbreviated", "known_as")


def _filter_informative_features(
    features: DataFrame, mentions: DataFrame, paper_features: DataFrame
) -> DataFrame:
    """Keep features that recur within a short name and meet ``MIN_LIFT`` relative to their rate on other papers."""
    recurring = (
        features.groupBy("short", "kind", "clue")
        .agg(F.count("*").alias("together"))
        .where("together > 1")
    )
    feature_counts = paper_features.groupBy("clue").agg(F.count("*").alias("overall"))
    mention_counts = mentions.groupBy("short").agg(F.count("*").alias("bearers"))
    n_papers = paper_features.agg(F.count_distinct(*_PAPER_KEY)).scalar()
    expected_count = F.col("bearers") * (
        (F.col("overall") - F.col("together")) / n_papers
    )
    min_lift = F.map_from_arrays(F.lit(list(MIN_LIFT)), F.lit(list(MIN_LIFT.values())))[
        F.col("kind")
    ]
    feature_stats = split_join(
        split_join(recurring, feature_counts, "clue"), mention_counts, "short"
    )
    informative = feature_stats.where(
        F.col("together") - 1 >= min_lift * expected_count
    ).select("short", "clue")
    return split_join(features, informative, ["short", "clue"], "left_semi")


def _resolve_abbreviated_names(features: DataFrame) -> DataFrame:
    """Map each abbreviated-name ``component`` to the full-name component (``person``) with the most feature votes."""
    counts = features.groupBy("short", "clue", "abbreviated", "component").count()
    top_components = first_per_group(
        counts.where("NOT abbreviated"),
        ["short", "clue"],
        [F.desc("count"), "component"],
    )
    top_components = top_components.select(
        "short", "clue", F.col("component").alias("person")
    )
    votes = split_join(
        counts.where("abbreviated"), top_components, ["short", "clue"]
    ).groupBy("component", "person")
    return first_per_group(
        votes.count(), "component", [F.desc("count"), "person"]
    ).drop("count")


def _assign_person_identities(mentions: DataFrame) -> DataFrame:
    deduplicated = mentions.repartition(
        get_shuffle_partitions(mentions.sparkSession), "known_as"
    ).distinct()
    with_counts = deduplicated.withColumn(
        "rarity", -F.count("*").over(Window.partitionBy("known_as", "author"))
    )
    canonical_spelling = F.min(F.struct("abbreviated", "rarity", "author")).over(
        Window.partitionBy("known_as")
    )
    return with_counts.select(
        *_MENTION_KEY,
        F.md5("known_as").alias("person_id"),
        canonical_spelling["author"].alias("person_name"),
        _n_distinct("id", "known_as").alias("n_papers"),
    )
