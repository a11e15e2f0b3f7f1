"""Recommend new co-authors and venues for each author.

Both recommenders use two-hop paths: from the author to an intermediate vertex, such as a co-author
or a field, and then to a candidate. A candidate's score is the probability of its most likely path.
Every author is also linked to a corpus-wide vertex, so popular candidates serve as a fallback.

Co-authors with the same primary team (``home``) are not paired explicitly. Paths go through a team
vertex instead, which keeps its members' strongest edge to each target outside the team.

Because there are many paths, they are computed on integer IDs, assigned in name order.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.corpus.papers import count_papers_per_group
from scholarspark.corpus.records import explode_lists
from scholarspark.functions.records import fingerprint
from scholarspark.graph.numbering import restore_vertex_names, assign_vertex_ids
from scholarspark.operators.homes import PrimaryTeamNetwork, cross_team_pairs
from scholarspark.operators.joins import split_join
from scholarspark.operators.paths import top_k_two_hop_targets
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize

# A co-authored paper's weight is multiplied by this factor for each year of age.
YEARLY_DECAY = 0.9

# Pseudo-count added to the denominator when normalizing, so that a single paper is weak evidence.
PRIOR_PAPERS = 3

# Weight of an author's edge to the corpus-wide venues, relative to 1 for all co-authors combined.
CORPUS_WEIGHT = 0.5

# As a fallback candidate, the most active author scores the same as a path with this probability.
FALLBACK_STRENGTH = 0.003

_PATH_TYPES = ("author", "residents", "home", "field")
_CORPUS_ID = -1


def suggest_coauthors(records: DataFrame, before_year: int, top_k: int) -> DataFrame:
    """Return ``author, position, suggested``, among authors who had co-authors before ``before_year``."""
    history = records.where(F.col("year") < before_year)
    author_ids = _assign_ids(history, "author")
    authors, edges = _build_coauthor_network(history, author_ids, before_year)
    with_teammates = authors.where("mate_share > 0")
    first_hop = _union_all(
        edges.select("src", "src_home", _encode_via_id("author", "dst"), "share"),
        _keep_max_share(
            edges.select(
                "src", "src_home", _encode_via_id("residents", "dst_home"), "share"
            )
        ),
        with_teammates.select(
            "author", "home", _encode_via_id("home", "home"), "mate_share"
        ),
        authors.select("author", "home", F.lit(_CORPUS_ID), F.lit(FALLBACK_STRENGTH)),
    ).toDF("owner", "owner_home", "via", "strength")
    second_hop = _union_all(
        edges.select(_encode_via_id("author", "src"), "dst", "dst_home", "share"),
        with_teammates.select(
            _encode_via_id("residents", "home"), "author", "home", "mate_share"
        ),
        _keep_max_share(
            edges.select(_encode_via_id("home", "src_home"), "dst", "dst_home", "share")
        ),
        authors.select(
            F.lit(_CORPUS_ID),
            "author",
            "home",
            F.col("activity") / authors.agg(F.max("activity")).scalar(),
        ),
    ).toDF("via", "target", "target_home", "strength")

    def exclude_known(candidates: DataFrame) -> DataFrame:
        return _exclude_known_pairs(
            candidates.where("owner_home <> target_home"), edges.select("src", "dst")
        )

    suggestions = top_k_two_hop_targets(
        first_hop, second_hop, _CORPUS_ID, exclude_known, top_k
    )
    return _named(suggestions, author_ids, author_ids).toDF(
        "author", "position", "suggested"
    )


def suggest_venues(records: DataFrame, before_year: int, top_k: int) -> DataFrame:
    """Return ``author, position, venue``, based on the past venues of each author's co-authors and fields."""
    history = records.where(F.col("year") < before_year)
    id_lookups = {
        column: _assign_ids(history, column) for column in ("author", "venue", "fos")
    }

    def compute_shares(src: str, dst: str, prior: float = 0) -> DataFrame:
        counts = count_papers_per_group(
            history.repartition(get_shuffle_partitions(history.sparkSession), "id"),
            src,
            dst,
        )
        for endpoint in (dst, src):
            counts = (
                split_join(counts, id_lookups[endpoint], endpoint)
                .drop(endpoint)
                .withColumnRenamed("vertex", endpoint)
            )
        return _normalize_weights(counts.select(src, dst, "n_papers"), prior)

    authors, edges = _build_coauthor_network(history, id_lookups["author"], before_year)
    with_teammates = authors.where("mate_share > 0")
    venue_shares = materialize(
        compute_shares("author", "venue", PRIOR_PAPERS).toDF("author", "venue", "share")
    )
    first_hop = _union_all(
        edges.select("src", _encode_via_id("author", "dst"), "share"),
        with_teammates.select("author", _encode_via_id("home", "home"), "mate_share"),
        compute_shares("author", "fos").select(
            "src", _encode_via_id("field", "dst"), "share"
        ),
        venue_shares.select(
            "author", F.lit(_CORPUS_ID), F.lit(CORPUS_WEIGHT)
        ).distinct(),
    ).toDF("owner", "via", "strength")
    second_hop = _union_all(
        venue_shares.select(_encode_via_id("author", "author"), "venue", "share"),
        _keep_max_share(
            split_join(venue_shares, with_teammates, "author").select(
                _encode_via_id("home", "home"), "venue", "share"
            )
        ),
        compute_shares("fos", "venue", PRIOR_PAPERS).select(
            _encode_via_id("field", "src"), "dst", "share"
        ),
        _normalize_weights(
            venue_shares.groupBy("venue")
            .count()
            .select(F.lit(_CORPUS_ID), "venue", "count"),
            PRIOR_PAPERS,
        ),
    ).toDF("via", "target", "strength")

    def exclude_known(candidates: DataFrame) -> DataFrame:
        return _exclude_known_pairs(candidates, venue_shares.select("author", "venue"))

    suggestions = top_k_two_hop_targets(
        first_hop, second_hop, _CORPUS_ID, exclude_known, top_k
    )
    return _named(suggestions, id_lookups["author"], id_lookups["venue"]).toDF(
        "author", "position", "venue"
    )


def _assign_ids(history: DataFrame, column: str) -> DataFrame:
    return assign_vertex_ids(explode_lists(history, column).select(column))


def _build_coauthor_network(
    history: DataFrame, author_ids: DataFrame, before_year: int
) -> tuple[DataFrame, DataFrame]:
    """Build the co-author graph, weighted by each co-author's share of an author's joint work.

    Returns vertices ``author, home, activity, mate_share``, the last being the mean share within the
    primary team, and edges ``src, src_home, dst, dst_home, share`` for all other co-authors.
    """
    network = PrimaryTeamNetwork(
        _build_team_memberships(history, author_ids, before_year)
    )
    memberships = network.seats.withColumn(
        "count", F.count("*").over(Window.partitionBy("team", "home"))
    )
    n_teammates = F.max("count") - 1
    total_weight = F.sum(F.col("weight") * (F.col("team_size") - 1))
    authors = materialize(
        memberships.groupBy(F.col("vertex").alias("author"), "home").agg(
            F.sum("weight").alias("activity"),
            total_weight.alias("total"),
            F.try_divide(
                F.sum(F.col("weight") * (F.col("count") - 1)) / total_weight,
                n_teammates,
            ).alias("mate_share"),
        )
    )
    both_directions = F.expr(
        "stack(2, vertex_a, home_a, vertex_b, home_b, vertex_b, home_b, vertex_a, home_a)"
    )
    edge_key = ["src", "src_home", "dst", "dst_home"]
    pairs = cross_team_pairs(network.seats.drop("team_size"), "team").select(
        both_directions.alias(*edge_key), "weight_a"
    )
    weights = pairs.groupBy(*edge_key).agg(F.sum("weight_a").alias("weight"))
    edges = split_join(weights, authors.selectExpr("author AS src", "total"), "src")
    return authors, materialize(edges.selectExpr(*edge_key, "weight / total AS share"))


def _build_team_memberships(
    history: DataFrame, author_ids: DataFrame, before_year: int
) -> DataFrame:
    """Treat each paper's authors as a team with an edge ``weight``. Recent papers and small teams weigh more."""
    team_size = F.size("authors")
    age = before_year - 1.0 - F.col("year")
    author_lists = history.select(
        "id", "year", F.sort_array(F.array_distinct("authors")).alias("authors")
    ).where(team_size > 1)
    teams = assign_vertex_ids(
        author_lists.select(
            F.base64(fingerprint(author_lists.columns)).alias("digest"),
            "year",
            "authors",
        )
    )
    # Integer sums do not depend on order, which keeps tie-breaking deterministic across runs.
    weight = F.floor(1e6 * F.pow(YEARLY_DECAY, age) / F.sqrt(team_size)) + 1
    memberships = teams.select("vertex", team_size, weight, F.explode("authors")).toDF(
        "team", "team_size", "weight", "author"
    )
    return split_join(memberships, author_ids, "author").drop("author")


def _normalize_weights(weights: DataFrame, prior: float = 0) -> DataFrame:
    """Normalize (source, target, weight) rows per source, returning ``src, dst, share``."""
    weights = materialize(weights.toDF("src", "dst", "weight"))
    totals = weights.groupBy("src").agg((F.sum("weight") + prior).alias("total"))
    return split_join(weights, totals, "src").selectExpr(
        "src", "dst", "weight / total AS share"
    )


def _keep_max_share(edges: DataFrame) -> DataFrame:
    return edges.groupBy(*edges.drop("share").columns).agg(F.max("share"))


def _encode_via_id(path_type: str, id_col: str) -> Column:
    return (F.col(id_col) * len(_PATH_TYPES) + _PATH_TYPES.index(path_type)).alias(
        "via"
    )


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _exclude_known_pairs(candidates: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Return the best score of each pair not in ``known_pairs``. Downstream ranking reuses the shuffle by owner."""
    pair_key = ["owner", "target"]
    combined = candidates.select(*pair_key, "score").unionByName(
        known_pairs.toDF(*pair_key), allowMissingColumns=True
    )
    grouped = combined.repartition(
        get_shuffle_partitions(combined.sparkSession), "owner"
    ).groupBy(*pair_key)
    return grouped.agg(
        F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
    ).where("is_new")


def _named(
    suggestions: DataFrame, owner_ids: DataFrame, target_ids: DataFrame
) -> DataFrame:
    return restore_vertex_names(
        restore_vertex_names(
            suggestions.select("owner", "position", "target"), "target", target_ids
        ),
        "owner",
        owner_ids,
    )
