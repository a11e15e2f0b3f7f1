"""Link harvest papers to their catalog records despite differences in metadata.

Rows are reduced to normalized match attributes, candidate pairs are generated by blocking, and a
logistic regression trained on labelled pairs scores them. Neither id nor doi is used as a feature,
so the doi can independently validate the result.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.functions.records import fingerprint
from scholarspark.functions.text import (
    containment,
    family_name,
    normalize_text,
    normalize_name,
    trigrams,
    tokenize_words,
)
from scholarspark.operators.blocking import blocking_keys, generate_candidate_pairs
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.ranking import first_per_group
from scholarspark.sources.scratch import materialize

# Weight of the prior, in labelled pairs. It assumes most comparisons agree for a match and only half for a non-match.
PRIOR_LABELS = 4

REGULARIZATION = 0.005

# Length of the MinHash signature over title trigrams used in the blocking keys.
TITLE_HASHES = 12

# A title with this many letters is specific enough to be a blocking key on its own, unlike "Editorial".
MIN_SPECIFIC_TITLE_LENGTH = 24

_MATCH_ATTRIBUTES = (
    "title",
    "families",
    "keywords",
    "venue",
    "year",
    "page_start",
    "page_end",
)


def link_papers(
    catalog: DataFrame, harvest: DataFrame, labels: DataFrame, min_score: float
) -> DataFrame:
    """Return ``harvest_id, catalog_id, score`` for every harvest paper, given both sources' conformed rows.

    ``catalog_id`` and ``score`` are null unless the best candidate's match probability is at least ``min_score``.
    """
    catalog = _extract_match_attributes(catalog)
    harvest = _extract_match_attributes(harvest)
    score = _fit_match_scorer(_build_labelled_pairs(labels, catalog, harvest))

    # Papers with identical match attributes are indistinguishable, so deduplicate before comparing.
    distinct_catalog = _with_blocking_keys(
        catalog.groupBy("row", *_MATCH_ATTRIBUTES).agg(F.min("id").alias("id"))
    )
    distinct_harvest = _with_blocking_keys(harvest.drop("id").distinct())
    sides = (
        df.selectExpr("number AS row", "blocks")
        for df in (distinct_harvest, distinct_catalog)
    )
    pairs = generate_candidate_pairs(*sides)
    pairs = split_join(
        pairs,
        distinct_harvest.drop("blocks").selectExpr("number AS left", "struct(*) AS h"),
        "left",
    )
    pairs = split_join(
        pairs,
        distinct_catalog.drop("blocks").selectExpr("number AS right", "struct(*) AS c"),
        "right",
    )
    scored = materialize(
        pairs.withColumn("evidence", F.array(*_comparison_features())).select(
            "h.row", F.col("c.id").alias("catalog_id"), score.alias("score")
        )
    )

    order = [F.desc_nulls_last("score"), "catalog_id"]
    best_per_fingerprint = first_per_group(
        scored.where(F.col("score") >= min_score), "row", order
    )
    matches = split_join(
        harvest.selectExpr("row", "id AS harvest_id"),
        best_per_fingerprint,
        "row",
        "left",
    )
    return first_per_group(matches, "harvest_id", order).select(
        "harvest_id", "catalog_id", "score"
    )


def _extract_match_attributes(df: DataFrame) -> DataFrame:
    """Return each row's id and normalized match attributes, with a fingerprint of the attributes as ``row``."""
    family_names = F.transform(
        "authors", lambda name: family_name(normalize_name(name))
    )
    text_cols = ("title", "venue", "page_start", "page_end")
    attributes = df.select(
        "id",
        "year",
        F.array_distinct(F.array_remove(family_names, "")).alias("families"),
        F.array_distinct(tokenize_words(F.concat_ws(" ", "keywords"))).alias(
            "keywords"
        ),
        *(normalize_text(name).alias(name) for name in text_cols),
    ).replace("", None, subset=list(text_cols))
    return materialize(attributes.withColumn("row", fingerprint(_MATCH_ATTRIBUTES)))


def _with_blocking_keys(attributes: DataFrame) -> DataFrame:
    """Materialize the rows with their blocking keys (``blocks``) and a compact surrogate key (``number``).

    Each blocking key combines enough attributes to stay selective as the corpus grows, and there are
    enough keys to tolerate a typo, a missing author, a different year or a completely different title.
    Two titles agree on a given MinHash value with probability equal to their trigram Jaccard similarity.
    """

    def compute_minhash(seed: int) -> Column:
        return F.array_min(F.transform("grams", lambda gram: F.hash(F.lit(seed), gram)))

    def get_lsh_band(*positions: int) -> list[Column]:
        return [F.col("least")[position % TITLE_HASHES] for position in positions]

    first_author = F.get("families", 0)
    year = F.col("year")
    compact_title = F.replace("title", F.lit(" "))
    # Consecutive years always share either the floor bucket or the ceiling bucket.
    year_buckets = F.floor(year / 2), F.ceil(year / 2)
    wide_bands = [
        get_lsh_band(*range(start, start + 5)) for start in range(0, TITLE_HASHES, 3)
    ]
    rules = [
        [F.when(F.length(compact_title) >= MIN_SPECIFIC_TITLE_LENGTH, compact_title)],
        [first_author, year, F.col("page_start"), F.col("page_end")],
        [F.col("venue"), year, F.col("page_start"), F.col("page_end")],
        *(
            [first_author, year_buckets[i % 2], *get_lsh_band(i, i + 1, i + 3)]
            for i in range(TITLE_HASHES)
        ),
        *(
            [author, *band]
            for author in (first_author, F.array_min("families"))
            for band in wide_bands
        ),
    ]
    attributes = attributes.sortWithinPartitions("row").withColumn(
        "number", F.monotonically_increasing_id()
    )
    with_signatures = attributes.withColumn("grams", trigrams("title"))
    with_signatures = with_signatures.withColumn(
        "least", F.array(*map(compute_minhash, range(TITLE_HASHES)))
    )
    return materialize(
        with_signatures.select(
            *attributes.columns, blocking_keys(rules).alias("blocks")
        )
    )


def _comparison_features() -> list[Column]:
    """Return similarity features for structs ``h`` and ``c``, from -1 (disagree) to 1 (agree), or 0 if unknown."""
    title_trigrams = trigrams("h.title"), trigrams("c.title")
    length_ratio = F.length("h.title") / F.length("c.title")
    similarities = [
        containment(*title_trigrams),
        F.least(length_ratio, 1 / length_ratio),
        containment("h.families", "c.families"),
        containment("h.keywords", "c.keywords"),
        containment(trigrams("h.venue"), trigrams("c.venue")),
        F.expr("abs(double(h.year) - c.year) <= 1"),
        *(
            F.expr(f"h.{name} = c.{name}")
            for name in ("title", "year", "page_start", "page_end")
        ),
    ]
    return [
        F.coalesce(2 * similarity.cast("double") - 1, F.lit(0.0))
        for similarity in similarities
    ]


def _build_labelled_pairs(
    labels: DataFrame, catalog: DataFrame, harvest: DataFrame
) -> DataFrame:
    """Return ``label, weight, evidence`` training examples, labelled by majority vote with ties dropped.

    Each pair expands to the cross product of the two papers' distinct attribute rows, with weights summing to 1.
    """
    match_share = F.avg(F.col("same_paper").cast("double")).alias("share")
    pairs = materialize(
        labels.groupBy("catalog_id", "harvest_id")
        .agg(match_share)
        .where(F.col("share") != 0.5)
    )
    for attributes, key, side in (
        (catalog, "catalog_id", "c"),
        (harvest, "harvest_id", "h"),
    ):
        labelled = materialize(
            split_join(
                attributes, pairs.selectExpr(f"{key} AS id"), "id", "left_semi"
            ).distinct()
        )
        with_counts = split_join(labelled, labelled.groupBy("id").count(), "id")
        pairs = materialize(
            tiled_join(
                pairs,
                with_counts.selectExpr(f"id AS {key}", f"struct(*) AS {side}"),
                key,
            )
        )
    features = F.array(*_comparison_features()).alias("evidence")
    return pairs.select(
        F.expr("double(share > 0.5) AS label"),
        F.expr("1 / c.count / h.count AS weight"),
        features,
    )


def _build_prior_examples(spark: SparkSession) -> DataFrame:
    """Build synthetic examples for the prior: matches disagree on one feature, and non-matches on half of them."""
    n_features = len(_comparison_features())
    examples = spark.range(0, n_features, 1, 1).select(
        "id", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")
    )
    n_conflicts = F.when(F.col("label") == 1, 1).otherwise(n_features // 2)
    features = F.array(
        *(
            F.when((F.col("id") + i) % n_features < n_conflicts, -1.0).otherwise(1.0)
            for i in range(n_features)
        )
    )
    return examples.select(
        "label",
        F.lit(PRIOR_LABELS / (2 * n_features)).alias("weight"),
        features.alias("evidence"),
    )


def _fit_match_scorer(labelled_pairs: DataFrame) -> Column:
    """Fit a logistic regression and return the match probability as an expression over ``evidence``.

    The prior examples keep the fit well defined even with no labels or only one class.
    """
    examples = materialize(
        labelled_pairs.unionByName(_build_prior_examples(labelled_pairs.sparkSession))
    )
    estimator = LogisticRegression(
        regParam=REGULARIZATION, standardization=False, weightCol="weight", tol=1e-4
    )
    model = estimator.fit(examples.withColumn("features", array_to_vector("evidence")))
    terms = F.zip_with(
        "evidence",
        F.lit(model.coefficients.tolist()),
        lambda value, weight: value * weight,
    )
    return 1 / (
        1
        + F.exp(
            -F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
        )
    )
