"""Predict a paper's field of study from its title, keywords and venue.

The model is a table of weights for how far each feature (a term or venue) raises a field's probability above its prior.
Training is an aggregation and prediction is a join, so the model does not have to fit on one machine.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.papers import explode_paper_elements
from scholarspark.functions.text import normalize_text
from scholarspark.graph.numbering import restore_vertex_names, assign_vertex_ids
from scholarspark.models.terms import extract_terms
from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.totals import top_target_by_total_weight
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize, snapshot

# Smoothing pseudo-count: a feature that occurs in this many papers gets half weight.
PRIOR_PAPERS = 2

# Each feature-field co-occurrence count is reduced by this many standard deviations of the count expected
# by chance. Both weaker and stronger smoothing lower accuracy on held-out years.
DEVIATIONS = 1

# Weights are scaled by the field's prior raised to this power, since a broad field is the safer prediction.
BREADTH_PREFERENCE = 0.25


def predict_fields(records: DataFrame, holdout_year: int) -> DataFrame:
    """Return ``id, role, predicted_fos`` for papers outside the training set.

    The model is trained on labelled papers from before ``holdout_year``. Later labelled papers
    have the role ``test``, and papers without a field are ``unlabelled``. A paper with no
    informative features falls back to the most common field.
    """
    role = (
        F.when(F.count_if(F.array_size("fos") > 0) == 0, "unlabelled")
        .when(F.min("year") < holdout_year, "training")
        .otherwise("test")
    )
    is_training = F.col("role") == "training"
    roles = records.groupBy("id").agg(role.alias("role")).sortWithinPartitions("id")
    papers = snapshot(
        roles.withColumn("paper", F.monotonically_increasing_id()),
        training=F.count_if(is_training),
    )
    inference_papers = papers.rows.where(~is_training)
    if not papers.figures["training"]:
        return inference_papers.select(
            "id", "role", F.lit(None).cast("string").alias("predicted_fos")
        )

    features = materialize(
        _extract_features(records, papers.rows), partition_by=["role"]
    )
    labels = materialize(
        split_join(
            explode_paper_elements(records, "fos"), papers.rows.where(is_training), "id"
        ).drop("id")
    )
    fields = assign_vertex_ids(labels.groupBy("fos").count())
    most_common_field = fields.orderBy(F.desc("count"), "fos").first().fos

    indexed_labels = split_join(labels, fields, "fos").selectExpr(
        "paper", "vertex AS field", "count AS field_papers"
    )
    model = _fit_feature_weights(
        features.where(is_training).drop("role"),
        materialize(indexed_labels),
        papers.figures["training"],
    )
    inference_features = features.where(~is_training).selectExpr(
        "paper AS owner", "clue AS item"
    )
    top_fields = top_target_by_total_weight(
        inference_features, model.toDF("item", "target", "weight")
    ).toDF("paper", "fos")
    predicted = F.coalesce("fos", F.lit(most_common_field)).alias("predicted_fos")
    return inference_papers.join(
        restore_vertex_names(top_fields, "fos", fields.drop("count")), "paper", "left"
    ).select("id", "role", predicted)


def _extract_features(records: DataFrame, papers: DataFrame) -> DataFrame:
    """Return distinct ``paper, role, clue`` rows. Features are shuffled as one array per record, then exploded."""
    feature_arrays = records.select(
        "id",
        F.array_append(
            extract_terms(), F.concat(F.lit("venue:"), normalize_text("venue"))
        ).alias("clues"),
    )
    joined = feature_arrays.repartition(
        get_shuffle_partitions(records.sparkSession), "id"
    ).join(papers, "id")
    return (
        joined.select("id", "paper", "role", F.explode_outer("clues").alias("clue"))
        .dropna()
        .distinct()
        .drop("id")
    )


def _fit_feature_weights(
    features: DataFrame, labels: DataFrame, n_papers: int
) -> DataFrame:
    """Return ``clue, field, evidence``. Weights are integers scaled by 10**7, so their sums are order-independent."""
    pairs = tiled_join(features, labels, "paper")
    cooccurrences = pairs.groupBy("clue", "field", "field_papers").agg(
        F.count("*").alias("together")
    )
    feature_counts = features.groupBy("clue").agg(F.count("*").alias("seen"))
    prior = F.col("field_papers") / n_papers
    expected = F.col("seen") * prior
    noise = DEVIATIONS * F.sqrt(expected * (1 - prior))
    evidence = (F.col("together") - expected - noise) / (F.col("seen") + PRIOR_PAPERS)
    weight = (evidence * F.pow(prior, BREADTH_PREFERENCE)).cast("decimal(8, 7)")
    # A feature has at most one row per field, so this join has no hot keys.
    informative_pairs = cooccurrences.join(feature_counts, "clue").where(evidence > 0)
    return informative_pairs.select(
        "clue", "field", (weight * 10**7).cast("int").alias("evidence")
    )
