"""Topic clustering of papers, using k-means with cosine distance on TF-IDF vectors."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.models.terms import extract_terms
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import snapshot

# Terms are hashed into this many dimensions, which bounds the size of the model and of each vector.
DIMENSIONS = 2**15

ITERATIONS = 20


def cluster_topics(records: DataFrame, n_topics: int, seed: int = 0) -> DataFrame:
    """Return ``id, topic`` with zero-based topics, learned only from the titles and keywords aggregated per id."""
    # Hash before aggregating to bound the set size, however many records share an id.
    term_hash = F.pmod(F.hash("term"), F.lit(4 * DIMENSIONS))
    papers = snapshot(
        records.select("id", F.explode_outer(extract_terms()).alias("term"))
        .groupBy("id")
        .agg(F.collect_set(term_hash).alias("terms"))
        # A tiny constant avoids zero vectors for papers that have no informative term.
        .withColumn("constant", F.lit(1e-3))
        .repartition(get_shuffle_partitions(records.sparkSession), "id")
        .sortWithinPartitions("id")
    )
    if papers.count < 2:
        return papers.rows.select("id", F.lit(0).alias("topic"))
    stages = [
        HashingTF(
            inputCol="terms", outputCol="counts", numFeatures=DIMENSIONS, binary=True
        ),
        IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
        VectorAssembler(inputCols=["weights", "constant"], outputCol="vector"),
        Normalizer(inputCol="vector", outputCol="features"),
        KMeans(
            k=n_topics,
            distanceMeasure="cosine",
            maxIter=ITERATIONS,
            seed=seed,
            predictionCol="topic",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(papers.rows)
        .transform(papers.rows)
        .select("id", "topic")
    )
