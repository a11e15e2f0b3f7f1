"""Audit the rows removed during cleaning: exact duplicates and incomplete rows."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.records import union_sources, is_complete, missing_columns
from scholarspark.functions.records import fingerprint
from scholarspark.sources.outputs import SaveMode, save_outputs
from scholarspark.sources.schemas import Source
from scholarspark.sources.tables import read_raw


def deduplicate_sources(
    raw: Mapping[Source, DataFrame], data_dir: str, mode: SaveMode = "error"
) -> DataFrame:
    """Write each source's distinct rows to a new data directory and return a report of duplicate ids.

    ``n_kept`` above 1 means that an id still has conflicting rows. Rows with a null id form one group.
    """
    spark = next(iter(raw.values())).sparkSession
    save_outputs(
        spark,
        data_dir,
        {f"{source.table}.parquet": raw[source].distinct for source in raw},
        mode,
    )

    def tag_ids(source: Source) -> DataFrame:
        retained_ids = read_raw(spark, data_dir, source).select(
            "id", F.lit(True).alias("kept")
        )
        return raw[source].select("id", F.lit(False).alias("kept")).union(retained_ids)

    return (
        union_sources({source: tag_ids(source) for source in raw})
        .groupBy("source", "id")
        .agg(
            F.count_if(~F.col("kept")).alias("n_rows"),
            F.count_if("kept").alias("n_kept"),
        )
        .where(F.col("n_rows") > 1)
        .withColumn("n_removed", F.col("n_rows") - F.col("n_kept"))
    )


def quarantine_incomplete(
    raw: Mapping[Source, DataFrame], output_dir: str, mode: SaveMode = "error"
) -> DataFrame:
    """Quarantine incomplete rows and count each source's distinct rows by their missing columns.

    Incomplete rows are written with all columns to ``<source>_rejected.parquet``. In the returned
    counts, ``missing`` is empty for complete rows.
    """

    def get_rejected_rows(source: Source) -> DataFrame:
        incomplete_df = raw[source].where(~is_complete(source)).distinct()
        return incomplete_df.withColumn("missing", missing_columns(source))

    def check_completeness(source: Source) -> DataFrame:
        df = raw[source]
        return df.select(
            missing_columns(source).alias("missing"),
            fingerprint(df.columns).alias("key"),
        )

    spark = next(iter(raw.values())).sparkSession
    builders = {
        f"{source.name}_rejected.parquet": partial(get_rejected_rows, source)
        for source in raw
    }
    save_outputs(spark, output_dir, builders, mode)
    return (
        union_sources({source: check_completeness(source) for source in raw})
        .groupBy("source", "missing")
        .agg(F.count_distinct("key").alias("n_records"))
    )
