"""Plans that incrementally apply catalog updates to stored tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.defaults import DELIVERY_CUTOFFS
from scholarspark.jobs.catalog_updates import StoredAuthorGraph, StoredCatalog
from scholarspark.sources.outputs import resolve_output_folder
from scholarspark.sources.schemas import CATALOG
from scholarspark.sources.tables import read_raw, read_updates


def merge_catalog_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Store the catalog, merge its updates one batch at a time, and return the resulting papers.

    ``cutoffs`` are ISO timestamps with a UTC offset. Each marks the ``received_at`` at which a new batch starts.
    """
    stored_catalog = StoredCatalog(spark, resolve_output_folder(spark, output_dir))
    stored_catalog.load(read_raw(spark, data_dir, CATALOG))
    for start, end in pairwise(
        [None, *sorted(map(datetime.fromisoformat, cutoffs)), None]
    ):
        batch_df = read_updates(spark, data_dir)
        if start is not None:
            batch_df = batch_df.where(F.col("received_at") >= start)
        if end is not None:
            batch_df = batch_df.where(F.col("received_at") < end)
        stored_catalog.merge(batch_df)
    return stored_catalog.read().select(
        "id", "update_id", "title", "keywords", "n_citation", "venue", "year"
    )


def refresh_author_field_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the author graph by field, apply the catalog updates, and return the changed edges."""
    catalog = read_raw(spark, data_dir, CATALOG)
    stored_graph = StoredAuthorGraph(spark, resolve_output_folder(spark, output_dir))
    stored_graph.load(catalog)
    return stored_graph.refresh(
        catalog, read_updates(spark, data_dir), stored_graph.table.version + 1
    )
