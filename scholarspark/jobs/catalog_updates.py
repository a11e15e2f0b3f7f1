"""Merge batches of inserted, updated and withdrawn records into existing tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.analytics.graphs import AUTHOR_FIELD, build_graph
from scholarspark.corpus.records import clean
from scholarspark.operators.joins import split_join
from scholarspark.sources.schemas import CATALOG
from scholarspark.sources.scratch import materialize, snapshot
from scholarspark.sources.versioned_table import VersionedTable


def update_order() -> Column:
    """Return the sort key for an id's updates: event time, then update id. Arrival time is ignored."""
    return F.struct("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each id, dropping updates with a null id."""
    latest = F.max_by(F.struct(*updates.columns), update_order()).alias("latest")
    return (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select("latest.*")
    )


class StoredCatalog:
    """The catalog table with all its columns, maintained by merging batches of updates.

    The latest update is stored for each id, with withdrawals kept as tombstones. Batches can therefore
    arrive out of order or be replayed, and a late-arriving change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = VersionedTable(spark, table_dir, ["id"])

    def load(self, catalog: DataFrame) -> None:
        """Overwrite the table with the distinct raw rows that have a non-null id."""
        default_metadata = {
            "update_id": F.lit(None).cast("long"),
            "changed_at": F.lit(None).cast("timestamp"),
            "withdrawn": F.lit(False),
        }
        self.table.replace(
            catalog.where(F.col("id").isNotNull())
            .distinct()
            .withColumns(default_metadata)
        )

    def merge(self, updates: DataFrame) -> DataFrame:
        """Upsert or soft-delete each id that has a newer update, and return the applied updates.

        Nothing is written if the batch contains no newer updates.
        """
        previously_updated = self.table.read().where(F.col("update_id").isNotNull())
        applied = previously_updated.select("id", update_order().alias("applied"))
        incoming = get_latest_updates(updates).join(applied, "id", "left")
        newer_updates = incoming.where(
            F.isnull("applied") | (update_order() > F.col("applied"))
        )
        changes = snapshot(newer_updates.drop("applied"))
        if changes.count:
            self.table.upsert(changes.rows.select(*previously_updated.columns))
        return changes.rows

    def read(self) -> DataFrame:
        """Return the active raw rows, with the ``update_id`` and ``changed_at`` of their latest update, if any."""
        return self.table.read().where(~F.col("withdrawn")).drop("withdrawn")


class StoredAuthorGraph:
    """The edge table of the author graph by field, maintained incrementally."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = VersionedTable(spark, table_dir, AUTHOR_FIELD.edge_key)

    def load(self, catalog: DataFrame) -> None:
        """Overwrite the table with edges built from the raw catalog rows."""
        self.table.replace(self._edges(catalog))

    def refresh(
        self, catalog: DataFrame, updates: DataFrame, version: int
    ) -> DataFrame:
        """Apply ``updates`` and return the edges whose paper count changed, with old and new counts.

        The result is stored as ``version``, and ``catalog`` must hold the raw rows that the previous
        version reflects, so the call is idempotent. Edge counts are sums over papers, so it is
        enough to subtract the updated papers' old contributions and add their new ones.
        """
        edge_key = AUTHOR_FIELD.edge_key
        latest_updates = materialize(get_latest_updates(updates))
        old_edges = self._edges(
            split_join(catalog, latest_updates.select("id"), "id", "left_semi")
        )
        new_edges = self._edges(latest_updates.where(~F.col("withdrawn")))
        deltas = materialize(
            new_edges.union(
                old_edges.selectExpr(*edge_key, "-n_papers", "-multiplicity")
            )
            .groupBy(*edge_key)
            .agg(
                F.sum("n_papers").alias("more_papers"),
                F.sum("multiplicity").alias("more_links"),
            )
            .where("more_papers <> 0 OR more_links <> 0")
        )
        # Unlike the outer join, a semi join lets Spark broadcast small deltas and avoid shuffling the stored edges.
        # Large deltas do force a shuffle, which co-locates each (src, dst) pair's edges so they compress well.
        affected_edges = self.table.read(as_of=version - 1).join(
            deltas, ["src", "dst"], "left_semi"
        )
        updated_edges = materialize(
            deltas.join(affected_edges, edge_key, "left").selectExpr(
                *edge_key,
                "coalesce(n_papers, 0) AS old_papers",
                "coalesce(n_papers, 0) + more_papers AS n_papers",
                "coalesce(multiplicity, 0) + more_links AS multiplicity",
            )
        )
        self.table.upsert(
            updated_edges.drop("old_papers"),
            delete=F.col("n_papers") == 0,
            version=version,
        )
        count_changes = updated_edges.where("old_papers <> n_papers")
        return count_changes.selectExpr(
            *edge_key, "old_papers", "n_papers AS new_papers"
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _edges(catalog: DataFrame) -> DataFrame:
        return build_graph(clean(catalog, CATALOG), AUTHOR_FIELD).edges
