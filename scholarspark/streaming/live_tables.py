"""Streaming aggregations that are incrementally upserted into stored tables.

Structured Streaming does not support distinct counts, so each aggregation deduplicates in a separate
branch, unions the branches and aggregates once. The state holds one small entry per distinct value,
partitioned by that value, so hot keys do not create large entries. Each function also accepts a
batch DataFrame.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scholarspark.corpus.records import explode_lists, flat_row_count
from scholarspark.functions.records import fingerprint, utc_date
from scholarspark.jobs.catalog_updates import update_order
from scholarspark.operators.pairs import explode_pairs
from scholarspark.sources.versioned_table import VersionedTable
from scholarspark.streaming.repeats import (
    deduplicate_stream,
    deduplicate_within_batches,
)
from scholarspark.streaming.running import AVAILABLE_NOW, RunOptions, start

LATE_AFTER_HOURS = 24


def year_field_counts(records: DataFrame) -> DataFrame:
    """Return ``year, fos, n_papers, n_rows``, matching the output of ``count_papers``."""
    weighted = records.select(
        "record_key", "year", "fos", flat_row_count("fos").alias("n_rows")
    )
    row_counts = explode_lists(deduplicate_stream(weighted, "record_key"), "fos").drop(
        "record_key"
    )
    distinct_papers = deduplicate_stream(
        explode_lists(records, "fos").select("year", "fos", "id"), "year", "fos", "id"
    )
    return (
        row_counts.unionByName(distinct_papers, allowMissingColumns=True)
        .groupBy("year", "fos")
        .agg(F.count("id").alias("n_papers"), F.sum("n_rows").alias("n_rows"))
    )


def coauthor_links(records: DataFrame) -> DataFrame:
    """Return ``src, dst, n_papers, first_year, last_year`` for each pair of author names on the same record."""
    columns = ("id", "year", "authors")
    bylines = deduplicate_within_batches(
        records.select(*columns, fingerprint(columns).alias("byline")), "byline"
    )
    pairs = explode_pairs(bylines.drop("byline"), "authors")
    return (
        pairs.drop("year")
        .dropDuplicates()
        .unionByName(pairs.drop("id"), allowMissingColumns=True)
        .groupBy("src", "dst")
        .agg(
            F.count("id").alias("n_papers"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def current_records(updates: DataFrame) -> DataFrame:
    """Return all columns of the latest update for each id, plus ``n_updates`` and ``citation_gain``.

    ``citation_gain`` is the latest reported citation count minus the earliest.
    """
    citation_order = F.when(
        ~F.col("withdrawn") & F.col("n_citation").isNotNull(), update_order()
    )
    citation_gain = F.max_by("n_citation", citation_order) - F.min_by(
        "n_citation", citation_order
    )
    return (
        deduplicate_stream(updates.where(F.col("id").isNotNull()), "update_id")
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*updates.columns), update_order()).alias("latest"),
            F.count("*").alias("n_updates"),
            citation_gain.alias("citation_gain"),
        )
        .select("latest.*", "n_updates", "citation_gain")
    )


def daily_changes(updates: DataFrame) -> DataFrame:
    """Count updates, distinct papers, withdrawals and late arrivals per UTC change date."""
    delay_micros = F.unix_micros("received_at") - F.unix_micros("changed_at")
    dated_updates = updates.select(
        utc_date("changed_at").alias("change_date"),
        "update_id",
        "id",
        "withdrawn",
        (delay_micros > LATE_AFTER_HOURS * 3_600 * 1_000_000).alias("late"),
    )
    distinct_papers = deduplicate_stream(
        dated_updates.select("change_date", "id"), "change_date", "id"
    )
    return (
        deduplicate_stream(dated_updates.drop("id"), "update_id")
        .unionByName(distinct_papers, allowMissingColumns=True)
        .groupBy("change_date")
        .agg(
            F.count("update_id").alias("n_updates"),
            F.count("id").alias("n_papers"),
            F.count_if("withdrawn").alias("n_withdrawn"),
            F.count_if("late").alias("n_late"),
        )
    )


@dataclass(frozen=True)
class LiveTable:
    """A streaming aggregation and the key columns used to upsert its rows."""

    summarize: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]

    def start(
        self, stream: DataFrame, output_dir: str, options: RunOptions = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Upsert the rows changed by each micro-batch into ``<output_dir>/table``.

        The batch id is used as the table version, so replaying a batch after a restart is idempotent.
        """
        table = self._table(stream.sparkSession, output_dir)
        writer = (
            self.summarize(stream)
            .writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: table.upsert(batch_df, version=batch_id)
            )
        )
        return start(stream.sparkSession, writer, f"{output_dir}/checkpoint", options)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table(spark, output_dir).read()

    def _table(self, spark: SparkSession, output_dir: str) -> VersionedTable:
        return VersionedTable(spark, f"{output_dir}/table", self.keys)


YEAR_FIELD_COUNTS = LiveTable(year_field_counts, ("year", "fos"))
COAUTHOR_LINKS = LiveTable(coauthor_links, ("src", "dst"))
CURRENT_RECORDS = LiveTable(current_records, ("id",))
DAILY_CHANGES = LiveTable(daily_changes, ("change_date",))

# Live tables by name, grouped by input stream: records or catalog updates.
RECORD_TABLES = {
    "year_field_counts": YEAR_FIELD_COUNTS,
    "coauthor_links": COAUTHOR_LINKS,
}
UPDATE_TABLES = {"current_records": CURRENT_RECORDS, "daily_changes": DAILY_CHANGES}
