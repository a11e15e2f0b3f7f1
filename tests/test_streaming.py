"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from scholarspark.corpus.records import clean, unify
from scholarspark.sources.json_lines import stream_lines
from scholarspark.sources.landing import stream_rows
from scholarspark.sources.schemas import CATALOG, HARVEST, SOURCES, UPDATE_SCHEMA
from scholarspark.sources.versioned_table import VersionedTable
from scholarspark.streaming import ingest, live_tables
from tests.comparing import assert_same_rows
from tests.corpora import (
    CS,
    START,
    as_harvest,
    as_json,
    catalog_row,
    make_raw_df,
    update_row,
    write_lines,
)

FIRST_PAPER = catalog_row("a", ["Ann", "Bob", "Ann"])
PAPER_BATCHES = [
    [
        FIRST_PAPER,
        catalog_row("b", ["Bob", "Cy"], year=2016),
        catalog_row("incomplete", lang=None),
    ],
    [FIRST_PAPER, catalog_row("a", year=2014), catalog_row("c", ["Bob", "Ann", None])],
]

LATEST_UPDATE = update_row(1, 3, catalog_row("a", n_citation=9))
UPDATE_BATCHES = [
    [
        LATEST_UPDATE,
        update_row(5, 2, catalog_row("b"), withdrawn=True),
        update_row(6, 2, catalog_row(None)),
    ],
    [
        LATEST_UPDATE,
        update_row(2, 1, catalog_row("a", n_citation=4), 900),
        update_row(3, 2, catalog_row("b"), 24),
    ],
]


def ingest_batch(spark, live_table, rows, base_dir) -> None:
    """Append rows to the landing directory and run the job from its checkpoint until all input is processed."""
    schema = (
        UPDATE_SCHEMA
        if live_table in live_tables.UPDATE_TABLES.values()
        else CATALOG.schema
    )
    make_raw_df(spark, rows, schema).write.mode("append").parquet(f"{base_dir}/landing")
    stream = stream_rows(spark, f"{base_dir}/landing", schema)
    live_table.start(
        stream if schema is UPDATE_SCHEMA else clean(stream, CATALOG), str(base_dir)
    ).awaitTermination()


def replay_batches(spark, live_table, batches, base_dir):
    for rows in batches:
        ingest_batch(spark, live_table, rows, base_dir)
    return live_table.read(spark, str(base_dir))


def test_counts_ignore_duplicates_after_restart(spark, tmp_path):
    counts = replay_batches(
        spark, live_tables.YEAR_FIELD_COUNTS, PAPER_BATCHES, tmp_path
    )
    assert_same_rows(counts, [(2014, CS, 1, 4), (2015, CS, 2, 10), (2016, CS, 1, 4)])


def test_both_sources_stream_into_one_counts_table(spark, tmp_path):
    for rows in PAPER_BATCHES:
        for source, batch in ((CATALOG, rows), (HARVEST, map(as_harvest, rows[:2]))):
            make_raw_df(spark, batch, source.schema).write.mode("append").parquet(
                str(tmp_path / source.name)
            )
        streams = {
            source: stream_rows(spark, tmp_path / source.name, source.schema)
            for source in SOURCES
        }
        live_tables.YEAR_FIELD_COUNTS.start(
            unify(streams), str(tmp_path)
        ).awaitTermination()
    expected_catalog = [(2014, CS, 1, 4), (2015, CS, 2, 10), (2016, CS, 1, 4)]
    expected_harvest = [(2014, None, 1, 4), (2015, None, 1, 6), (2016, None, 1, 4)]
    assert_same_rows(
        live_tables.YEAR_FIELD_COUNTS.read(spark, str(tmp_path)),
        expected_catalog + expected_harvest,
    )


def test_revision_updates_link_years_without_changing_paper_count(spark, tmp_path):
    links = replay_batches(spark, live_tables.COAUTHOR_LINKS, PAPER_BATCHES, tmp_path)
    assert_same_rows(
        links, [("Ann", "Bob", 2, 2014, 2015), ("Bob", "Cy", 1, 2016, 2016)]
    )


def test_late_update_is_counted_but_does_not_overwrite_latest_record(spark, tmp_path):
    current = replay_batches(
        spark, live_tables.CURRENT_RECORDS, UPDATE_BATCHES, tmp_path
    )
    assert set(UPDATE_SCHEMA.names) <= set(current.columns)
    summary = current.select(
        "id", "update_id", "withdrawn", "n_updates", "citation_gain"
    )
    assert_same_rows(summary, [("a", 1, False, 2, 5), ("b", 5, True, 2, 0)])


def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, tmp_path, monkeypatch
):
    original_upsert = VersionedTable.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedTable, "upsert", upsert_then_fail)
        ingest_batch(spark, live_tables.DAILY_CHANGES, UPDATE_BATCHES[0], tmp_path)
    daily_changes = replay_batches(
        spark, live_tables.DAILY_CHANGES, UPDATE_BATCHES[1:], tmp_path
    )
    assert daily_changes.collect() == [(START.date(), 5, 2, 1, 1)]


def test_ingest_loads_files_once_and_deduplicates_across_restarts(spark, tmp_path):
    # The malformed JSON lines are synthetic test data.
    files = {
        "first.json": [as_json(FIRST_PAPER), "not json", "", "not json"],
        "second.json": [
            as_json(FIRST_PAPER, sort_keys=True),
            as_json(FIRST_PAPER | {"doi": "10.0/x"}),
            '{"id": "cut',
        ],
    }
    for name, lines in files.items():
        landing = write_lines(tmp_path / "landing" / name, lines)
        ingest.start_ingest(
            stream_lines(spark, landing), CATALOG, str(tmp_path)
        ).awaitTermination()
    assert_same_rows(
        ingest.read_records(spark, str(tmp_path)).select("id", "doi"),
        [("a", None), ("a", "10.0/x")],
    )
    rejected = ingest.read_unreadable(spark, str(tmp_path)).collect()
    actual = [(Path(file_name).name, text) for file_name, text in rejected]
    assert_same_rows(
        actual, [*[("first.json", "not json")] * 2, ("second.json", '{"id": "cut')]
    )
