"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from scholarspark.cli import main
from scholarspark.jobs.catalog_updates import StoredCatalog
from scholarspark.plans.index import REPORTS
from scholarspark.sources.tables import read_updates
from scholarspark.streaming import ingest, live_tables
from tests.comparing import assert_same_rows, select
from tests.corpora import as_json, tiny_corpus, write_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def deliveries(tmp_path) -> list[str]:
    return [
        write_lines(tmp_path / name / "a.json", map(as_json, rows))
        for name, rows in tiny_corpus().items()
    ]


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert set(REPORTS) <= set(capsys.readouterr().out.split())


def test_graphs_command_writes_eight_outputs_and_refuses_to_overwrite(
    deliveries, tmp_path, capsys, caplog
):
    command = ["graphs", *deliveries, str(tmp_path / "out"), "--field", "Economics"]
    main(command)
    assert len(list(tmp_path.glob("out/graphs/*/*/_SUCCESS"))) == 8
    assert "|keyword_publisher|2|2|2|" in capsys.readouterr().out.replace(" ", "")
    assert "'unified': 28" in caplog.text
    with pytest.raises(SystemExit, match="already holds"):
        main(command)


def test_report_with_options_runs_on_ingested_data(spark, deliveries, tmp_path):
    data_dir = str(tmp_path / "data")
    main(["ingest", data_dir, "--catalog", deliveries[0], "--harvest", deliveries[1]])
    main(
        [
            "report",
            "top_authors_per_field",
            data_dir,
            "--count",
            "1",
            "--save-to",
            str(tmp_path),
        ]
    )
    saved_df = spark.read.parquet(str(tmp_path / "top_authors_per_field")).select(
        "fos", "author"
    )
    assert_same_rows(
        saved_df,
        [("Computer Science", "Ann"), ("Economics", "Cy"), ("Marketing", "Cy")],
    )


def test_export_report_requires_output_dir(tiny_dir, capsys):
    with pytest.raises(SystemExit):
        main(["report", "export_author_field_graph", tiny_dir])
    assert "required: --output-dir" in capsys.readouterr().err


def test_source_schema_can_be_inspected_before_ingestion(
    spark, deliveries, tmp_path, capsys
):
    main(["schema", deliveries[1]])
    assert "|-- raw: string" in capsys.readouterr().out
    main(["schema", deliveries[1], "--census"])
    assert "|venue.raw|null|1|" in capsys.readouterr().out.replace(" ", "")
    assert ("harvest", "venue.raw", "null", 1) in REPORTS["json_schema_census"](
        spark, str(tmp_path)
    ).collect()
    main(["load-json", deliveries[1], str(tmp_path / "loaded")])
    assert "|year|integer|2|" in capsys.readouterr().out.replace(" ", "")


def test_ingest_requires_a_source(tmp_path):
    with pytest.raises(SystemExit, match="--catalog"):
        main(["ingest", str(tmp_path)])


def test_merge_keeps_latest_update_per_paper(spark, odd_dir, tmp_path):
    main(
        [
            "merge",
            f"{odd_dir}/catalog_updates.parquet",
            str(tmp_path),
            "--start-from",
            odd_dir,
        ]
    )
    applied_updates = (
        StoredCatalog(spark, str(tmp_path)).read().select("update_id").dropna()
    )
    assert_same_rows(
        applied_updates,
        select(odd_dir, "SELECT update_id FROM latest_updates WHERE NOT withdrawn"),
    )


def test_streams_process_available_data_and_terminate(spark, deliveries, tmp_path):
    main(["stream-json", str(tmp_path / "loaded"), "--harvest", deliveries[1]])
    assert ingest.read_records(spark, str(tmp_path / "loaded/harvest")).select(
        "id"
    ).collect() == [("a1",)]

    main(
        [
            "stream-records",
            "coauthor_links",
            str(tmp_path / "links"),
            "--catalog",
            deliveries[0],
        ]
    )
    assert live_tables.COAUTHOR_LINKS.read(spark, str(tmp_path / "links")).count() == 5


def test_backlog_processed_in_micro_batches_matches_batch_result(
    spark, odd_dir, tmp_path
):
    updates = read_updates(spark, odd_dir)
    landing = str(tmp_path / "landing")
    state = tmp_path / "state"
    updates.repartition(3).write.parquet(landing)
    main(
        [
            "stream-updates",
            "daily_changes",
            landing,
            str(state),
            "--files-per-batch=1",
            "--state-partitions=2",
        ]
    )
    assert len(list(state.glob("table/*"))) == 3
    assert_same_rows(
        live_tables.DAILY_CHANGES.read(spark, str(state)),
        live_tables.daily_changes(updates),
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
