"""Tests for batch job outputs, failure recovery and idempotent reruns."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scholarspark.analytics.graphs import (
    AUTHOR_FIELD,
    build_graph,
    standard_graph_specs,
)
from scholarspark.corpus.records import clean, load_records
from scholarspark.jobs.catalog_updates import StoredAuthorGraph, StoredCatalog
from scholarspark.jobs.graph_export import export_graphs, read_graph
from scholarspark.jobs.ingest import ingest
from scholarspark.plans import citations, graphs, loading
from scholarspark.plans.definitions import SQL_FOLDER
from scholarspark.sources.outputs import OutputRun
from scholarspark.sources.schemas import CATALOG, HARVEST, UPDATE_SCHEMA
from scholarspark.sources.tables import read_raw, read_updates
from scholarspark.sources.versioned_table import VersionedTable
from tests.comparing import assert_same_rows
from tests.corpora import (
    as_json,
    catalog_row,
    make_raw_df,
    make_records_df,
    table,
    tiny_corpus,
    update_row,
    write_lines,
)


def get_file_mtimes(directory: Path) -> dict:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*")}


def test_ingest_writes_tables_and_row_counts_and_quarantines_malformed_lines(
    spark, tmp_path
):
    corpus = tiny_corpus()
    # The last line of each file is deliberately truncated.
    input_paths = {
        source: write_lines(
            tmp_path / source.name / "a.json",
            [*map(as_json, corpus[source.name]), '{"id": '],
        )
        for source in (CATALOG, HARVEST)
    }
    result = ingest(spark, input_paths, str(tmp_path / "data"))
    expected = {
        "catalog_raw": 8,
        "catalog_flat": 24,
        "harvest_raw": 2,
        "harvest_flat": 4,
        "unified": 28,
    }
    assert (
        result.row_counts
        == expected
        == json.loads((tmp_path / "data/catalog_harvest_counts.json").read_text())
    )
    assert_same_rows(
        read_raw(spark, str(tmp_path / "data"), CATALOG),
        make_raw_df(spark, corpus["catalog"]),
    )
    assert "fos" not in result.flat_rows(HARVEST).columns
    assert (
        spark.read.parquet(str(tmp_path / "data/harvest_unreadable.parquet"))
        .first()
        .json_text
        == '{"id": '
    )


def test_export_replaces_existing_output_only_in_overwrite_mode(
    spark, tiny_dir, tmp_path
):
    graphs.export_author_field_graph(spark, tiny_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    new_records_df = make_records_df(spark, catalog_row("x", ["Xi", "Yo"]))
    with pytest.raises(FileExistsError):
        export_graphs(new_records_df, standard_graph_specs(), str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    export_graphs(new_records_df, [AUTHOR_FIELD], str(tmp_path), "overwrite")
    assert_same_rows(
        read_graph(spark, str(tmp_path), "author_field").vertices, [("Xi",), ("Yo",)]
    )


def test_resumed_export_skips_complete_outputs_and_rewrites_partial_outputs(
    spark, tiny_dir, tmp_path
):
    records_df, (first_spec, *_, last_spec) = (
        load_records(spark, tiny_dir),
        standard_graph_specs(),
    )
    export_graphs(records_df, [first_spec], str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path / first_spec.name)
    write_lines(
        tmp_path / last_spec.name / "vertices" / "part-0.parquet", ["half a file"]
    )

    written = export_graphs(
        records_df, [first_spec, last_spec], str(tmp_path), "resume"
    )
    assert written == [f"{last_spec.name}/vertices", f"{last_spec.name}/edges"]
    assert get_file_mtimes(tmp_path / first_spec.name) == mtimes_before
    assert [df.count() for df in read_graph(spark, str(tmp_path), last_spec.name)] == [
        3,
        4,
    ]


def test_resume_after_interrupted_overwrite_matches_fresh_run(
    spark, tiny_dir, tmp_path, monkeypatch
):
    specs = standard_graph_specs()
    output_dir = str(tmp_path)
    original_save = OutputRun.save
    export_graphs(load_records(spark, tiny_dir), specs, output_dir)
    new_records_df = make_records_df(
        spark, catalog_row("x", ["Xi", "Yo"], keywords=["new", "words"])
    )

    def save_first_graph_only(run, name, *args):
        if not name.startswith(specs[0].name):
            raise OSError("stopped on purpose")
        original_save(run, name, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(OutputRun, "save", save_first_graph_only)
        export_graphs(new_records_df, specs, output_dir, "overwrite")
    assert len(export_graphs(new_records_df, specs, output_dir, "resume")) == 6
    for spec in specs:
        for saved_df, expected_df in zip(
            read_graph(spark, output_dir, spec.name), build_graph(new_records_df, spec)
        ):
            assert_same_rows(saved_df, expected_df)
    assert export_graphs(new_records_df, specs, output_dir, "resume") == []
    rewritten = export_graphs(
        new_records_df, standard_graph_specs("Economics"), output_dir, "resume"
    )
    assert rewritten == ["keyword_publisher/vertices", "keyword_publisher/edges"]


def test_queries_read_saved_graph_without_modifying_it(spark, odd_dir, tmp_path):
    graphs.export_author_field_graph(spark, odd_dir, str(tmp_path))
    graph_dir = str(tmp_path / "author_field")
    mtimes_before = get_file_mtimes(tmp_path)
    conditions = [
        "relationship <> 'Economics'",
        "relationship = 'Marketing' AND n_papers > 1 AND src < dst",
    ]
    reports = [
        partial(graphs.edge_count_by_relationship, condition=condition)
        for condition in conditions
    ]
    for report in (
        *reports,
        graphs.pairs_with_all_relationships,
        graphs.saved_graph_relationships,
    ):
        assert_same_rows(report(spark, graph_dir), report(spark, odd_dir))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_each_graph_saves_only_its_own_vertex_columns(spark, tiny_dir, tmp_path):
    graphs.export_graph_vertices(spark, tiny_dir, str(tmp_path))
    for spec in standard_graph_specs():
        assert spark.read.parquet(str(tmp_path / spec.name / "vertices")).columns == [
            "id",
            *spec.attributes,
        ]


def test_audit_outputs_preserve_all_source_columns(spark, tiny_dir, tmp_path):
    loading.duplicate_record_audit(spark, tiny_dir, str(tmp_path))
    assert_same_rows(
        read_raw(spark, str(tmp_path), CATALOG),
        make_raw_df(spark, tiny_corpus()["catalog"][1:]),
    )
    loading.incomplete_record_quarantine(spark, tiny_dir, str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path / "catalog_rejected.parquet"))
    assert rejected_df.columns == [*CATALOG.schema.names, "missing"]
    assert_same_rows(
        rejected_df.select("id", "missing"), [("m5", "refs"), ("m6", "keywords")]
    )


def test_unresolved_citations_are_written_separately(spark, odd_dir, tmp_path):
    citations.export_citation_graph(spark, odd_dir, str(tmp_path))
    vertices_df, edges_df = read_graph(spark, str(tmp_path), "citation")
    paper_ids = {row.id for row in vertices_df.collect()}
    unresolved = spark.read.parquet(str(tmp_path / "citation/unresolved")).collect()
    assert all({row.src, row.dst} <= paper_ids for row in edges_df.collect())
    assert unresolved and all(
        row.id in paper_ids and row.ref not in paper_ids for row in unresolved
    )


def test_build_paper_table_partitions_by_year_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    first_run_rows = loading.build_paper_table(spark, tiny_dir, str(tmp_path)).collect()
    assert_same_rows(
        loading.build_paper_table(spark, tiny_dir, str(tmp_path)), first_run_rows
    )
    assert {path.name for path in tmp_path.glob("papers/year=*")} == {
        "year=2015",
        "year=2016",
        "year=2017",
    }
    assert spark.read.parquet(str(tmp_path / "papers")).count() == len(first_run_rows)


def test_build_paper_table_does_not_overwrite_unrelated_directory(
    spark, tiny_dir, tmp_path
):
    write_lines(tmp_path / "papers" / "draft.txt", ["keep me"])
    with pytest.raises(FileExistsError):
        loading.build_paper_table(spark, tiny_dir, str(tmp_path))
    assert (tmp_path / "papers" / "draft.txt").exists()


def test_late_and_replayed_batches_do_not_revert_newer_updates(spark, tmp_path):
    catalog = StoredCatalog(spark, str(tmp_path))
    catalog.load(
        make_raw_df(
            spark,
            [catalog_row(paper_id, year=year) for paper_id in "abc" for year in (1, 2)],
        )
    )
    newer_batch = [
        update_row(1, 5, catalog_row("a", year=5)),
        update_row(2, 5, catalog_row("b"), withdrawn=True),
    ]
    older_batch = [
        update_row(i, 4, catalog_row(paper_id, year=4))
        for i, paper_id in enumerate("abd", start=3)
    ]
    for batch in (newer_batch, older_batch, older_batch):
        catalog.merge(make_raw_df(spark, batch, UPDATE_SCHEMA))
    assert_same_rows(
        catalog.read().select("id", "year"), [("a", 5), ("c", 1), ("c", 2), ("d", 4)]
    )
    assert catalog.table.version == 2


def test_incremental_graph_refresh_is_idempotent_and_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    raw_df = read_raw(spark, odd_dir, CATALOG)
    updates_df = read_updates(spark, odd_dir)
    graph = StoredAuthorGraph(spark, str(tmp_path / "graph"))
    catalog = StoredCatalog(spark, str(tmp_path / "papers"))
    catalog.load(raw_df)
    graph.load(raw_df)
    for version, batch_df in enumerate(
        updates_df.randomSplit([1.0, 1.0], seed=1), start=1
    ):
        before_df = catalog.read()
        applied_df = catalog.merge(batch_df)
        changed_df = graph.refresh(before_df, applied_df, version)
    assert_same_rows(graph.refresh(before_df, applied_df, version), changed_df)
    assert_same_rows(
        graph.read(), build_graph(clean(catalog.read(), CATALOG), AUTHOR_FIELD).edges
    )


def test_versioned_table_handles_upserts_deletes_and_null_keys_across_compaction(
    spark, tmp_path
):
    versioned_table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=2)
    expected = {}
    for changes in (
        {"a": 1, None: 1, "b": 1},
        {None: 2, "b": 0},
        {"c": 3},
        {"a": 0, "b": 4, None: 5},
    ):
        versioned_table.upsert(
            table(spark, "key string, value long", changes.items()),
            delete=F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(versioned_table.read(), expected.items())
    assert len(versioned_table.superseded()) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), ["id"])
    versioned_table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        versioned_table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(versioned_table.read(), [(0,), (1,)])
