"""Ingest JSON Lines files into the data directory that the reports read from."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from scholarspark.analytics.counts import count_rows_by_stage
from scholarspark.corpus.records import (
    FLAT_COLUMNS,
    ARRAY_COLUMN_BY_ELEMENT,
    clean,
    flatten,
)
from scholarspark.sources.folders import Folder
from scholarspark.sources.json_lines import (
    read_lines,
    readable_rows,
    classify_source_lines,
    unreadable_lines,
)
from scholarspark.sources.outputs import OutputRun, SaveMode, run_concurrently
from scholarspark.sources.schemas import Source
from scholarspark.sources.scratch import snapshot
from scholarspark.sources.tables import read_raw

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingest run: the saved raw table per source, row counts per cleaning stage, and the run ID."""

    raw: Mapping[Source, DataFrame]
    row_counts: Mapping[str, int]
    run_id: str

    def flat_rows(self, source: Source) -> DataFrame:
        """Return a source's cleaned, flattened rows, limited to the columns that source provides."""
        source_cols = [
            name
            for name in FLAT_COLUMNS
            if ARRAY_COLUMN_BY_ELEMENT.get(name, name) in source.schema.names
        ]
        return flatten(clean(self.raw[source], source)).select(*source_cols)


def ingest(
    spark: SparkSession,
    input_paths: Mapping[Source, str],
    data_dir: str,
    mode: SaveMode = "error",
) -> IngestResult:
    """Parse each source's JSON Lines directory in a single pass and write it to ``<source>_papers.parquet``.

    Malformed lines are quarantined in ``<source>_unreadable.parquet`` with their file name. The
    raw, flat and unified row counts are logged and written to ``<sources>_counts.json``.
    """
    outputs = {
        source: (f"{source.table}.parquet", f"{source.name}_unreadable.parquet")
        for source in input_paths
    }
    run = OutputRun(spark, data_dir, chain(*outputs.values()), mode)

    def load_source(source: Source) -> None:
        path = str(input_paths[source])
        save_parsed_lines(
            classify_source_lines(read_lines(spark, path), source),
            run,
            outputs[source],
            path,
        )

    run_concurrently(spark, load_source, input_paths)

    raw_dfs = {source: read_raw(spark, data_dir, source) for source in input_paths}
    row_counts = dict(sorted(count_rows_by_stage(raw_dfs).collect()))
    sources = "_".join(source.name for source in input_paths)
    Folder(spark, data_dir).write_note(
        f"{sources}_counts.json", json.dumps(row_counts, indent=2)
    )
    log.info("Loaded %s: %s", data_dir, row_counts)
    return IngestResult(raw_dfs, row_counts, run.id)


def save_parsed_lines(
    classified_df: DataFrame, run: OutputRun, outputs: tuple[str, str], input_path: str
) -> None:
    """Write the parsed rows and the malformed lines to the two ``outputs``, scanning the input at most once."""
    filters = dict(zip(outputs, (readable_rows, unreadable_lines)))
    if pending := [name for name in outputs if run.is_pending(name, input_path)]:
        staged = snapshot(classified_df, partition_by=["readable"])
        run_concurrently(
            staged.rows.sparkSession,
            lambda name: run.save(name, filters[name](staged.rows), input_path),
            pending,
        )
        staged.discard()
