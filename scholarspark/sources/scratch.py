"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

Writing a result there cuts its lineage, survives the loss of any executor and tells the planner
its true size. Everything goes below one folder with a random name, which this process creates
and which is removed when the process ends.
"""

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from scholarspark.sources.folders import Folder


class ScratchFolder(Folder):
    """A temporary folder with a random name. This is the only kind of folder that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where all tasks can access the system temp directory.
    That directory is then used as a fallback, without changing the session configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_session_folder(spark: SparkSession, root: str) -> ScratchFolder:
    folder = ScratchFolder(spark, root, "scholarspark")
    folder.remove_on_exit()
    return folder


def new_scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a new folder on shared storage that is deleted when this process exits."""
    return ScratchFolder(
        spark, _get_session_folder(spark, get_checkpoint_root(spark)).path, label
    )


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this session's intermediate data before exit. Earlier results cannot be read afterwards."""
    _get_session_folder(spark, get_checkpoint_root(spark)).remove()


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: ScratchFolder

    @property
    def count(self) -> int:
        return self.figures["count"]

    def discard(self) -> None:
        """Delete the underlying files. ``rows`` cannot be read afterwards."""
        self.folder.remove()


def _store(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back, to avoid recomputation when reused."""
    return _store(rows, new_scratch_folder(rows.sparkSession, "table"), partition_by)


def snapshot(
    rows: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> Snapshot:
    """Materialize ``rows``, computing the row count and the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    aggregates = [
        column.alias(name)
        for name, column in {"count": F.count("*"), **metrics}.items()
    ]
    folder = new_scratch_folder(rows.sparkSession, "table")
    materialized_df = _store(
        rows.observe(observation, *aggregates), folder, partition_by
    )
    return Snapshot(materialized_df, observation.get, folder)


def read_snapshots(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Read snapshots that share a schema in a single scan."""
    first_df = snapshots[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(snap.folder.path for snap in snapshots)
    )
