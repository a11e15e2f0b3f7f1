"""A merge-on-read Parquet table whose upsert cost scales with the size of the change rather than the table."""

import json
import math
import re
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scholarspark.operators.joins import split_join
from scholarspark.sources.folders import Folder, writer_with_success_marker

_PART_NAME = re.compile(r"(\d+)-(changes|full)-[0-9a-f]+")


class _Part(NamedTuple):
    version: int
    is_full: bool
    path: str


class VersionedTable:
    """A table stored as a full snapshot plus subsequent versioned change sets, each in its own folder.

    Every write goes to a new folder and becomes visible only once Spark commits it, so a failed job
    leaves the table unchanged. Files are never deleted; ``superseded`` lists the folders eligible
    for cleanup. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key_columns: Sequence[str],
        compact_after: int = 16,
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._keys = list(key_columns)
        self._compact_after = compact_after

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table has no commits."""
        parts = self._live_parts()
        return parts[-1].version if parts else None

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may contain multiple rows per key."""
        self._write(df, self._next_version(), "full")

    def upsert(
        self, df: DataFrame, delete: Column | None = None, version: int | None = None
    ) -> None:
        """Upsert ``df``, replacing all stored rows with a matching key, or deleting them where ``delete`` is true.

        Keys must be unique in ``df``. The write is idempotent for the same rows and ``version``,
        so a restarted stream can safely replay a batch.
        """
        changes_df = df.withColumn(
            "_deleted", F.lit(False) if delete is None else delete
        )
        self._write(
            changes_df, self._next_version() if version is None else version, "changes"
        )
        if len(self._live_parts()) > self._compact_after:
            self._write(self.read(), self.version, "full")

    def read(self, as_of: float = math.inf) -> DataFrame:
        """Read the table as of the given version, by default the latest."""
        parts = self._live_parts(as_of)
        if not parts:
            raise FileNotFoundError(f"{self._folder.path} holds no finished version")
        if not parts[0].is_full:
            return _drop_tombstones(self._newest_changes(parts))
        base_df = self._read(parts[0])
        if len(parts) == 1:
            return base_df
        changes_df = self._newest_changes(parts[1:])
        join_key = F.struct(*self._keys).alias("_key")
        unchanged_df = split_join(
            base_df.select("*", join_key),
            changes_df.select(join_key),
            "_key",
            "left_anti",
        )
        return unchanged_df.drop("_key").unionByName(_drop_tombstones(changes_df))

    def superseded(self) -> list[str]:
        """Return the folders of obsolete versions, which can be deleted once no running job reads them."""
        live = self._live_parts()
        return [
            part.path
            for part in self._parts()
            if live and part <= live[-1] and part not in live
        ]

    def _parts(self) -> list[_Part]:
        matches = filter(None, map(_PART_NAME.fullmatch, self._folder.names()))
        return sorted(
            _Part(int(m[1]), m[2] == "full", f"{self._folder.path}/{m[0]}")
            for m in matches
        )

    def _live_parts(self, as_of: float = math.inf) -> list[_Part]:
        """Return the latest full snapshot and one committed part for each later version, oldest first."""
        live: dict[int, _Part] = {}
        for part in reversed([part for part in self._parts() if part.version <= as_of]):
            if (
                part.version not in live
                and Folder(self._spark, f"{part.path}/rows").is_finished()
            ):
                live[part.version] = part
                if part.is_full:
                    break
        return sorted(live.values())

    def _next_version(self) -> int:
        version = self.version
        return 0 if version is None else version + 1

    def _write(self, df: DataFrame, version: int, part_type: str) -> None:
        folder = self._folder.child(
            f"{version:08d}-{part_type}-{uuid.uuid4().hex[:12]}"
        )
        # Store the schema so that reads do not launch a schema inference job for each part.
        folder.write_note("schema.json", df.schema.json())
        writer_with_success_marker(df).parquet(f"{folder.path}/rows")

    def _read(self, part: _Part) -> DataFrame:
        schema = StructType.fromJson(
            json.loads(Folder(self._spark, part.path).read_note("schema.json"))
        )
        return (
            self._spark.read.schema(schema)
            .parquet(f"{part.path}/rows")
            .select(*schema.names)
        )

    def _newest_changes(self, parts: list[_Part]) -> DataFrame:
        change_dfs = [self._read(part) for part in parts]
        if len(change_dfs) == 1:
            return change_dfs[0]
        versioned_dfs = [
            df.withColumn("_version", F.lit(part.version))
            for df, part in zip(change_dfs, parts)
        ]
        latest_row = F.max_by(F.struct(*change_dfs[0].columns), "_version").alias("row")
        return (
            reduce(DataFrame.unionByName, versioned_dfs)
            .groupBy(*self._keys)
            .agg(latest_row)
            .select("row.*")
        )


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.where(~F.col("_deleted")).drop("_deleted")
