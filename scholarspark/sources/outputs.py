"""Resumable writes of a job's Parquet outputs.

Before its first write, a run stores a random run id in the output folder. Each completed output gets
a completion marker with that id and a fingerprint of its inputs. A resumed run skips only the outputs
whose marker matches, so it never reuses stale outputs from an older run or from different settings.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Literal, TypeVar, get_args

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from scholarspark.sources.folders import Folder
from scholarspark.sources.scratch import new_scratch_folder

SaveMode = Literal["error", "overwrite", "resume"]
T = TypeVar("T")

CONCURRENT_JOBS = 4

# Spark's readers skip files whose names begin with an underscore.
RUN_MARKER_FILE = "_run"
STAMP_FILE = "_stamp.json"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a scratch folder for callers that only need the returned DataFrame."""
    return (
        new_scratch_folder(spark, "output").path
        if output_dir is None
        else str(output_dir)
    )


def validate_save_mode(
    spark: SparkSession, folder: str, names: Iterable[str], mode: SaveMode
) -> None:
    """Raise if the mode is unknown, or if it is ``error`` and any of the named outputs already exists."""
    if mode not in get_args(SaveMode):
        raise ValueError(f"mode must be one of {get_args(SaveMode)}, not {mode!r}")
    if mode == "error" and (
        existing := [
            name for name in names if Folder(spark, f"{folder}/{name}").exists()
        ]
    ):
        raise FileExistsError(
            f"{folder} already holds {', '.join(existing)}; ask to overwrite or resume"
        )


class OutputRun:
    """A run that writes the outputs in ``names`` to a folder. Concurrent runs on one folder are not supported.

    Mode ``error`` fails if any output exists, ``overwrite`` replaces them all, and ``resume``
    continues the folder's last run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, names: Iterable[str], mode: SaveMode
    ):
        validate_save_mode(spark, folder, names, mode)
        self._root = Folder(spark, folder)
        self._mode = mode
        self.id = self._root.read_note(RUN_MARKER_FILE) if mode == "resume" else None
        if not self.id:
            self.id = uuid.uuid4().hex
            self._root.write_note(RUN_MARKER_FILE, self.id)

    def is_pending(self, name: str, fingerprint: str = "") -> bool:
        return self._root.child(name).read_note(STAMP_FILE) != self._stamp(fingerprint)

    def save(
        self,
        name: str,
        df: DataFrame,
        fingerprint: str = "",
        partition_by: Sequence[str] = (),
    ) -> None:
        output = self._root.child(name)
        writer = df.write.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("error" if self._mode == "error" else "overwrite").parquet(
            output.path, compression="zstd"
        )
        output.write_note(STAMP_FILE, self._stamp(fingerprint))

    def _stamp(self, fingerprint: str) -> str:
        return json.dumps({"run": self.id, "made_from": fingerprint})


def save_outputs(
    spark: SparkSession,
    folder: str,
    builders: Mapping[str, Callable[[], DataFrame]],
    mode: SaveMode = "error",
    fingerprint: str = "",
) -> None:
    """Write each builder's DataFrame to ``folder/<name>`` in one run. Only pending outputs are built."""
    run = OutputRun(spark, folder, builders, mode)
    pending = [name for name in builders if run.is_pending(name, fingerprint)]
    run_concurrently(
        spark, lambda name: run.save(name, builders[name](), fingerprint), pending
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[T], object], arguments: Iterable[T]
) -> None:
    """Run ``job`` for each argument in a thread pool, so that straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), argument)
            for argument in arguments
        ]
    for future in futures:
        future.result()
