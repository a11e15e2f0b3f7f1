"""Shared trigger, checkpoint and state store setup for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# These jobs detect arbitrarily late duplicates, so they have no watermark and their state is
# unbounded. It is stored off-heap in RocksDB unless the session configures another provider.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class RunOptions:
    """Trigger and state partitioning options for a streaming query.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped. Otherwise
    it processes the available data and terminates. ``state_partitions`` defaults to the session's
    shuffle partition count and cannot be changed after the first run.
    """

    every: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = RunOptions()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    options: RunOptions,
) -> StreamingQuery:
    """Start a streaming query, resuming from ``checkpoint_dir`` if it holds a checkpoint."""
    trigger = (
        {"availableNow": True}
        if options.every is None
        else {"processingTime": options.every}
    )
    conf = {
        _STATE_STORE_PROVIDER_KEY: spark.conf.get(
            _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
        )
    }
    if options.state_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    # A query copies the session config on startup, so the previous values can be restored immediately.
    previous_conf = _swap_conf(spark, conf)
    try:
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
    finally:
        _swap_conf(spark, previous_conf)


def _swap_conf(
    spark: SparkSession, conf: dict[str, str | None]
) -> dict[str, str | None]:
    """Apply ``conf`` to the session and return the previous values. None means unset."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
    return previous_conf
