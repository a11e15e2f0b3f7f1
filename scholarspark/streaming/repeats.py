"""Deduplication for streams with heavily skewed keys."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, regardless of how late the duplicates arrive."""
    return deduplicate_within_batches(df, *keys).dropDuplicates(list(keys))


def deduplicate_within_batches(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch, without a shuffle or any state.

    Streaming ``dropDuplicates``, unlike the batch version, does no map-side aggregation, so all
    duplicates of a row would go to one task. This step leaves only about one in 10,000 to shuffle.
    """

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(range(len(batch)), pa.int32())
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(keep_first_per_key, df.schema)
