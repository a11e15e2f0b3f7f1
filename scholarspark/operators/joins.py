"""Skew-resistant joins that distribute hot keys across multiple tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.session import get_shuffle_partitions

Keys = str | Sequence[str]

# A key with more rows than this on one side of a many-to-many join is split into tiles (salt buckets).
TILE_ROWS = 64

# Even the largest key is split into only about this many cells (tile pairs) per shuffle partition.
CELLS_PER_PARTITION = 4


def to_key_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def split_join(
    df: DataFrame, lookup: DataFrame, keys: Keys, how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a lookup table with few rows per key.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE) splits
    the skewed partitions, but only if neither the upstream nor the downstream aggregation shares
    the join's partitioning. Also comparing a hash of the keys guarantees that. The hash is
    part of the join condition rather than a column, so it is not shuffled.
    """
    keys = to_key_list(keys)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    value_cols = (
        "`{}`".format(name.replace("`", "``"))
        for name in df.columns
        if name not in keys
    )
    conditions = [
        *(F.col(a) == F.col(b) for a, b in zip(keys, lookup_keys)),
        F.hash(*keys) == F.hash(*lookup_keys),
    ]
    joined = df.select(*keys, *value_cols).join(
        lookup.withColumnsRenamed(dict(zip(keys, lookup_keys))), conditions, how
    )
    return joined.drop(*lookup_keys)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Keys, sizes: tuple[str, str] | None = None
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    AQE sizes a task by its input, so it cannot detect that a few thousand rows will expand to
    millions. Each side of a hot key is salted into tiles, and each pair of a left and a right tile
    is joined in its own cell. A key gets cells in proportion to its share of the work, so rows
    are not replicated for keys that are too small to cause stragglers.

    If every row already has its key's left and right row counts, pass those two column names
    as ``sizes`` to avoid recounting.
    """
    keys = to_key_list(keys)
    if sizes:
        n_tiles = _tile_counts(*sizes, F.lit(_n_cells(left)))
        left, right = (df.select("*", *n_tiles).drop(*sizes) for df in (left, right))
    else:
        left, right = _drop_null_keys(left, keys), _drop_null_keys(right, keys)
        common_schema = left.select(*keys).union(right.select(*keys)).schema
        key_hash = F.xxhash64(
            *(F.col(field.name).cast(field.dataType) for field in common_schema)
        )
        tagged_keys = left.select(
            key_hash.alias("_code"), F.lit(True).alias("_is_left")
        ).union(right.select(key_hash, F.lit(False)))
        counts = tagged_keys.groupBy("_code").agg(
            F.count_if("_is_left"), F.count_if(~F.col("_is_left"))
        )
        skewed_keys = _find_skewed_keys(counts).select(
            "_code", *_tile_counts("_left", "_right", F.col("_cells"))
        )
        left, right = (
            _with_tile_counts(df, key_hash, skewed_keys) for df in (left, right)
        )
    cell_keys = [*keys, "_left", "_right"]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return _pin_partitioning(
            df.withColumn(salt_col, _assign_tile(df, salt_col)).withColumn(
                replica_col, _explode_tiles(replica_col)
            ),
            cell_keys,
        )

    joined = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), cell_keys
    )
    return joined.drop("_left", "_right")


def tiled_self_join(df: DataFrame, keys: Keys, size: str | None = None) -> DataFrame:
    """Self-join ``df`` as in ``tiled_join``, naming the non-key columns ``<name>_a`` and ``<name>_b``.

    Both sides are partitioned identically, so Spark reuses one shuffle. If every row already has
    its key's row count, pass that column name as ``size`` to avoid recounting.
    """
    keys = to_key_list(keys)
    value_cols = [name for name in df.columns if name not in (*keys, size)]

    def compute_tile_count(count_col: str, n_cells: Column) -> Column:
        return F.least(
            F.ceil(F.col(count_col) / TILE_ROWS), F.ceil(F.sqrt(2 * n_cells))
        ).alias("_tiles")

    if size:
        with_tile_counts = df.select("*", compute_tile_count(size, F.lit(_n_cells(df))))
    else:
        df, key_hash = _drop_null_keys(df, keys), F.xxhash64(*keys)
        counts = (
            df.groupBy(key_hash.alias("_code"))
            .count()
            .select("_code", "count", "count")
        )
        with_tile_counts = _with_tile_counts(
            df,
            key_hash,
            _find_skewed_keys(counts).select(
                "_code", compute_tile_count("_left", F.col("_cells"))
            ),
        )
    cell_keys = [*keys, "_low", "_high"]
    tiled = with_tile_counts.select(
        "*",
        _assign_tile(df, "_tiles").alias("_own"),
        _explode_tiles("_tiles").alias("_other"),
    ).withColumns(
        {"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")}
    )
    partitioned = _pin_partitioning(
        tiled.select(*cell_keys, "_own", *value_cols), cell_keys
    )
    a, b = (
        partitioned.toDF(
            *cell_keys, *(f"{name}_{side}" for name in ("_own", *value_cols))
        )
        for side in "ab"
    )
    one_from_each_tile = F.col("_own_a") + F.col("_own_b") == F.col("_low") + F.col(
        "_high"
    )
    return (
        a.join(b, cell_keys)
        .where(one_from_each_tile)
        .drop("_low", "_high", "_own_a", "_own_b")
    )


def grouped_self_join(df: DataFrame, keys: Keys) -> DataFrame:
    """Like ``tiled_self_join``, for input already partitioned by ``keys``. Only hot keys are reshuffled."""
    keys = to_key_list(keys)
    value_cols = [name for name in df.columns if name not in keys]
    with_sizes = _drop_null_keys(df, keys).withColumn(
        "_size", F.count("*").over(Window.partitionBy(*keys))
    )
    is_small = F.col("_size") <= TILE_ROWS
    pairs = (
        with_sizes.where(is_small)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
    )
    for side in "ab":
        pairs = pairs.select(
            "*", F.inline("_rows").alias(*(f"{name}_{side}" for name in value_cols))
        )
    return pairs.drop("_rows").unionByName(
        tiled_self_join(with_sizes.where(~is_small), keys, size="_size")
    )


def _drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows with a null join key. Sharing one filter across all consumers lets Spark compute the input once."""
    for key in keys:
        df = df.where(F.isnotnull(key))
    return df


def _n_cells(df: DataFrame) -> int:
    return CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _find_skewed_keys(counts: DataFrame) -> DataFrame:
    """Return ``_code, _left, _right, _cells`` for the keys worth splitting, given key hashes and per-side row counts.

    The number of keys is capped at the number of cells. Any other key has less than one cell's share
    of the work and is joined without splitting.
    """
    n_cells = _n_cells(counts)
    columns = ["_code", "_left", "_right"]
    join_cost = (F.col("_left") + 1) * (F.col("_right") + 1)
    large_keys = counts.toDF(*columns).where(F.greatest("_left", "_right") > TILE_ROWS)
    top_keys = large_keys.orderBy(join_cost.desc(), "_code").limit(n_cells)
    collected = top_keys.agg(
        F.collect_list(F.struct(*columns)).alias("_keys"),
        F.sum(join_cost).alias("_work"),
    )
    return collected.select(F.inline("_keys"), "_work").select(
        *columns, (join_cost / F.col("_work") * n_cells).alias("_cells")
    )


def _tile_counts(
    left_count_col: str, right_count_col: str, n_cells: Column
) -> tuple[Column, Column]:
    n_left, n_right = (
        F.greatest(count_col, F.lit(1.0))
        for count_col in (left_count_col, right_count_col)
    )
    tile_rows = F.greatest(
        F.lit(TILE_ROWS),
        F.sqrt(n_left * n_right / n_cells),
        F.greatest(n_left, n_right) / n_cells,
    )
    return F.ceil(n_left / tile_rows).alias("_left"), F.ceil(n_right / tile_rows).alias(
        "_right"
    )


def _with_tile_counts(
    df: DataFrame, key_hash: Column, skewed_keys: DataFrame
) -> DataFrame:
    """Add the tile counts from ``skewed_keys``, defaulting to 1 for all other keys."""
    return (
        df.join(F.broadcast(skewed_keys), key_hash == F.col("_code"), "left")
        .drop("_code")
        .fillna(1, skewed_keys.columns[1:])
    )


def _assign_tile(df: DataFrame, tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.col(tile_count_col))


def _explode_tiles(tile_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))


def _pin_partitioning(df: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Prevent AQE from coalescing or broadcasting cells based on their small input size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *cell_keys).hint(
        "merge"
    )
