"""Weighted source mixing, in blocks with a fixed word count.

Each source's documents are concatenated in a seeded random order to form a circular word sequence
(a ring). Blocks are apportioned to sources shard by shard using the Sainte-Lague method, so every
shard has an integer quota per source and every prefix of the shards is itself a proportional mix. Each
source fills its quotas with consecutive blocks from a seeded starting block. Since the ring is randomly
ordered, this gives a random sample that splits few documents and repeats no word within an epoch.

Rows are processed with built-in functions only. Word offsets are running sums within balanced key
ranges, which spreads a skewed source across all tasks. One row per source is collected to the driver.
"""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.llm.apportionment import allocate_capped_shares, sainte_lague
from scholarspark.llm.columns import (
    WORD_PATTERN,
    column,
    nested_literal,
    bisect_right,
    pack_row,
    sanitize_text,
    unpack_row,
)
from scholarspark.llm.splitters import compute_key_ranges, range_index, unique_sort_key
from scholarspark.operators.joins import CELLS_PER_PARTITION, split_join
from scholarspark.session import get_shuffle_partitions
from scholarspark.sources.scratch import materialize

# The plan has a quota per source and shard and is sent to every task. These limits keep it in the megabyte range.
MAX_SOURCES = 100_000
MAX_QUOTAS = 2_000_000

# The block size is reduced until the smallest target spans this many blocks, which bounds its rounding error.
MIN_BLOCKS = 200

PLANS_TYPE = """array<struct<
    source_key: long, source_size: long, target: double, block_words: long, origin: long, blocks_before: array<long>
>>"""


@dataclass(frozen=True)
class MixConfig:
    """Mixing configuration. ``budget`` times the corpus word count is split among sources by ``weights``.

    Each source is capped at ``max_epochs`` times its word count, and the excess is redistributed to
    the others. Sources without a weight are excluded. The ``None`` key applies to rows with a null source.
    """

    weights: Mapping[str | None, float]
    budget: float = 1.0
    max_epochs: float = 1.0
    n_shards: int = 16
    max_block_words: int = 1024
    seed: int = 0

    def __post_init__(self):
        if min(self.budget, *self.weights.values(), 0) < 0:
            raise ValueError("The budget and the weights cannot be negative")
        if min(self.max_epochs, self.n_shards, self.max_block_words) <= 0:
            raise ValueError(
                "max_epochs, n_shards and max_block_words must be positive"
            )


@dataclass(frozen=True)
class SourcePlan:
    """Sampling plan for one source. Shard ``s`` gets the blocks from ``blocks_before[s]`` to ``blocks_before[s + 1]``.

    Blocks are indexed from ``origin``, a word offset into the concatenation of all sources.
    """

    source_key: int
    source_size: int
    target: float
    block_words: int
    origin: int
    blocks_before: list[int]


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> dict[str | None, float]:
    """Assign weights by cycling through ``pattern``, with sources in code point order and null last."""
    sources = [
        source
        for (source,) in _collect_sources(docs.select(column(source_col)).distinct())
    ]
    return dict(
        zip(
            sorted(sources, key=lambda source: (source is None, source)), cycle(pattern)
        )
    )


def mix_spans(
    docs: DataFrame,
    config: MixConfig,
    *,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and the ``spans`` sampled from it.

    A span is ``shard, block, first_word, n_words``, where ``block`` is the source block in which it
    starts. The spans for each source and shard sum exactly to its block quota. Null or empty texts
    have size 0 and no spans, and very long texts cross multiple blocks or shards. Null is treated
    as a regular source, ids may be null or duplicated, and each copy of a duplicate row is counted.
    Ties are broken by hash, so the result is deterministic for the same rows and config regardless
    of partitioning. All rows are preserved, and empty input gives empty output.

    The columns in ``carry`` (all by default) are materialized once, shuffled once and returned. The
    four output columns overwrite existing columns of the same name.
    """
    mixed_df = _assign_spans(
        _add_sort_keys(
            docs, carry or docs.columns, text_col, source_col, id_col, config.seed
        ),
        config,
    )
    return unpack_row(
        mixed_df,
        {name: F.col(name) for name in ("size", "source_size", "target", "spans")},
    )


def mix_documents(
    docs: DataFrame,
    config: MixConfig,
    *,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
    shard_col: str | None = "shard",
) -> DataFrame:
    """Mix whole documents, emitting a row each time ``mix_spans`` samples a document's middle word.

    Each source therefore deviates from its quota by at most one document. Texts with no words are dropped.
    Unless ``shard_col`` is ``None``, the shard is added under that name, overwriting any existing column.

    No text is materialized or shuffled. Adjacent documents on a ring go to the same shards, so the mix
    reduces to about one key range per quota. A second scan looks up each document in those ranges.
    """
    keyed_df = _add_sort_keys(
        docs, docs.columns, text_col, source_col, id_col, config.seed
    )
    start_keys, shard_lists = _compute_shard_boundaries(
        _assign_spans(keyed_df.drop("row"), config)
    )
    range_id = (
        bisect_right(
            nested_literal(start_keys, "array<array<long>>"),
            F.col("key"),
            len(start_keys),
        )
        - 1
    )
    shard = F.explode(F.get(nested_literal(shard_lists, "array<array<int>>"), range_id))
    sampled_df = keyed_df.where(F.col("row")[text_col].rlike(WORD_PATTERN)).withColumn(
        "shard", shard
    )
    return unpack_row(sampled_df, {shard_col: F.col("shard")} if shard_col else {})


def plan_sources(
    sources: Sequence[tuple[int, str | None, int]], config: MixConfig
) -> list[SourcePlan]:
    """Compute each source's target, quotas and starting block from ``(key, name, word count)`` tuples sorted by key."""
    if len(sources) * config.n_shards > MAX_QUOTAS:
        raise ValueError(
            f"{len(sources)} sources in {config.n_shards} shards need more than {MAX_QUOTAS} quotas"
        )
    sizes = [size for _, _, size in sources]
    word_caps = [config.max_epochs * size for size in sizes]
    targets = allocate_capped_shares(
        config.budget * sum(sizes),
        [config.weights.get(name, 0) for _, name, _ in sources],
        word_caps,
    )
    block_words = max(
        min(
            config.max_block_words,
            int(min(filter(None, targets), default=0) / MIN_BLOCKS),
        ),
        1,
    )
    block_caps = [
        int(cap // block_words) if target else 0
        for cap, target in zip(word_caps, targets, strict=True)
    ]
    # Drop a capped source's partial block so it does not inflate the other sources' quotas.
    target_blocks = [
        min(target / block_words, cap)
        for target, cap in zip(targets, block_caps, strict=True)
    ]
    total_blocks = round(sum(target_blocks))
    cumulative_quotas = [
        sainte_lague(target_blocks, total_blocks * shard // config.n_shards, block_caps)
        for shard in range(config.n_shards + 1)
    ]

    plans = []
    for index, ((key, _, size), words_before) in enumerate(
        zip(sources, accumulate(sizes, initial=0))
    ):
        first_block = random.Random(f"{config.seed}/{key}").randrange(
            max(size // block_words, 1)
        )
        blocks_before = [quotas[index] for quotas in cumulative_quotas]
        plans.append(
            SourcePlan(
                key,
                size,
                targets[index],
                block_words,
                words_before + first_block * block_words,
                blocks_before,
            )
        )
    return plans


def _add_sort_keys(
    docs: DataFrame,
    carry: Sequence[str],
    text_col: str,
    source_col: str,
    id_col: str,
    seed: int,
) -> DataFrame:
    """Return ``row, source, key, size``, where ``key`` sorts documents by source and then in seeded random order."""
    text = sanitize_text(text_col)
    source = column(source_col)
    key = unique_sort_key(
        F.xxhash64(source), F.xxhash64(F.lit(seed), column(id_col), text)
    )
    size = F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")
    return docs.select(pack_row(carry), source.alias("source"), key, size.alias("size"))


def _assign_spans(keyed_df: DataFrame, config: MixConfig) -> DataFrame:
    spark = keyed_df.sparkSession
    materialized_df = materialize(keyed_df).withColumn("source_key", F.col("key")[0])
    sources = _collect_sources(
        materialized_df.groupBy("source_key", "source").agg(F.sum("size"))
    )
    plans = [asdict(plan) for plan in plan_sources(sorted(sources), config)]
    plans_df = spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(plans, PLANS_TYPE))
    )
    joined_df = split_join(
        _with_word_offsets(materialized_df, config.seed), plans_df, "source_key"
    )
    return joined_df.withColumn("spans", _compute_spans(config))


def _compute_shard_boundaries(
    mixed_df: DataFrame,
) -> tuple[list[list[int]], list[list[int]]]:
    """Return the start keys and shard lists of the key ranges whose documents' middle words map to the same shards."""
    midpoint = F.floor(F.col("size") / 2)
    midpoint_spans = F.filter(
        "spans",
        lambda span: (midpoint - span["first_word"]).between(0, span["n_words"] - 1),
    )
    is_past_origin = F.col("words_before") + midpoint >= F.col("origin")
    grouped = mixed_df.where("size > 0").groupBy(
        "source_key", is_past_origin, midpoint_spans["shard"].alias("shards")
    )
    ranges_df = grouped.agg(
        F.min("key").alias("first"), F.max("key").alias("last")
    ).select("first", "last", "shards")
    start_keys, shard_lists, previous_key = [], [], []
    for first_key, last_key, shards in sorted(ranges_df.collect()):
        # The last key component is only needed to distinguish duplicate rows.
        start_keys.append(
            first_key if first_key[:-1] == previous_key[:-1] else first_key[:-1]
        )
        shard_lists.append(shards)
        previous_key = last_key
    return start_keys, shard_lists


def _collect_sources(sources_df: DataFrame) -> list:
    rows = sources_df.limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"A recipe cannot weigh more than {MAX_SOURCES} sources; group them into broader ones"
        )
    return rows


def _with_word_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``words_before``, the total word count of all rows with a smaller key."""
    n_ranges = CELLS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    ranges = compute_key_ranges(
        df.withColumn("weight", F.col("size") + 1), n_ranges, seed, least_parts=2
    )
    range_offsets = nested_literal(
        [0, *accumulate(key_range.weight - key_range.n_rows for key_range in ranges)],
        "array<long>",
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    words_before = (
        F.get(range_offsets, F.col("range"))
        + F.sum("size").over(running_window)
        - F.col("size")
    )
    return df.withColumn("range", range_index(ranges)).withColumn(
        "words_before", words_before
    )


def _compute_spans(config: MixConfig) -> Column:
    """Compute the spans where a document overlaps the selected blocks, per epoch and shard."""
    size = F.col("size")
    ring_size = F.greatest("source_size", F.lit(1))
    block_words = F.col("block_words")

    def get_shard_offset(shard: Column | int) -> Column:
        return F.get("blocks_before", shard) * block_words

    def block_at(position: Column) -> Column:
        return F.call_function("div", position, block_words)

    def shard_at(position: Column) -> Column:
        return (
            bisect_right(
                F.col("blocks_before"), block_at(position), config.n_shards + 1
            )
            - 1
        )

    def build_epoch_spans(start: Column) -> Column:
        def build_span(shard: Column) -> Column:
            first = F.greatest(start, get_shard_offset(shard))
            stop = F.least(start + size, get_shard_offset(shard + 1))
            fields = {
                "shard": shard,
                "block": block_at(first),
                "first_word": first - start,
                "n_words": stop - first,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        last = F.least(start + size, get_shard_offset(config.n_shards)) - 1
        return F.transform(
            F.sequence(shard_at(F.greatest(start, F.lit(0))), shard_at(last)),
            build_span,
        )

    # Epoch -1 covers the tail of the document in which the selection starts.
    epochs = F.sequence(F.lit(-1), F.lit(math.ceil(config.max_epochs) - 1))
    starts = F.transform(
        epochs,
        lambda epoch: F.pmod(F.col("words_before") - F.col("origin"), ring_size)
        + epoch * ring_size,
    )
    selected_starts = F.filter(
        starts,
        lambda start: F.greatest(start, F.lit(0))
        < F.least(start + size, get_shard_offset(config.n_shards)),
    )
    return F.filter(
        F.flatten(F.transform(selected_starts, build_epoch_spans)),
        lambda span: span["n_words"] > 0,
    )
