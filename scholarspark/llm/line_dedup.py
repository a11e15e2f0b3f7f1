"""Boilerplate removal by deduplicating lines that appear on many sites.

A line repeated within one site may be real content, but a line shared by many sites rarely is. Each
task builds a HyperLogLog sketch of the sites per line, and the aggregation merges the sketches, so
even the most frequent line costs one small row per task. Exact distinct counts are computed only
for lines whose estimate is near the threshold. Lines are shuffled as 64-bit hashes, and rows are
processed with built-in functions only.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.columns import (
    WHITE_SPACE,
    column,
    nested_literal,
    bisect_right,
    let,
    pack_row,
    row_digest,
    unpack_row,
)
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize, snapshot

# An estimate is trusted only if it is more than this many standard errors from the threshold.
STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    *,
    min_sites: int = 10,
    text_col: str = "text",
    site_col: str = "source",
    id_col: str = "doc_id",
    sketch_bits: int = 10,
    with_counts: bool = True,
    keep_copied_texts: bool = False,
    max_broadcast_lines: int = 200_000,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites; ``with_counts`` adds ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept, and retained
    lines keep their order and content. All rows with a null site count as one site, and duplicate
    rows do not affect site counts. A null text stays null with 0 lines, and a text with every line
    removed becomes empty. Run time is linear in text length. All rows are preserved, including
    those with null or duplicate ids, and existing columns with the two output names are
    overwritten. Empty input gives empty output.

    A text copied to many sites looks like pure boilerplate. With ``keep_copied_texts``, a text that
    would retain only blank lines is left unchanged, so downstream deduplication can keep one copy.

    Up to ``max_broadcast_lines`` boilerplate hashes are sent to every task, and no text is shuffled.
    Above that, texts are shuffled once to join with the line positions to remove, with the same result.
    """
    doc_key = row_digest(id_col, text_col).alias("document")
    site_hash = F.xxhash64(column(site_col)).alias("site")
    lines = F.split(column(text_col), "\n").alias("lines")
    occurrences = snapshot(
        docs.select(doc_key, site_hash, lines)
        .select(
            "document", "site", F.posexplode_outer("lines").alias("position", "line")
        )
        .where(_trim_line(F.col("line")) != "")
        .withColumn("line", F.xxhash64(_trim_line(F.col("line"))))
    )
    boilerplate = snapshot(
        find_boilerplate_lines(occurrences.rows, min_sites, sketch_bits).select("line")
    )

    packed_df = docs.select(pack_row(docs.columns), doc_key)
    text = F.col("row")[text_col]
    if boilerplate.count <= max_broadcast_lines:
        retained_lines = _drop_lines_by_hash(
            text, sorted(line_hash for (line_hash,) in boilerplate.rows.collect())
        )
    else:
        matched_df = split_join(occurrences.rows, boilerplate.rows, "line", "left_semi")
        removals_df = materialize(
            matched_df.groupBy("document").agg(
                F.collect_set("position").alias("positions")
            )
        )
        packed_df = split_join(packed_df, removals_df, "document", "left")
        retained_lines = _drop_lines_by_position(
            text, F.coalesce("positions", F.array())
        )
    occurrences.discard()
    if keep_copied_texts:
        retained_lines = let(
            retained_lines,
            lambda retained: F.when(
                _all_blank(retained), F.split(text, "\n")
            ).otherwise(retained),
        )

    output_cols = {text_col: F.array_join("staying", "\n")}
    if with_counts:
        n_lines = F.array_size(F.split(text, "\n")).cast("long")
        counts = {"n_lines": n_lines, "n_removed": n_lines - F.array_size("staying")}
        output_cols |= {
            name: F.coalesce(count, F.lit(0)) for name, count in counts.items()
        }
    # The generator blocks predicate pushdown, so a downstream filter on the new text does not redo the line filtering.
    return unpack_row(
        packed_df.withColumn("staying", F.explode_outer(F.array(retained_lines))),
        output_cols,
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return ``line, n_sites, is_exact`` for lines on at least ``min_sites`` sites, given ``line, site`` rows."""
    if min_sites < 2:
        raise ValueError("min_sites must be at least 2, or every line would go")
    margin = math.ceil(STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits)).alias(
        "n_sites"
    )
    candidates_df = materialize(
        occurrences.groupBy("line")
        .agg(estimate)
        .where(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_df = split_join(
        occurrences,
        candidates_df.where(~is_above_margin).select("line"),
        "line",
        "left_semi",
    )
    exact_counts_df = borderline_df.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed_df = exact_counts_df.where(F.col("n_sites") >= min_sites).withColumn(
        "is_exact", F.lit(True)
    )
    return confirmed_df.unionByName(
        candidates_df.where(is_above_margin).withColumn("is_exact", F.lit(False))
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _all_blank(lines: Column) -> Column:
    return F.forall(lines, lambda line: _trim_line(line) == "")


def _drop_lines_by_hash(text: Column, sorted_hashes: list[int]) -> Column:
    hashes = nested_literal(sorted_hashes, "array<long>")

    def is_boilerplate(line_hash: Column) -> Column:
        return F.get(
            hashes, bisect_right(hashes, line_hash, len(sorted_hashes)) - 1
        ).eqNullSafe(line_hash)

    return F.filter(
        F.split(text, "\n"),
        lambda line: ~let(F.xxhash64(_trim_line(line)), is_boilerplate),
    )


def _drop_lines_by_position(text: Column, positions: Column) -> Column:
    def select_remaining(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions),
            lambda i: lines[i],
        )

    return let(F.split(text, "\n"), select_remaining)
