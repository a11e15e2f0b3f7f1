"""The disruption index (Funk and Owen-Smith, 2017; Wu, Wang and Evans, 2019).

All three counts come from self-joining an inverted index on ``ref``, which pairs the papers citing a ref
with each other and with the cited paper. Each posting includes the paper's preceding refs (its prefix),
so a pair's contribution can be computed from the joined row alone.

The self-join is quadratic in a ref's citation count, so the most cited refs (top refs) are excluded from it.
They are encoded in a bitmask instead, and papers with the same year and relevant bits are counted as one group.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarspark.analytics.citations import extract_references
from scholarspark.corpus.papers import aggregate_paper_values
from scholarspark.graph.numbering import restore_vertex_names, assign_vertex_ids
from scholarspark.operators.joins import split_join, tiled_join, tiled_self_join
from scholarspark.sources.scratch import materialize

# Number of top refs counted via bitmasks, limited by the bits in a positive 64-bit integer.
N_TOP_REFS = 63

# Maximum number of refs a paper can have for its prefix arrays to be included in the self-join.
CARRIED_REFS = 256

_LATER_WITH_DISJOINT_MASKS = "year_b > year_a AND (mask_a & mask_b) = 0"
_COUNT_COLUMNS = ("n_citing", "n_together", "n_sharing")


def disruption(catalog: DataFrame, n_classics: int = N_TOP_REFS) -> DataFrame:
    """Return ``id, n_alone, n_together, n_bypassing, disruption`` for every paper.

    The three counts cover papers from later years that cite the focal paper but none of its refs, both
    the paper and at least one of its refs, or only its refs. The index is ``n_alone - n_together`` divided
    by the sum of all three; it is null for a paper with no refs or no such later papers.
    ``n_classics`` is the number of top refs encoded in the bitmask and does not affect the result.
    """
    references = materialize(extract_references(catalog))
    vertices = _index_ids_by_frequency(
        references, aggregate_paper_values(catalog, "year").dropna(subset="id")
    )
    top_refs = [
        row.vertex
        for row in vertices.select("vertex").orderBy("vertex").take(n_classics)
    ]
    ref_lists = _build_reference_lists(references, vertices, top_refs)
    postings = _build_inverted_index(ref_lists, top_refs)
    partial_counts = _union_by_name(
        _count_later_matches(postings),
        _count_later_sharing_top_ref(postings),
        ref_lists.select("id", "has_refs"),
    )
    totals = partial_counts.groupBy("id").agg(
        *map(_sum_or_zero, _COUNT_COLUMNS), F.bool_or("has_refs").alias("has_refs")
    )
    paper_counts = restore_vertex_names(totals, "id", vertices.select("id", "vertex"))

    n_alone = F.col("n_citing") - F.col("n_together")
    n_together = F.col("n_together")
    n_bypassing = F.col("n_sharing") - n_together
    disruption_index = F.when(
        F.col("has_refs"),
        F.try_divide(n_alone - n_together, n_alone + n_together + n_bypassing),
    )
    return paper_counts.select(
        "id",
        n_alone.alias("n_alone"),
        n_together,
        n_bypassing.alias("n_bypassing"),
        disruption_index.alias("disruption"),
    )


def _sum_or_zero(tally: str) -> Column:
    return F.coalesce(F.sum(tally), F.lit(0)).alias(tally)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _top_ref_bit(top_refs: list[int]) -> Column:
    """Return the mask bit for ``ref``, or 0 if it is not a top ref."""
    position = F.array_position(F.lit(top_refs).cast("array<long>"), F.col("ref")).cast(
        "int"
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position - 1)
    return F.when(F.col("ref").isin(top_refs), bit).otherwise(0)


def _index_ids_by_frequency(references: DataFrame, years: DataFrame) -> DataFrame:
    """Assign vertex ids by descending citation count and return ``id, vertex, is_paper, is_listed, year``.

    This order gives the most frequent join keys the shortest prefixes. An unresolved ref that is
    cited only once produces no pairs, so it gets no vertex id.
    """
    occurrences = _union_by_name(
        references.selectExpr("ref AS id", "false AS is_paper"),
        years.withColumn("is_paper", F.lit(True)),
    )
    frequencies = occurrences.groupBy("id").agg(
        F.count_if(~F.col("is_paper")).alias("n"),
        F.bool_or("is_paper").alias("is_paper"),
        F.min("year").alias("year"),
    )
    ranked_ids = frequencies.where("is_paper OR n > 1").selectExpr(
        "-n AS rank", "id", "is_paper", "year"
    )
    return assign_vertex_ids(ranked_ids).selectExpr(
        "id", "vertex", "is_paper", "rank < 0 AS is_listed", "year"
    )


def _encode_refs(references: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return ``id, ref`` with ``ref`` replaced by its vertex id, or null if it has none."""
    return split_join(
        references, vertices.selectExpr("id AS ref", "vertex"), "ref", "left"
    ).selectExpr("id", "vertex AS ref")


def _build_reference_lists(
    references: DataFrame, vertices: DataFrame, top_refs: list[int]
) -> DataFrame:
    """Return ``id, year, mask, has_refs, is_long, is_listed`` and sorted ``refs`` per paper, using vertex ids.

    A list longer than ``CARRIED_REFS`` is never collected into an array. Each of its refs gets an extra row instead.
    """
    by_paper = Window.partitionBy("id")
    enriched = _union_by_name(
        vertices.where("is_paper"), _encode_refs(references, vertices)
    ).withColumns(
        {
            "vertex": F.min("vertex").over(by_paper),
            "year": F.min("year").over(by_paper),
            "mask": F.bit_or(_top_ref_bit(top_refs)).over(by_paper),
            "has_refs": F.count("*").over(by_paper) > 1,
            "is_long": F.count("ref").over(by_paper) > CARRIED_REFS,
        }
    )
    collected_refs = F.collect_list(F.when(~F.col("is_long"), F.col("ref"))).over(
        by_paper
    )
    return materialize(
        enriched.withColumn(
            "refs",
            F.when(F.col("is_paper"), F.sort_array(collected_refs)).otherwise(
                F.array("ref")
            ),
        )
        .where("is_paper OR (is_long AND ref IS NOT NULL)")
        .selectExpr(
            "vertex AS id", "year", "mask", "has_refs", "is_long", "is_listed", "refs"
        )
    )


def _build_inverted_index(ref_lists: DataFrame, top_refs: list[int]) -> DataFrame:
    """Return one posting per dated paper and ``ref``, with the preceding refs in ``before``.

    A cited paper also gets a posting under its own id, with its whole ``refs`` array as the prefix.
    """
    exploded_refs = F.posexplode(
        F.expr("if(is_listed, array_append(refs, id), refs)")
    ).alias("place", "ref")
    prefix = F.slice("refs", 1, "place").alias("before")
    bit = _top_ref_bit(top_refs).alias("bit")
    # Filter on id explicitly, or Spark infers it for only one side of the self-join and shuffles each side separately.
    dated_lists = ref_lists.where("id IS NOT NULL AND year IS NOT NULL")
    return dated_lists.select("*", exploded_refs).select(
        "ref", "id", "year", "mask", "is_long", prefix, bit
    )


def _count_later_sharing_top_ref(postings: DataFrame) -> DataFrame:
    """Count the later papers that share a top ref with each paper, as ``id, n_sharing``.

    A pair is counted under its most cited shared top ref, so only the lower mask bits matter.
    """
    keys = ["bit", "year", "mask"]
    top_ref_postings = postings.where("bit > 0 AND id != ref").withColumn(
        "mask", F.expr("mask & (bit - 1)")
    )
    pairs = tiled_self_join(
        materialize(top_ref_postings.groupBy(*keys).count()), "bit"
    ).where(_LATER_WITH_DISJOINT_MASKS)
    later_counts = (
        pairs.groupBy("bit", "year_a", "mask_a")
        .agg(F.sum("count_b"))
        .toDF(*keys, "n_sharing")
    )
    return split_join(top_ref_postings, later_counts, keys).select("id", "n_sharing")


def _count_later_matches(postings: DataFrame) -> DataFrame:
    """Return partial counts by ``id``. ``n_sharing`` excludes papers that share a top ref.

    For a top ref, citing papers are joined only to the cited paper. Pairs with an ``is_long`` paper lack
    the prefix needed to detect an earlier match, so they are deduplicated by grouping on the pair.
    """
    value_columns = ["id", "year", "mask", "is_long", "before"]
    left, right = (
        postings.where("bit > 0").selectExpr(
            "ref", *(f"{name} AS {name}_{suffix}" for name in value_columns)
        )
        for suffix in "ab"
    )
    top_ref_pairs = tiled_join(left.where("id_a = ref"), right, "ref")
    # Postings under a paper's own id at most double the rows, so split the join to halve the refs each task sorts.
    buckets = (
        postings.where(f"bit = 0 AND ref % 2 = {parity}").select("ref", *value_columns)
        for parity in (0, 1)
    )
    pair_dfs = [top_ref_pairs, *(tiled_self_join(bucket, "ref") for bucket in buckets)]
    pair_counts = (
        _union_by_name(*map(_compute_pair_counts, pair_dfs))
        .groupBy("id", "partner")
        .agg(*map(_sum_or_zero, _COUNT_COLUMNS))
    )
    return pair_counts.selectExpr(
        "id",
        "n_citing",
        "if(partner IS NULL, n_together, least(n_citing, n_together + n_sharing)) AS n_together",
        "if(partner IS NULL, n_sharing, least(n_sharing, 1)) AS n_sharing",
    )


def _compute_pair_counts(meetings: DataFrame) -> DataFrame:
    """Compute what each joined row with a later paper ``b`` contributes to the counts of paper ``a``.

    ``n_sharing`` is counted at the pair's first shared ref. ``n_together`` (``b`` both cites ``a`` and shares
    a ref) is counted at whichever join key sorts later: the id of ``a`` or that first shared ref.
    """
    is_citation = F.expr("id_a = ref")
    has_prefix_overlap = F.expr(
        "(mask_a & mask_b) != 0 OR arrays_overlap(before_a, before_b)"
    )
    is_first_shared_ref = F.expr("id_b != ref") & ~has_prefix_overlap
    cites_both = F.when(is_citation, has_prefix_overlap).otherwise(
        F.array_contains("before_b", F.col("id_a"))
    )
    return meetings.where(
        F.expr("year_b > year_a") & (is_citation | is_first_shared_ref)
    ).select(
        F.col("id_a").alias("id"),
        F.expr("if(is_long_a OR is_long_b, id_b, NULL)").alias("partner"),
        is_citation.cast("long").alias("n_citing"),
        cites_both.cast("long").alias("n_together"),
        (~is_citation).cast("long").alias("n_sharing"),
    )
