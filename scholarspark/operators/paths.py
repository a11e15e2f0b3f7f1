"""The strongest two-step paths from each owner, found without listing all paths through a hub."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.joins import split_join, tiled_join
from scholarspark.operators.ranking import number_rows, top_per_group
from scholarspark.sources.scratch import materialize, snapshot

# An owner who knows all the leading targets reads this many further pages at a time: eight times as far.
PAGES_PER_PASS = 3


def top_k_two_hop_targets(
    first: DataFrame,
    second: DataFrame,
    catch_all: object,
    unknown: Callable[[DataFrame], DataFrame],
    count: int,
) -> DataFrame:
    """``owner, target, score, position``: each owner's ``count`` best targets among those it does not know.

    ``first`` has ``owner, via, strength`` and ``second`` has ``via, target, strength``; neither
    repeats a pair, and strengths are positive. The via ``catch_all`` must join every owner to every
    target. ``unknown`` keeps those rows of ``owner, target, score`` that may be offered, and
    sees any further columns of the two tables too. A target's score is the greatest product of
    strengths on a path to it, and ties go to the smaller target.

    The result is exact. Each via's targets are ranked into pages of growing length. The first
    pages, and as much of ``catch_all`` as it takes, set a bar for each owner. A further page is
    read only if its first entry beats that bar, so the many weak paths through a crowd never are.
    """
    first = materialize(first.withColumnRenamed("strength", "weight"))
    numbered = number_rows(second, "via", [F.desc("strength"), "target"]).withColumn(
        "page", _page_index(2 * count)
    )
    lists = snapshot(
        numbered, last_page=F.max(F.when(F.col("via") == catch_all, F.col("page")))
    )
    score = (F.col("weight") * F.col("strength")).alias("score")

    def ranked(offers: DataFrame) -> DataFrame:
        scored = offers.groupBy("owner", "target").agg(F.max("score").alias("score"))
        return top_per_group(scored, "owner", [F.desc("score"), "target"], count)

    def best(paths: DataFrame, so_far: DataFrame | None = None) -> DataFrame:
        found = ranked(unknown(paths.select("*", score)))
        return (
            found
            if so_far is None
            else ranked(found.unionByName(so_far).repartition("owner"))
        )

    def read(requests: DataFrame) -> DataFrame:
        return tiled_join(requests, lists.rows.where("page > 0"), ["via", "page"])

    leaders = snapshot(best(split_join(first, lists.rows.where("page = 0"), "via")))
    for page in range(1, (lists.figures["last_page"] or 0) + 1, PAGES_PER_PASS):
        served = leaders.rows.where(F.col("position") == count)
        short = snapshot(
            first.where(F.col("via") == catch_all).join(served, "owner", "left_anti")
        )
        if not short.count:
            break
        requests = short.rows.withColumn(
            "page", F.explode(F.sequence(F.lit(page), F.lit(page + PAGES_PER_PASS - 1)))
        )
        earlier = leaders
        leaders = snapshot(best(read(requests), leaders.rows))
        earlier.discard()

    bars = leaders.rows.groupBy("owner").agg(
        F.max(_sort_key(F.col("score"))).alias("bar")
    )
    page_tops = lists.rows.where(
        F.expr(f"page > 0 AND position = shiftleft({count}L, page) + 1")
    )
    promising = split_join(split_join(first, page_tops, "via"), bars, "owner").where(
        _sort_key(score) < F.col("bar")
    )
    return best(
        read(materialize(promising.select(*first.columns, "page"))), leaders.rows
    )


def _sort_key(score: Column) -> Column:
    """Sorts offers from the best to the worst."""
    return F.struct((-score).alias("cost"), "target")


def _page_index(first_length: int) -> Column:
    """Positions fall into pages 0, 1, 2, ..., each as long as all before it."""
    before = F.expr(f"(position - 1) DIV {first_length}")
    return F.when(before == 0, 0).otherwise(F.length(F.bin(before)))
