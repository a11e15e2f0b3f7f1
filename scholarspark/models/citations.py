"""Predict a paper's citation count from its age, venue, fields of study and authors.

The model is additive in log citations. Effects are fitted in stages, from the broadest to the
most specific, each on the residuals of the previous stages. An effect is a group's mean residual,
shrunk towards zero for small groups.

Papers are assigned to folds by a hash of their id, and all predictions are out-of-fold. The
per-fold models are fitted together, as columns of the same DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.corpus.papers import aggregate_paper_values
from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize

FOLDS = 5

# Each stage maps the group kinds it fits to their shrinkage: the group size at which the mean gets half weight.
STAGES = (
    {"era": 5},
    {"year": 20, "venue": 8},
    {"fos": 20, "team_size": 30, "authors": 8},
)

_OUT_OF_FOLD_COLUMNS = [f"without_{fold}" for fold in range(FOLDS)]


def predict_citations(records: DataFrame) -> DataFrame:
    """Return ``id, log_citations, predicted``; a large positive residual marks an unusually well-cited paper."""
    papers = materialize(
        aggregate_paper_values(records, "n_citation").select(
            "id",
            F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int").alias("fold"),
            F.log1p(F.greatest("n_citation", F.lit(0))).alias("log_citations"),
        )
    )
    means = papers.agg(
        *(F.avg(_exclude_fold(fold, F.col("log_citations"))) for fold in range(FOLDS))
    ).first()
    papers = papers.withColumns(
        {name: F.lit(mean or 0.0) for name, mean in zip(_OUT_OF_FOLD_COLUMNS, means)}
    )
    for stage in STAGES:
        papers = materialize(
            _fit_stage(papers, _get_group_memberships(records, stage), stage)
        )
    return papers.select(
        "id",
        "log_citations",
        F.array(*_OUT_OF_FOLD_COLUMNS)[F.col("fold")].alias("predicted"),
    )


def _exclude_fold(fold: int, value: Column) -> Column:
    return F.when(F.col("fold") != fold, value)


def _get_group_memberships(records: DataFrame, stage: Mapping[str, int]) -> DataFrame:
    """Return distinct ``id, kind, group`` rows for the groups fitted in ``stage``."""
    groups = {
        "era": F.array(F.floor(F.col("year") / 5)),
        "year": F.array("year"),
        "venue": F.array("venue"),
        "fos": F.col("fos"),
        "team_size": F.array(F.ceil(F.log2(F.array_size("authors")))),
        "authors": F.col("authors"),
    }
    kind_structs = [
        F.struct(F.lit(kind), groups[kind].cast("array<string>")) for kind in stage
    ]
    group_arrays = records.select(
        "id", F.inline(F.array(*kind_structs)).alias("kind", "groups")
    )
    return group_arrays.select(
        "id", "kind", F.explode("groups").alias("group")
    ).distinct()


def _fit_stage(
    papers: DataFrame, memberships: DataFrame, stage: Mapping[str, int]
) -> DataFrame:
    """Fit one stage and add its effects to the predictions, averaging over a paper's groups within each kind."""
    memberships = materialize(memberships)
    shrinkage = F.map_from_arrays(F.lit(list(stage)), F.lit(list(stage.values())))[
        F.col("kind")
    ]

    def estimate_effect(fold: int, prediction_col: str) -> Column:
        residual = _exclude_fold(fold, F.col("log_citations") - F.col(prediction_col))
        return (
            F.coalesce(F.sum(residual), F.lit(0.0)) / (F.count(residual) + shrinkage)
        ).alias(prediction_col)

    effects = (
        split_join(memberships, papers, "id")
        .groupBy("kind", "group")
        .agg(
            *(
                estimate_effect(fold, prediction_col)
                for fold, prediction_col in enumerate(_OUT_OF_FOLD_COLUMNS)
            )
        )
    )
    effects_by_kind = (
        split_join(memberships, effects, ["kind", "group"])
        .groupBy("id", "kind")
        .agg(*(F.avg(name).alias(name) for name in _OUT_OF_FOLD_COLUMNS))
    )
    passthrough_cols = (F.max(name).alias(name) for name in ("fold", "log_citations"))
    return (
        papers.unionByName(effects_by_kind, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            *passthrough_cols,
            *(F.sum(name).alias(name) for name in _OUT_OF_FOLD_COLUMNS),
        )
    )
