"""Rule-based document quality filtering with cost-based rule ordering.

A document is kept if no rule rejects it, so rule order affects the cost but not the outcome: each
rule evaluates only the documents that passed earlier rules, and computes only the metrics it
needs. Rules are therefore profiled on a sample and ordered by rejections per second.
"""

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.llm.batches import rebatch_by_bytes, limit_batch_bytes
from scholarspark.llm.columns import sanitize_text, with_struct_fields
from scholarspark.llm.text_measures import TextBatch

BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class Rule:
    """A quality rule. ``rejects`` returns a mask of a batch's failing texts, usually by thresholding its metrics."""

    name: str
    rejects: Callable[[TextBatch], np.ndarray]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and CPU time per text, measured on a sample."""

    rule: Rule
    rejection_rate: float
    seconds_per_text: float


BASE_RULES = (
    Rule("too_short", lambda batch: batch["n_words"] < 10),
    Rule(
        "repeated_phrases",
        lambda batch: 100 * batch["n_repeat_words"] > 20 * batch["n_words"],
    ),
)

# Based on Rae et al. (2021) and Raffel et al. (2020), excluding their English-specific rules.
RULES = (
    *BASE_RULES,
    Rule("short_words", lambda batch: batch["word_chars"] < 2 * batch["n_words"]),
    Rule("long_words", lambda batch: batch["word_chars"] > 15 * batch["n_words"]),
    Rule("symbols", lambda batch: 10 * batch["n_symbols"] > batch["n_words"]),
    Rule("digits", lambda batch: 2 * batch["n_digits"] > batch["word_chars"]),
    Rule("capitals", lambda batch: 2 * batch["n_capitals"] > batch["word_chars"]),
    Rule("garbled", lambda batch: 100 * batch["n_garbled"] > batch["word_chars"]),
    Rule("filler", lambda batch: batch["n_filler_phrases"] > 0),
    # A heading repeated between paragraphs stays below this threshold; it indicates boilerplate, not low quality.
    Rule("repeated_lines", lambda batch: 2 * batch["n_dup_lines"] > batch["n_lines"]),
    Rule(
        "bullet_list",
        lambda batch: 100 * batch["n_bullet_lines"] > 90 * batch["n_lines"],
    ),
    Rule(
        "cut_off_lines",
        lambda batch: 100 * batch["n_ellipsis_lines"] > 30 * batch["n_lines"],
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_col: str = "text",
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    seed: int = 0,
) -> DataFrame:
    """Add a ``kept`` flag, the first failing rule as ``rejected_by``, and the metrics listed in ``report``.

    A sample of about ``sample_rows`` documents is used only to order the rules. The order depends on
    timings, so ``rejected_by`` may vary between runs for a document that fails several rules.
    Null text is treated as empty: all its metrics are 0 and the default rules reject it as too short.
    Long texts are not truncated, and a value exactly at a rule's threshold passes. All rows are returned,
    including duplicates, and existing output columns are overwritten. Empty input yields empty output.
    """
    estimates = estimate_rules(
        docs,
        rules,
        text_col=text_col,
        report=report,
        sample_rows=sample_rows,
        seed=seed,
    )
    ordered_rules = order_rules_by_efficiency(estimates)
    fields = [f"{metric}: long" for metric in report] + [
        "kept: boolean",
        "rejected_by: string",
    ]

    @F.arrow_udf(f"struct<{', '.join(fields)}>")
    def evaluate_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = pa.array([*(rule.name for rule in ordered_rules), None], pa.string())
        for batch in map(TextBatch, rebatch_by_bytes(batches, BATCH_BYTES)):
            metrics = [batch[metric] for metric in report]
            n_passed = run_cascade(batch, ordered_rules)
            yield pa.StructArray.from_arrays(
                [*metrics, n_passed == len(ordered_rules), names.take(n_passed)],
                [*report, "kept", "rejected_by"],
            )

    limit_batch_bytes(docs.sparkSession)
    return with_struct_fields(docs, evaluate_rules(sanitize_text(text_col)))


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text_col: str = "text",
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
    seed: int = 0,
) -> list[RuleEstimate]:
    """Profile each rule independently on a sample in the scan tasks, excluding the cost of metrics in ``report``."""

    def profile_rules(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(
            TextBatch,
            rebatch_by_bytes(
                (records.column(0) for records in record_batches), BATCH_BYTES
            ),
        ):
            precomputed = {metric: batch[metric] for metric in report}
            for index, rule in enumerate(rules):
                start_time = time.thread_time()
                n_rejected = int(
                    rule.rejects(TextBatch(batch.texts, dict(precomputed))).sum()
                )
                stats = {
                    "tried": len(batch.texts),
                    "rejected": n_rejected,
                    "seconds": time.thread_time() - start_time,
                }
                yield pa.RecordBatch.from_pylist([{"rule": index, **stats}])

    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = docs.select(sanitize_text(text_col).alias("text")).sample(fraction, seed)
    rule_stats = (
        sample.mapInArrow(
            profile_rules, "rule long, tried long, rejected long, seconds double"
        )
        .groupBy("rule")
        .agg(F.sum("rejected") / F.sum("tried"), F.sum("seconds") / F.sum("tried"))
    )
    stats_by_rule = {index: stats for index, *stats in rule_stats.collect()}
    return [
        RuleEstimate(rule, *stats_by_rule.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]


def order_rules_by_efficiency(estimates: Sequence[RuleEstimate]) -> list[Rule]:
    """Sort rules by rejections per second, descending. Rules with no rejections come last, cheapest first."""

    def sort_key(estimate: RuleEstimate) -> tuple[float, float]:
        return (
            -estimate.rejection_rate / max(estimate.seconds_per_text, 1e-12),
            estimate.seconds_per_text,
        )

    return [estimate.rule for estimate in sorted(estimates, key=sort_key)]


def run_cascade(batch: TextBatch, rules: Sequence[Rule]) -> np.ndarray:
    """Return the number of rules each text passes, short-circuiting at its first rejection."""
    n_passed = np.zeros(len(batch.texts), np.int64)
    remaining = np.arange(len(batch.texts))
    for rule in rules:
        if not remaining.size:
            break
        if (is_rejected := rule.rejects(batch)).any():
            batch = batch.where(~is_rejected)
            remaining = remaining[~is_rejected]
        n_passed[remaining] += 1
    return n_passed
