"""Tests that rules reject low-quality text and keep prose, and that rule order affects cost but not which rows pass."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarspark.llm import queries
from scholarspark.llm.quality_cascade import (
    RULES,
    Rule,
    RuleEstimate,
    order_rules_by_efficiency,
    estimate_rules,
    apply_quality_rules,
    run_cascade,
)
from scholarspark.llm.text_measures import TextBatch
from tests.llm.documents import generate_text, create_df_from_texts, split_words

HIGH_QUALITY_TEXT = generate_text(1, 100)
REPETITIVE_TEXTS = st.lists(
    st.sampled_from(["a ", "a\n", "é# ", "\x0b"]), min_size=9
).map("".join)

# Synthetic test data: each text violates only the rule named by its key.
LOW_QUALITY_TEXTS = {
    "too_short": "only a few words",
    "repeated_phrases": HIGH_QUALITY_TEXT + " buy this thing right now" * 8,
    "short_words": " ".join("abcdefghijklmnop"),
    "long_words": " ".join(word * 9 for word in split_words(HIGH_QUALITY_TEXT)),
    "symbols": HIGH_QUALITY_TEXT.replace(" ", "## "),
    "digits": " ".join(str(1000 + n) for n in range(50)),
    "capitals": HIGH_QUALITY_TEXT.upper(),
    "garbled": HIGH_QUALITY_TEXT.replace("e", "�"),
    "filler": HIGH_QUALITY_TEXT + " Lorem Ipsum",
    "repeated_lines": generate_text(2, 200).replace("\n", " ") + "\nagain" * 4,
    "bullet_list": "- " + HIGH_QUALITY_TEXT.replace("\n", "\n • "),
    "cut_off_lines": HIGH_QUALITY_TEXT.replace("\n", "...\n"),
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.text() | REPETITIVE_TEXTS, min_size=1))
def test_metrics_match_reference_implementation(texts):
    batch = TextBatch(pa.array(["skipped", *texts])[1:])
    assert list(zip(*(batch[name] for name in queries.BASE_METRICS))) == [
        reference_quality_metrics(text) for text in texts
    ]


def test_each_rule_rejects_its_low_quality_text(spark):
    result = apply_quality_rules(
        create_df_from_texts(
            spark, [HIGH_QUALITY_TEXT, None, *LOW_QUALITY_TEXTS.values()]
        )
    ).collect()
    expected = [
        (True, None),
        (False, "too_short"),
        *((False, name) for name in LOW_QUALITY_TEXTS),
    ]
    assert [(row.kept, row.rejected_by) for row in result] == expected
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in RULES}


def test_later_rules_skip_rejected_texts_regardless_of_order():
    texts = pa.array([*LOW_QUALITY_TEXTS.values(), HIGH_QUALITY_TEXT])
    seen = []

    def record_batch(batch):
        seen.append(batch.texts.to_pylist())
        return np.zeros(len(batch.texts), bool)

    for rules in (RULES, RULES[::-1]):
        run_cascade(TextBatch(texts), [*rules, Rule("watch", record_batch)])
    assert seen == [[HIGH_QUALITY_TEXT], [HIGH_QUALITY_TEXT]]


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = {
        "idle and slow": (0, 9),
        "strict but slow": (0.9, 10),
        "idle": (0, 1),
        "mild but quick": (0.1, 1),
    }
    ordered = order_rules_by_efficiency(
        [RuleEstimate(Rule(name, None), *stats) for name, stats in rule_stats.items()]
    )
    assert [rule.name for rule in ordered] == [
        "mild but quick",
        "strict but slow",
        "idle",
        "idle and slow",
    ]


def test_cost_and_selectivity_are_measured(spark):
    def slow_predicate(batch):
        sum(range(2_000_000))
        return batch["n_words"] < 30

    rules = [
        Rule("slow", slow_predicate),
        Rule("quick", lambda batch: batch["n_words"] < 20),
    ]
    estimates = estimate_rules(
        create_df_from_texts(spark, [generate_text(n, n) for n in range(100)]),
        rules,
        report=["n_words"],
    )
    assert [estimate.rejection_rate for estimate in estimates] == [0.3, 0.2]
    assert order_rules_by_efficiency(estimates) == rules[::-1]


def test_predictions_agree_with_manual_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labeled_rows = (
        queries.document_quality(spark, sample_dir).join(labels, "doc_id").collect()
    )
    for quality in (0, 1):
        predictions = [
            row.kept
            for row in labeled_rows
            if row.quality == quality and not row.base_failed
        ]
        assert predictions.count(bool(quality)) >= 0.98 * len(predictions) > 0
