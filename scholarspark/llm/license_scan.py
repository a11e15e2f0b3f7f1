"""License detection by Dice similarity of word bigrams, using only built-in functions and no shuffle.

A license may be an entire document or a single sentence, so the full text and each paragraph, line
and sentence are compared with the templates. Two lossless prefilters run first. A passage must
contain a prefilter bigram, without which no template can match; and since Dice is at most
``2 * min(a, b) / (a + b)`` for sets of sizes ``a`` and ``b``, only templates of a similar size are scored.

A license may also be part of a sentence, or span several paragraphs of a longer text. To catch these, a
sliding window of the template's word count scans each text that contains enough of that template's bigrams.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarspark.llm.columns import nested_literal, bisect_right, let, sanitize_text
from scholarspark.llm.license_templates import NO_GRANT, TEMPLATES

# Delimiters for paragraphs (a line that is blank or only comment markers), lines, and sentences across or within lines.
PASSAGE_BREAK_PATTERNS = (
    r"\n[ \t\r#*/;-]*+\n",
    r"\n",
    r"(?<=[.!?])\s++",
    r"(?<=[.!?])\s++|\n",
)

# Windows must match templates of up to this many words exactly, since changing one word can change the license.
NOTICE_WORDS = 20

# A raw word plus trailing separators. A dotted capital I lowercases to "i" plus a combining mark, so it ends a word.
RAW_WORD_PATTERN = r"(?:[\p{L}\p{N}&&[^\u0130]]*+\u0130|[\p{L}\p{N}]++)[^\p{L}\p{N}]*+"

MATCHES_TYPE = "array<struct<license: string, dice: double, passage: string>>"

# Prevents rounding error from pruning a template that scores exactly at the threshold.
EPSILON = 1e-9

# Size limit for a template folder, since templates are sent to every task.
MAX_TEMPLATE_BYTES = 16 << 20


def scan_licenses(
    docs: DataFrame,
    *,
    text_col: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add ``matches``, the detected licenses, plus the ``license`` and ``dice`` of the top match.

    ``templates`` holds (license, template text) pairs. A passage matches its most similar template
    if the score is at least ``min_dice``. Each template's best window matches on the same condition,
    unless a higher-ranked window overlaps most of it. Windows must match templates of up to
    ``NOTICE_WORDS`` words exactly.

    ``matches`` has one ``license, dice, passage`` per license, by descending score. Ties are broken by
    license, then by passage, with windows last. "All rights reserved" ranks last regardless of score,
    since many licenses begin with those words. Null, empty or unmatched texts get an empty array and
    two nulls. Very long texts are scanned in full, in near-linear time. All rows are preserved,
    including duplicates, and existing columns with the three output names are overwritten. Empty
    input gives empty output.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    bigram_sets = _compute_template_bigrams(docs.sparkSession, templates)
    prefilter_bigrams = {
        bigram
        for _, bigrams, _ in bigram_sets
        for bigram in select_prefilter_bigrams(bigrams, min_dice)
    }
    vocabulary = nested_literal(
        sorted({bigram for _, bigrams, _ in bigram_sets for bigram in bigrams}),
        "array<string>",
    )
    template_array = nested_literal(
        [
            {"license": name, "bigrams": sorted(bigrams), "n_words": n_words}
            for name, bigrams, n_words in bigram_sets
        ],
        "array<struct<license: string, bigrams: array<string>, n_words: int>>",
    )

    def passes_prefilter(text: Column) -> Column:
        return let(
            normalised_words(text),
            lambda words: _contains_any_bigram(words, prefilter_bigrams),
        )

    text = sanitize_text(text_col)
    passages = F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, pattern) for pattern in PASSAGE_BREAK_PATTERNS),
        )
    )
    candidates = F.transform(F.filter(passages, passes_prefilter), _with_bigrams)
    hits = F.flatten(
        F.transform(
            candidates,
            lambda passage: _match_passage(passage, template_array, min_dice),
        )
    )
    window_hits = let(
        _find_best_windows(text, template_array, vocabulary, min_dice),
        lambda windows: _select_window_hits(text, windows),
    )
    ranked_matches = let(
        _keep_best_per_license(F.concat(hits, window_hits)), _order_grants_first
    )
    matches = F.when(passes_prefilter(text), ranked_matches).otherwise(
        F.array().cast(MATCHES_TYPE)
    )
    best_match = F.get("matches", 0)
    # Without a generator, Spark scans in-memory rows before parsing the templates and hashing the prefilter bigrams.
    scanned_df = docs.withColumn("matches", F.explode_outer(F.array(matches)))
    return scanned_df.withColumns(
        {"license": best_match["license"], "dice": best_match["dice"]}
    )


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read full-text templates from a folder with one ``<license>.txt`` file per license."""
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter="*.txt")
    (n_bytes,) = files_df.select(F.sum("length")).first()
    if (n_bytes or 0) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"{folder} holds {n_bytes} bytes of templates, more than {MAX_TEMPLATE_BYTES}"
        )
    name = F.regexp_extract("path", r"([^/]+)\.txt$", 1)
    return sorted(map(tuple, files_df.select(name, sanitize_text("content")).collect()))


def normalised_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, normalizing "licence" to "license"."""
    lowered = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{N}]++"), 0)


def select_prefilter_bigrams(bigrams: set[str], min_dice: float) -> list[str]:
    """Select enough of a template's longest (likely rarest) bigrams that any match must contain one."""
    min_overlap = math.ceil(len(bigrams) * min_dice / (2 - min_dice) - EPSILON)
    return sorted(bigrams, key=lambda bigram: (-len(bigram), bigram))[
        : len(bigrams) - min_overlap + 1
    ]


def _compute_template_bigrams(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> list[tuple[str, set, int]]:
    """Return each template's license, bigrams and word count, normalized by the same expression as the documents."""
    template_texts = nested_literal(
        [template_text for _, template_text in templates], "array<string>"
    )
    (word_lists,) = (
        spark.range(1, numPartitions=1)
        .select(F.transform(template_texts, normalised_words))
        .first()
    )
    tokenized = zip((name for name, _ in templates), word_lists, strict=True)
    return [
        (name, set(map(" ".join, pairwise(words))), len(words))
        for name, words in tokenized
        if len(words) > 1
    ]


def _contains_any_bigram(words: Column, bigrams: set[str]) -> Column:
    """Check whether ``words`` contains any of ``bigrams``. A pair is concatenated only if its first word matches."""
    first_words = {bigram.split()[0] for bigram in bigrams}
    # A SQL string sends thousands of literals to the JVM in one call. Normalized words need no escaping.
    first_words_sql, bigrams_sql = (
        ", ".join(f"'{value}'" for value in sorted(values) or [""])
        for values in (first_words, bigrams)
    )
    is_match = F.expr(
        f"(word, follower) -> word IN ({first_words_sql}) AND concat_ws(' ', word, follower) IN ({bigrams_sql})"
    )
    return F.array_contains(
        F.call_function("zip_with", words, F.slice(words, 2, F.size(words)), is_match),
        True,
    )


def _extract_bigrams(text: Column) -> Column:
    def to_bigrams(words: Column) -> Column:
        return F.transform(
            F.slice(words, 2, F.size(words)),
            lambda word, i: F.concat_ws(" ", F.get(words, i), word),
        )

    return let(normalised_words(text), to_bigrams)


def _with_bigrams(passage: Column) -> Column:
    return F.struct(
        passage.alias("text"),
        F.array_distinct(_extract_bigrams(passage)).alias("bigrams"),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _match_passage(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return an array with the passage's best hit, or an empty array. Hits sort by descending similarity."""
    size = F.size(passage["bigrams"])
    ratio = min_dice / (2 - min_dice) * (1 - EPSILON)
    candidates = F.filter(
        templates,
        lambda template: F.size(template["bigrams"]).between(
            size * ratio, size / ratio
        ),
    )

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(passage["bigrams"], template["bigrams"]))
        dice = 2 * overlap / (size + F.size(template["bigrams"]))
        return _struct(
            order=-dice,
            license=template["license"],
            is_window=F.lit(False),
            passage=passage["text"],
        )

    hits = F.filter(
        F.transform(candidates, score_template), lambda hit: -hit["order"] >= min_dice
    )
    return F.slice(F.sort_array(hits), 1, 1)


def _find_best_windows(
    text: Column, templates: Column, vocabulary: Column, min_dice: float
) -> Column:
    """Return each template's best window that meets its threshold. ``vocabulary`` holds all template bigrams."""

    def get_threshold(template: Column) -> Column:
        return F.when(template["n_words"] <= NOTICE_WORDS, 1.0).otherwise(min_dice)

    def select_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = (
                F.size(template["bigrams"])
                * get_threshold(template)
                / (2 - get_threshold(template))
                - EPSILON
            )
            return (F.size(known_bigrams) >= min_overlap) & (
                F.size(F.array_intersect(known_bigrams, template["bigrams"]))
                >= min_overlap
            )

        return F.filter(templates, has_min_overlap)

    def match_candidates(bigrams: Column, candidates: Column) -> Column:
        def find_best_per_template(annotated_bigrams: Column) -> Column:
            return F.transform(
                candidates,
                lambda template: _find_best_window(
                    annotated_bigrams, template, get_threshold(template)
                ),
            )

        bigrams_to_scan = F.when(F.size(candidates) > 0, bigrams)
        return F.filter(
            let(_with_duplicate_distances(bigrams_to_scan), find_best_per_template),
            lambda window: window.isNotNull(),
        )

    def find_windows(bigrams: Column) -> Column:
        candidates = let(F.array_intersect(vocabulary, bigrams), select_candidates)
        return let(
            candidates,
            lambda bound_candidates: match_candidates(bigrams, bound_candidates),
        )

    return let(_extract_bigrams(text), find_windows)


def _with_duplicate_distances(bigrams: Column) -> Column:
    """Annotate each bigram, in order, with the distance to its nearest duplicate ``before`` and ``after``, or null."""

    def compute_distances(sorted_bigrams: Column) -> Column:
        def with_distances(current: Column, rank: Column) -> Column:
            before, after = (
                F.when(
                    neighbor["bigram"] == current["bigram"],
                    F.abs(neighbor["at"] - current["at"]),
                )
                for neighbor in (
                    F.get(sorted_bigrams, rank - 1),
                    F.get(sorted_bigrams, rank + 1),
                )
            )
            return _struct(
                at=current["at"], bigram=current["bigram"], before=before, after=after
            )

        return F.sort_array(F.transform(sorted_bigrams, with_distances))

    return let(
        F.sort_array(
            F.transform(bigrams, lambda bigram, i: _struct(bigram=bigram, at=i))
        ),
        compute_distances,
    )


def _find_best_window(
    annotated_bigrams: Column, template: Column, threshold: Column
) -> Column:
    """Return the earliest window with the highest Dice score, or null if that score is below ``threshold``.

    Each step adds one bigram and drops another. Either affects the counts only if it has no duplicate between the two.
    """
    template_bigrams = template["bigrams"]
    width = F.least(template["n_words"] - 1, F.size(annotated_bigrams))

    def flag_bigram(entry: Column) -> Column:
        enters, leaves = (
            F.coalesce(entry[side] >= width, F.lit(True)).cast("int")
            for side in ("before", "after")
        )
        is_shared = F.get(
            template_bigrams,
            bisect_right(template_bigrams, entry["bigram"], MAX_TEMPLATE_BYTES) - 1,
        ).eqNullSafe(entry["bigram"])
        return _struct(
            at=entry["at"],
            enters=enters,
            leaves=leaves,
            is_shared=is_shared.cast("int"),
        )

    def slide_window(flags: Column) -> Column:
        def advance(acc: Column, incoming: Column) -> Column:
            start = incoming["at"] - width + 1
            n_dropped, was_shared = (
                F.coalesce(F.get(flags, start - 1)[key], F.lit(0))
                for key in ("leaves", "is_shared")
            )
            size = acc["size"] + incoming["enters"] - n_dropped
            overlap = (
                acc["shared"]
                + incoming["enters"] * incoming["is_shared"]
                - n_dropped * was_shared
            )
            window = F.when(
                start >= 0,
                _struct(
                    order=-2 * overlap / (size + F.size(template_bigrams)), start=start
                ),
            )
            return _struct(size=size, shared=overlap, best=F.least(acc["best"], window))

        initial_best = _struct(order=F.lit(0.0), start=F.lit(0))
        return F.aggregate(
            flags, _struct(size=F.lit(0), shared=F.lit(0), best=initial_best), advance
        )["best"]

    def build_result(best: Column) -> Column:
        rank = _struct(
            order=best["order"], shortness=-width, license=template["license"]
        )
        window = _struct(rank=rank, start=best["start"], stop=best["start"] + width + 1)
        return F.when(-best["order"] >= threshold, window)

    return let(
        let(F.transform(annotated_bigrams, flag_bigram), slide_window), build_result
    )


def _select_window_hits(text: Column, windows: Column) -> Column:
    """Convert windows to hits, dropping any mostly covered by a better one, since related licenses share most words."""

    def is_covered(window: Column) -> Column:
        def covers(other: Column) -> Column:
            overlap = F.least(window["stop"], other["stop"]) - F.greatest(
                window["start"], other["start"]
            )
            return (other["rank"] < window["rank"]) & (
                2 * overlap > window["stop"] - window["start"]
            )

        return F.exists(windows, covers)

    def to_hit(window: Column) -> Column:
        rank = window["rank"]
        start = window["start"]
        stop = window["stop"]
        raw_text = F.array_join(
            F.slice(
                F.regexp_extract_all(text, F.lit(RAW_WORD_PATTERN), 0),
                start + 1,
                stop - start,
            ),
            "",
        )
        passage = F.regexp_extract(raw_text, r"(?s)^.*[\p{L}\p{N}]", 0)
        return _struct(
            order=rank["order"],
            license=rank["license"],
            is_window=F.lit(True),
            passage=passage,
        )

    return F.transform(F.filter(windows, lambda window: ~is_covered(window)), to_hit)


def _order_grants_first(matches: Column) -> Column:
    grants = F.filter(matches, lambda match: match["license"] != NO_GRANT)
    return F.concat(
        grants, F.filter(matches, lambda match: match["license"] == NO_GRANT)
    )


def _keep_best_per_license(hits: Column) -> Column:
    def add_if_new(acc: Column, hit: Column) -> Column:
        match = F.array(F.struct(hit["license"], -hit["order"], hit["passage"])).cast(
            MATCHES_TYPE
        )
        return F.when(F.array_contains(acc["license"], hit["license"]), acc).otherwise(
            F.concat(acc, match)
        )

    return F.aggregate(F.sort_array(hits), F.array().cast(MATCHES_TYPE), add_if_new)
