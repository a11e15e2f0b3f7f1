"""Schema profiling and type inference for JSON lines with no declared schema.

Each line is traversed level by level within its own row using Spark's parser, so only per-path
counts are shuffled. Each pass expands several levels, and further passes process only the lines
that are nested more deeply.

The parser returns every value as text, making the string ``"1"`` and the number ``1``
indistinguishable. Every string value is therefore masked as ``s`` first, which also turns most
array elements into duplicates. The same step prefixes keys with ``s``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarspark.sources.json_lines import is_blank, is_json_object
from scholarspark.sources.scratch import read_snapshots, snapshot

LEVELS_PER_PASS = 3

UNREADABLE = "unreadable"

# Matches a JSON string literal, capturing its content only if it is a key.
_STRING_CONTENT = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
_STRING_LITERAL = rf'"(?:({_STRING_CONTENT})(?="\s*+:)|{_STRING_CONTENT})"'


def profile_json_schema(lines: DataFrame) -> DataFrame:
    """Count the ``json_text`` lines containing each path and type, returning ``path, json_type, n_lines``.

    Paths look like ``authors[].name``. Every value of a duplicate key is counted. Lines that are not
    a JSON object are counted as ``unreadable`` under the empty path, and blank lines are skipped.
    """
    counts_df = _count_path_types(lines, for_columns=False)
    return counts_df.select(
        F.substr("path", F.lit(2)).alias("path"),
        F.col("kind").alias("json_type"),
        "n_lines",
    )


def infer_value_types(lines: DataFrame) -> DataFrame:
    """Infer the value types at each path of the well-formed lines, returning ``steps, kinds``.

    ``steps`` holds the path segments, each either ``[]`` or a dot followed by a key. ``kinds`` holds
    the JSON types, plus the narrower ``integer`` (fits in 64 bits) and ``empty object``. Only the
    last value of a duplicate key is used.
    """

    def decode_segment(segment: Column) -> Column:
        key = F.unhex(F.substr(segment, F.lit(2))).cast("string")
        return F.when(segment == "[]", segment).otherwise(F.concat(F.lit("."), key))

    segments = F.transform(
        F.regexp_extract_all("path", F.lit(r"\[\]|\.[0-9A-F]*"), 0), decode_segment
    )
    valid_df = _count_path_types(lines, for_columns=True).where(
        F.col("kind") != UNREADABLE
    )
    return valid_df.groupBy(segments.alias("steps")).agg(
        F.collect_set("kind").alias("kinds")
    )


def _count_path_types(lines: DataFrame, for_columns: bool) -> DataFrame:
    """Return ``kind, path, n_lines``. With ``for_columns``, keys are hex-encoded to escape path separators."""
    masked = F.when(
        is_json_object(), F.regexp_replace("json_text", _STRING_LITERAL, '"s$1"')
    )
    roots = lines.where(~is_blank()).select(
        F.lit("").alias("path"), F.ltrim(masked, F.lit(" \t\r\n")).alias("text")
    )
    traversal_df = roots.select(
        F.array_compact(F.array(F.when(F.isnull("text"), f"{UNREADABLE}:"))).alias(
            "found"
        ),
        F.array_compact(
            F.array(F.when(F.isnotnull("text"), F.struct("path", "text")))
        ).alias("pending"),
        F.lit(1).alias("n_lines"),
    )
    snapshots = []
    while not snapshots or snapshots[-1].figures["unfinished"]:
        for _ in range(LEVELS_PER_PASS):
            traversal_df = _expand_next_level(traversal_df, for_columns)
        is_finished = F.size("pending") == 0
        results_df = traversal_df.select(
            F.explode_outer(F.when(is_finished, F.array_distinct("found"))).alias(
                "shape"
            ),
            F.when(~is_finished, F.struct("found", "pending")).alias("walk"),
            "n_lines",
        )
        counts_df = results_df.groupBy("shape", "walk").agg(
            F.sum("n_lines").alias("n_lines")
        )
        snapshots.append(snapshot(counts_df, unfinished=F.count("walk")))
        traversal_df = (
            snapshots[-1].rows.where(F.isnotnull("walk")).select("walk.*", "n_lines")
        )
    parts = F.split("shape", ":", 2)
    path_types_df = read_snapshots(snapshots).where(F.isnotnull("shape"))
    return path_types_df.groupBy(parts[0].alias("kind"), parts[1].alias("path")).agg(
        F.sum("n_lines").alias("n_lines")
    )


def _expand_next_level(traversal_df: DataFrame, for_columns: bool) -> DataFrame:
    """Expand the ``pending`` objects and arrays by one level, appending each child's ``kind:path`` to ``found``."""
    values = F.flatten(
        F.transform(
            "pending", lambda container: _extract_child_values(container, for_columns)
        )
    )
    path_types = F.transform(
        "values",
        lambda x: F.concat_ws(":", _infer_json_type(x["text"], for_columns), x["path"]),
    )
    nested = F.filter(
        "values", lambda x: x["text"].startswith("{") | x["text"].startswith("[")
    )
    expanded_df = traversal_df.withColumn("values", values)
    return expanded_df.withColumns(
        {"found": F.concat("found", path_types), "pending": nested}
    ).drop("values")


def _extract_child_values(container: Column, for_columns: bool) -> Column:
    def build_child(text: Column, *suffix: Column) -> Column:
        return F.struct(
            F.concat(container["path"], *suffix).alias("path"), text.alias("text")
        )

    def entry_to_child(entry: Column) -> Column:
        key = F.substr(entry["key"], F.lit(2))
        return build_child(
            entry["value"], F.lit("."), F.hex(key) if for_columns else key
        )

    text = container["text"]
    entries = F.map_entries(F.from_json(text, "map<string, string>"))
    if for_columns:
        entries = F.transform(F.array(entries), _deduplicate_keys)[0]
    elements = F.transform(
        F.array_distinct(F.from_json(text, "array<string>")),
        lambda x: build_child(x, F.lit("[]")),
    )
    return F.when(text.startswith("{"), F.transform(entries, entry_to_child)).otherwise(
        elements
    )


def _deduplicate_keys(entries: Column) -> Column:
    keys = entries["key"]
    deduped = F.filter(
        entries,
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), entries).otherwise(
        deduped
    )


def _infer_json_type(text: Column, for_columns: bool) -> Column:
    use_narrow_types = F.lit(for_columns)
    return (
        F.when(text.startswith("s"), "string")
        .when(text.isNull(), "null")
        .when(use_narrow_types & (text == "{}"), "empty object")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(use_narrow_types & text.try_cast("long").isNotNull(), "integer")
        .otherwise("number")
    )
