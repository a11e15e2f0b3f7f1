"""Batch and streaming readers for JSON Lines files.

Lines are read as text and then parsed. Spark's JSON reader would flag both a truncated line and
a line with a single type mismatch as corrupt, but only the former is malformed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scholarspark.sources.landing import landing_reader
from scholarspark.sources.schemas import Source

BLANK_LINE = r"\A[ \t]*\z"

# Spark's parser accepts these two non-standard JSON extensions by default.
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A lone carriage return is whitespace in JSON, not a line separator.
_TEXT_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    text = F.rtrim("value", F.lit("\r"))
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"), text.alias("json_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line under a folder or glob as ``file_name`` (the full path) and ``json_text``.

    Files may be compressed.
    """
    return _select_line_columns(spark.read.text(str(path), **_TEXT_READ_OPTIONS))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the files in a landing folder, with the same columns as ``read_lines``."""
    return _select_line_columns(
        landing_reader(spark, files_per_batch).text(str(path), **_TEXT_READ_OPTIONS)
    )


def is_blank() -> Column:
    return F.col("json_text").rlike(BLANK_LINE)


def is_json_object() -> Column:
    """Check whether ``json_text`` is one complete JSON object with no trailing content.

    Spark's parser stops after the first value, so the line is wrapped in an array and followed by a
    sentinel, which is the second element only if the line is exactly one value. The sentinel is the
    line's own MD5 hash, which the line cannot contain. None of the line's values are materialized.
    """
    sentinel = F.md5("json_text")
    wrapped_json = F.concat(
        F.lit("["), "json_text", F.lit(', {"line digest": "'), sentinel, F.lit('"}]')
    )
    values = F.from_json(
        wrapped_json, "array<struct<`line digest`: string>>", _STRICT_JSON_OPTIONS
    )

    def is_object_and_sentinel(pair: Column) -> Column:
        return F.get(pair, 0).isNotNull() & F.get(pair, 1)["line digest"].eqNullSafe(
            sentinel
        )

    # Binding the array in a higher-order function avoids parsing it again for the second condition.
    return F.exists(F.array(values), is_object_and_sentinel)


def classify_lines(
    lines: DataFrame, json_schema: StructType, target_schema: StructType
) -> DataFrame:
    """Classify non-blank lines in one pass, returning a ``readable`` flag and the parsed ``row`` or raw ``reject``.

    ``json_schema`` names the fields by JSON key, and ``target_schema`` is the same schema with output
    column names. String columns accept any value as text, with numbers in their shortest form. Other
    mistyped or missing fields are null, as are arrays with a mistyped element. Unknown fields are ignored.
    """
    # Make the corrupt record column name longer than any field name so that they cannot collide.
    options = {"columnNameOfCorruptRecord": "_" + max(json_schema.names, key=len)}
    is_readable = F.col("readable")
    # Wrapping an expression in a generator prevents it from being re-evaluated for each downstream filter.
    flagged_df = lines.where(~is_blank()).withColumn(
        "readable", F.explode_outer(F.array(is_json_object()))
    )
    row = F.when(
        is_readable, F.from_json("json_text", json_schema, options).cast(target_schema)
    )
    reject = F.when(~is_readable, F.struct("file_name", "json_text"))
    return flagged_df.select(
        "readable", F.explode_outer(F.array(row)).alias("row"), reject.alias("reject")
    )


def classify_source_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Apply ``classify_lines`` using the source's schema."""
    json_fields = [
        StructField(source.json_keys.get(field.name, field.name), field.dataType)
        for field in source.schema
    ]
    return classify_lines(lines, StructType(json_fields), source.schema)


def readable_rows(sorted_lines: DataFrame) -> DataFrame:
    return sorted_lines.where("readable").select("row.*")


def unreadable_lines(sorted_lines: DataFrame) -> DataFrame:
    """Return ``file_name, json_text`` for the lines that are neither blank nor a JSON object."""
    return sorted_lines.where("NOT readable").select("reject.*")


def parse_lines(lines: DataFrame, source: Source) -> DataFrame:
    """Parse each well-formed line into one raw row with the schema of ``source``."""
    return readable_rows(classify_source_lines(lines, source))
