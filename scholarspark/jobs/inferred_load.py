"""Load JSON Lines without a declared schema in two passes: infer the schema, then write the records."""

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from scholarspark.jobs.ingest import save_parsed_lines
from scholarspark.sources.json_lines import read_lines, classify_lines
from scholarspark.sources.json_shapes import infer_value_types
from scholarspark.sources.outputs import OutputRun, SaveMode

# Exceeding this many JSON paths indicates dynamic keys (keys used as data), which cannot map to columns.
MAX_PATHS = 10_000

OUTPUTS = ("records", "unreadable")

# Metadata key that stores each saved field's original JSON key.
JSON_KEY = "json_key"

_COLUMN_TYPES = {"long": "integer", "double": "number"}

PathSegments = tuple[str, ...]


def infer_schema(lines_df: DataFrame) -> StructType:
    """Infer the narrowest schema that fits all input lines, using the JSON keys as field names.

    For duplicate keys, only the last value is used. Mixed integers and doubles widen to double. Fields with
    any other type conflict, or with only nulls or empty objects, fall back to strings holding JSON text.
    """
    path_rows = infer_value_types(lines_df).limit(MAX_PATHS + 1).collect()
    if len(path_rows) > MAX_PATHS:
        raise ValueError(
            f"The lines have more than {MAX_PATHS} paths; the schema census shows where they multiply"
        )
    types_by_path: dict[PathSegments, set[str]] = defaultdict(set)
    children: dict[PathSegments, list[PathSegments]] = defaultdict(list)
    for path, value_types in sorted(path_rows):
        types_by_path[tuple(path)] = set(value_types) - {"null"}
        children[tuple(path[:-1])].append(tuple(path))

    def build_struct(path: PathSegments) -> StructType:
        return StructType(
            [
                StructField(child[-1][1:], resolve_type(child))
                for child in children[path]
            ]
        )

    def resolve_type(path: PathSegments) -> DataType:
        match sorted(types_by_path[path]):
            case ["object"] | ["empty object", "object"]:
                return build_struct(path)
            case ["array"]:
                return ArrayType(resolve_type((*path, "[]")))
            case ["boolean"]:
                return BooleanType()
            case ["integer"]:
                return LongType()
            case ["number"] | ["integer", "number"]:
                return DoubleType()
        return StringType()

    return build_struct(())


def load_inferred(
    spark: SparkSession, input_path: str, output_dir: str, mode: SaveMode = "error"
) -> None:
    """Write JSON Lines as nested Parquet to ``<output_dir>/records``, and bad lines to ``<output_dir>/unreadable``.

    Spark column names are case-insensitive, so empty keys and keys that differ only by case get trailing underscores.
    """
    run = OutputRun(spark, output_dir, OUTPUTS, mode)
    if any(run.is_pending(name, input_path) for name in OUTPUTS):
        lines_df = read_lines(spark, input_path)
        schema = infer_schema(lines_df)
        # Parquet requires at least one column, even if the records have no fields.
        placeholder = StructType().add("no_fields", StringType())
        classified_df = classify_lines(
            lines_df, schema or placeholder, _to_storage_type(schema) or placeholder
        )
        save_parsed_lines(classified_df, run, OUTPUTS, input_path)


def describe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the output of ``load_inferred`` as ``path, column_type, n_values``, excluding nulls from the counts."""
    records_df = spark.read.parquet(f"{data_dir}/records")
    path_stats = F.array(
        *_describe_fields(records_df.schema, "", F.array(F.struct("*")))
    )
    stats_ddl = "array<struct<path: string, column_type: string, n_values: long, n_places: long>>"
    stats_df = (
        records_df.agg(path_stats.cast(stats_ddl).alias("paths"))
        .select(F.inline("paths"))
        .where("n_places > 0")
    )
    # A key containing a dot can have the same path as a nested field.
    merged_type = F.when(
        F.min("column_type") == F.max("column_type"), F.min("column_type")
    ).otherwise("string")
    return stats_df.groupBy("path").agg(
        merged_type.alias("column_type"), F.sum("n_values").alias("n_values")
    )


def _to_storage_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storage_type(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    fields, used_names = [], {""}
    for field in data_type:
        name = field.name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        fields.append(
            StructField(
                name, _to_storage_type(field.dataType), metadata={JSON_KEY: field.name}
            )
        )
    return StructType(fields)


def _describe_fields(
    struct: StructType, prefix: str, values: Column
) -> Iterator[Column]:
    for field in struct:
        if JSON_KEY in field.metadata:
            yield from _describe_path(
                field.dataType, prefix + field.metadata[JSON_KEY], values[field.name]
            )


def _describe_path(data_type: DataType, path: str, values: Column) -> Iterator[Column]:
    """Yield an aggregate for this path and each nested path. ``values`` is a per-record array that includes nulls."""
    non_null_values = F.array_compact(values)
    column_type = _COLUMN_TYPES.get(data_type.typeName(), data_type.typeName())
    metrics = {
        "n_values": F.sum(F.size(non_null_values)),
        "n_places": F.sum(F.size(values)),
    }
    labels = {"path": F.lit(path), "column_type": F.lit(column_type)}
    yield F.struct(*(column.alias(name) for name, column in (labels | metrics).items()))
    if isinstance(data_type, StructType):
        yield from _describe_fields(data_type, f"{path}.", non_null_values)
    elif isinstance(data_type, ArrayType):
        yield from _describe_path(
            data_type.elementType, f"{path}[]", F.flatten(non_null_values)
        )
