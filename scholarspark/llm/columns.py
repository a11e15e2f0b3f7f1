"""Column expressions shared by the corpus operators."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    temp_name = unique_column_name(df, "result")
    extended_df = df.withColumn(temp_name, struct_col)
    fields = extended_df.schema[temp_name].dataType.names
    return extended_df.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def pack_row(names: Sequence[str]) -> Column:
    """Pack the given columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct(*map(column, names)).alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add the ``results`` columns, replacing any columns of the same name."""
    original_cols = {
        name.lower(): F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    result_cols = {name.lower(): value.alias(name) for name, value in results.items()}
    return df.select(*(original_cols | result_cols).values())


def row_digest(*names: str) -> Column:
    """Compute a 96-bit row hash over the given columns, which may contain nulls or duplicates."""
    hash_inputs = [
        expr for name in names for expr in (column(name), column(name).isNull())
    ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("high"), F.hash(*hash_inputs).alias("low")
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal, sending it to the JVM in one call rather than one call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if lambda functions reference it repeatedly."""
    return F.transform(F.array(value), func)[0]


def bisect_right(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements <= ``value`` by binary search in an ascending array of at most ``max_length`` elements."""
    steps = nested_literal(
        [1 << bit for bit in reversed(range(max_length.bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
