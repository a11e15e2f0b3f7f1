"""Map vertex names to numeric ids, which make shuffles in graph algorithms smaller and faster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators.joins import split_join
from scholarspark.sources.scratch import materialize


def assign_vertex_ids(names: DataFrame) -> DataFrame:
    """Deduplicate ``names`` and add a numeric ``vertex`` id that increases in sort order.

    Sorting first keeps the ids deterministic across task retries.
    """
    sorted_names = names.distinct().orderBy(*names.columns)
    return materialize(
        sorted_names.withColumn("vertex", F.monotonically_increasing_id())
    )


def restore_vertex_names(df: DataFrame, column: str, vertices: DataFrame) -> DataFrame:
    """Replace the vertex ids in ``column`` with names. ``vertices`` must have a single name column."""
    joined = split_join(df, vertices.toDF("_name", column), column)
    return joined.withColumn(column, F.col("_name")).select(*df.columns)
