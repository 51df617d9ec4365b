"""Helpers for creating small DataFrames and collecting results to the driver with a row limit."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platecast.operators.reshape import explode_by_label

MAX_LEVELS = 4096


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small. Raise rather than truncate if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"found more than {limit} {description}")
    return rows


def collect_distinct_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list]:
    """Collect the sorted, distinct non-null values of each categorical column in a single pass."""
    value_counts = df.groupingSets([[column] for column in columns], *columns).agg(
        count("*")
    )
    rows = (
        collect_at_most(
            value_counts, MAX_LEVELS, f"distinct values in {', '.join(columns)}"
        )
        if columns
        else []
    )
    return {
        column: sorted(row[column] for row in rows if row[column] is not None)
        for column in columns
    }


def collect_class_sizes(df: DataFrame, targets: Mapping[int, str]) -> list[Row]:
    """Collect sorted (``level``, ``label``, ``size``) rows, one per class. ``targets`` maps levels to label columns."""
    labels = df.select(
        explode_by_label("level", list(targets), label=list(targets.values()))
    )
    sizes = labels.groupBy("level", "label").agg(count("*").alias("size"))
    return sorted(collect_at_most(sizes, MAX_LEVELS, "classes"))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted coefficients, that can be read without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
