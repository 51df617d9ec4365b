"""Spark helpers shared by the corpus operators: document keys, word patterns and intermediate materialization."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    xxhash64,
)

from platecast.llm.settings import corpus_defaults
from platecast.sources.storage import MaterializeFn, scratch

WHITESPACE_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"

# Rows with the same id and text are indistinguishable, so these two non-null columns form a document's composite key.
DOCUMENT_KEYS = ["id_key", "text_key"]


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def with_document_keys(documents: DataFrame) -> DataFrame:
    """Select :data:`DOCUMENT_KEYS`, ``doc_id``, a non-null ``text``, and the full input row as the struct ``original``.

    The struct keeps the caller's columns from colliding with intermediate ones. ``id_key`` sorts null ids last.
    """
    doc_id = col("doc_id").cast("long")
    return documents.select(
        coalesce(doc_id, lit(2**63 - 1)).alias("id_key"),
        xxhash64(text_or_empty()).alias("text_key"),
        doc_id.alias("doc_id"),
        text_or_empty().alias("text"),
        struct("*").alias("original"),
    )


def restore_original_columns(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Unpack the ``original`` struct and add ``extra_cols``, which replace any fields of the same name."""
    original = col("original")
    fields = {
        name.lower(): original[name].alias(name)
        for name in df.schema["original"].dataType.names
    }
    return df.select(
        *(
            fields | {name: column.alias(name) for name, column in extra_cols.items()}
        ).values()
    )


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a compute-heavy stage, whose partitions AQE would size by bytes alone."""
    spark = df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *keys)


def explode_range(count: Column | str) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be positive."""
    return explode(
        sequence(
            lit(0).cast("long"), (col(count) if isinstance(count, str) else count) - 1
        )
    )


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform integer division that stays exact for values too large for double precision."""
    return call_function("div", dividend, lit(divisor))


def sample_by_hash(df: DataFrame, key_col: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest hashes of the unique ``key_col``, in hash order.

    ``df`` should be materialized. Hashes are uniformly distributed, so a pre-filter lets each task emit only a few rows
    more than its share of the sample.
    """
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.where(xxhash64(key_col) / 2.0**64 + 0.5 <= fraction)
        .orderBy(xxhash64(key_col))
        .limit(sample_size)
    )


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes intermediate results in shared storage, where they survive executor loss.

    They are deleted when the block exits, so anything the final result still reads must be stored with
    :func:`~platecast.sources.storage.materialize`. The block runs under :func:`corpus_defaults`.
    """
    with corpus_defaults(spark), scratch(spark) as materialize_temp:
        yield materialize_temp
