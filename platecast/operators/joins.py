"""Skew-tolerant equi-joins for data in which a single key holds a large fraction of the rows."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    unhex,
    xxhash64,
)

from platecast.operators.bounded import create_small_table

# Maximum on-disk size of a narrow table that is broadcast, and of one that is serialized into a Python task closure.
LOOKUP_BROADCAST_BYTES = 32 << 20
MAX_TASK_TABLE_BYTES = 4 << 20

# Without historical data, a stream's hot keys are not known in advance, so every key gets this many salt buckets.
STREAM_SLICES = 8

# Above this size, hot keys are detected from a sample of the rows.
_COUNTED_IN_FULL_BYTES = 1 << 30
_PROBE_FRACTION = 0.01
_UNKNOWN_SIZE_BYTES = 2**63 - 1

# Target range of source bytes per partition for ``repartition_for_fanout``.
_SMALLEST_SHARE_BYTES = 64 << 10
_MAX_PARTITION_BYTES = 16 << 20
# This much stored text has about two million words, which one task can sort in memory.
_FINE_PARTITION_BYTES = 4 << 20
_MAX_PARTITIONS = 100_000


def source_bytes(df: DataFrame) -> int:
    """Return the size of the largest table ``df`` reads, using only file listings. Unknown sizes count as huge."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def estimate_stored_bytes(df: DataFrame) -> int:
    """Return the size of the stored table behind ``df``, provided the plan only filters and projects it.

    Joins, aggregations and explodes can produce output of any size, so such plans count as huge.
    """
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "ResolvedHint"):
        plan = plan.child()
    return (
        int(plan.stats().sizeInBytes())
        if plan.children().isEmpty()
        else _UNKNOWN_SIZE_BYTES
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition compact rows by ``keys`` before an operation with high fan-out.

    Adaptive query execution would size the partitions by shuffle bytes, which do not reflect the downstream work.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = source_bytes(df)
    max_partitions = max(cores, _get_shuffle_partitions(df))
    target_partitions = max(
        min(cores, size // _SMALLEST_SHARE_BYTES), size // _MAX_PARTITION_BYTES
    )
    return df.repartition(min(max(target_partitions, 1), max_partitions), *keys)


def repartition_by_size(
    df: DataFrame, *keys: str, partition_bytes: int = _FINE_PARTITION_BYTES
) -> DataFrame:
    """Repartition by ``keys`` into one partition per ``partition_bytes`` of source data.

    Unlike :func:`repartition_for_fanout`, this can exceed the session's partition count, so the data each task sorts or
    aggregates stays constant as the source grows. Sources needing at most one partition per core use the default count.
    """
    size = source_bytes(df)
    target_partitions = size // partition_bytes if size < _UNKNOWN_SIZE_BYTES else 0
    if target_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    return df.repartition(min(target_partitions, _MAX_PARTITIONS), *keys)


def lookup_join(
    facts: DataFrame, table: DataFrame, key: str, how: str = "inner", *, spread_by: str
) -> DataFrame:
    """Join a narrow stored table such as a lexicon, using a broadcast join if it is small and a skew join otherwise."""
    if estimate_stored_bytes(table) <= LOOKUP_BROADCAST_BYTES:
        return facts.join(broadcast(table), key, how)
    return skew_join(facts, table, [key], how, spread_by=spread_by)


def fits_tasks(table: DataFrame) -> bool:
    """Return whether a narrow stored table is small enough on disk to ship to every task."""
    return estimate_stored_bytes(table) <= MAX_TASK_TABLE_BYTES


def collect_table_if_small(table: DataFrame) -> pa.Table | None:
    """Collect a narrow stored table as Arrow to ship to every task, or return ``None`` if it is too large on disk."""
    return table.toArrow().combine_chunks() if fits_tasks(table) else None


def collect_vocabulary_if_small(
    table: DataFrame, documents: DataFrame
) -> pa.Table | None:
    """Like :func:`collect_table_if_small`, for millions of terms, which are far smaller as columns than as a hash table.

    Also returns ``None`` if ``documents`` is so small that a join would finish before Python workers have started.
    """
    should_collect = (
        source_bytes(documents) > _SMALLEST_SHARE_BYTES
        and estimate_stored_bytes(table) <= 3 * LOOKUP_BROADCAST_BYTES
    )
    return table.toArrow().combine_chunks() if should_collect else None


def skew_join(
    facts: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    spread_other_by: str | None = None,
    count_on: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``facts`` to distribute them across tasks.

    Each hot key gets salt buckets in proportion to its row count. A fact row's salt is the hash of its ``spread_by``
    value, so it is deterministic across task retries. Only the hot keys' rows in ``other`` are replicated to every
    bucket. With ``spread_other_by``, an inner join also salts the hot keys of ``other``.

    Detecting hot keys takes a pass over the key columns; ``count_on`` can supply a cheaper DataFrame with the same key
    distribution as ``facts``. Only a stored table within Spark's broadcast threshold is explicitly broadcast. If either
    side is derived from such small tables, adaptive query execution plans the join from runtime statistics.

    For a stream, pass its historical data as ``count_on``; otherwise every key gets :data:`STREAM_SLICES` buckets. If
    the hot keys change over time, join each micro-batch as a static DataFrame instead, as this library's streams do.
    """
    if how not in (
        ("inner",) if spread_other_by else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(
            f"a {how} join would repeat the rows that are copied to several slices"
        )
    keys = list(keys)
    threshold = (
        facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_stored_bytes(other) <= threshold:
        return facts.join(broadcast(other), keys, how)
    if facts.isStreaming and count_on is None:
        facts = facts.withColumn("_slice", pmod(F.hash(spread_by), lit(STREAM_SLICES)))
        other = other.withColumn(
            "_slice", explode(sequence(lit(0), lit(STREAM_SLICES - 1)))
        )
        return facts.join(other, [*keys, "_slice"], how).drop("_slice")
    if min(source_bytes(facts), source_bytes(other)) <= threshold:
        return facts.join(other, keys, how)

    key_hash = xxhash64(
        *(col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    fact_hot_keys = _find_hot_keys(
        facts if count_on is None else count_on, key_hash, spread_by
    )
    other_hot_keys = (
        _find_hot_keys(other, key_hash, spread_other_by) if spread_other_by else []
    )
    if fact_hot_keys:
        facts, other = _salted(
            facts, other, key_hash, fact_hot_keys, spread_by, "_slice"
        )
        keys.append("_slice")
    if other_hot_keys:
        other, facts = _salted(
            other, facts, key_hash, other_hot_keys, spread_other_by, "_other_slice"
        )
        keys.append("_other_slice")
    return facts.join(other, keys, how).drop("_slice", "_other_slice")


def expand_aliases(
    df: DataFrame, column: str, aliases: DataFrame, *, spread_by: str
) -> DataFrame:
    """Resolve aliases in ``column``, non-recursively, using a two-column (alias, canonical value) table.

    An alias with several canonical values produces one row for each. Values that are not aliases are left unchanged.
    """
    joined = skew_join(
        df, aliases.toDF(column, "_meaning"), [column], "left", spread_by=spread_by
    )
    return joined.withColumn(column, coalesce("_meaning", column)).drop("_meaning")


def map_distinct_values(
    df: DataFrame,
    column: str,
    transform: Callable[[DataFrame], DataFrame],
    *,
    spread_by: str,
) -> DataFrame:
    """Replace a string column with the output of an expensive transformation, computed once per distinct value.

    ``transform`` receives the distinct non-null values with their ``digest`` and ``n_uses``, and adds its own columns.
    These are joined back on the digest to avoid shuffling the values again. Rows with a null value get nulls.
    """
    digest = unhex(sha2(column, 256))
    value_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(count("*").alias("n_uses"))
    )
    transformed = transform(value_counts.withColumn("digest", digest)).drop(column)
    keyed_df = df.withColumn("digest", digest).drop(column)
    return skew_join(
        keyed_df, transformed, ["digest"], "left", spread_by=spread_by
    ).drop("digest")


def _find_hot_keys(df: DataFrame, key_hash: Column, spread_by: str) -> list[Row]:
    """Return the hash and salt bucket count of each key that would fill over a quarter of a shuffle partition.

    This bounds the result at four keys per partition, regardless of data size. For a large table, a small sample is
    enough to detect them. Sampling uses a hash filter, which unlike ``sample`` is pushed down to the scan and so also
    shrinks every upstream shuffle.
    """
    if _COUNTED_IN_FULL_BYTES < source_bytes(df) < _UNKNOWN_SIZE_BYTES:
        df = df.where(
            F.hash(spread_by, lit("probe")).between(0, int(_PROBE_FRACTION * 2**32))
        )
    total_buckets = 4 * _get_shuffle_partitions(df)
    counts = df.groupBy(key_hash).agg(count("*").alias("n"))
    num_buckets = ceil(total_buckets * col("n") / counts.agg(F.sum("n")).scalar())
    return counts.withColumn("n", num_buckets).where("n > 1").collect()


def _salted(
    divided: DataFrame,
    copied: DataFrame,
    key_hash: Column,
    hot_keys: list[Row],
    spread_by: str,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add salt column ``name``, assigning each ``divided`` row to one bucket and replicating ``copied`` rows to all."""
    hot_keys_df = broadcast(
        create_small_table(
            divided.sparkSession, hot_keys, "_hot_key bigint, _slices int"
        )
    )
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys_df, key_hash == col("_hot_key"), "left")
        return joined.withColumn(name, salt).drop("_hot_key", "_slices")

    hashed_salt = pmod(F.hash(spread_by, lit(name)), num_buckets)
    exploded_salt = explode(sequence(lit(0), num_buckets - 1))
    return add_salt(divided, hashed_salt), add_salt(copied, exploded_salt)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
