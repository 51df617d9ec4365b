"""Repeatable hold-out buckets and stratified folds, derived from a row's key and never from its position."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, conv, lit, md5, substring

from platecast.operators.ordering import with_row_index

SEED = 42
HOLDOUT_PERCENT = 25


def digest(key: str, seed: int = SEED) -> Column:
    """The hex MD5 of ``<seed>:<key>``, which any other tool can repeat."""
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def bucket(key: str = "inspection_id", seed: int = SEED) -> Column:
    """A number from 0 to 99 that depends on the key alone, so all rows of one key stay on one side of a split."""
    return (conv(substring(digest(key, seed), 1, 8), 16, 10).cast("long") % 100).cast(
        "int"
    )


def is_holdout(
    key: str = "inspection_id", percent: int = HOLDOUT_PERCENT, seed: int = SEED
) -> Column:
    """Whether a key belongs to the held-out share."""
    return bucket(key, seed) < percent


def train_test_split(
    frame: DataFrame, key: str = "inspection_id"
) -> tuple[DataFrame, DataFrame]:
    """The rows to learn from and the held-out ones."""
    return frame.where(~is_holdout(key)), frame.where(is_holdout(key))


def with_stratified_index(
    frame: DataFrame,
    strata: Sequence[str],
    key: str = "inspection_id",
    seed: int = SEED,
) -> DataFrame:
    """Add ``turn``, the row's place in a shuffle of its stratum. ``turn % k`` deals it to one of k balanced folds."""
    shuffled = frame.withColumn("_digest", digest(key, seed))
    return with_row_index(shuffled, ["_digest", key], "turn", within=strata).drop(
        "_digest"
    )


def fold_index(folds: int) -> Column:
    """The fold of a row from :func:`with_turn`."""
    return (col("turn") % folds).cast("int")
