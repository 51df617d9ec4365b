"""Helpers for the session's checkpoint directory, and lineage truncation that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MaterializeFn = Callable[[DataFrame], DataFrame]
# Returns a named table, either by reusing an earlier run's output or by calling the builder and storing the result.
StageFn = Callable[[str, Callable[[], DataFrame]], DataFrame]

_SCRATCH_DIR_KEY = "platecast.scratchFolder"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without and get a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platecast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/platecast/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table, deleted when its :func:`scratch_scope` or else the application ends.

    Unlike a cache, the table survives executor loss, gives the planner an exact size, and supports column pruning.
    """
    scope_dir = frame.sparkSession.sparkContext.getLocalProperty(_SCRATCH_DIR_KEY)
    if scope_dir:
        return _materialize(frame, f"{scope_dir}/{uuid.uuid4().hex}")
    scratch_dir = new_scratch_path(frame.sparkSession, "scratch")
    materialized = _materialize(frame, scratch_dir)
    file_system, path = _locate(frame.sparkSession, scratch_dir)
    file_system.deleteOnExit(path)
    return materialized


def scratch_stage(_: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a stage for the current run only."""
    return materialize(build())


@contextmanager
def scratch(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a :func:`materialize`-like function that writes to a new temporary directory, deleted on exit."""
    with _temporary_folder(spark) as temp_dir:
        yield lambda frame: _materialize(frame, f"{temp_dir}/{uuid.uuid4().hex}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's materialized tables on exit. In long-lived sessions, run and save each job in one scope."""
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCRATCH_DIR_KEY)
    with _temporary_folder(spark) as temp_dir:
        sc.setLocalProperty(_SCRATCH_DIR_KEY, temp_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCRATCH_DIR_KEY, outer_scope_dir)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame so that repeated model fits see the same rows, and cache it within the block."""
    cached_df = materialize(frame).persist()
    try:
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def in_memory(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Intended for data that is cheap to recompute from a stored table."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def handed_over(frame: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Write a DataFrame, such as a micro-batch, to a temporary table and yield it as read by the session ``spark``."""
    with _temporary_folder(spark) as temp_dir:
        frame.write.parquet(temp_dir)
        yield spark.read.schema(frame.schema).parquet(temp_dir)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _locate(spark, location)
    return file_system.exists(path)


def children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _locate(spark, directory)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = _locate(spark, location)
    file_system.createNewFile(path)


def get_size_and_mtime(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return the size in bytes and modification time of a file or directory, or ``None`` if it does not exist."""
    file_system, path = _locate(spark, location)
    if not file_system.exists(path):
        return None
    return (
        file_system.getContentSummary(path).getLength(),
        file_system.getFileStatus(path).getModificationTime(),
    )


@contextmanager
def _temporary_folder(spark: SparkSession) -> Iterator[str]:
    temp_dir = new_scratch_path(spark, "scratch")
    try:
        yield temp_dir
    finally:
        file_system, path = _locate(spark, temp_dir)
        file_system.delete(path, True)


def _materialize(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _locate(spark: SparkSession, location: str):
    """Resolve a location to its Hadoop ``FileSystem`` and ``Path``, to support any storage Spark can write to."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
