"""A job's output directory: named tables, models and files, with restartable stages."""

import hashlib
import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from platecast.sources import storage

_log = logging.getLogger(__name__)

_FINISHED = "_FINISHED"
# Saved tables repeat long texts and a few score values; zstd's wide window and a large dictionary page store them once.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}


@dataclass(frozen=True)
class Workspace:
    """Named, versioned outputs under one directory.

    Every write goes to a new ``<name>/v<number>`` directory and readers use the latest committed version. Outputs are
    therefore replaced atomically, partial writes are never read, and nothing is ever deleted. ``inputs`` is a
    fingerprint of the source tables, so that a stage built from different data is not reused.
    """

    spark: SparkSession
    folder: str
    inputs: str = ""

    @classmethod
    def of(
        cls, spark: SparkSession, out_dir: str, source_paths: Iterable[str]
    ) -> "Workspace":
        """Create a workspace fingerprinted by the current size and modification time of ``source_paths``."""
        source_stats = [
            (path, storage.get_size_and_mtime(spark, path)) for path in source_paths
        ]
        return cls(
            spark,
            out_dir,
            inputs=hashlib.sha256(repr(source_stats).encode()).hexdigest()[:12],
        )

    def write(self, name: str, writer: Callable[[str], None]) -> str:
        """Write a new version of an output using ``writer``, commit it with a marker file and return its path."""
        version_numbers = [
            int(version[1:].partition("-")[0]) for version in self._versions(name)
        ]
        path = f"{self.folder}/{name}/v{max(version_numbers, default=0) + 1:08d}{self._suffix}"
        writer(path)
        storage.touch(self.spark, f"{path}/{_FINISHED}")
        _log.info("wrote %s", path)
        return path

    def find(self, name: str) -> str | None:
        """Return the path of an output's latest committed version, or ``None`` if there is none."""
        paths = (
            f"{self.folder}/{name}/{version}"
            for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in paths
                if storage.exists(self.spark, f"{path}/{_FINISHED}")
            ),
            None,
        )

    def path(self, name: str) -> str:
        """Return the path of an output's latest committed version, raising ``FileNotFoundError`` if there is none."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(
                f"{self.folder} holds no finished output named {name!r}"
            )
        return path

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a DataFrame as a table and return it as read back from storage."""
        return self.spark.read.schema(df.schema).parquet(
            self.write(name, df.write.options(**_PARQUET_OPTIONS).parquet)
        )

    def load(self, name: str) -> DataFrame:
        """Load the latest committed version of a table."""
        return self.spark.read.parquet(self.path(name))

    def is_current(self, name: str) -> bool:
        """Return whether an output's latest committed version was built from the same inputs."""
        path = self.find(name)
        return path is not None and path.endswith(self._suffix)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Load the table if an earlier run committed it from the same inputs; otherwise build and save it."""
        return self.load(name) if self.is_current(name) else self.save(name, build())

    @property
    def _suffix(self) -> str:
        return f"-{self.inputs}" if self.inputs else ""

    def _versions(self, name: str) -> list[str]:
        return [
            child
            for child in storage.children(self.spark, f"{self.folder}/{name}")
            if child.startswith("v")
        ]
