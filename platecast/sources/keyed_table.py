"""Upserts into plain Parquet directories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from platecast.operators.bounded import collect_distinct_levels, create_small_table
from platecast.operators.ordering import first_per_key
from platecast.sources import storage
from platecast.sources.workspace import Workspace


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus numbered batches of changed rows.

    An upsert writes only the changed rows, and reads take each key from the latest batch that contains it, so
    replaying a batch after a restart is idempotent. :meth:`compact` merges the batches into a new snapshot.
    ``partition_by`` may name a low-cardinality key column, such as a month, to enable partition pruning on lookups.
    """

    workspace: Workspace
    name: str
    keys: Sequence[str]
    schema: str
    compact_every: int = 50
    partition_by: str | None = None

    def seed(self, df: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has one."""
        if self.workspace.find(self._snapshots) is None:
            self.workspace.write(
                self._snapshots, lambda path: self._write_snapshot(df, -1, path)
            )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace rows, at most one per key. Batch ids start at 0 and must not decrease."""
        df.write.parquet(
            f"{self._changes}/batch={batch_id}",
            mode="append",
            partitionBy=self.partition_by,
        )

    def upsert_from_stream(self, df: DataFrame, batch_id: int) -> None:
        """Upsert from ``foreachBatch``, compacting the committed batches every ``compact_every`` batches."""
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(through=batch_id - 1)
        self.upsert(df, batch_id)

    def next_batch(self) -> int:
        """Return a batch id greater than any used so far."""
        return max(self._batches(), default=-1) + 1

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to batch ``before``, optionally only for keys in ``matching``."""
        spark = self.workspace.spark
        snapshot_path = self.workspace.find(self._snapshots)
        last_compacted = self._folded(snapshot_path)
        batch_ids = [
            n
            for n in self._batches()
            if n > last_compacted and (before is None or n < before)
        ]
        partition_filter = lit(True)
        if matching is not None and self.partition_by:
            partition_filter = col(self.partition_by).isin(
                collect_distinct_levels(matching, [self.partition_by])[
                    self.partition_by
                ]
            )

        def scan(paths: list[str], **options: str) -> DataFrame:
            schema = f"{self.schema}, batch bigint"
            df = (
                spark.read.load(paths, "parquet", schema, **options)
                if paths
                else create_small_table(spark, [], schema)
            )
            if matching is None:
                return df
            return (
                df.where(partition_filter)
                .join(matching, list(self.keys), "left_semi")
                .select(*df.columns)
            )

        snapshot = scan([snapshot_path] if snapshot_path else [])
        changes = scan(
            [f"{self._changes}/batch={n}" for n in batch_ids], basePath=self._changes
        )
        latest = first_per_key(changes, self.keys, [desc("batch")])
        return latest.unionByName(
            snapshot.join(changes, list(self.keys), "left_anti")
        ).drop("batch")

    def compact(self, through: int) -> None:
        """Merge the batches up to and including ``through`` into a new snapshot. Those batches must be final."""

        def write_compacted(path: str) -> None:
            self._write_snapshot(self.read(before=through + 1), through, path)
            storage.touch(self.workspace.spark, f"{path}/_through_{through}")

        self.workspace.write(self._snapshots, write_compacted)

    def _write_snapshot(self, df: DataFrame, batch_id: int, path: str) -> None:
        df.withColumn("batch", lit(batch_id).cast("long")).write.parquet(
            path, partitionBy=self.partition_by
        )

    @property
    def _snapshots(self) -> str:
        return f"{self.name}/snapshots"

    @property
    def _changes(self) -> str:
        return f"{self.workspace.folder}/{self.name}/changes"

    def _batches(self) -> list[int]:
        return self._numbers(self._changes, "batch=")

    def _folded(self, snapshot_path: str | None) -> int:
        """Return the id of the last batch compacted into a snapshot, or -1 if there is none."""
        return (
            max(self._numbers(snapshot_path, "_through_"), default=-1)
            if snapshot_path
            else -1
        )

    def _numbers(self, directory: str, prefix: str) -> list[int]:
        names = storage.children(self.workspace.spark, directory)
        return [
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        ]
