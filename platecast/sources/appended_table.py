"""Idempotent appends to plain Parquet directories."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from platecast.operators.bounded import create_small_table
from platecast.sources import storage
from platecast.sources.workspace import Workspace


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table written in numbered batches.

    Each write attempt goes to its own directory and gets a commit marker only once it is complete. Readers pick one
    committed attempt per batch, so retried batches are deduplicated without a shuffle.
    """

    workspace: Workspace
    name: str
    schema: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, skipping it if it is already committed."""
        if batch_id not in self._attempts():
            attempt_id = f"{batch_id}-{uuid.uuid4().hex}"
            df.write.parquet(f"{self._folder}/rows/{attempt_id}")
            storage.touch(self.workspace.spark, f"{self._folder}/finished/{attempt_id}")

    def read(self) -> DataFrame:
        """Read the rows of all committed batches."""
        spark = self.workspace.spark
        paths = [
            f"{self._folder}/rows/{attempt_id}"
            for attempt_id in self._attempts().values()
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_table(spark, [], self.schema)
        )

    @property
    def _folder(self) -> str:
        return f"{self.workspace.folder}/{self.name}"

    def _attempts(self) -> dict[int, str]:
        committed = storage.children(self.workspace.spark, f"{self._folder}/finished")
        return {
            int(attempt_id.partition("-")[0]): attempt_id for attempt_id in committed
        }
