"""Streaming file sources for the source tables, and the checkpointed queries that consume them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platecast.sources.tables import SCHEMAS
from platecast.sources.workspace import Workspace


@dataclass(frozen=True)
class ParquetFileSource:
    """A landing directory with one subdirectory per source table, where Parquet files may arrive in any order.

    ``files_per_batch`` limits the size of a micro-batch, and therefore the input to any single task.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 1000

    def __getitem__(self, table: str) -> DataFrame:
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(f"{self.folder}/{table}")


def start_query(
    writer: DataStreamWriter,
    workspace: Workspace,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start or resume a checkpointed query, run every ``trigger_interval`` (e.g. ``"1 minute"``) or until caught up."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option(
        "checkpointLocation", f"{workspace.folder}/{name}/checkpoint"
    ).start()
