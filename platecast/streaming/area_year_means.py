"""Incrementally update the map's mean violations per area and year as inspection results arrive."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from platecast.functions.numbers import coalesce_zero
from platecast.operators.temporal import INSPECTION_ROLES
from platecast.plans.history.inspections import first_inspection_per_day
from platecast.plans.reports.areas import (
    area_year_totals,
    level_means,
    restaurant_areas,
)
from platecast.sources.keyed_table import KeyedTable
from platecast.sources.storage import materialize
from platecast.sources.tables import SCHEMAS, SCORE_COLUMNS, Tables
from platecast.sources.workspace import Workspace
from platecast.streaming.arrivals import ParquetFileSource, start_query

_NAME = "area_year_means"
_KEY_COLUMNS = ["area", "year"]
_SUM_COLUMNS = ("n", *SCORE_COLUMNS)


@dataclass(frozen=True)
class AreaYearMeans:
    """Mean scores by area and year, deduplicated to the lowest inspection id per restaurant and day.

    Maintains two state tables: the inspection currently selected for each restaurant and day, and the sums by area
    and year. When a lower id arrives, the score delta is applied to the sums. Each micro-batch reads both tables as
    they were before that batch, so replaying it after a restart is idempotent. Reads of the first table are pruned
    to the quarter partitions present in the batch.
    """

    tables: Tables
    workspace: Workspace

    def start(
        self, source: ParquetFileSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``inspections``."""
        apply_batch = partial(self._apply, materialize(restaurant_areas(self.tables)))
        return start_query(
            source["inspections"].writeStream.foreachBatch(apply_batch),
            self.workspace,
            _NAME,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the current count and mean scores for each area and year."""
        return self._totals.read().select(*_KEY_COLUMNS, "n", *level_means())

    def _apply(self, areas: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        day_keys = INSPECTION_ROLES.anchor_day
        incoming = first_inspection_per_day(batch_df)
        incoming = incoming.withColumn(
            "quarter", expr("10 * year(inspection_date) + quarter(inspection_date)")
        )
        existing = self._counted.read(before=batch_id, matching=incoming).select(
            *day_keys, struct("inspection_id", *SCORE_COLUMNS).alias("held")
        )
        should_upsert = col("held").isNull() | (
            col("inspection_id") < col("held.inspection_id")
        )
        upserts = incoming.join(existing, day_keys, "left").where(should_upsert)

        score_deltas = (
            (col(score) - coalesce_zero(f"held.{score}")).alias(score)
            for score in SCORE_COLUMNS
        )
        area_deltas = area_year_totals(
            upserts.select(
                *day_keys, col("held").isNull().cast("int").alias("n"), *score_deltas
            ),
            areas,
        )
        grouped = area_deltas.unionByName(
            self._totals.read(before=batch_id, matching=area_deltas)
        ).groupBy(*_KEY_COLUMNS)
        self._totals.upsert_from_stream(
            grouped.agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS)), batch_id
        )
        self._counted.upsert_from_stream(upserts.drop("held"), batch_id)

    @property
    def _counted(self) -> KeyedTable:
        keys = [*INSPECTION_ROLES.anchor_day, "quarter"]
        schema = f"{SCHEMAS['inspections']}, quarter int"
        return KeyedTable(
            self.workspace, f"{_NAME}/counted", keys, schema, partition_by="quarter"
        )

    @property
    def _totals(self) -> KeyedTable:
        schema = ", ".join(
            ["area string", "year int", *(f"{name} bigint" for name in _SUM_COLUMNS)]
        )
        return KeyedTable(self.workspace, f"{_NAME}/totals", _KEY_COLUMNS, schema)
