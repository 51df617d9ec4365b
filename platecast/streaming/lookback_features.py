"""Incrementally update the lookback features of the inspections to predict as reviews and tips arrive."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from platecast.operators.joins import skew_join
from platecast.operators.temporal import LAST_YEAR, join_past_evidence
from platecast.plans.history.inspections import INSPECTION_KEYS
from platecast.plans.records.evidence import normalize_reviews, normalize_tips
from platecast.plans.records.restaurants import resolve_business_ids
from platecast.sources.keyed_table import KeyedTable
from platecast.sources.storage import handed_over, materialize, scratch
from platecast.sources.tables import Tables
from platecast.sources.workspace import Workspace
from platecast.streaming.arrivals import ParquetFileSource, start_query

_NAME = "lookback_features"
_COUNTS = ["n_reviews", "n_tips", "useful"]
_SUMS = [*_COUNTS, "stars", "n_rated"]
_SCHEMA = ", ".join(
    [
        "inspection_id bigint",
        *(f"{name} bigint" for name in _SUMS),
        "age_days int, evidence_id string",
    ]
)


@dataclass(frozen=True)
class LookbackFeatures:
    """Counts, votes, mean stars and latest evidence over a one-year lookback window, per submission template row.

    Evidence is deduplicated by ID in the state store, without a watermark, because late data must always be counted.
    Each micro-batch is pre-aggregated by business and day before any join, so a high-volume business contributes one
    row per day rather than one per post. Writes are idempotent: a batch adds to the totals as of the previous batch
    and upserts only the changed inspections, so replaying it after a restart writes the same rows.
    """

    tables: Tables
    workspace: Workspace

    def start(
        self, source: ParquetFileSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query that consumes ``reviews`` and ``tips``."""
        business_mapping_df = materialize(
            resolve_business_ids(self.tables.spark, self.tables.folder)
        )
        evidence_df = normalize_reviews(source["reviews"]).unionByName(
            normalize_tips(source["tips"])
        )
        dated_df = evidence_df.dropna(subset=["evidence_date"])
        projected_df = dated_df.select(
            "evidence_id", "business_id", "evidence_date", "kind", "stars", "useful"
        )
        writer = projected_df.dropDuplicates(["evidence_id"]).writeStream.foreachBatch(
            partial(self._add, business_mapping_df)
        )
        return start_query(writer, self.workspace, _NAME, trigger_interval)

    def read(self) -> DataFrame:
        """Return the current features for every template row; counts are 0 for rows without evidence."""
        totals_df = self._template.join(
            self._table.read(), "inspection_id", "left"
        ).fillna(0, _COUNTS)
        return totals_df.select(
            "inspection_id",
            *_COUNTS,
            try_divide("stars", "n_rated").alias("mean_stars"),
            col("evidence_id").alias("latest_evidence_id"),
            col("age_days").alias("latest_age_days"),
        )

    def _add(
        self, business_mapping_df: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        spark = self.tables.spark
        with handed_over(
            _aggregate_by_business_and_day(batch_df), spark
        ) as daily_df, scratch(spark) as store:
            mapped_df = store(
                skew_join(
                    daily_df,
                    business_mapping_df,
                    ["business_id"],
                    spread_by="evidence_id",
                )
            )
            increments_df = store(
                _aggregate_by_inspection(
                    join_past_evidence(self._template, mapped_df, LAST_YEAR)
                )
            )
            previous_df = self._table.read(before=batch_id, matching=increments_df)
            self._table.upsert_from_stream(
                _aggregate_by_inspection(increments_df.unionByName(previous_df)),
                batch_id,
            )

    @property
    def _template(self) -> DataFrame:
        return self.tables["submission_template"].select(*INSPECTION_KEYS)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.workspace, _NAME, ["inspection_id"], _SCHEMA)


def _aggregate_by_business_and_day(evidence_df: DataFrame) -> DataFrame:
    return evidence_df.groupBy("business_id", "evidence_date").agg(
        count_if(col("kind") == "review").alias("n_reviews"),
        count_if(col("kind") == "tip").alias("n_tips"),
        F.sum("useful").alias("useful"),
        F.sum("stars").alias("stars"),
        count("stars").alias("n_rated"),
        F.min("evidence_id").alias("evidence_id"),
    )


def _aggregate_by_inspection(partial_totals_df: DataFrame) -> DataFrame:
    """Sum the partial aggregates per inspection, keeping the age and ID of the latest evidence."""
    latest = F.min(struct("age_days", "evidence_id")).alias("latest")
    totals_df = partial_totals_df.groupBy("inspection_id").agg(
        *(F.sum(name).alias(name) for name in _SUMS), latest
    )
    return totals_df.select("inspection_id", *_SUMS, "latest.*")
