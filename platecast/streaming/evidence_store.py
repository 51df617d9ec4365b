"""Append incoming reviews to the evidence table with exactly-once semantics."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substr
from pyspark.sql.streaming import StreamingQuery

from platecast.operators.joins import skew_join
from platecast.plans.records.evidence import normalize_reviews
from platecast.plans.records.restaurants import resolve_business_ids
from platecast.sources.appended_table import AppendOnlyTable
from platecast.sources.storage import handed_over, materialize
from platecast.sources.tables import Tables
from platecast.sources.workspace import Workspace
from platecast.streaming.arrivals import ParquetFileSource, start_query

_NAME = "evidence_store"
_COLUMNS = {
    "review_id": "string",
    "restaurant_id": "string",
    "user_id": "string",
    "evidence_date": "date",
    "stars": "int",
    "text": "string",
    "cool": "int",
    "funny": "int",
    "useful": "int",
}


@dataclass(frozen=True)
class EvidenceStore:
    """Deduplicated reviews of the city's restaurants, mapped to restaurant ids by the crosswalk in ``tables``.

    Duplicates may arrive years later, so there is no watermark: the state store keeps every id, but only the id. Each
    micro-batch is joined as a static table, so only the businesses that are hot keys in that batch are salted, in
    proportion to their share of its rows. Each batch is committed exactly once, even across restarts.
    """

    tables: Tables
    workspace: Workspace

    def start(
        self, source: ParquetFileSource, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``reviews``."""
        id_mapping = materialize(
            resolve_business_ids(self.tables.spark, self.tables.folder)
        )
        reviews = normalize_reviews(source["reviews"]).withColumn(
            "review_id", substr("evidence_id", lit(3))
        )
        deduplicated = reviews.drop("evidence_id", "kind").dropDuplicates(["review_id"])
        return start_query(
            deduplicated.writeStream.foreachBatch(partial(self._append, id_mapping)),
            self.workspace,
            _NAME,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return all reviews stored so far."""
        return self._table.read()

    def _append(
        self, id_mapping: DataFrame, batch_df: DataFrame, batch_id: int
    ) -> None:
        with handed_over(batch_df, self.tables.spark) as reviews:
            matched_reviews = skew_join(
                reviews, id_mapping, ["business_id"], spread_by="review_id"
            )
            self._table.append(matched_reviews.select(*_COLUMNS), batch_id)

    @property
    def _table(self) -> AppendOnlyTable:
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _COLUMNS.items()
        )
        return AppendOnlyTable(self.workspace, _NAME, schema)
