"""Ingest an incremental delivery of JSON Lines feeds and upsert its reviews into the review store."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_size, col, desc, lit, map_keys

from platecast.functions.arrays import sum_map_values
from platecast.operators.ordering import first_per_key
from platecast.operators.parallel import parallel_map, run_concurrently
from platecast.operators.reshape import union_by_name
from platecast.sources.json_feeds import (
    FEEDS,
    accepted_records,
    parse_lines,
    rejected_lines,
)
from platecast.sources.keyed_table import KeyedTable
from platecast.sources.storage import materialize
from platecast.sources.tables import VOTES, Tables
from platecast.sources.workspace import Workspace

_REVIEW_FIELDS = ("review_id", "business_id", "user_id", "date", "stars", "text")
_RECEIPT_COLUMNS = (
    "line_no",
    "feed",
    "status",
    *_REVIEW_FIELDS,
    "useful",
    "n_attributes",
    "n_checkins",
)


def ingest_json_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run :func:`load_delivery` on the ``drop_lines`` table."""
    tables = Tables(spark, data_dir)
    return load_delivery(tables.workspace("delivery", out_dir), tables["drop_lines"])


def load_delivery(workspace: Workspace, lines_df: DataFrame) -> DataFrame:
    """Write one flat, typed table per feed and a ``quarantine`` table of rejected lines.

    Returns a load receipt with one row per input line: its status and, if accepted, its main fields.
    """
    parsed_df = materialize(parse_lines(lines_df))

    def load_feed(feed: str) -> DataFrame:
        feed_df = workspace.save(FEEDS[feed].table, accepted_records(parsed_df, feed))
        receipt_df = feed_df.withColumns(
            {"feed": lit(feed), "status": lit("ok"), **_derived_fields(feed_df.columns)}
        )
        return receipt_df.select(
            *(name for name in _RECEIPT_COLUMNS if name in receipt_df.columns)
        )

    receipt_dfs = parallel_map(workspace.spark, load_feed, FEEDS)
    return union_by_name(
        [*receipt_dfs, workspace.save("quarantine", rejected_lines(parsed_df))]
    ).select(*_RECEIPT_COLUMNS)


def merge_review_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a delivery's reviews into a store seeded from the ``reviews`` table.

    The last valid line for a review replaces its entire record, and rejected lines go to ``quarantine``. Only changed
    rows are written, and the merge is idempotent. Returns the store with the ``action`` taken for each review:
    ``inserted``, ``updated`` or ``kept``.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("review_store", out_dir)
    seed_df = tables["reviews"].select(*_REVIEW_FIELDS, "votes.*").distinct()
    store = KeyedTable(workspace, "reviews", ["review_id"], seed_df.schema.toDDL())
    _, parsed_df = run_concurrently(
        spark,
        lambda: store.seed(seed_df),
        lambda: materialize(parse_lines(tables["drop_lines"], ["review"])),
    )
    accepted_df = accepted_records(parsed_df, "review")
    latest_df = first_per_key(accepted_df, ["review_id"], [desc("line_no")])
    updates_df = latest_df.select(
        *_REVIEW_FIELDS, *(col(f"votes_{vote}").alias(vote) for vote in VOTES)
    )
    batch_id = store.next_batch()
    run_concurrently(
        spark,
        lambda: store.upsert(updates_df, batch_id),
        lambda: workspace.save("quarantine", rejected_lines(parsed_df)),
    )

    incoming_keys_df = accepted_df.select("review_id").distinct()
    existing_df = store.read(before=batch_id, matching=incoming_keys_df).select(
        "review_id", lit("updated").alias("action")
    )
    actions_df = incoming_keys_df.join(existing_df, "review_id", "left").fillna(
        "inserted", "action"
    )
    return (
        store.read(before=batch_id + 1)
        .join(actions_df, "review_id", "left")
        .fillna("kept", "action")
    )


def _derived_fields(columns: list[str]) -> dict[str, Column]:
    """Return the receipt fields that can be derived from the given feed columns."""
    fields_by_source = {
        "stars": {"stars": col("stars").cast("double")},
        "votes_useful": {"useful": col("votes_useful")},
        "likes": {"useful": col("likes")},
        "attributes": {
            "n_attributes": array_size(array_distinct(map_keys("attributes")))
        },
        "checkin_info": {"n_checkins": sum_map_values("checkin_info")},
    }
    return {
        name: expr
        for source in columns
        for name, expr in fields_by_source.get(source, {}).items()
    }
