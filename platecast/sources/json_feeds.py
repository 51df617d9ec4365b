"""Parse, validate and flatten the five JSON Lines feeds of a delivery using their declared schemas."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, when

from platecast.functions.records import STRICT_JSON_OPTIONS, is_json_object, leaves
from platecast.operators.ordering import with_row_index
from platecast.operators.reshape import union_with_label
from platecast.sources.csv_files import place_in_file
from platecast.sources.listings import with_attribute_columns, with_hour_columns
from platecast.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Feed:
    """The source table that defines a feed's schema, and the feed's required key columns."""

    table: str
    keys: tuple[str, ...]


FEEDS = {
    "review": Feed("reviews", ("review_id", "business_id")),
    "tip": Feed("tips", ("business_id",)),
    "user": Feed("reviewers", ("user_id",)),
    "business": Feed("businesses", ("business_id",)),
    "checkin": Feed("checkins", ("business_id",)),
}


def read_delivery(spark: SparkSession, feed_paths: Mapping[str, str]) -> DataFrame:
    """Read the raw lines of each feed in a delivery as ``line_no``, ``feed`` and ``raw_line``."""
    lines_by_feed = {
        feed: spark.read.text(path).select(
            col("value").alias("raw_line"), place_in_file().alias("_place")
        )
        for feed, path in feed_paths.items()
    }
    indexed = with_row_index(
        union_with_label(lines_by_feed, "feed"), ["feed", "_place"], "line_no"
    )
    return indexed.select("line_no", "feed", "raw_line")


def parse_lines(lines: DataFrame, feeds: Sequence[str] = tuple(FEEDS)) -> DataFrame:
    """Parse the lines of ``feeds``, adding a ``status`` and, when it is ``ok``, the typed record in the feed's column.

    The other statuses are ``malformed`` (not a single JSON object), ``bad_type`` (a value does not match its declared
    type) and ``no_key`` (a required key is missing). Only rejected lines keep their ``raw_line``.
    """
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}
    record_cols = {}
    status = when(~is_json_object(col("raw_line")), "malformed")
    for feed in feeds:
        in_feed, record = col("feed") == feed, col(feed)
        record_cols[feed] = when(
            in_feed,
            from_json(
                "raw_line", f"{SCHEMAS[FEEDS[feed].table]}, _misfit string", options
            ),
        )
        status = status.when(record["_misfit"].isNotNull(), "bad_type")
        status = status.when(
            in_feed & concat(*(record[key] for key in FEEDS[feed].keys)).isNull(),
            "no_key",
        )

    validated = (
        lines.where(col("feed").isin(*feeds))
        .withColumns(record_cols)
        .withColumn("status", status.otherwise("ok"))
    )
    is_valid = col("status") == "ok"
    valid_record_cols = {
        feed: when(is_valid, col(feed).dropFields("_misfit")) for feed in feeds
    }
    return validated.withColumns(
        {**valid_record_cols, "raw_line": when(~is_valid, col("raw_line"))}
    )


def accepted_records(parsed: DataFrame, feed: str) -> DataFrame:
    """Flatten one feed's valid records from :func:`parse_lines` into ``line_no`` and one column per leaf field.

    Arrays and check-in counts are not flattened. Listings also keep their ``attributes`` map to preserve unknown keys.
    """
    leaf_cols = leaves(col(feed), parsed.schema[feed].dataType)
    flattened = parsed.where((col("feed") == feed) & (col("status") == "ok")).select(
        "line_no", *leaf_cols
    )
    return (
        with_hour_columns(with_attribute_columns(flattened)).drop("hours")
        if feed == "business"
        else flattened
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with the rejection reason in ``status``."""
    return parsed.where("status != 'ok'").select(
        "line_no", "feed", "status", "raw_line"
    )
