"""Combine reviews and tips into one dated evidence table, enriched with author and restaurant attributes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, datediff, lit, when

from platecast.functions.dates import (
    CALENDAR_PARTS,
    extract_calendar_parts,
    parse_day,
    parse_day_or_month,
    years_since_status,
)
from platecast.functions.numbers import coalesce_zero
from platecast.operators.joins import skew_join
from platecast.operators.profiles import profile_columns
from platecast.operators.reshape import union_by_name
from platecast.plans.records.restaurants import (
    listing_profiles,
    resolve_business_ids,
    restaurant_checkins,
)
from platecast.sources.exports import report
from platecast.sources.storage import materialize
from platecast.sources.tables import VOTES, Tables

REVIEWS_AND_TIPS = ("review", "tip")
REVIEWS_ONLY = ("review",)
EVIDENCE_COLUMNS = (
    "evidence_id",
    "kind",
    "restaurant_id",
    "user_id",
    "evidence_date",
    "stars",
    "text",
    *VOTES,
)
AUTHOR_COLUMNS = (
    "author_stars",
    "author_reviews",
    "author_fans",
    "elite_gap",
    "ever_elite",
)

_POST_COLUMNS = (
    "evidence_id",
    "kind",
    "business_id",
    "user_id",
    "evidence_date",
    "stars",
    "text",
    *VOTES,
)


def normalize_reviews(reviews: DataFrame) -> DataFrame:
    """Convert batch or streaming reviews to the common evidence schema. Null vote counts default to 0."""
    id_columns = {"evidence_id": concat(lit("r:"), "review_id"), "kind": lit("review")}
    votes = {vote: coalesce_zero(f"votes.{vote}") for vote in VOTES}
    return reviews.withColumns(
        {**id_columns, "evidence_date": parse_day(col("date")), **votes}
    ).select(*_POST_COLUMNS)


def normalize_tips(tips: DataFrame) -> DataFrame:
    """Convert tips to the common evidence schema. ``stars`` is null, and likes are mapped to useful votes."""
    id_columns = {
        "evidence_id": concat(lit("t:"), col("tip_no").cast("string")),
        "kind": lit("tip"),
    }
    ratings = {
        "stars": lit(None).cast("int"),
        "cool": lit(0),
        "funny": lit(0),
        "useful": coalesce_zero("likes"),
    }
    return tips.withColumns(
        {**id_columns, "evidence_date": parse_day(col("date")), **ratings}
    ).select(*_POST_COLUMNS)


def raw_posts(tables: Tables) -> DataFrame:
    """Return the union of all reviews and tips, including duplicates."""
    return union_by_name(_posts_by_kind(tables, REVIEWS_AND_TIPS).values())


def evidence(
    tables: Tables,
    *columns: Column | str,
    kinds: tuple[str, ...] = REVIEWS_AND_TIPS,
    keep_unmapped: bool = False,
) -> DataFrame:
    """Return the ids, dates and requested columns of the deduplicated reviews and tips for the city's restaurants."""
    posts_by_kind = _posts_by_kind(tables, kinds)
    return skew_join(
        _deduplicate_posts(posts_by_kind, ("business_id", "evidence_date", *columns)),
        resolve_business_ids(tables.spark, tables.folder).drop("n_restaurants"),
        ["business_id"],
        "left" if keep_unmapped else "inner",
        spread_by="evidence_id",
        count_on=union_by_name(posts_by_kind.values()),
    ).drop("business_id")


def evidence_with_text(
    tables: Tables, kinds: tuple[str, ...] = REVIEWS_AND_TIPS
) -> DataFrame:
    """Return the keys and dates of the :func:`evidence` rows with non-null text."""
    flagged_df = evidence(
        tables, col("text").isNotNull().alias("has_text"), kinds=kinds
    )
    return flagged_df.where("has_text").drop("has_text")


def stars_or_zero() -> Column:
    """Return ``stars``, defaulting to 0 for tips and unrated reviews."""
    return coalesce_zero("stars").alias("stars")


def with_authors(
    tables: Tables, evidence_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Join :data:`AUTHOR_COLUMNS`, ``signup_date`` and any extra author columns to evidence on ``user_id``."""
    return _join_authors(tables, evidence_df, _select_authors(tables, *columns))


def with_tenure(
    tables: Tables, evidence_df: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add the :func:`with_authors` columns, ``tenure_days`` and ``repaired``. ``evidence_df`` must be unfiltered."""
    first_posts = evidence_df.groupBy("user_id").agg(
        F.min("evidence_date").alias("_first_post")
    )
    joined_df = _join_authors(
        tables,
        evidence_df,
        _select_authors(tables, *columns).join(first_posts, "user_id"),
    )
    needs_repair = coalesce(col("signup_date") > col("evidence_date"), lit(False))
    start_date = when(needs_repair, col("_first_post")).otherwise(col("signup_date"))
    tenure_df = joined_df.withColumns(
        {"tenure_days": datediff("evidence_date", start_date), "repaired": needs_repair}
    )
    return tenure_df.drop("_first_post")


def evidence_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated reviews and tips for the city's restaurants. Unparseable dates become null.

    Reports the row counts before and after mapping businesses to restaurants.
    """
    tables = Tables(spark, data_dir)
    evidence_df = materialize(
        evidence(tables, "kind", "user_id", "stars", "text", *VOTES, keep_unmapped=True)
    )
    report(
        "evidence rows",
        evidence_df.selectExpr(
            "count(*) as before_mapping", "count(restaurant_id) as after_mapping"
        ),
    )
    return evidence_df.dropna(subset=["restaurant_id"]).select(*EVIDENCE_COLUMNS)


def evidence_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich evidence with calendar parts, author and restaurant attributes, and check-in totals.

    A listed restaurant with no reviews or tips gets one row with null evidence columns.
    """
    tables = Tables(spark, data_dir)
    profiles = listing_profiles(spark, data_dir).select(
        "restaurant_id", "n_listings", "restaurant_stars", "city"
    )
    restaurants = profiles.join(
        restaurant_checkins(spark, data_dir), "restaurant_id", "full"
    )
    evidence_df = evidence(tables, "user_id")
    joined_df = skew_join(
        with_authors(tables, evidence_df),
        restaurants,
        ["restaurant_id"],
        "left",
        spread_by="evidence_id",
    )
    listed_df = restaurants.where("n_listings > 0").withColumn("ever_elite", lit(False))
    no_evidence_df = listed_df.join(
        evidence_df.select("restaurant_id").distinct(), "restaurant_id", "left_anti"
    )
    enriched_df = union_by_name([joined_df, no_evidence_df]).withColumns(
        extract_calendar_parts(col("evidence_date"))
    )
    keys = ("restaurant_id", "evidence_id", "user_id", "evidence_date")
    return enriched_df.select(
        *keys, *CALENDAR_PARTS, *AUTHOR_COLUMNS, "restaurant_stars", "city", "checkins"
    )


def author_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days between the author's sign-up and each review or tip.

    A sign-up date later than the post is invalid, so those rows fall back to the date of the author's first post
    and are flagged as ``repaired``.
    """
    tables = Tables(spark, data_dir)
    tenure_df = with_tenure(tables, evidence(tables, "user_id"))
    return tenure_df.select(
        "evidence_id", "user_id", "signup_date", "tenure_days", "repaired"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, non-null and approximate distinct counts per evidence column, before and after id mapping."""
    evidence_df = evidence(
        Tables(spark, data_dir),
        "kind",
        "user_id",
        "stars",
        "text",
        *VOTES,
        keep_unmapped=True,
    )
    selected_df = evidence_df.select(*EVIDENCE_COLUMNS)
    return profile_columns(
        selected_df, {"before": lit(True), "after": col("restaurant_id").isNotNull()}
    )


def _posts_by_kind(tables: Tables, kinds: tuple[str, ...]) -> dict[str, DataFrame]:
    readers = {
        "review": lambda: normalize_reviews(tables["reviews"]),
        "tip": lambda: normalize_tips(tables["tips"]),
    }
    return {kind: readers[kind]() for kind in kinds}


def _deduplicate_posts(
    posts_by_kind: dict[str, DataFrame], columns: tuple[Column | str, ...]
) -> DataFrame:
    """Deduplicate reviews and union them with tips, which have no duplicates.

    Selecting first prunes unused columns from the scan, and partial aggregation drops duplicates before the shuffle.
    """
    selected = {
        kind: df.select("evidence_id", *columns) for kind, df in posts_by_kind.items()
    }
    return union_by_name(
        df.distinct() if kind == "review" else df for kind, df in selected.items()
    )


def _select_authors(tables: Tables, *columns: Column | str) -> DataFrame:
    return tables["reviewers"].select(
        "user_id",
        "elite",
        parse_day_or_month(col("member_since")).alias("signup_date"),
        col("average_stars").alias("author_stars"),
        col("review_count").alias("author_reviews"),
        col("fans").alias("author_fans"),
        *columns,
    )


def _join_authors(
    tables: Tables, evidence_df: DataFrame, authors: DataFrame
) -> DataFrame:
    joined_df = skew_join(
        evidence_df,
        authors,
        ["user_id"],
        "left",
        spread_by="evidence_id",
        count_on=raw_posts(tables),
    )
    elite_gap = years_since_status(col("elite"), col("evidence_date"))
    return joined_df.withColumns(
        {"elite_gap": elite_gap, "ever_elite": elite_gap.isNotNull()}
    )
