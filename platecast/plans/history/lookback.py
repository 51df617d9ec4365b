"""Evidence in each inspection's one-year lookback window, in ranked, wide and pivoted formats."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, nullifzero

from platecast.functions.numbers import coalesce_zero
from platecast.operators.ordering import first_non_null, top_k_per_group
from platecast.operators.pivot import pivot_top_n, pivot_ranks, side_by_side
from platecast.operators.temporal import (
    INSPECTION_ROLES,
    LAST_YEAR,
    Timeline,
    distinct_anchor_days,
    join_daily_results,
    join_past_evidence,
    aggregate_by_anchor_day,
)
from platecast.plans.history.inspections import INSPECTION_KEYS
from platecast.plans.records.evidence import evidence, stars_or_zero
from platecast.sources.tables import SCORE_COLUMNS, VOTES, Tables

PIVOT_DEPTH = 20
RECENCY_ORDER = ("age_days", "evidence_id")


def ranked_by_day(tables: Tables, *columns: Column | str) -> DataFrame:
    """Return ranked lookback evidence per restaurant and inspection day, with the given evidence columns."""
    return Timeline.of(evidence(tables, *columns)).ranked_by_day(tables["inspections"])


def unranked_lookback_pairs(tables: Tables, *columns: Column | str) -> DataFrame:
    """Like :func:`ranked_by_day` without ranks; far cheaper when only the top rows by :data:`RECENCY_ORDER` are needed."""
    return join_past_evidence(
        distinct_anchor_days(tables["inspections"]),
        evidence(tables, *columns),
        LAST_YEAR,
    )


def rating_histories(tables: Tables, depth: int = PIVOT_DEPTH) -> DataFrame:
    """Return inspections that have lookback ratings, with the latest ones in a median-imputed ``ratings`` array."""
    pairs = unranked_lookback_pairs(tables, "stars")
    daily_histories = pivot_top_n(
        pairs,
        INSPECTION_ROLES.anchor_day,
        RECENCY_ORDER,
        col("stars"),
        depth,
        {"ratings": "median"},
    )
    return join_daily_results(
        tables["inspections"], daily_histories.where("n_values > 0")
    )


def lookback_frame(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each inspection to evidence from the previous 365 days, ranked from 0 by age and then by id.

    Writes ``ranked_evidence``, and ``inspections`` with the scores of inspections that have lookback evidence.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("lookback_frame", out_dir)
    inspections = tables["inspections"]
    timeline = Timeline.of(evidence(tables, "user_id", stars_or_zero(), *VOTES))
    columns = (
        "inspection_id",
        "recency_rank",
        "restaurant_id",
        "evidence_id",
        "user_id",
        "age_days",
        "stars",
        *VOTES,
    )
    ranked = workspace.save(
        "ranked_evidence",
        timeline.ranked(inspections.select(*INSPECTION_KEYS)).select(*columns),
    )
    workspace.save(
        "inspections",
        inspections.join(
            ranked.where("recency_rank = 0"), "inspection_id", "left_semi"
        ),
    )
    return ranked


def lookback_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inspections with no evidence in the previous 365 days, so that a model can add them back.

    ``n_evidence`` counts the restaurant's evidence across all dates. ``restaurant_lost`` is true if none of the
    restaurant's inspections has lookback evidence.
    """
    tables = Tables(spark, data_dir)
    inspections = tables["inspections"]
    daily_counts = evidence(tables).groupBy("restaurant_id", "evidence_date").count()
    lookback_counts = aggregate_by_anchor_day(
        inspections, daily_counts, LAST_YEAR, {"recent": col("count")}
    )
    all_lookbacks_empty = F.max("recent").over(Window.partitionBy("restaurant_id")) == 0
    totals = daily_counts.groupBy("restaurant_id").agg(
        F.sum("count").alias("n_evidence")
    )
    empty_lookbacks = (
        lookback_counts.withColumn("restaurant_lost", all_lookbacks_empty)
        .where("recent = 0")
        .join(totals, "restaurant_id", "left")
    )
    unmatched = join_daily_results(inspections, empty_lookbacks)
    return unmatched.select(
        *INSPECTION_KEYS,
        *SCORE_COLUMNS,
        coalesce_zero("n_evidence").alias("n_evidence"),
        "restaurant_lost"
    )


def latest_evidence_wide(
    spark: SparkSession, data_dir: str, depth: int = 3
) -> DataFrame:
    """Return each inspection's latest evidence in wide format, plus the latest non-null rating and author at any rank."""
    tables = Tables(spark, data_dir)
    pairs = unranked_lookback_pairs(tables, "user_id", stars_or_zero(), "useful")
    day_keys = INSPECTION_ROLES.anchor_day
    latest = top_k_per_group(pairs, day_keys, RECENCY_ORDER, depth).withColumn(
        "recency_rank", col("position") - 1
    )
    wide = latest.groupBy(*day_keys).agg(
        *side_by_side(["evidence_id", "age_days", "stars", "useful"], depth)
    )
    latest_non_null = pairs.groupBy(*day_keys).agg(
        first_non_null(nullifzero("stars"), RECENCY_ORDER).alias("latest_stars"),
        first_non_null(col("user_id"), RECENCY_ORDER).alias("latest_user_id"),
    )
    return join_daily_results(
        tables["inspections"].select(*INSPECTION_KEYS),
        wide.join(latest_non_null, day_keys),
    ).drop(*day_keys)


def recency_pivot(
    spark: SparkSession, data_dir: str, depth: int = PIVOT_DEPTH
) -> DataFrame:
    """Pivot each inspection's ratings by recency, imputing gaps with zero, its mean, its median and interpolation."""
    fill_strategies = {
        "zero_filled": "zero",
        "mean_filled": "mean",
        "median_filled": "median",
        "interpolated": "interpolate",
    }
    tables = Tables(spark, data_dir)
    daily_histories = pivot_ranks(
        ranked_by_day(tables, "stars"),
        INSPECTION_ROLES.anchor_day,
        col("stars"),
        depth,
        fill_strategies,
    )
    return join_daily_results(tables["inspections"], daily_histories).select(
        "inspection_id", col("n_values").alias("n_ratings"), *fill_strategies
    )
