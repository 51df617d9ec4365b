"""The twelve imputed numeric features per inspection used by the modelling and statistics jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, log1p, unix_date

from platecast.functions.arrays import to_double_array, l2_norm
from platecast.functions.dates import extract_calendar_parts
from platecast.functions.numbers import divide_or_zero
from platecast.operators.quantiles import exact_medians, fill_missing
from platecast.operators.reshape import explode_by_label
from platecast.operators.scaling import Scale, fit_scales, with_rank_share
from platecast.operators.temporal import (
    INSPECTION_ROLES,
    LAST_YEAR,
    gap_days,
    join_daily_results,
    aggregate_by_anchor_day,
)
from platecast.plans.history.inspections import INSPECTION_KEYS
from platecast.plans.records.evidence import evidence
from platecast.plans.records.restaurants import restaurant_profiles
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, Tables

FEATURES = (
    "gap_days",
    "month",
    "weekday",
    "log_evidence",
    "mean_stars",
    "mean_age",
    "mean_useful",
    "restaurant_stars",
    "log_reviews",
    "log_checkins",
    "latitude",
    "longitude",
)
COORDINATES = ("latitude", "longitude")


def lookback_features(tables: Tables, inspections: DataFrame) -> DataFrame:
    """Aggregate the previous year's evidence per restaurant and inspection day.

    Returns the log count and the mean stars, age and useful votes. A mean is null if there is nothing to average.
    """
    sum_columns = {
        "n": lit(1),
        "rated": col("stars").isNotNull().cast("int"),
        "stars": col("stars"),
        "days": unix_date("evidence_date"),
        "useful": col("useful"),
    }
    return aggregate_by_anchor_day(
        inspections, evidence(tables, "stars", "useful"), LAST_YEAR, sum_columns
    ).selectExpr(
        *INSPECTION_ROLES.anchor_day,
        "log1p(n) as log_evidence",
        "try_divide(stars, rated) as mean_stars",
        "try_divide(n * unix_date(inspection_date) - days, n) as mean_age",
        "try_divide(useful, n) as mean_useful",
    )


def features_with_nulls(tables: Tables, inspections: DataFrame) -> DataFrame:
    """Return the keys, scores and :data:`FEATURES` of the given inspections, leaving missing features null."""
    restaurant_features = restaurant_profiles(tables.spark, tables.folder).select(
        "restaurant_id",
        "restaurant_stars",
        log1p("review_count").alias("log_reviews"),
        log1p("checkins").alias("log_checkins"),
        *COORDINATES,
    )
    daily_features = (
        lookback_features(tables, inspections)
        .select("*", gap_days())
        .join(restaurant_features, "restaurant_id", "left")
    )
    features = join_daily_results(inspections, daily_features).withColumns(
        extract_calendar_parts(col("inspection_date"))
    )
    return features.select(*INSPECTION_KEYS, *SCORE_COLUMNS, *FEATURES)


def feature_table(tables: Tables) -> DataFrame:
    """Return labelled inspections with their keys and imputed features, backed by a materialized table for cheap reuse."""
    raw_features = materialize(features_with_nulls(tables, tables["inspections"]))
    return fill_missing(
        raw_features, exact_medians(raw_features, FEATURES), default=0.0
    )


def inspection_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled inspection's scores and twelve date, one-year lookback and restaurant features.

    Missing values are imputed with the feature's exact median, or 0 if the feature is null for every inspection.
    """
    return feature_table(Tables(spark, data_dir)).select(
        "inspection_id", *SCORE_COLUMNS, *FEATURES
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each inspection's features by z-score, min-max, maximum and row L2 norm, and coordinates also by dense rank."""
    features = feature_table(Tables(spark, data_dir))
    scales = fit_scales(features, FEATURES)
    ranked = features
    for name in COORDINATES:
        ranked = with_rank_share(
            ranked, features, name, f"{name}_rank", spread_by="inspection_id"
        )

    rank_columns = [
        f"{name}_rank" if name in COORDINATES else lit(None).cast("double")
        for name in FEATURES
    ]
    with_norm = ranked.withColumn("length", l2_norm(to_double_array(FEATURES)))
    unpivoted = with_norm.select(
        "inspection_id",
        "length",
        explode_by_label("feature", FEATURES, x=FEATURES, rank_scaled=rank_columns),
    )
    scale = Scale.of_row(scales, col("feature"))
    x = col("x")
    return unpivoted.select(
        "inspection_id",
        "feature",
        scale.z_score(x).alias("z_score"),
        scale.min_max(x).alias("min_max"),
        scale.max_scaled(x).alias("max_scaled"),
        divide_or_zero(x, col("length")).alias("unit_row"),
        "rank_scaled",
    )
