"""Inspection features derived from the inspection date and the restaurant's prior history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, try_divide

from platecast.functions.dates import CALENDAR_PARTS, extract_calendar_parts
from platecast.operators.reshape import union_with_label
from platecast.operators.splits import (
    bucket,
    fold_index,
    is_holdout,
    with_stratified_index,
)
from platecast.operators.temporal import (
    BEFORE_ANCHOR_DAY,
    with_past_sums,
    with_gap_days,
)
from platecast.plans.records.evidence import REVIEWS_ONLY, evidence
from platecast.sources.tables import SCORE_COLUMNS, Tables

INSPECTION_KEYS = ("inspection_id", "restaurant_id", "inspection_date")
SPLIT_TABLES = {"train": "inspections", "test": "submission_template"}


def inspections_by_split(tables: Tables) -> dict[str, DataFrame]:
    """Return the labelled inspections as ``train`` and those to predict as ``test``, with the same columns."""
    return {
        split: tables[table_name].select(*INSPECTION_KEYS, *SCORE_COLUMNS)
        for split, table_name in SPLIT_TABLES.items()
    }


def with_gap_and_calendar(inspections: DataFrame) -> DataFrame:
    """Add the days since the restaurant's previous inspection in the same table, and the calendar parts."""
    return with_gap_days(inspections).withColumns(
        extract_calendar_parts(col("inspection_date"))
    )


def first_inspection_per_day(inspections: DataFrame) -> DataFrame:
    """Deduplicate inspections by restaurant and day, keeping the one with the lowest id."""
    first_values = (
        min_by(name, "inspection_id").alias(name)
        for name in ("inspection_id", *SCORE_COLUMNS)
    )
    return inspections.groupBy("restaurant_id", "inspection_date").agg(*first_values)


def inspection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days since the previous inspection (0 for the first) and calendar parts, independently for each split."""
    splits = {
        split: with_gap_and_calendar(df)
        for split, df in inspections_by_split(Tables(spark, data_dir)).items()
    }
    return union_with_label(splits, "split").select(
        "split", *INSPECTION_KEYS, "gap_days", *CALENDAR_PARTS
    )


def prior_mean_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean rating of all reviews written strictly before each inspection date."""
    tables = Tables(spark, data_dir)
    sum_columns = {
        "n_reviews": lit(1),
        "n_rated": col("stars").isNotNull().cast("int"),
        "stars": col("stars"),
    }
    reviews = evidence(tables, "stars", kinds=REVIEWS_ONLY)
    prior_totals = with_past_sums(
        union_with_label(inspections_by_split(tables), "split"),
        reviews,
        BEFORE_ANCHOR_DAY,
        sum_columns,
    )
    return prior_totals.select(
        "split",
        "inspection_id",
        "n_reviews",
        try_divide("stars", "n_rated").alias("mean_stars"),
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each inspection a holdout bucket, plus 3-fold and 10-fold indices stratified by minor violations."""
    stratified = with_stratified_index(
        Tables(spark, data_dir)["inspections"].select(
            "inspection_id", SCORE_COLUMNS[0]
        ),
        [SCORE_COLUMNS[0]],
    )
    return stratified.select(
        "inspection_id",
        bucket().alias("bucket"),
        is_holdout().alias("held_out"),
        fold_index(3).alias("fold3"),
        fold_index(10).alias("fold10"),
    )
