"""Analysis of violations by the age and rating of prior evidence, both overall and per restaurant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile

from platecast.functions.numbers import FixedBins
from platecast.operators.grouped_regression import fit_ols_by_group
from platecast.operators.profiles import column_ranges
from platecast.operators.temporal import (
    INSPECTION_ROLES,
    THROUGH_ANCHOR_DAY,
    join_past_evidence,
)
from platecast.plans.records.evidence import (
    REVIEWS_AND_TIPS,
    REVIEWS_ONLY,
    evidence,
    stars_or_zero,
)
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMN_BY_LEVEL, SCORE_COLUMNS, Tables

AGE_BIN_DAYS = 50


def daily_rating_counts(
    tables: Tables, kinds: tuple[str, ...] = REVIEWS_AND_TIPS
) -> DataFrame:
    """Count ``n_posts`` by restaurant, day and stars (0 if unrated), giving at most six rows per restaurant and day."""
    ratings = evidence(tables, stars_or_zero(), kinds=kinds)
    return ratings.groupBy("restaurant_id", "evidence_date", "stars").agg(
        count("*").alias("n_posts")
    )


def fit_age_star_cells(
    inspections: DataFrame, rating_counts: DataFrame, bin_width: int = AGE_BIN_DAYS
) -> tuple[DataFrame, FixedBins]:
    """Return the :func:`age_star_cells` table and the age bins used to build it."""
    pairs = _weighted_pairs(inspections, rating_counts)
    pair_counts = materialize(
        pairs.groupBy("age_days", "stars", *SCORE_COLUMNS).agg(
            F.sum("weight").alias("weight")
        )
    )
    bins = FixedBins(*column_ranges(pair_counts, ["age_days"])["age_days"], bin_width)
    weight = col("weight")
    score_columns = SCORE_COLUMN_BY_LEVEL.items()
    cells = pair_counts.groupBy(
        bins.code(col("age_days")).alias("age_bin"), "stars"
    ).agg(
        F.sum(weight).alias("n"),
        *(
            (F.sum(weight * col(score)) / F.sum(weight)).alias(f"mean_{level}")
            for level, score in score_columns
        ),
        *(
            percentile(score, 0.5, weight).cast("int").alias(f"median_{level}")
            for level, score in score_columns
        ),
    )
    return cells, bins


def age_star_cells(
    spark: SparkSession, data_dir: str, bin_width: int = AGE_BIN_DAYS
) -> DataFrame:
    """Compute mean and median violations by evidence age bin and stars, over all (inspection, past evidence) pairs."""
    tables = Tables(spark, data_dir)
    return fit_age_star_cells(
        tables["inspections"], daily_rating_counts(tables), bin_width
    )[0]


def per_restaurant_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of violations on the age and stars of prior reviews, per restaurant and severity level."""
    tables = Tables(spark, data_dir)
    pairs = _weighted_pairs(
        tables["inspections"],
        daily_rating_counts(tables, REVIEWS_ONLY).where("stars > 0"),
    )
    fits = fit_ols_by_group(
        pairs, "restaurant_id", ("age_days", "stars"), SCORE_COLUMN_BY_LEVEL, "weight"
    )
    return fits.withColumnsRenamed(
        {"target": "level", "slope_1": "age_slope", "slope_2": "stars_slope"}
    )


def _weighted_pairs(inspections: DataFrame, rating_counts: DataFrame) -> DataFrame:
    """Join inspections to all past evidence, with ``weight`` as the number of identical pairs each row represents."""
    inspection_counts = inspections.groupBy(
        *INSPECTION_ROLES.anchor_day, *SCORE_COLUMNS
    ).agg(count("*").alias("n_inspections"))
    return join_past_evidence(
        inspection_counts, rating_counts, THROUGH_ANCHOR_DAY
    ).withColumn("weight", col("n_inspections") * col("n_posts"))
