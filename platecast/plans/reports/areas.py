"""Aggregate violations by city area and over time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    year,
)

from platecast.operators.joins import expand_aliases
from platecast.operators.profiles import fill_missing_dates
from platecast.plans.history.inspections import first_inspection_per_day
from platecast.plans.records.restaurants import listing_profiles
from platecast.sources.exports import write_keyed_json
from platecast.sources.tables import (
    LEVELS,
    SCORE_COLUMN_BY_LEVEL,
    SCORE_COLUMNS,
    Tables,
)

# Inspections began late in this year, so its means are excluded from the map.
PARTIAL_YEAR = 2006
LEVEL_MEAN_COLUMNS = tuple(f"level_{level}" for level in LEVELS)


def restaurant_areas(tables: Tables) -> DataFrame:
    """Explode each restaurant's neighbourhoods into one row per entry, expanding aliases to their canonical areas."""
    profiles = listing_profiles(tables.spark, tables.folder)
    exploded_df = profiles.select(
        "restaurant_id", explode("neighborhoods").alias("area")
    )
    return expand_aliases(
        exploded_df, "area", tables["area_aliases"], spread_by="restaurant_id"
    )


def area_year_totals(inspections: DataFrame, areas: DataFrame) -> DataFrame:
    """Sum ``n`` and the inspection scores by area and year. A row counts in full toward each of its areas."""
    sum_exprs = [F.sum(name).alias(name) for name in ("n", *SCORE_COLUMNS)]
    yearly_df = inspections.groupBy(
        "restaurant_id", year("inspection_date").alias("year")
    ).agg(*sum_exprs)
    return (
        yearly_df.where(col("year") != PARTIAL_YEAR)
        .join(areas, "restaurant_id")
        .groupBy("area", "year")
        .agg(*sum_exprs)
    )


def level_means() -> list[Column]:
    """Return expressions that compute the mean score per level from the output of :func:`area_year_totals`."""
    return [
        (col(score) / col("n")).alias(name)
        for score, name in zip(SCORE_COLUMNS, LEVEL_MEAN_COLUMNS)
    ]


def area_year_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean violations per area and year, counting one inspection per restaurant and day.

    Writes the ``area_years`` table and ``map_json``, which maps ``"<area> <year>"`` to the three means.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("area_years", out_dir)
    inspections = first_inspection_per_day(tables["inspections"]).withColumn(
        "n", lit(1)
    )
    totals = area_year_totals(inspections, restaurant_areas(tables))
    location = concat_ws(" ", "area", "year").alias("location")
    means = workspace.save(
        "area_years", totals.select("area", "year", location, "n", *level_means())
    )
    write_keyed_json(workspace, "map_json", means, "location", LEVEL_MEAN_COLUMNS)
    return means


def daily_violation_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections, inspected restaurants and violations for every day from the first inspection to the last."""
    by_day = Tables(spark, data_dir)["inspections"].groupBy(
        col("inspection_date").alias("day")
    )
    daily_df = by_day.agg(
        count("*").alias("n_inspections"),
        count_distinct("restaurant_id").alias("n_restaurants"),
        *(
            F.sum(score).alias(f"total_{level}")
            for level, score in SCORE_COLUMN_BY_LEVEL.items()
        ),
    )
    return fill_missing_dates(daily_df, "day")
