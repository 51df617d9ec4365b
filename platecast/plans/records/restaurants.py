"""Merge review-site listings into one clean record per restaurant."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    median,
    struct,
)

from platecast.functions.arrays import sum_map_values
from platecast.functions.dates import clock_hours
from platecast.functions.records import last_true_label, safe_name
from platecast.functions.strings import extract_postal_code, street
from platecast.operators.quantiles import fill_missing
from platecast.sources.listings import (
    FLAG_KEYS,
    FLAG_OBJECTS,
    HOURS,
    LABEL_OBJECTS,
    STRING_KEYS,
    with_attribute_columns,
    with_hour_columns,
)
from platecast.sources.tables import EXTERNAL_ID_COLUMNS, Tables

ATTRIBUTE_FLAGS = (
    *map(safe_name, FLAG_KEYS),
    *(
        safe_name(key, field)
        for key, fields in FLAG_OBJECTS.items()
        for field in fields
    ),
)
ATTRIBUTE_LABELS = tuple(map(safe_name, (*LABEL_OBJECTS, *STRING_KEYS)))

_MAX_AGGREGATED_COLUMNS = (
    "name",
    "full_address",
    "city",
    "latitude",
    "longitude",
    "review_count",
    "open",
    "categories",
    "neighborhoods",
)


def resolve_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each business id in the crosswalk to one restaurant.

    ``n_restaurants`` counts the candidate matches. Conflicts resolve to the one with the highest ``line_no``.
    """
    id_mappings = Tables(spark, data_dir)["crosswalk"].select(
        explode(array_distinct(array(*EXTERNAL_ID_COLUMNS))).alias("business_id"),
        "restaurant_id",
        "line_no",
    )
    return (
        id_mappings.where(col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.max(struct("line_no", "restaurant_id"))["restaurant_id"].alias(
                "restaurant_id"
            ),
            count("*").alias("n_restaurants"),
        )
    )


def restaurant_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum check-ins per restaurant across all of its businesses, including those without a listing."""
    checkins = _join_restaurant_ids(spark, data_dir, "checkins")
    return checkins.groupBy("restaurant_id").agg(
        F.sum(sum_map_values("checkin_info")).alias("checkins")
    )


def merged_listings(
    spark: SparkSession, data_dir: str, hours: bool = False
) -> DataFrame:
    """Compute each listed restaurant's profile, attributes and optionally ``hours`` in a single aggregation.

    Callers select the columns they need, and Spark prunes the rest from the scan. ``price_range`` is not imputed.
    """
    listings = with_hour_columns(
        with_attribute_columns(_join_restaurant_ids(spark, data_dir, "businesses"))
    )
    agg_exprs = [
        *_profile_columns(),
        *_attribute_columns(),
        *(_hour_columns() if hours else ()),
    ]
    return _with_address_parts(listings.groupBy("restaurant_id").agg(*agg_exprs))


def listing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return :func:`restaurant_profiles` without check-ins, so jobs that do not need them can skip that scan."""
    listings = _join_restaurant_ids(spark, data_dir, "businesses")
    return _with_address_parts(
        listings.groupBy("restaurant_id").agg(*_profile_columns())
    )


def restaurant_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per listed restaurant, with the median stars and the maximum of each other listing field.

    Street and zip code are parsed from the merged address. ``checkins`` is summed over the restaurant's businesses.
    """
    return listing_profiles(spark, data_dir).join(
        restaurant_checkins(spark, data_dir), "restaurant_id", "left"
    )


def restaurant_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of flags and labels per listed restaurant.

    A flag is true if it is true in any listing. Ambience, music and parking use the name of their last true field,
    other labels use the maximum value, and a null price range is imputed with the median over all restaurants.
    """
    restaurants = merged_listings(spark, data_dir)
    imputed_df = fill_missing(
        restaurants, {"price_range": median_price_range(restaurants)}
    )
    return imputed_df.select(
        "restaurant_id", *ATTRIBUTE_FLAGS, *ATTRIBUTE_LABELS, "price_range"
    )


def median_price_range(restaurants: DataFrame) -> float | None:
    """Return the median non-null price range. Cardinality is low, so the aggregation buffer stays small."""
    return restaurants.agg(median("price_range")).first()[0]


def restaurant_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weekday's latest opening and closing times across a restaurant's listings, as fractional hours."""
    listings = with_hour_columns(_join_restaurant_ids(spark, data_dir, "businesses"))
    return listings.groupBy("restaurant_id").agg(*_hour_columns())


def _join_restaurant_ids(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Join ``restaurant_id`` to a table with one row per business, and therefore at most four per restaurant."""
    id_mappings = resolve_business_ids(spark, data_dir).drop("n_restaurants")
    # Use a shuffle hash join: both sides scale with the number of businesses, and their small file sizes can
    # mislead Spark into an oversized broadcast.
    return Tables(spark, data_dir)[table_name].join(
        id_mappings.hint("shuffle_hash"), "business_id"
    )


def _profile_columns() -> list[Column]:
    max_exprs = (F.max(name).alias(name) for name in _MAX_AGGREGATED_COLUMNS)
    return [
        count("*").alias("n_listings"),
        median("stars").alias("restaurant_stars"),
        *max_exprs,
    ]


def _with_address_parts(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {
            "street": street("full_address"),
            "zipcode": extract_postal_code("full_address"),
        }
    )


def _hour_columns() -> list[Column]:
    return [F.max(clock_hours(col(name))).alias(name) for name in HOURS]


def _attribute_columns() -> list[Column]:
    labels = {
        safe_name(key): last_true_label(
            {field: col(safe_name(key, field)) for field in fields}
        )
        for key, fields in LABEL_OBJECTS.items()
    }
    return [
        *(expr(f"bool_or({name} is true) as {name}") for name in ATTRIBUTE_FLAGS),
        *(F.max(label).alias(name) for name, label in labels.items()),
        *(
            F.max(name).alias(name)
            for name in (*map(safe_name, STRING_KEYS), "price_range")
        ),
    ]
