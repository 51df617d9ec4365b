"""Formula-based regressions of violation counts on restaurant listing attributes."""

import itertools
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    expr,
    lit,
    regexp_replace,
)
from pyspark.sql.types import ArrayType

from platecast.operators.joins import skew_join
from platecast.operators.learning.formulas import Formula, fit_formula
from platecast.operators.ordering import first_per_key
from platecast.operators.parallel import parallel_map
from platecast.operators.reshape import union_with_label
from platecast.operators.temporal import INSPECTION_ROLES
from platecast.plans.records.restaurants import (
    restaurant_attributes,
    restaurant_hours,
    restaurant_profiles,
)
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, Tables

_WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)

MODELS = {
    "ratings": "star_level + review_count + checkins",
    "location": "city + latitude + longitude + zipcode",
    "hours": " + ".join(f"{day}_open + {day}_close" for day in _WEEKDAYS),
    "categories": "categories",
    "neighborhoods": "neighborhoods",
    "crossed": "ambience * restaurant_stars",
}


def formula_regression(
    spark: SparkSession, data_dir: str, models: Mapping[str, str] = MODELS
) -> DataFrame:
    """Fit each named formula to each level's score and return coefficients, standard errors and confidence intervals.

    Observations are the first inspection per restaurant and day. A formula may reference any restaurant profile,
    attribute or hours column, as well as ``star_level``, the rating as a categorical variable. Array columns are
    exploded into one observation per element. See :func:`~platecast.operators.learning.formulas.fit_formula` for details.
    """
    inspections = first_per_key(
        Tables(spark, data_dir)["inspections"],
        INSPECTION_ROLES.anchor_day,
        ["inspection_id"],
    )
    profiles, attributes, hours = (
        build_table(spark, data_dir)
        for build_table in (
            restaurant_profiles,
            restaurant_attributes,
            restaurant_hours,
        )
    )
    restaurants = materialize(
        profiles.join(attributes, "restaurant_id").join(hours, "restaurant_id")
    )
    enriched_df = skew_join(
        inspections, restaurants, ["restaurant_id"], spread_by="inspection_id"
    )
    enriched_df = enriched_df.withColumn(
        "star_level", expr("string(restaurant_stars::decimal(3, 2))")
    )
    formulas = {
        name: f"{' + '.join(SCORE_COLUMNS)} ~ {terms}" for name, terms in models.items()
    }
    variables = {
        name: Formula.of(formula, enriched_df).variables
        for name, formula in formulas.items()
    }
    # Select only the columns that the formulas reference, so the rest are pruned from the join.
    observations = materialize(
        enriched_df.select(
            *dict.fromkeys(itertools.chain(SCORE_COLUMNS, *variables.values()))
        )
    )

    def fit_model(model: str) -> DataFrame:
        df = observations.select(
            *(
                name
                for name in enriched_df.columns
                if name in (*SCORE_COLUMNS, *variables[model])
            )
        )
        for name in variables[model]:
            if isinstance(df.schema[name].dataType, ArrayType):
                df = df.withColumn(name, explode(name))
        return fit_formula(df, formulas[model])

    coefficients_df = union_with_label(
        dict(zip(models, parallel_map(spark, fit_model, models))), "model"
    )
    label_columns = {
        "target": array_position(lit(list(SCORE_COLUMNS)), col("target")).cast("int"),
        "term": regexp_replace("term", "(^|:)star_level=", "$1restaurant_stars="),
    }
    return coefficients_df.withColumns(label_columns).withColumnRenamed(
        "target", "level"
    )
