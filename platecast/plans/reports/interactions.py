"""Test for interaction effects of restaurant and author features on violations."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_date

from platecast.functions.arrays import to_double_array
from platecast.functions.numbers import weighted_sum
from platecast.operators.bounded import create_small_table
from platecast.operators.joins import skew_join
from platecast.operators.learning import inference
from platecast.operators.learning.moments import Moments
from platecast.operators.temporal import THROUGH_ANCHOR_DAY, with_future_sums
from platecast.plans.records.evidence import evidence, with_authors
from platecast.plans.records.restaurants import merged_listings
from platecast.plans.reports.exploration import SEVERITY_WEIGHTS, TARGETS
from platecast.sources.storage import materialize
from platecast.sources.tables import SCORE_COLUMNS, VOTES, Tables

CROSSED_FEATURES = (
    "restaurant_stars",
    "accepts_credit_cards",
    "author_useful",
    "review_count",
)

_RESULT_SCHEMA = (
    "target string, term string, degree int, n bigint, estimate double, std_error double, ci_low double, "
    "ci_high double, joint_f double, joint_p double"
)


def interaction_tests(
    spark: SparkSession, data_dir: str, features: Sequence[str] = CROSSED_FEATURES
) -> DataFrame:
    """Regress each target on the fully crossed features, and F-test each degree jointly with all higher degrees.

    ``features`` may be any numeric or boolean evidence, author or restaurant columns. An observation pairs a labelled
    inspection with an evidence row that is not dated after it and has no missing features. The pairs are never
    materialized: each evidence row is used once, with its inspection count and the mean and variance of their targets.
    """
    observations = _build_observations(Tables(spark, data_dir), features)
    design = inference.Terms.crossed(features).design(observations)
    target_means = (col(target) / col("pairs") for target in TARGETS)
    moments = Moments.of(
        observations,
        to_double_array([*design.values(), *target_means]),
        repeats="pairs",
    )
    if moments:
        within_ss = observations.selectExpr(
            *(f"sum({name}_squared - {name} * {name} / pairs)" for name in TARGETS)
        ).first()
        moments = replace(
            moments, scatter=moments.scatter + np.diag([*[0] * len(design), *within_ss])
        )

    degrees = {"intercept": 0} | {term: term.count(":") + 1 for term in design}
    results = []
    for target_idx, target in enumerate(TARGETS, start=len(design)):
        for (term, degree), coef_stats in zip(
            degrees.items(), inference.coefficients(moments, len(design), target_idx)
        ):
            f_test = inference.joint_f_test(
                moments,
                len(design),
                target_idx,
                sum(d < degree for d in degrees.values()),
            )
            results.append(
                (
                    target,
                    term,
                    degree,
                    moments.n if moments else 0,
                    *coef_stats,
                    *f_test,
                )
            )
    return create_small_table(spark, results, _RESULT_SCHEMA)


def _build_observations(tables: Tables, features: Sequence[str]) -> DataFrame:
    """Materialize evidence with its features, inspection count (``pairs``), and target sums and sums of squares."""
    author_votes = (col(f"votes.{vote}").alias(f"author_{vote}") for vote in VOTES)
    evidence_df = with_authors(
        tables, evidence(tables, "user_id", "stars", *VOTES), *author_votes
    )
    listings = merged_listings(tables.spark, tables.folder)
    enriched_df = skew_join(
        evidence_df, listings, ["restaurant_id"], "left", spread_by="evidence_id"
    )
    enriched_df = enriched_df.dropna(subset=features)
    # Undated evidence is not known to postdate any inspection, so default to a date that precedes all of them.
    filled_date = coalesce("evidence_date", make_date(lit(1), lit(1), lit(1)))
    enriched_df = materialize(
        enriched_df.select("evidence_id", "restaurant_id", "evidence_date", *features)
    )

    severity = weighted_sum([col(score) for score in SCORE_COLUMNS], SEVERITY_WEIGHTS)
    values = {target: col(target).cast("double") for target in TARGETS}
    sums = {
        "pairs": lit(1),
        **values,
        **{f"{target}_squared": value * value for target, value in values.items()},
    }
    inspections = tables["inspections"].withColumn("severity", severity)
    totals_df = with_future_sums(
        enriched_df.withColumn("evidence_date", filled_date),
        inspections,
        THROUGH_ANCHOR_DAY,
        sums,
    )
    return materialize(totals_df.where("pairs > 0"))
