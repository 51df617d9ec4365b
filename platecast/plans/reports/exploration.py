"""Build the source tables for the exploratory charts, and statistical summaries of the inspection features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode_outer,
    format_number,
    lit,
    try_divide,
)

from platecast.functions.arrays import to_double_array
from platecast.functions.numbers import weighted_sum
from platecast.operators import profiles
from platecast.operators.bounded import create_small_table
from platecast.operators.joins import skew_join
from platecast.operators.learning import inference
from platecast.operators.learning.linear import posterior_mode
from platecast.operators.learning.pair_moments import pair_moments
from platecast.operators.parallel import parallel_map
from platecast.operators.reshape import explode_by_label, union_by_name
from platecast.operators.temporal import LAST_YEAR
from platecast.plans.features.numeric import FEATURES, feature_table
from platecast.plans.records.evidence import evidence
from platecast.plans.records.restaurants import merged_listings
from platecast.plans.text.tone import evidence_with_tone
from platecast.sources.exports import write_lines
from platecast.sources.tables import LEVELS, SCORE_COLUMNS, Tables

# Weights of minor, major and severe violations in the severity score used by the charts.
SEVERITY_WEIGHTS = (1, 3, 5)
TARGETS = (*SCORE_COLUMNS, "severity")
NO_LABEL = "(none)"

MAIN_EFFECTS = ("gap_days", "log_checkins", "mean_stars", "restaurant_stars")
REGRESSION_TERMS = inference.Terms(
    MAIN_EFFECTS, products=[("mean_stars", "restaurant_stars")], categories=["weekday"]
)
ANOVA_TERMS = inference.Terms(MAIN_EFFECTS, categories=["month", "weekday"])
POISSON_FEATURES = (
    "gap_days",
    "log_checkins",
    "log_evidence",
    "mean_age",
    "mean_stars",
    "restaurant_stars",
)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each violation count, star rating and evidence kind. Null counts as a value."""
    tables = Tables(spark, data_dir)
    evidence_counts = profiles.value_counts(
        evidence(tables, "kind", "stars"), ["kind", "stars"]
    )
    return union_by_name(
        [profiles.value_counts(tables["inspections"], SCORE_COLUMNS), evidence_counts]
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute a histogram for each feature, each violation count and the severity score."""
    return profiles.histograms(
        _with_severity(Tables(spark, data_dir)), [*FEATURES, *TARGETS], bins
    )


def feature_target_density(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute a 2D histogram of inspections for each feature-target pair."""
    return profiles.histograms_2d(
        _with_severity(Tables(spark, data_dir)), FEATURES, TARGETS, bins
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among all features and violation counts."""
    return inference.correlation_table(
        feature_table(Tables(spark, data_dir)), [*FEATURES, *SCORE_COLUMNS]
    )


def regression_table(
    spark: SparkSession, data_dir: str, terms: inference.Terms = REGRESSION_TERMS
) -> DataFrame:
    """Fit a linear model per target and return its coefficients, standard errors and 95% confidence intervals."""
    return inference.coefficient_table(
        _with_severity(Tables(spark, data_dir)), terms, TARGETS
    )


def anova_table(
    spark: SparkSession,
    data_dir: str,
    terms: inference.Terms = ANOVA_TERMS,
    joint: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Compute the Type II ANOVA table for a linear model of minor violations, with an F-test per term.

    Each group of terms in ``joint`` also gets a joint F-test.
    """
    return inference.type2_anova_table(
        feature_table(Tables(spark, data_dir)), terms, SCORE_COLUMNS[0], joint
    )


def poisson_regression(
    spark: SparkSession, data_dir: str, features: Sequence[str] = POISSON_FEATURES
) -> DataFrame:
    """Fit a Poisson regression of minor violation counts and return its coefficients."""
    return inference.fit_poisson_regression(
        feature_table(Tables(spark, data_dir)), features, SCORE_COLUMNS[0]
    )


def bayesian_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAP estimate of a Bayesian linear regression of minor violations.

    The predictors are the age and negative sentiment of each text in the lookback window. Coefficients have normal
    priors with standard deviation 10, and the Gaussian noise ``sigma`` has a half-normal prior with scale 1.
    """
    tables = Tables(spark, data_dir)
    texts = evidence_with_tone(tables, "neg")
    moments = pair_moments(
        tables["inspections"],
        texts,
        LAST_YEAR,
        [col(SCORE_COLUMNS[0])],
        to_double_array(["neg"]),
    )
    neg_idx, age_idx, score_idx = range(3)
    mode = moments and posterior_mode(
        moments[[age_idx, neg_idx, score_idx]], weight_scale=10.0, noise_scale=1.0
    )
    estimates = [*mode[0].tolist(), mode[1]] if mode else [None] * 4
    rows = [
        (*pair, moments.n if moments else 0)
        for pair in zip(("intercept", "age_days", "neg", "sigma"), estimates)
    ]
    return create_small_table(
        spark, rows, "parameter string, estimate double, n bigint"
    )


def violations_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inspection share and score statistics by stars, ambience, their combination, and category."""
    inspections = Tables(spark, data_dir)["inspections"]
    restaurants = merged_listings(spark, data_dir).select(
        "restaurant_id", "restaurant_stars", "ambience", "categories"
    )
    stars = coalesce(format_number("restaurant_stars", 2), lit(NO_LABEL))
    ambience = coalesce("ambience", lit(NO_LABEL))
    factors = {
        "stars": array(stars),
        "ambience": array(ambience),
        "stars_ambience": array(concat_ws("/", stars, ambience)),
        "category": array_distinct("categories"),
    }
    scores_df = (
        skew_join(
            inspections,
            restaurants,
            ["restaurant_id"],
            "left",
            spread_by="inspection_id",
        )
        .select(
            *SCORE_COLUMNS,
            explode_by_label("factor", list(factors), labels=list(factors.values()))
        )
        .withColumn("label", explode_outer("labels"))
        .fillna(NO_LABEL, "label")
        .select(
            "factor", "label", explode_by_label("level", LEVELS, score=SCORE_COLUMNS)
        )
    )
    stats_df = profiles.describe_by_group(
        scores_df, ["factor", "label", "level"], "score"
    )
    share = try_divide("n", lit(inspections.count())).alias("share")
    return stats_df.select(
        "factor", "label", "level", "n", share, "mean", "sd", "q1", "median", "q3"
    )


def exploration_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    features: Sequence[str] = FEATURES,
    description: str = "all inspection features",
) -> DataFrame:
    """Write the five chart tables from one feature table, then read back each one's row count and column names.

    The regression uses the given ``features``; with the full feature set, it matches :func:`regression_table`.
    ``description`` is stored as the comment on each table's first column, and in a text file next to the tables.
    """
    tables = Tables(spark, data_dir)
    workspace = tables.workspace("exploration", out_dir)
    features_df = _with_severity(tables)
    terms = (
        REGRESSION_TERMS if tuple(features) == FEATURES else inference.Terms(features)
    )
    chart_builders = {
        "feature_histograms": lambda: profiles.histograms(
            features_df, [*features, *TARGETS]
        ),
        "feature_target_density": lambda: profiles.histograms_2d(
            features_df, features, TARGETS
        ),
        "regression_table": lambda: inference.coefficient_table(
            features_df, terms, TARGETS
        ),
        "violations_by_group": lambda: violations_by_group(spark, data_dir),
        "feature_correlations": lambda: inference.correlation_table(
            features_df, [*features, *SCORE_COLUMNS]
        ),
    }

    def write_chart(name: str) -> tuple[str, int, list[str]]:
        chart_df = chart_builders[name]()
        workspace.save(
            name, chart_df.withMetadata(chart_df.columns[0], {"comment": description})
        )
        saved_df = workspace.load(name)
        return name, saved_df.count(), sorted(saved_df.columns)

    write_lines(workspace, "description", [description])
    return create_small_table(
        spark,
        parallel_map(spark, write_chart, chart_builders),
        "report string, n_rows bigint, column_names array<string>",
    )


def _with_severity(tables: Tables) -> DataFrame:
    return feature_table(tables).withColumn(
        "severity",
        weighted_sum([col(name) for name in SCORE_COLUMNS], SEVERITY_WEIGHTS),
    )
