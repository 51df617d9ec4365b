"""Random forest jobs: holdout predictions, cross-validation, grid search and candidate feature screening."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    col,
    concat,
    expr,
    lit,
    size,
    when,
)

from platecast.functions.arrays import array_literal, to_double_array
from platecast.operators.bounded import collect_distinct_levels, create_small_table
from platecast.operators.encoding import dictionary
from platecast.operators.joins import lookup_join
from platecast.operators.learning import metrics
from platecast.operators.learning.estimators import (
    TargetModel,
    forest,
    add_predictions,
    make_sparse_vector,
)
from platecast.operators.learning.validation import (
    Trial,
    cross_validate,
    accuracy_mean_and_std,
)
from platecast.operators.parallel import parallel_map
from platecast.operators.quantiles import exact_medians, fill_missing
from platecast.operators.reshape import explode_by_label
from platecast.operators.splits import (
    fold_index,
    is_holdout,
    train_test_split,
    with_stratified_index,
)
from platecast.operators.temporal import join_daily_results
from platecast.plans.features.categorical import DATE_LEVELS, date_levels
from platecast.plans.features.numeric import FEATURES, feature_table, lookback_features
from platecast.plans.models.conventions import (
    ACCURACY_COLUMNS,
    PREDICTION_COLUMNS,
    WIDE_TREE_PARAMS,
)
from platecast.plans.models.selection import best_design_features
from platecast.plans.records.restaurants import listing_profiles
from platecast.sources.exports import report, write_lines
from platecast.sources.storage import cached, materialize
from platecast.sources.tables import (
    LEVELS,
    SCORE_COLUMN_BY_LEVEL,
    SCORE_COLUMNS,
    Tables,
)

BASE_FEATURES = ("log_evidence", "mean_stars", "mean_age")


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict holdout scores from the top 180 features with a random forest regressor and classifier.

    Reports accuracy and weighted RMSLE for both model types.
    """
    train_df, test_df = train_test_split(best_design_features(Tables(spark, data_dir)))
    estimators = {
        "regressed": forest("variance", **WIDE_TREE_PARAMS),
        "classified": forest(**WIDE_TREE_PARAMS),
    }
    tasks = list(itertools.product(estimators, LEVELS))

    def fit_model(task: tuple[str, int]) -> TargetModel:
        model_type, level = task
        return TargetModel.fit(
            estimators[model_type],
            train_df,
            SCORE_COLUMN_BY_LEVEL[level],
            f"best_{level}",
        )

    for (model_type, level), model in zip(tasks, parallel_map(spark, fit_model, tasks)):
        test_df = model.predict(test_df, f"{model_type}_{level}", f"best_{level}")

    output_columns = {
        model_type: [f"{model_type}_{level}" for level in LEVELS]
        for model_type in estimators
    }
    predictions_df = materialize(test_df.drop(*(f"best_{level}" for level in LEVELS)))
    for model_type, columns in output_columns.items():
        report(
            f"forest {model_type}",
            predictions_df.agg(
                *metrics.build_metric_columns(
                    columns, SCORE_COLUMNS, [*ACCURACY_COLUMNS, "wrmsle"]
                )
            ),
        )
    by_level_df = predictions_df.select(
        "inspection_id",
        explode_by_label("level", LEVELS, actual=SCORE_COLUMNS, **output_columns),
    )
    return by_level_df.withColumn("classified", col("classified").cast("int"))


def forest_cross_validation(
    spark: SparkSession, data_dir: str, num_folds: int = 10
) -> DataFrame:
    """Return a forest classifier's accuracy and the majority class share per fold, stratifying folds per level."""
    tables = Tables(spark, data_dir)
    labels_df = tables["inspections"].select(
        "inspection_id", explode_by_label("level", LEVELS, score=SCORE_COLUMNS)
    )
    folds_df = with_stratified_index(labels_df, ["level", "score"]).withColumn(
        "fold", fold_index(num_folds)
    )
    fold_columns = (
        F.max(when(col("level") == level, col("fold"))).alias(f"fold_{level}")
        for level in LEVELS
    )
    features_df = feature_table(tables).select(
        "inspection_id", *SCORE_COLUMNS, to_double_array(FEATURES).alias("features")
    )

    trials = {
        level: Trial(forest(), score, f"fold_{level}")
        for level, score in SCORE_COLUMN_BY_LEVEL.items()
    }
    with cached(
        features_df.join(
            folds_df.groupBy("inspection_id").agg(*fold_columns), "inspection_id"
        )
    ) as df:
        cv_results = cross_validate(df, trials, num_folds)
    majority_counts = (
        folds_df.groupBy("level", "fold", "score")
        .count()
        .groupBy("level", "fold")
        .max("count")
        .collect()
    )
    results = []
    for level, fold, majority_count in sorted(majority_counts):
        fold_result = cv_results[level][fold]
        accuracy_stats = accuracy_mean_and_std(cv_results[level])
        results.append(
            (
                level,
                fold,
                fold_result.n,
                majority_count / fold_result.n,
                fold_result.n_correct,
                fold_result.accuracy,
                *accuracy_stats,
            )
        )
    schema = (
        "level int, fold int, n bigint, majority_share double, n_correct bigint, accuracy double, "
        "mean_accuracy double, sd_accuracy double"
    )
    return create_small_table(spark, results, schema)


def forest_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_folds: int = 3
) -> DataFrame:
    """Grid search over bootstrapping and split criterion, scored by cross-validated accuracy on minor violations.

    The best combination is refitted on all inspections and written as ``model``, along with its ``classes``.
    """
    tables = Tables(spark, data_dir)
    target = SCORE_COLUMNS[0]
    workspace = tables.workspace("grid_search", out_dir)
    grid = [
        (bootstrap, criterion)
        for bootstrap in (True, False)
        for criterion in ("gini", "entropy")
    ]
    trials = {
        (bootstrap, criterion): Trial(forest(criterion, bootstrap=bootstrap), target)
        for bootstrap, criterion in grid
    }
    stratified_df = with_stratified_index(feature_table(tables), [target])
    with cached(
        stratified_df.select(
            target,
            fold_index(num_folds).alias("fold"),
            to_double_array(FEATURES).alias("features"),
        )
    ) as df:
        cv_results = cross_validate(df, trials, num_folds)
        best_params = max(
            grid, key=lambda params: accuracy_mean_and_std(cv_results[params])[0]
        )
        best_model = TargetModel.fit(trials[best_params].estimator, df, target)
    workspace.write("model", best_model.model.save)
    write_lines(workspace, "classes", list(map(str, best_model.classes)))

    results = [
        (
            *params,
            [fold.n for fold in fold_results],
            [fold.accuracy for fold in fold_results],
            *accuracy_mean_and_std(fold_results),
            params == best_params,
        )
        for params, fold_results in cv_results.items()
    ]
    schema = (
        "bootstrap boolean, criterion string, fold_sizes array<bigint>, fold_accuracies array<double>, "
        "mean_accuracy double, sd_accuracy double, best boolean"
    )
    return create_small_table(spark, results, schema)


def add_one_screening(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute holdout metrics for a base forest and for variants that each add one encoded candidate feature.

    ``accepted_for`` lists the metrics on which a trial beats the base model. The accepted trials for each metric are
    also written to the text file ``accepted``.
    """
    tables = Tables(spark, data_dir)
    metric_names = [*ACCURACY_COLUMNS, "wrmsle"]
    addresses_df = listing_profiles(spark, data_dir).select(
        "restaurant_id", "street", "zipcode"
    )
    inspections_df = tables["inspections"].withColumns(
        {"held_out": is_holdout(), **date_levels()}
    )
    daily_df = lookback_features(tables, inspections_df).join(
        addresses_df, "restaurant_id", "left"
    )
    metric_columns = metrics.build_metric_columns(
        PREDICTION_COLUMNS, SCORE_COLUMNS, ["n", *metric_names]
    )
    classifier = forest()

    with cached(join_daily_results(inspections_df, daily_df)) as df:
        df = fill_missing(df, exact_medians(df, BASE_FEATURES), default=0.0)
        classes = collect_distinct_levels(df.where("not held_out"), SCORE_COLUMNS)

        def run_trial(trial: tuple[str, str]) -> Row:
            features_df = with_candidate_feature(df, *trial)
            train_df = features_df.where("not held_out")
            models = {
                name: TargetModel.fit(classifier, train_df, s, classes=classes[s])
                for name, s in zip(PREDICTION_COLUMNS, SCORE_COLUMNS)
            }
            return (
                add_predictions(models, features_df.where("held_out"))
                .agg(*metric_columns)
                .collect()[0]
            )

        trials = [("base", "none"), ("street", "one_hot"), ("zipcode", "one_hot")]
        trials += [
            (date_part, encoding)
            for date_part in DATE_LEVELS
            for encoding in ("one_hot", "number")
        ]
        trials += [(f"quarter={quarter}", "indicator") for quarter in range(1, 5)]
        scores = parallel_map(spark, run_trial, trials)

    results = [
        (*trial, *score, _improved_metrics(score, scores[0], metric_names))
        for trial, score in zip(trials, scores)
    ]
    accepted_by_metric = {
        name: [
            f"{candidate} as {encoding}"
            for candidate, encoding, *_, improved in results
            if name in improved
        ]
        for name in metric_names
    }
    lines = [
        f"{name}: {', '.join(candidates)}"
        for name, candidates in accepted_by_metric.items()
    ]
    write_lines(tables.workspace("screening", out_dir), "accepted", lines)
    metrics_ddl = ", ".join(f"{name} double" for name in metric_names)
    return create_small_table(
        spark,
        results,
        f"candidate string, form string, n bigint, {metrics_ddl}, accepted_for array<string>",
    )


def with_candidate_feature(df: DataFrame, candidate: str, encoding: str) -> DataFrame:
    """Add a ``features`` column containing the base features and one candidate feature.

    With ``one_hot`` encoding, each category seen in training gets its own indicator.
    """
    if encoding != "one_hot":
        return df.withColumn(
            "features",
            to_double_array(
                [*BASE_FEATURES, *([] if encoding == "none" else [expr(candidate)])]
            ),
        )
    categories_df = dictionary(df.where("not held_out"), candidate)
    encoded_df = lookup_join(
        df, categories_df, candidate, "left", spread_by="inspection_id"
    )
    one_hot_index = array_compact(array((len(BASE_FEATURES) + col("code")).cast("int")))
    indices = concat(array_literal(range(len(BASE_FEATURES)), "int"), one_hot_index)
    values = concat(
        to_double_array(BASE_FEATURES), array_repeat(lit(1.0), size(one_hot_index))
    )
    vector = make_sparse_vector(
        len(BASE_FEATURES) + categories_df.count(), indices, values
    )
    return materialize(
        encoded_df.select("held_out", *SCORE_COLUMNS, vector.alias("features"))
    )


def _improved_metrics(trial: Row, base: Row, metric_names: Sequence[str]) -> list[str]:
    if not trial["n"]:
        return []
    return [
        name
        for name in metric_names
        if (trial[name] < base[name] if name == "wrmsle" else trial[name] > base[name])
    ]
