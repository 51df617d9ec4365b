"""Test that submissions are complete, follow the template order, and recover the signal in the synthetic data."""

from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from platecast.plans.models import pooled_text
from tests.support import Y, job, tfidf, add_intercept

PREDICTION_COLUMNS = ["predicted_1", "predicted_2", "predicted_3"]


def validate_submission(run, expected) -> pd.DataFrame:
    """Validate the job result and the written CSV against the template, and return the result."""
    result_pdf = run.by("inspection_id")
    template_pdf = (
        expected["submission_template"].set_index("inspection_id").sort_index()
    )
    key_columns = ["line_no", "inspection_date", "restaurant_id"]
    assert (result_pdf[key_columns] == template_pdf[key_columns]).all(axis=None)
    assert result_pdf.notna().all(axis=None)
    assert (result_pdf[Y] >= 0).all(axis=None)
    csv_pdf = pd.concat(
        map(pd.read_csv, sorted(Path(run.workspace.path("submission")).glob("*.csv")))
    )
    assert list(csv_pdf.columns) == ["id", "date", "restaurant_id", "*", "**", "***"]
    assert (
        csv_pdf[["id", "*", "**", "***"]].values.tolist()
        == result_pdf.sort_values("line_no")[Y].reset_index().values.tolist()
    )
    return result_pdf


def assert_correlates_with_restaurant_means(
    predictions: pd.Series, result_pdf: pd.DataFrame, expected
) -> None:
    assert (
        predictions.corr(
            result_pdf.restaurant_id.map(
                expected["inspections"].groupby("restaurant_id").score_lvl_1.mean()
            )
        )
        > 0.25
    )


def fit_pooled_reference_model(expected) -> tuple[pd.DataFrame, np.ndarray, list[int]]:
    """Fit a reference model on explicitly pooled documents; return word coefficients, template predictions and text counts."""
    word_counts = expected.review_words().map(
        lambda tokens: Counter(word for word in tokens if len(word) > 1)
    )
    reviews_pdf = (
        expected["evidence_union"]
        .query("kind == 'review'")
        .dropna(subset=["text", "evidence_date"])
    )
    reviews_by_restaurant = {
        restaurant_id: list(
            zip(group.evidence_date, word_counts[group.evidence_id.str[2:]])
        )
        for restaurant_id, group in reviews_pdf.groupby("restaurant_id")
    }

    def get_prior_texts(inspections_pdf: pd.DataFrame) -> list[list[Counter]]:
        return [
            [
                counts
                for review_date, counts in reviews_by_restaurant.get(
                    row.restaurant_id, []
                )
                if review_date < row.inspection_date
            ]
            for row in inspections_pdf.itertuples()
        ]

    def merge_counts(texts: list[Counter]) -> Counter:
        return Counter(word for counts in texts for word in counts.elements())

    train_pdf = expected["inspections"]
    template_texts = get_prior_texts(
        expected["submission_template"].sort_values("inspection_id")
    )
    documents = list(map(merge_counts, get_prior_texts(train_pdf)))
    corpus_counts = merge_counts(documents)
    terms = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[:1500]
    design = add_intercept(tfidf(documents, terms))
    weights = np.linalg.solve(
        design.T @ design + np.diag([0] + [pooled_text.RIDGE_PENALTY] * len(terms)),
        design.T @ train_pdf[Y],
    )
    predictions = (
        add_intercept(tfidf(list(map(merge_counts, template_texts)), terms, documents))
        @ weights
    )
    return (
        pd.DataFrame(weights[1:], terms, [1, 2, 3]),
        predictions.clip(0),
        list(map(len, template_texts)),
    )


@job(pooled_text.flat_text_submission)
def test_flat_text_submission(run, expected):
    result_pdf, (_, predictions, n_texts) = validate_submission(
        run, expected
    ), fit_pooled_reference_model(expected)
    assert list(result_pdf.n_texts) == n_texts and result_pdf[
        PREDICTION_COLUMNS
    ].to_numpy() == pytest.approx(predictions, abs=1e-6)
    assert (
        result_pdf[Y].to_numpy()
        == result_pdf[PREDICTION_COLUMNS].to_numpy().astype(int)
    ).all()
    assert_correlates_with_restaurant_means(
        result_pdf.predicted_1, result_pdf, expected
    )


@job(pooled_text.extreme_terms)
def test_extreme_terms(run, expected):
    weights = fit_pooled_reference_model(expected)[0]
    result_pdf = run.by("level", "direction", "position")
    for (level, direction), group in result_pdf.groupby(["level", "direction"]):
        assert list(group.weight) == pytest.approx(
            list(weights[level].sort_values(ascending=direction == "fewer")[:100]),
            abs=1e-6,
        )
        assert list(group.weight) == pytest.approx(
            list(weights[level][group.word]), abs=1e-6
        )
    assert (
        result_pdf.in_all_levels
        == (result_pdf.groupby(["direction", "word"]).word.transform("size") == 3)
    ).all()
    is_top_topic_word = result_pdf.word.isin(
        expected["lexicon"].query("is_topic").word
    ) & (result_pdf.index.get_level_values("position") <= 50)
    assert is_top_topic_word[1, "more"].sum() > is_top_topic_word[1, "fewer"].sum()
