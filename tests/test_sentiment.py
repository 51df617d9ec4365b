"""Test sentiment scoring with a lexicon that has null scores."""

import pytest

from platecast.operators.text.sentiment import score_sentiment

LEXICON_SCHEMA = (
    "word string, polarity double, subjectivity double, valence double, factor double"
)


def test_subjectivity_averages_non_null_scores_of_matched_words(table):
    lexicon_entries = [("good", 0.8, 0.6), ("maybe", None, 1.0), ("cold", -0.2, None)]
    texts_df = table(
        "evidence_id int, text string",
        (0, "maybe good maybe"),
        (1, "good cold"),
        (2, "maybe"),
        (3, "cold"),
    )
    scores_pdf = score_sentiment(
        texts_df,
        table(LEXICON_SCHEMA, *((*entry, None, None) for entry in lexicon_entries)),
    ).toPandas()
    scores_pdf = scores_pdf.sort_values("evidence_id")
    assert list(scores_pdf.n_hits) == [1, 2, 0, 1]
    assert list(scores_pdf.polarity) == pytest.approx([0.8, 0.3, 0, -0.2])
    assert list(scores_pdf.subjectivity) == pytest.approx([0.6, 0.6, 0, 0])
