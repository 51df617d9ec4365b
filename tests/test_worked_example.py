"""Test jobs on a small synthetic dataset against hand-computed results."""

import math
from datetime import date

import pytest
from platecast.plans.history import inspections, lookback, training_tables
from platecast.plans.records.evidence import evidence_union
from tests.town import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    reviews = [
        ("a", "b1", "2013-01-10", 4, "Soup was not"),
        ("a", "b1", "2013-01-10", 4, "Soup was not"),
        ("b", "b1", "2013-01-11", None, "!"),
        ("c", "b1", "2014-01-11", 1, "good soups"),
        ("d", "b1", "2013-02-30", 5, None),
        ("e", "elsewhere", "2013-01-01", 5, "good soups"),
    ]
    dates = {
        1: date(2013, 1, 9),
        2: date(2013, 1, 11),
        3: date(2014, 1, 11),
        4: date(2014, 1, 11),
        5: date(2014, 2, 1),
    }
    scores = {"score_lvl_1": 1, "score_lvl_2": 0, "score_lvl_3": 0}
    lexicon_entries = [
        {"word": "was", "is_stop": True},
        {"word": "not", "is_stop": True, "factor": -0.5},
        {"word": "good", "polarity": 0.8, "subjectivity": 0.6, "valence": 2.0},
        {"word": "soups", "lemma": "soup"},
    ]
    tables = {
        "reviews": [
            dict(zip(("review_id", "business_id", "date", "stars", "text"), row))
            for row in reviews
        ],
        "crosswalk": [{"restaurant_id": "R", "external_id_1": "b1", "line_no": 0}],
        "inspections": [
            {
                "inspection_id": key,
                "inspection_date": day,
                "restaurant_id": "R",
                **scores,
            }
            for key, day in dates.items()
        ],
        "lexicon": [
            {"is_stop": False, "is_topic": False} | entry for entry in lexicon_entries
        ],
    }
    return write_tables(tmp_path_factory.mktemp("example"), tables)


def test_evidence_row_counts_are_logged(spark, folder, caplog):
    with caplog.at_level("INFO", "platecast.report"):
        rows = evidence_union(spark, folder).orderBy("evidence_id").collect()
    assert [(row.evidence_id, row.evidence_date is None) for row in rows] == [
        ("r:a", False),
        ("r:b", False),
        ("r:c", False),
        ("r:d", True),
    ]
    assert "evidence rows: before_mapping=5, after_mapping=4" in caplog.messages


def test_inspection_gaps_use_distinct_dates(spark, folder):
    gaps = inspections.inspection_gaps(spark, folder).select(
        "inspection_id", "gap_days"
    )
    assert dict(gaps.collect()) == {1: 0, 2: 2, 3: 365, 4: 365, 5: 21}


def test_lookback_window_bounds_are_inclusive(spark, folder):
    ranked = lookback.lookback_frame(spark, folder).select(
        "inspection_id", "recency_rank", "evidence_id", "age_days"
    )
    assert sorted(ranked.where("inspection_id != 4").collect()) == [
        (2, 0, "r:b", 0),
        (2, 1, "r:a", 1),
        (3, 0, "r:c", 0),
        (3, 1, "r:b", 365),
        (5, 0, "r:c", 21),
    ]


def test_future_evidence_is_nulled_and_undated_evidence_is_preserved(spark, folder):
    pairs = (
        training_tables.build_training_tables(spark, folder)
        .where("inspection_id = 2")
        .orderBy("evidence_id")
    )
    assert pairs.select("evidence_id", "stars", "age_days").collect() == [
        (None, None, None),
        ("r:a", 4, 1),
        ("r:b", 0, 0),
        ("r:d", 5, None),
    ]
