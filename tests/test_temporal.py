"""Test the temporal operators on a timeline small enough to verify by hand."""

import hashlib
from datetime import date

import duckdb
import pytest
from pyspark.sql.functions import col, lit, to_date

from platecast.operators import temporal
from platecast.operators.pivot import FILL_STRATEGIES, pivot_ranks

COLUMN_ROLES = temporal.ColumnRoles("entity", "anchor", "day", "id", "written")


@pytest.fixture
def anchors(table):
    anchor_dates = {10: date(2014, 3, 1), 11: date(2014, 3, 11), 12: date(2014, 3, 11)}
    return table(
        "anchor int, entity string, day date",
        *((key, "A", day) for key, day in anchor_dates.items()),
        (13, "B", anchor_dates[10]),
    )


@pytest.fixture
def evidence(table):
    return table(
        "id int, entity string, written date, stars int, text string",
        (1, "A", date(2013, 2, 28), 1, "a"),
        (2, "A", date(2013, 3, 1), 2, "béé"),
        (3, "A", date(2014, 3, 1), 5, ""),
        (4, "A", date(2014, 3, 5), 3, "d"),
        (5, "A", None, 3, "undated"),
    )


def test_one_year_window_bounds_are_inclusive(anchors, evidence):
    ranked_df = temporal.Timeline.of(evidence, COLUMN_ROLES).ranked(
        anchors, keep_empty=True
    )
    assert set(ranked_df.select("anchor", "recency_rank", "id").collect()) == {
        (10, 0, 3),
        (10, 1, 2),
        (11, 0, 4),
        (11, 1, 3),
        (12, 0, 4),
        (12, 1, 3),
        (13, None, None),
    }


@pytest.mark.parametrize(
    "span",
    [
        temporal.BEFORE_ANCHOR_DAY,
        temporal.LAST_YEAR,
        temporal.AgeWindow(6, 10),
        temporal.AgeWindow(0, 0),
    ],
)
def test_window_aggregates_match_pairwise_join(span, anchors, evidence):
    pairs_pdf = temporal.join_past_evidence(
        anchors, evidence, span, COLUMN_ROLES
    ).toPandas()
    past_sums_df = temporal.with_past_sums(
        anchors, evidence, span, {"total": col("stars")}, roles=COLUMN_ROLES
    )
    future_sums_df = temporal.with_future_sums(
        evidence, anchors, span, {"total": col("anchor")}, COLUMN_ROLES
    )
    assert len(pairs_pdf) > 0 and past_sums_df.count() == 4
    assert (
        dict(past_sums_df.where("total > 0").select("anchor", "total").collect())
        == pairs_pdf.groupby("anchor").stars.sum().to_dict()
    )
    assert (
        dict(future_sums_df.where("total > 0").select("id", "total").collect())
        == pairs_pdf.groupby("id").anchor.sum().to_dict()
    )
    aligned_df = temporal.align_evidence_dates(evidence, anchors, span, COLUMN_ROLES)
    assert set(
        temporal.join_past_evidence(anchors, aligned_df, span, COLUMN_ROLES)
        .select("anchor", "id")
        .collect()
    ) == {*zip(pairs_pdf.anchor, pairs_pdf.id)}
    assert (
        aligned_df.select("written").distinct().count()
        == pairs_pdf.groupby("id").day.agg(frozenset).nunique()
    )


def test_operators_support_generic_event_tables(spark, folder_of):
    path = f"{folder_of('sf0.01')}/events.parquet"
    events_df = spark.read.parquet(path).withColumn("day", to_date("ts"))
    roles = temporal.ColumnRoles("user_id", "event_id", "day", "event_id", "day")
    is_error = col("event_type") == "error"
    week_window = temporal.AgeWindow(max_age=7)
    counts_df = temporal.with_past_sums(
        events_df.where(is_error),
        events_df.where(~is_error),
        week_window,
        {"n": lit(1)},
        roles,
    )
    expected_counts = duckdb.sql(f"""
        SELECT a.event_id, count(e.event_id) FROM '{path}' AS a
        LEFT JOIN '{path}' AS e
            ON e.user_id = a.user_id AND e.event_type <> 'error' AND a.ts::DATE - e.ts::DATE BETWEEN 0 AND 7
        WHERE a.event_type = 'error' GROUP BY a.event_id
        """)
    assert sorted(counts_df.select("event_id", "n").collect()) == sorted(
        expected_counts.fetchall()
    )


def test_same_day_anchors_have_equal_gap_days(anchors):
    assert dict(
        temporal.with_gap_days(anchors, COLUMN_ROLES)
        .select("anchor", "gap_days")
        .collect()
    ) == {10: 0, 11: 10, 12: 10, 13: 0}


def test_future_evidence_rows_are_kept_with_null_values(anchors, evidence):
    masked_df = (
        temporal.join_masked_evidence(anchors, evidence, COLUMN_ROLES)
        .where("anchor in (10, 13)")
        .select("anchor", "id", "age_days")
    )
    assert set(masked_df.collect()) == {
        (10, 1, 366),
        (10, 2, 365),
        (10, 3, 0),
        (10, None, None),
        (10, 5, None),
        (13, None, None),
    }


def test_pivot_fills_nulls_from_all_ranks_before_truncating(table):
    ranked_df = table(
        "key int, recency_rank int, value int",
        *((1, rank, value) for rank, value in enumerate([None, 5, None, 1, 0])),
    )
    fill_strategies = {strategy: strategy for strategy in FILL_STRATEGIES}
    truncated_row, padded_row = (
        pivot_ranks(ranked_df, ["key"], col("value"), depth, fill_strategies).first()
        for depth in (3, 6)
    )
    assert truncated_row[3:] == (
        [None, 5, None],
        [0, 5, 0],
        [2, 5, 2],
        [1, 5, 1],
        [None, 5, 3],
    )
    assert padded_row.interpolate == [None, 5, 3, 1, 0, 0]
    with pytest.raises(ValueError, match="unknown fill"):
        pivot_ranks(ranked_df, ["key"], col("value"), 3, {"filled": "nearest"})
