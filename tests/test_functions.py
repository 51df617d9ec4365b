"""Edge-case tests for column expressions."""

import datetime

import pytest
from pyspark.sql.functions import array, col, lit

from platecast.functions import arrays, dates, numbers, records, strings
from platecast.operators.learning import metrics


@pytest.fixture
def each(table):
    """Return a helper that applies a column function to the given values and collects the results."""

    def evaluate(column_fn, data_type: str, *values) -> list:
        return [
            row[0]
            for row in table(f"x {data_type}", *zip(values))
            .select(column_fn(col("x")))
            .collect()
        ]

    return evaluate


def test_dates_are_parsed_strictly(each):
    texts = (
        "2014-03-01",
        "2014-03",
        "2014-3-1",
        "2013-02-30",
        "2014-03-01\n",
        "2014",
        None,
    )
    march_first = datetime.date(2014, 3, 1)
    assert each(dates.parse_day, "string", *texts) == [march_first] + [None] * 6
    assert (
        each(dates.parse_day_or_month, "string", *texts)
        == [march_first] * 2 + [None] * 5
    )
    assert each(
        lambda x: array(*dates.extract_calendar_parts(x).values()), "date", march_first
    ) == [[2014, 3, 1, 5, 1, 60]]


def test_clock_hours(each):
    assert (
        each(dates.clock_hours, "string", "17:30", "00:00", "9:45", "24:00", "1:5", "")
        == [17.5, 0, 9.75] + [None] * 3
    )


def test_years_since_status_is_negative_for_future_years(each):
    as_of_date = lit(datetime.date(2010, 5, 1))
    assert each(
        lambda x: dates.years_since_status(x, as_of_date),
        "array<int>",
        [2008, 2012],
        [],
    ) == [-2, None]


def test_fixed_bins(each):
    values = (0, 1, 30, 31, 90, 91, 100, None)
    assert each(numbers.FixedBins(0, 100, 30).code, "int", *values) == [
        -1,
        0,
        0,
        1,
        2,
        -1,
        -1,
        None,
    ]
    assert each(numbers.FixedBins(-1, 100, 30).code, "int", *values) == [
        0,
        0,
        1,
        1,
        -1,
        -1,
        -1,
        None,
    ]
    assert each(numbers.FixedBins(0, 90, 30).code, "int", 60, 61, 90) == [1, -1, -1]


def test_counts_are_clipped_at_zero_and_rounded_half_to_even(each):
    assert each(numbers.as_count, "double", -0.7, 0.5, 1.5, 2.5, 300.2, None) == [
        0,
        0,
        2,
        2,
        300,
        None,
    ]


def test_merge_flags_and_last_true_label(each):
    pairs = ([True, False], [False, True], [False, None], [None, False], [True, True])
    assert each(
        lambda x: records.merge_flags(x[0], x[1]), "array<boolean>", *pairs
    ) == [True, True, None, False, True]
    labels = each(
        lambda x: records.last_true_label({"casual": x[0], "trendy": x[1]}),
        "array<boolean>",
        *pairs,
    )
    assert labels == ["casual", "trendy", None, None, "trendy"]


def test_token_patterns(each):
    text = "Don't pay $5 for B2 in Paris"
    assert each(strings.words, "string", text) == [
        ["don", "t", "pay", "for", "b", "in", "paris"]
    ]
    assert each(
        lambda x: strings.words(x, strings.TOKEN_PATTERNS["alphabetic"]), "string", text
    ) == [["pay", "for", "in", "paris"]]
    assert each(
        lambda x: strings.words(x, strings.TOKEN_PATTERNS["with_a_letter"]),
        "string",
        text,
    )[0][:4] == ["don't", "pay", "for", "b2"]
    assert each(strings.common_words, "string", text) == [["t", "pay", "for", "in"]]


def test_address_parsing(each):
    addresses = ("12 Elm St\nTown, ZZ 02135", "12\n")
    assert each(
        lambda x: array(strings.street(x), strings.extract_postal_code(x)),
        "string",
        *addresses,
    ) == [["Elm St", "02135"], [None] * 2]


def test_array_functions(each):
    assert each(
        lambda x: arrays.pad_array(x, 3, -1), "array<int>", [5], [1, 2, 3, 4], None
    ) == [[5, -1, -1], [1, 2, 3], [-1] * 3]
    assert each(arrays.commonest, "array<int>", [3, 1, 3, 1, 2], [2, 9, 9], []) == [
        1,
        9,
        None,
    ]
    assert each(arrays.unit_length, "array<double>", [3.0, 4.0], []) == [[0.6, 0.8], []]


def test_weighted_rmsle_applies_weights_before_log(table):
    df = table(
        "p array<int>, a array<int>", ([1, 0, 0], [1, 1, 0]), ([2, 1, 1], [4, 0, 0])
    )
    predicted, actual = ([col(name)[i] for i in range(3)] for name in "pa")
    assert df.agg(metrics.weighted_rmsle(predicted, actual, [1, 2, 5])).first()[
        0
    ] == pytest.approx(0.693147, abs=1e-6)
    with pytest.raises(ValueError, match="expected 3 weights"):
        metrics.weighted_rmsle(predicted, actual, [1, 2])


def test_log_loss_normalises_predictions(table):
    df = table(
        "p array<double>, a array<double>",
        ([3.0, 1.0], [1.0, 0.0]),
        ([1.0, 1.0], [0.0, 1.0]),
    )
    assert df.agg(metrics.log_loss(col("p"), col("a"))).first()[0] == pytest.approx(
        0.490415, abs=1e-6
    )
