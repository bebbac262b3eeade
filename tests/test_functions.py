from datetime import date, datetime
from math import inf, nan

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.awkward import DST_GAP_TIMESTAMP, INVALID_NUMBERS
from tests.support import create_df, haversine_m
from wellqueue.functions import geo, ladders, measures, text, times

VALUE = "value"


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"{VALUE} {data_type}", [(value,) for value in values])
    return df.select(expression).toArrow().column(0).to_pylist()


def test_api10_keeps_leading_zeros_and_short_numbers(spark):
    api_numbers = ["00000000010000", "4200", "42-001-10573", None]
    assert evaluate(spark, "string", api_numbers, text.api10(VALUE)) == [
        "0000000001",
        "4200",
        "42-001-105",
        None,
    ]


def test_to_measure_parses_only_finite_decimals(spark):
    valid = {"12": 12.0, " 12.50 ": 12.5, "-.5": -0.5, "+1.e2": 100.0, "1E-2": 0.01}
    invalid = [*INVALID_NUMBERS, " ", "12.6 V", "95%"]
    parsed = evaluate(
        spark, "string", [*valid, *invalid], measures.to_measure(col(VALUE))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_nan_and_infinities_become_null(spark):
    assert evaluate(
        spark, "double", [nan, inf, -inf, -1.5], measures.finite(col(VALUE))
    ) == [None, None, None, -1.5]


def test_later_rules_take_precedence_in_last_match_but_not_first_match(spark):
    rules = [(col(VALUE) > 0, "positive"), (col(VALUE) > 10, "large")]
    assert evaluate(spark, "int", [20, 5, 0, None], ladders.last_match(rules)) == [
        "large",
        "positive",
        None,
        None,
    ]
    assert evaluate(spark, "int", [20], ladders.first_match(rules)) == ["positive"]


def test_band_upper_bound_is_exclusive(spark):
    level = ladders.band_level(col(VALUE), [ladders.Band(1, 2), ladders.Band(2, 3)])
    assert evaluate(spark, "double", [-9.0, 1.0, 2.0, None], level) == [
        2,
        3,
        None,
        None,
    ]


def test_keywords_are_case_sensitive_and_literal(spark):
    actions = ["Waiting on Engineering", "engineering", "PxA", None]
    assert evaluate(
        spark, "string", actions, text.action_contains(col(VALUE), "Engineering", "P.A")
    ) == [
        True,
        False,
        False,
        False,
    ]


@given(st.lists(st.floats(0.001, 9_999_999), min_size=50))
def test_numbers_format_as_shortest_round_trip_string(spark, numbers):
    assert evaluate(spark, "double", numbers, text.format_number_text(VALUE)) == [
        repr(number) for number in numbers
    ]


def test_nulls_render_as_nan_and_nat(spark):
    assert evaluate(
        spark,
        "double",
        [12.0, None],
        text.render_message("{n} V", n=text.format_number_text(VALUE)),
    ) == [
        "12.0 V",
        "nan V",
    ]
    assert evaluate(
        spark, "date", [date(2024, 2, 1), None], text.format_date_text(VALUE)
    ) == ["2024-02-01", "NaT"]


def test_render_message_rejects_unknown_field(spark):
    with pytest.raises(ValueError, match="volts"):
        text.render_message("{volts}", gas=lit("1"))


def test_production_dates_parse_or_become_null(spark):
    raw_dates = ["2024-01-30", "2024-01-30 23:59:59", "2024-02-30", ""]
    assert (
        evaluate(spark, "string", raw_dates, times.production_date(col(VALUE)))
        == [date(2024, 1, 30)] * 2 + [None] * 2
    )


def test_time_arithmetic_ignores_daylight_saving(spark):
    def evaluate_in_dst_gap(expression):
        return evaluate(spark, "timestamp_ntz", [DST_GAP_TIMESTAMP], expression)[0]

    assert evaluate_in_dst_gap(
        times.epoch_hour_to_timestamp(times.epoch_hour(VALUE))
    ) == DST_GAP_TIMESTAMP.replace(minute=0)
    assert (
        evaluate_in_dst_gap(times.format_run_time(col(VALUE))) == "2023-03-12 02:30:00"
    )
    assert (
        evaluate_in_dst_gap(
            times.hours_between(
                col(VALUE), times.timestamp_lit(datetime(2023, 3, 12, 6))
            )
        )
        == 3.5
    )


@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=20))
def test_distances_match_the_haversine_formula(spark, points):
    df = create_df(spark, "latitude double, longitude double", points).withColumns(
        {"a": lit(28.0), "b": lit(-119.5)}
    )
    distances = (
        df.select(geo.distance_m(geo.position("a", "b"), geo.position()))
        .toArrow()
        .column(0)
        .to_pylist()
    )
    assert distances == [haversine_m((28.0, -119.5), point) for point in points]
