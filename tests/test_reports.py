"""Test each report's edge cases on inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import create_df, collect_sorted_rows
from wellqueue.facts.production import with_deferment
from wellqueue.reports import (
    audits,
    baselines,
    deferment,
    floods,
    records,
    telemetry,
    work_orders,
)
from wellqueue.sources.schemas import TABLE_SCHEMAS


def day(day_of_month):
    return date(2024, 1, day_of_month)


def timestamp_at(hours):
    return datetime(2024, 1, 1) + timedelta(hours=hours)


def volumes(spark, gas_by_day):
    rows = [("W1", day(day_of_month), gas) for day_of_month, gas in gas_by_day.items()]
    return create_df(spark, "corp_id string, production_date date, gas double", rows)


def create_readings_df(spark, table_name, *readings):
    """Create a DataFrame of (hours, raw value) readings for one unnamed meter, with every row duplicated."""
    rows = [
        (i, "W1", None, timestamp_at(hours), value, timestamp_at(hours))
        for i, (hours, value) in enumerate(readings)
    ]
    return create_df(spark, TABLE_SCHEMAS[table_name], rows * 2)


def test_missing_day_ends_deferment_episode_without_recovery(spark):
    history = volumes(
        spark, {1: 10.0, 2: 30.0, 3: 80.0, 4: 0.0, 6: 90.0, 7: 70.0, 8: None, 9: 70.0}
    )
    deferment_df = with_deferment(
        history,
        create_df(spark, TABLE_SCHEMAS["clean_averages"], [("W1", 100.0, 80.0)]),
    )
    assert collect_sorted_rows(deferment.deferment_episodes(deferment_df)) == [
        ("W1", day(1), day(2), 2, 160.0, 90.0, True),
        ("W1", day(4), day(4), 1, 100.0, 100.0, False),
        ("W1", day(7), day(7), 1, 30.0, 30.0, False),
        ("W1", day(9), day(9), 1, 30.0, 30.0, False),
    ]


def test_gap_fill_interpolates_but_does_not_extrapolate(spark):
    filled = baselines.production_gap_fill(
        volumes(spark, {1: None, 2: 30.0, 3: None, 5: 0.0, 6: None})
    )
    assert collect_sorted_rows(filled, "production_date", "gas", "gap_days") == [
        (day(2), 30.0, 0),
        (day(3), 20.0, 2),
        (day(4), 10.0, 2),
        (day(5), 0.0, 0),
    ]


def test_clipping_iterates_until_masked_outliers_are_removed(spark):
    gas = [0.1] * 20 + [1e2, 1e4, 1e6, 1e8, 0.0]
    clipped = baselines.clipped_clean_average(
        volumes(spark, dict(enumerate(gas, start=1)))
    )
    assert collect_sorted_rows(clipped) == [("W1", 20, 4, 4, pytest.approx(0.1), 0.1)]


def test_comms_outage_ends_only_on_healthy_reading(spark):
    comms = create_readings_df(
        spark,
        "comms_readings",
        (0, "50"),
        (1, "N/A"),
        (90, "10"),
        (90, "50.1"),
        (90, "0"),
    )
    assert collect_sorted_rows(telemetry.comms_outage_episodes(comms)) == [
        (0, "W1", None, timestamp_at(0), timestamp_at(90), timestamp_at(90), 2, 10.0),
        (4, "W1", None, timestamp_at(90), timestamp_at(90), None, 1, 0.0),
    ]


def test_meter_silences_exclude_gaps_of_exactly_three_hours(spark):
    comms = create_readings_df(
        spark, "comms_readings", (0, "9"), (3, "N/A"), (6.5, "9"), (7, "9"), (13, "9")
    )
    assert collect_sorted_rows(
        telemetry.meter_silences(comms, timestamp_at(12)),
        "silent_from",
        "silent_to",
        "silent_hours",
    ) == [
        (timestamp_at(3), timestamp_at(6.5), 3.5),
        (timestamp_at(7), None, 5.0),
    ]


def test_voltage_as_of_join_has_inclusive_twelve_hour_tolerance(spark):
    battery = create_readings_df(
        spark, "battery_readings", (1, "9"), (1, "11.49"), (2, "N/A")
    )
    comms = create_readings_df(
        spark, "comms_readings", (0, "10"), (1, "70"), (13, "80"), (13.01, "20")
    )
    assert collect_sorted_rows(telemetry.comms_by_battery_voltage(battery, comms)) == [
        (None, 2, 2, 1, 15.0),
        (11.0, 2, 1, 1, 75.0),
    ]


def test_backlog_tracks_route_changes_and_order_age(spark):
    order = {"work_order_id": 1, "created_date": day(3) - timedelta(days=8)}
    states = [
        (0, "A", "New"),
        (24, "A", "Closed"),
        (25, "B", "In Progress"),
        (72, "B", "Closed"),
    ]
    changes = [
        order
        | {
            "change_id": hours,
            "changed_at": timestamp_at(hours),
            "route": route,
            "work_order_status": status,
        }
        for hours, route, status in states
    ]
    backlog = work_orders.work_order_backlog(
        create_df(spark, TABLE_SCHEMAS["work_order_changes"], changes)
    )
    assert collect_sorted_rows(backlog) == [
        ("A", day(1), 1, 0, 0),
        ("B", day(2), 1, 1, 0),
        ("B", day(3), 1, 1, 1),
    ]


def test_shut_in_confirms_forecasts_within_48_hours(spark):
    forecasts = [
        {
            "forecast_id": forecast_id,
            "api": "00000000010100",
            "issued_at": timestamp_at(0),
            "hours_until_flood": hours,
        }
        for forecast_id, hours in enumerate([12.2, 12.3, 108.3, 108.4])
    ]
    shut_in = {
        "apinumber": "0000000001",
        "choke_status_date": timestamp_at(60.3),
        "choke_status_type": "Down - Weather",
    }
    verified = floods.flood_forecast_verification(
        create_df(spark, TABLE_SCHEMAS["flood_forecasts"], forecasts),
        create_df(spark, TABLE_SCHEMAS["well_codings"], [shut_in]),
    )
    assert collect_sorted_rows(verified) == [
        (day(1), 1, 2, 1, 48.0),
        (day(1), 5, 2, 1, 48.0),
    ]


def test_identity_groups_link_transitively_but_not_on_null_api_numbers(spark):
    id_pairs = [
        ("C", "1"),
        ("B", "1"),
        ("B", "2"),
        ("A", "2"),
        ("A", "2"),
        ("A", None),
        ("D", None),
        (None, "1"),
    ]
    wells = create_df(
        spark,
        TABLE_SCHEMAS["wells"],
        [{"corp_id": well, "api": api} for well, api in id_pairs],
    )
    groups = collect_sorted_rows(audits.well_identity_groups(wells))
    assert groups == [*((well, "A", 3, 2, 6) for well in "ABC"), ("D", "D", 1, 0, 1)]


def test_misplaced_wells_distinguishes_wrong_sign_from_distant_position(spark):
    longitudes = {
        "A": -119.0,
        "B": -119.1,
        "C": -119.2,
        "D": 119.1,
        "E": -100.0,
        "F": None,
    }
    wells = [
        {"corp_id": well, "route": "R", "latitude": 28.0, "longitude": lon}
        for well, lon in longitudes.items()
    ]
    assert collect_sorted_rows(
        records.misplaced_wells(create_df(spark, TABLE_SCHEMAS["wells"], wells)),
        "corp_id",
        "problem",
    ) == [
        ("D", "wrong_sign"),
        ("E", "far_from_route"),
        ("F", "no_position"),
    ]


@pytest.mark.parametrize(
    "routes",
    [(None,), ("Alone",), ("Pair", "Pair")],
    ids=["no route", "one well", "two wells"],
)
def test_wrong_sign_is_detected_on_small_or_missing_routes(spark, routes):
    reference_wells = [
        {"corp_id": well, "route": "R", "latitude": 28.0, "longitude": -119.0}
        for well in "XYZ"
    ]
    small_route_wells = [
        {"corp_id": well, "route": route, "latitude": lat, "longitude": -110.0}
        for well, route, lat in zip(
            ("mirrored", "good"), routes, (-30.0, 30.1), strict=False
        )
    ]
    result = records.misplaced_wells(
        create_df(spark, TABLE_SCHEMAS["wells"], reference_wells + small_route_wells)
    )
    assert collect_sorted_rows(result, "corp_id", "problem") == [
        ("mirrored", "wrong_sign")
    ]
