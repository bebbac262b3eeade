"""End-to-end query tests on small synthetic extracts, with boundary values and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, write_extract
from wellqueue.catalog import QUERIES

JANUARY = date(2024, 1, 1)
ID_COLUMNS = {
    "daily_gas": "snapshot_id",
    "well_codings": "coding_id",
    "work_order_changes": "change_id",
    "site_inspections": "inspection_id",
    "battery_readings": "reading_id",
    "comms_readings": "reading_id",
    "alert_visits": "visit_id",
    "crews": "crew_id",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, **tables):
        """Assign sequential IDs to each log table's rows, duplicate those rows, and run the query."""
        for table, id_column in ID_COLUMNS.items():
            tables[table] = [
                {id_column: row_id, **row}
                for row_id, row in enumerate(tables.get(table, []))
            ] * 2
        return collect_sorted_rows(
            QUERIES[name](spark, write_extract(tmp_path, **tables)), *columns
        )

    return run_query


def day(number):
    """Return the given day of January 2024. Values below 1 roll back into 2023."""
    return JANUARY + timedelta(days=number - 1)


def timestamp_at(number, hours=0):
    return datetime(2024, 1, 1) + timedelta(days=number - 1, hours=hours)


def make_api_number(well):
    return well.rjust(10, "0")


def make_registry(wells, **extra_fields):
    return [
        {"corp_id": well, "api": make_api_number(well) + "0000", **extra_fields}
        for well in wells
    ]


def make_clean_averages(wells):
    return [
        {"corp_id": well, "clean_avg_gas": 100.0, "clean_avg_lower_bound_gas": 80.0}
        for well in wells
    ]


def load(well, number, gas, hours_late=0):
    time_fields = {
        "production_date_utc": day(number),
        "loaded_at": timestamp_at(number + 1, hours_late),
    }
    return {"corp_id": well, "wellhead_extrapolated_24_hr_gas": gas, **time_fields}


def make_coding(well, coded_at, status="Producing", action="No Action"):
    status_fields = {
        "choke_status_date": coded_at,
        "choke_status_type": status,
        "choke_status_action": action,
    }
    return {"apinumber": make_api_number(well), **status_fields}


def make_work_order_change(order_id, changed_at, status, well="A", **extra_fields):
    return {
        "work_order_id": order_id,
        "apinumber": make_api_number(well),
        "changed_at": changed_at,
        "work_order_status": status,
        **extra_fields,
    }


def inspection(well, number):
    return {"apinumber": make_api_number(well), "inspection_date": day(number)}


def make_visit(well, arrived_at, minutes=30, priority="Deferment"):
    left_at = arrived_at + timedelta(minutes=minutes)
    return {
        "corp_id": well,
        "priority": priority,
        "arrived_at": arrived_at,
        "left_at": left_at,
    }


def make_base_tables(wells, **extra_fields):
    """Build the tables the wells need to raise alerts, excluding gas production."""
    codings = [make_coding(well, None) for well in wells]
    return {
        "wells": make_registry(wells, **extra_fields),
        "clean_averages": make_clean_averages(wells),
        "well_codings": codings,
    }


def test_alert_changes_classifies_new_cleared_escalated_eased_and_unchanged(run):
    gas = [
        load(well, number, 79.0 if (well, number) == ("C", 29) else 80.0)
        for well in "ABCDE"
        for number in (29, 30)
    ]
    inspections = [
        inspection("A", 31 - 61),
        inspection("B", 31 - 75),
        inspection("D", 31 - 74),
    ]
    orders = [
        make_work_order_change(
            1,
            changed_at,
            "In Progress",
            "E",
            created_date=day(29),
            work_order_priority_level=level,
        )
        for changed_at, level in ((timestamp_at(30, 6), 1), (timestamp_at(31, 6), 2))
    ]
    logs = {
        "daily_gas": gas,
        "site_inspections": inspections,
        "work_order_changes": orders,
    }
    assert run("alert_changes", **make_base_tables("ABCDE"), **logs) == [
        ("A", "Site Inspection", 0, 1, None, 5, "new"),
        ("B", "Site Inspection", 1, 1, 5, 4, "escalated"),
        ("C", "Deferment", 1, 0, 5, None, "cleared"),
        ("D", "Site Inspection", 1, 1, 5, 5, "unchanged"),
        ("E", "Work Management", 1, 1, 1, 2, "eased"),
    ]


def test_well_level_estimate_requires_three_valid_visits(run):
    well_a_visits = [
        make_visit("A", timestamp_at(3), minutes)
        for minutes in (0, 0.1, 20.5, 480, 480.1)
    ]
    other_visits = [
        make_visit("B", timestamp_at(31, 5), 60),
        make_visit("B", timestamp_at(31, 5), 61),
        make_visit(None, timestamp_at(3), 70),
        make_visit(None, timestamp_at(3), 80),
    ]
    tables = {
        "daily_gas": [load(well, 30, 10.0) for well in "AB"],
        "site_inspections": [inspection("B", -99)],
    }
    assert run(
        "job_time_estimates",
        **make_base_tables("AB"),
        **tables,
        alert_visits=well_a_visits + other_visits,
    ) == [
        ("A", "Deferment", 3, 21, "well"),
        ("B", "Deferment", 1, 60, "family"),
        ("B", "Site Inspection", 0, 60, "default"),
    ]


def test_job_is_assigned_to_nearest_depot_with_matching_team_and_area(run):
    shift = {"area": "North", "team": "Operations", "depot_longitude": 0.0}
    shift |= {"shift_start_minute": 0, "shift_minutes": 60}
    ineligible_overrides = (
        {"team": "Engineering"},
        {"area": "South"},
        {"shift_minutes": 0},
        {"shift_start_minute": None},
    )
    crews = [
        shift | {"depot_id": 1, "depot_latitude": 28.0} | override
        for override in ineligible_overrides
    ]
    depots = ((7, 28.2), (9, 28.1), (8, 28.1))
    crews += [
        shift | {"depot_id": depot_id, "depot_latitude": latitude}
        for depot_id, latitude in depots
    ]
    tables = make_base_tables("AB", area="North", latitude=28.0, longitude=0.0)
    tables["wells"][1]["latitude"] = 27.65
    tables |= {
        "daily_gas": [load(well, 30, 10.0) for well in "AB"],
        "site_inspections": [inspection("A", -99)],
    }
    assert run(
        "dispatch_jobs",
        "corp_id",
        "alerts",
        "job_minutes",
        "depot_id",
        "depot_m",
        **tables,
        crews=crews,
    ) == [
        ("A", 2, 120, 9, 11_119),
        ("B", 1, 60, None, None),
    ]


def test_response_window_spans_day_before_episode_through_last_day(run):
    tables = make_base_tables("AB") | {
        "well_codings": [
            make_coding("A", timestamp_at(9)),
            make_coding("A", timestamp_at(8, 23.9)),
            make_coding("B", timestamp_at(12)),
        ]
    }
    orders = [
        make_work_order_change(1, timestamp_at(10), "New"),
        make_work_order_change(1, timestamp_at(11, 23.5), "In Progress"),
        make_work_order_change(2, timestamp_at(10), "in progress", "B"),
    ]
    gas = [load(well, number, 70.0) for well in "AB" for number in (10, 11)]
    assert run(
        "deferment_responses", **tables, daily_gas=gas, work_order_changes=orders
    ) == [
        ("A", day(10), day(11), 60.0, timestamp_at(9), timestamp_at(11, 23.5), False),
        ("B", day(10), day(11), 60.0, None, None, True),
    ]


def test_daily_deferment_is_attributed_to_latest_coding(run):
    codings = [
        make_coding("A", None, "Undated"),
        make_coding("A", timestamp_at(1, 23.5), "Replaced"),
        make_coding("A", timestamp_at(1, 23.5), "Down"),
    ]
    gas = [
        load("A", number, gas)
        for number, gas in ((0, 70.0), (1, 60.0), (2, 50.0), (3, 80.0))
    ]
    assert run(
        "deferment_by_cause",
        **make_base_tables("A") | {"well_codings": codings},
        daily_gas=gas,
    ) == [
        (date(2023, 12, 1), None, None, 1, 1, 30.0),
        (JANUARY, "Down", "No Action", 2, 1, 90.0),
    ]


def test_restatement_impact_compares_only_first_and_last_load(run):
    versions = {1: (79.0, 80.0), 2: (math.nan, 10.0), 3: (10.0, 95.0, 20.0), 4: (10.0,)}
    gas = [
        load("A", number, gas, 1.5 * i)
        for number, volumes in versions.items()
        for i, gas in enumerate(volumes)
    ]
    assert run(
        "restatement_impact", clean_averages=make_clean_averages("A"), daily_gas=gas
    ) == [
        ("A", day(1), 79.0, 80.0, "false_alarm", 2, 1.5),
        ("A", day(2), None, 10.0, "missed", 2, 1.5),
    ]


def test_radio_outage_requires_three_wells_and_half_of_reporting_wells_to_fail(run):
    failing_and_healthy_by_hour = {
        0: ("ABC", "DEF"),
        1: ("BCDE", ""),
        2: ("ABC", "DEFG"),
        3: ("AB", ""),
        4: ("EFG", "E"),
    }
    readings = [
        {
            "corp_id": well,
            "reading_ts": timestamp_at(5, hour + 0.99),
            "received_at": timestamp_at(6),
            "percent_successful_comms": value,
        }
        for hour, groups in failing_and_healthy_by_hour.items()
        for wells, value in zip(groups, ("50", "50.1"), strict=True)
        for well in wells
    ]
    assert run(
        "route_radio_outages",
        wells=make_registry("ABCDEFG", route="R") * 2,
        comms_readings=readings,
    ) == [
        ("R", timestamp_at(5, 0), timestamp_at(5, 2), 4, 5),
        ("R", timestamp_at(5, 4), timestamp_at(5, 5), 3, 3),
    ]


def test_work_order_cycle_time_ends_at_first_closure(run):
    changes_by_order = {
        1: ((0, "New"), (1, "Closed"), (1, "In Progress")),
        2: ((0, "New"), (4, "Closed"), (5, "In Progress"), (9, "Closed")),
        3: ((0, "New"), (2, "closed")),
        4: ((-0.5, "New"),),
    }
    orders = [
        make_work_order_change(order_id, timestamp_at(1, hours), status)
        for order_id, changes in changes_by_order.items()
        for hours, status in changes
    ]
    assert run("work_order_cycle_times", work_order_changes=orders) == [
        (date(2023, 12, 1), 5, 1, 0, 0, None, None, None),
        (JANUARY, 5, 3, 2, 1, 2.5, 1.0, 4.0),
    ]


def test_uplift_compares_seven_days_before_and_after_closure(run):
    gas_by_day = {2: 999.0, 3: 10.0, 5: None, 9: 30.0, 10: 999.0, 17: 70.0, 18: 999.0}
    orders = [
        make_work_order_change(1, timestamp_at(10, 23), "Closed"),
        make_work_order_change(2, timestamp_at(10), "Closed"),
        make_work_order_change(2, timestamp_at(10), "In Progress"),
    ]
    orders.append(make_work_order_change(3, timestamp_at(26), "Closed"))
    loads = [load("A", number, value) for number, value in gas_by_day.items()]
    assert run(
        "work_order_gas_uplift",
        wells=make_registry("AA"),
        daily_gas=loads,
        work_order_changes=orders,
    ) == [
        (1, "A", day(10), 2, 20.0, 1, 70.0),
        (3, "A", day(26), 0, None, 0, None),
    ]


def test_sixty_day_inspection_interval_is_compliant(run):
    days_by_well = {"A": (-150, -90, -29), "B": (-30, 32), "C": (32,), "D": (31,)}
    inspections = [
        inspection(well, number)
        for well, day_numbers in days_by_well.items()
        for number in day_numbers
    ]
    assert run(
        "inspection_compliance",
        wells=make_registry("ABC", route="R") + make_registry("D"),
        site_inspections=inspections,
    ) == [
        (None, 1, 0, 0, 0, 0, None, None),
        ("R", 3, 1, 1, 2, 1, 61, 60.5),
    ]


def test_battery_trend_requires_eight_distinct_timestamps_in_last_week(run):
    def make_readings(well, day_offsets, latest_voltage, volts_per_day):
        samples = [
            (timestamp_at(31 - days_ago, 6), latest_voltage - volts_per_day * days_ago)
            for days_ago in day_offsets
        ]
        return [
            {
                "corp_id": well,
                "reading_ts": t,
                "received_at": t,
                "battery_voltage": str(v),
            }
            for t, v in samples
        ]

    offsets = [step / 2 for step in range(8)]
    rows = (
        make_readings("A", offsets, 12, -0.25)
        + make_readings("A", (7, -0.01), 5, 0)
        + make_readings("B", offsets, 10, -1)
    )
    rows += make_readings("C", offsets, 12, -0.04) + make_readings(
        "D", [*offsets[1:], 1], 12, -1
    )
    assert run("battery_drain_forecast", battery_readings=rows) == [
        pytest.approx(("A", None, 8, 12.0, -0.25, 4.0)),
        pytest.approx(("B", None, 8, 10.0, -1.0, 0.0)),
        pytest.approx(("C", None, 8, 12.0, -0.04, None)),
    ]


def test_decline_curve_fit_requires_ten_producing_days(run):
    gas = [
        load("A", 31 - days_ago, 50 * math.exp(0.1 * days_ago))
        for days_ago in range(1, 11)
    ] + [load("A", 1, 0.0)]
    gas += [load("B", number, float(number - 1)) for number in range(1, 11)]
    assert run("decline_curve_fit", daily_gas=gas) == [
        pytest.approx(("A", 10, 50.0, 0.1, 0.0))
    ]


def test_detects_status_conflicts_with_zero_or_normal_production(run):
    states = {
        "A": ("Producing", 0.0),
        "B": ("Producing", 0.1),
        "C": ("Down - Weather", 80.0),
        "D": ("Down - Weather", 79.9),
        "E": ("Shut In", 90.0),
    }
    tables = make_base_tables(states) | {
        "well_codings": [
            make_coding(well, timestamp_at(1), status)
            for well, (status, _) in states.items()
        ]
    }
    gas = [load(well, 30, gas) for well, (_, gas) in states.items()]
    assert run(
        "status_conflicts",
        "corp_id",
        "conflict",
        "withholds_alerts",
        **tables,
        daily_gas=gas,
    ) == [
        ("A", "stopped_but_coded_producing", False),
        ("C", "flowing_but_coded_down", True),
        ("E", "flowing_but_coded_down", False),
    ]


def test_duplicate_work_orders_match_on_well_date_and_description(run):
    requests = [
        (9, "A", 1, "leak"),
        (2, "A", 1, "leak"),
        (3, "B", 1, "leak"),
        (4, "A", 2, "leak"),
        (5, "A", 1, "Leak"),
    ]
    requests += [(6, "A", 1, None), (7, "A", 1, None), (5, "A", 1, "leak")]
    orders = [
        make_work_order_change(
            order_id,
            timestamp_at(2, step / 2),
            "New",
            well,
            created_date=day(number),
            work_order_description=description,
        )
        for step, (order_id, well, number, description) in enumerate(requests)
    ]
    assert run("duplicate_work_orders", work_order_changes=orders) == [
        (2, 9, make_api_number("A"), day(1), "leak", 0.5)
    ]


def test_clock_fault_detection_uses_last_received_reading(run):
    offsets = [("A", 1), ("B", 1.5), ("C", -720), ("D", -721), ("E", 6), ("E", 0)]
    rows = [
        {
            "corp_id": well,
            "reading_ts": timestamp_at(9, hours),
            "received_at": timestamp_at(9),
        }
        for well, hours in offsets
    ]
    assert run("meter_clock_faults", comms_readings=rows) == [
        ("comms", "B", None, timestamp_at(9), 1.5, "ahead"),
        ("comms", "D", None, timestamp_at(9), -721.0, "reset"),
    ]
