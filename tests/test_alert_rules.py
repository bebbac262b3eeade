"""Boundary tests for both sides of every daily alert threshold, with hand-computed expected values."""

from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from wellqueue.alerts import context, families, layouts, routing
from wellqueue.alerts.rules import DEFAULT_RULES, Rules
from wellqueue.sources.schemas import SNAPSHOT_SCHEMAS

CONTEXT_SOURCES = ("registry", "coding", "production", "baselines")
HEALTHY_WELL = {
    "route": "Route 1",
    "gas_production": 100.0,
    "clean_avg_gas": 100.0,
    "clean_avg_lower_bound_gas": 95.0,
}


def make_well_key(well_id):
    return f"{well_id:010}"


def snapshot(spark, name, records):
    """Build a snapshot DataFrame, deriving well keys from each record's ``well`` field or, by default, its index."""
    schema = SNAPSHOT_SCHEMAS[name]
    rows = [
        dict.fromkeys(
            ("corp_id", "api", "apinumber"), make_well_key(record.get("well", index))
        )
        | record
        for index, record in enumerate(records)
    ]
    return create_df(
        spark,
        schema,
        [{column: row.get(column) for column in schema.names} for row in rows],
    )


def make_well_context(spark, *records):
    return context.build_well_context(
        *(
            snapshot(spark, name, [HEALTHY_WELL | r for r in records])
            for name in CONTEXT_SOURCES
        )
    )


def collect_priority_levels(alerts_df):
    return [
        (int(corp_id), level)
        for corp_id, level in collect_sorted_rows(
            alerts_df, "corp_id", "priority_level"
        )
    ]


def first_description(alerts_df):
    return collect_sorted_rows(alerts_df, "corp_id", "description")[0][1]


@pytest.mark.parametrize(
    ("losses", "expected"),
    [
        ([80, 70, 60, 50, 40, 30, 20, 10], [2, 3, 3, 4, 4, 5, 5, 5]),
        ([90, 90, 50, 20, 10], [3, 3, 4, 5, 5]),
        ([10], [5]),
        ([40, 30, 20, 10, None], [2, 3, 4, 5, None]),
    ],
)
def test_deferment_quartiles(spark, losses, expected):
    context_df = make_well_context(
        spark, *({"gas_production": 0.0, "clean_avg_gas": loss} for loss in losses)
    )
    assert collect_priority_levels(families.deferment_alerts(context_df)) == list(
        enumerate(expected)
    )


def test_deferment_requires_gas_strictly_below_non_null_lower_bound(spark):
    context_df = make_well_context(
        spark,
        {"gas_production": 94.9},
        {"gas_production": 95.0},
        {"gas_production": None},
        {"gas_production": 0.0, "clean_avg_lower_bound_gas": None},
    )
    assert collect_sorted_rows(
        families.deferment_alerts(context_df), "description"
    ) == [
        (
            "Bottom 25% wells deferring: Yesterday well produced 94.9 MCFE, and deferred 5.099999999999994 MCFE.",
        )
    ]


def test_duplicate_rows_affect_ranks_equally_in_expanded_and_counted_contexts(spark):
    records = [
        HEALTHY_WELL | {"gas_production": 0.0},
        HEALTHY_WELL | {"gas_production": 50.0, "well": 1},
    ]
    source_dfs = [
        snapshot(
            spark, name, records + records[1:] * (name in ("registry", "baselines"))
        )
        for name in CONTEXT_SOURCES
    ]
    expanded_alerts_df = families.deferment_alerts(
        context.build_well_context(*source_dfs)
    )
    assert collect_priority_levels(expanded_alerts_df) == [(0, 2), (1, 4)]
    assert_same_rows(
        families.deferment_alerts(context.build_counted_context(*source_dfs)),
        expanded_alerts_df,
    )


@pytest.mark.parametrize("lacking", CONTEXT_SOURCES[1:])
def test_context_excludes_well_missing_from_any_source(spark, lacking):
    source_dfs = (
        snapshot(spark, name, [HEALTHY_WELL] * (1 if name == lacking else 2))
        for name in CONTEXT_SOURCES
    )
    assert collect_sorted_rows(context.build_well_context(*source_dfs), "corp_id") == [
        (make_well_key(0),)
    ]


def test_null_join_keys_do_not_match(spark):
    assert make_well_context(
        spark, {"corp_id": None}, {"api": None, "apinumber": None}
    ).isEmpty()


def test_work_order_alerts_preserve_level_route_and_requester(spark):
    base_order = {"route": None, "work_order_requester": "tech_a"}
    orders = [
        base_order | {"work_order_priority_level": level} for level in (None, 1, 9)
    ] + [base_order | {"well": 0}]
    alerts_df = families.work_order_alerts(
        make_well_context(spark, {}, {}, {}), snapshot(spark, "work_orders", orders)
    )
    assert collect_priority_levels(alerts_df) == [(0, 5), (1, 1), (2, 9)]
    assert set(collect_sorted_rows(alerts_df, "route", "assigned_to", "priority")) == {
        (None, "tech_a", "Work Management")
    }


def test_flood_levels(spark):
    hours_until_flood = [-6, 23.9, 24, 48, 72, 96, 500, None]
    floods = [
        {"hours_until_flood": hours, "earliest_predicted_flood_date": date(2024, 2, 1)}
        for hours in hours_until_flood
    ]
    alerts_df = families.flood_alerts(
        make_well_context(spark, *[{}] * len(hours_until_flood)),
        snapshot(spark, "floods", floods),
    )
    assert collect_priority_levels(alerts_df) == list(
        enumerate([1, 1, 2, 3, 4, 5, 5, None])
    )
    assert first_description(alerts_df) == (
        "Well is already flooding or is predicted to flood within the next 24 hours. "
        "Affected flood height of the site is nan ft. Next predicted flood date is 2024-02-01."
    )


def test_only_exact_weather_status_suppresses_flood_alert(spark):
    context_df = make_well_context(
        spark,
        *(
            {"choke_status_type": status}
            for status in ("Down - Weather", "down - weather", None)
        ),
    )
    floods_df = snapshot(
        spark,
        "floods",
        [
            {"api": make_well_key(well_id) + "0100", "hours_until_flood": 1}
            for well_id in range(3)
        ],
    )
    assert collect_priority_levels(families.flood_alerts(context_df, floods_df)) == [
        (1, 1),
        (2, 1),
    ]


def test_cumulative_deferment_levels(spark):
    streaks = [
        (6, volume) for volume in (999.99, 1000, 2000, 3000, 4000, 5000, None)
    ] + [(5, 3000)]
    records = [
        {"consecutive_days": days, "cumulative_deferment": volume}
        for days, volume in streaks
    ]
    alerts_df = families.cumulative_deferment_alerts(
        make_well_context(spark, *[{}] * 8), snapshot(spark, "streaks", records)
    )
    assert collect_priority_levels(alerts_df) == [
        (1, 5),
        (2, 4),
        (3, 3),
        (4, 2),
        (5, None),
    ]
    assert first_description(alerts_df) == (
        "Well has a cumulative deferment of 1000.0 MCFE, and has been deferring for 6 days."
    )


def test_inspection_levels(spark):
    context_df = make_well_context(spark, *[{}] * 7)
    inspections_df = snapshot(
        spark,
        "inspections",
        [{"days_since_inspection": days} for days in (60, 61, 74, 75, 89, 90, None)],
    )
    alerts_df = families.inspection_alerts(context_df, inspections_df)
    assert collect_priority_levels(alerts_df) == [
        (1, 5),
        (2, 5),
        (3, 4),
        (4, 4),
        (5, 3),
    ]
    assert (
        first_description(alerts_df)
        == "Site Inspection Due: Last recorded site inspection was 61 days ago."
    )
    lenient_rule = replace(DEFAULT_RULES.inspection, interval_days=89)
    assert collect_priority_levels(
        families.inspection_alerts(context_df, inspections_df, lenient_rule)
    ) == [(5, 3)]


def test_rtu_levels_give_degraded_comms_precedence_over_low_battery(spark):
    cases = {
        (None, 10): 3,
        (50, 12): 3,
        (60, 12): 4,
        (75, 12): 5,
        (76, 12): None,
        (55, 10): 4,
        (70, 10): 5,
        (90, 11): 3,
        (40, None): 3,
        (None, 12): None,
    }
    comms_records = [
        {"well": well_id, "percent_successful_comms": success_pct}
        for well_id, (success_pct, _) in enumerate(cases)
        if success_pct
    ]
    battery_records = [
        {"well": well_id, "battery_voltage": voltage}
        for well_id, (_, voltage) in enumerate(cases)
        if voltage
    ]
    context_df = make_well_context(spark, *[{}] * len(cases))
    alerts_df = families.rtu_alerts(
        context_df,
        snapshot(spark, "battery", battery_records),
        snapshot(spark, "comms", comms_records),
    )
    assert collect_priority_levels(alerts_df) == [
        (well_id, level) for well_id, level in enumerate(cases.values()) if level
    ]
    assert first_description(alerts_df) == (
        "RTU Comms Issue Detected: Percent successful comms in the past hour is nan%, "
        "and current battery voltage is 10.0."
    )


def test_routing(spark):
    cases = [
        ("Deferment", "Maintenance after Engineering", "Operations"),
        ("Deferment", "Construction Operations", "Construction"),
        ("Deferment", "engineering", None),
        ("Deferment", None, None),
        ("Flood Alert", "Waiting on Engineering", "Site Manager"),
        ("Site Inspection", None, "Operations"),
        ("Automation-RTU Issue", "Waiting on Engineering", "Engineering"),
    ]
    routed_df = routing.route_to_teams(
        create_df(
            spark, "priority string, choke_status_action string", [c[:2] for c in cases]
        )
    )
    assert set(collect_sorted_rows(routed_df)) == set(cases)


def test_only_exact_abandonment_action_is_excluded(spark):
    actions_df = create_df(
        spark,
        "choke_status_action string",
        [("TA - P&A Candidate",), ("TA - P&A Candidate ",), (None,)],
    )
    assert collect_sorted_rows(routing.exclude_abandonment(actions_df)) == [
        (None,),
        ("TA - P&A Candidate ",),
    ]


def test_dispatch_feed_keeps_all_rows_and_allows_negative_deferment(spark):
    record = {"corp_id": "W1", "clean_avg_gas": 400.0, "gas_production": 410.0}
    routed_df = routing.route_to_teams(
        create_df(
            spark, layouts.PRIORITY_RECORD_SCHEMA, [record | {"area": "North"}, record]
        )
    )
    feed_df = layouts.to_dispatch_feed(
        layouts.to_detail_table(routed_df, datetime(2024, 1, 31, 6, 0, 0, 250))
    )
    assert feed_df.schema.simpleString() == layouts.FEED_SCHEMA.simpleString()
    actual = collect_sorted_rows(
        feed_df, "LocationID", "DefermentGas", "Job_Rank", "CalcDate"
    )
    assert actual == [("W1", -10.0, None, "2024-01-31 06:00:00")] * 2


def test_rules_reject_unknown_alert_family():
    with pytest.raises(ValueError, match="floods"):
        Rules(families=("floods",))
