"""A small synthetic well dataset dense in edge cases: ties, boundary values, nulls, NaN and unusual strings."""

import random
from datetime import date, datetime, timedelta
from math import inf, nan

from tests.support import Record
from wellqueue.alerts.runs import DEFAULT_RUN_TIME

TODAY = DEFAULT_RUN_TIME.date()
# Falls in the daylight saving gap, so this local time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)

IDS = [f"W{number:02}" for number in range(20)] + [
    "",
    " W01",
    "w01",
    "W～",
    "W\U0001f6e2",
]
APIS = [f"00{number:08}" for number in range(len(IDS) - 1)] + ["4200"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "line\r\nbreak",
    "back\\slash\\",
    "é\U0001f6e2",
    "null",
    "x" * 40_000,
]
ROUTES = [None, "", "Route 1", "Route 1", "Route 1", "Route 2"]
TYPES = [
    None,
    "Producing",
    "Producing",
    "Producing",
    "PRODUCING",
    "Down - Weather",
    "Down - Weather ",
]
ACTIONS = [
    None,
    "",
    "No Action",
    "Waiting on Engineering",
    "waiting on engineering",
    "Maintenance after Engineering",
    "Construction Operations",
    "TA - P&A Candidate",
    "TA - P&A Candidate ",
]
STATUSES = [
    None,
    "New",
    "In Progress",
    "In Progress",
    "In Progress",
    "in progress",
    "On Hold",
    "Closed",
    "Cancelled",
]
INVALID_NUMBERS = [
    None,
    "",
    "NaN",
    "Infinity",
    "1e999",
    "12d",
    "0x10",
    "12\n",
    "\t12",
    "١٢",
    "12,4",
    ".",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate records for every raw table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp(hours_back: int, step_hours: int) -> datetime:
        if rng.random() < 0.02:
            return DST_GAP_TIMESTAMP
        jitter = timedelta(microseconds=pick([0, 0, 0, 0, 1, -1]))
        return (
            DEFAULT_RUN_TIME
            - timedelta(hours=rng.randrange(-step_hours, hours_back, step_hours))
            + jitter
        )

    def random_date(*days_back_options: int | None) -> date | None:
        days_back = pick(days_back_options)
        return None if days_back is None else TODAY - timedelta(days=days_back)

    def random_corp_id() -> str | None:
        return pick([*IDS, None, "unregistered"])

    def random_api() -> str | None:
        return pick([*APIS, None, "9999999999", APIS[0] + " ", APIS[1] + "0100"])

    def duplicate_and_shuffle(records: list[Record]) -> list[Record]:
        records = records + rng.choices(records, k=len(records) // 6)
        return rng.sample(records, len(records))

    def build_log(id_column: str, records: list[Record]) -> list[Record]:
        return duplicate_and_shuffle(
            [{id_column: index - 5, **record} for index, record in enumerate(records)]
        )

    def make_readings(
        column: str, values: list[str], count: int, hours_back: int, step_hours: int
    ) -> list[Record]:
        timestamps = [random_timestamp(hours_back, step_hours) for _ in range(count)]
        return [
            {
                "corp_id": random_corp_id(),
                "meter": pick([None, "", "SALES"]),
                "reading_ts": reading_ts,
                column: pick(INVALID_NUMBERS) if rng.random() < 0.1 else pick(values),
                "received_at": reading_ts
                + timedelta(seconds=pick([0, 0.5, 60, 3600, 3601, -21_600, 90_000])),
            }
            for reading_ts in timestamps
        ]

    keys = [
        *zip(IDS, APIS, strict=True),
        *((pick([*IDS, None]), pick([*APIS, None])) for _ in range(12)),
    ]
    wells = [
        {
            "corp_id": corp_id,
            "api": api and api + pick(["", "0000", "01"]),
            "well_name": pick(EDGE_CASE_TEXTS),
            "facility_id": pick([None, *"ABCDEFGHIJKL"]),
            "area": pick([None, "", "North", "North"]),
            "route": pick(ROUTES),
            "latitude": pick([None, nan, *(28 + step / 80 for step in range(12))]),
            "longitude": pick(
                [inf, 179.999, 179.999, *(-180 + step / 80 for step in range(5))]
            ),
        }
        for corp_id, api in keys
    ]
    averages = [
        {
            "corp_id": corp_id,
            "clean_avg_gas": pick(
                [None, nan, 100.0, 400.0, 400.0, 500.25, 700.0, 900.1]
            ),
            "clean_avg_lower_bound_gas": pick(
                [None, inf, 200.0, *[300.0, 400.0, 9000.0] * 3]
            ),
        }
        for corp_id in [*IDS[1:], *(random_corp_id() for _ in range(8))]
    ]
    gas_values = [
        None,
        nan,
        -inf,
        8000.0,
        *[0.0, -3.5, 100.1, 120.0, 150.0, 250.0, 300.0, 310.7] * 5,
    ]
    gas_snapshots = [
        {
            "corp_id": corp_id,
            "production_date_utc": random_date(days_back),
            "wellhead_extrapolated_24_hr_gas": pick(gas_values),
            "loaded_at": random_timestamp(48, 6)
            - timedelta(days=min(days_back or 1, 60) - 1),
        }
        for corp_id in [*IDS, None, "unregistered"]
        for days_back in [None, *range(30), 365, 366, 380, 390, 800]
        for _ in range(pick([0, 2, 3, *[1] * 12]))
    ]
    codings = [
        {
            "apinumber": random_api(),
            "choke_status_created_by": pick([None, "tech_a"]),
            "choke_status_date": pick(
                [
                    None,
                    random_timestamp(24_000, 24),
                    random_timestamp(240, 12),
                    random_timestamp(240, 12),
                ]
            ),
            "choke_status_type": pick(TYPES),
            "choke_status_action": pick(ACTIONS),
            "choke_status_comments": pick(EDGE_CASE_TEXTS),
        }
        for _ in range(400)
    ]
    changes = [
        {
            "work_order_id": rng.randrange(150),
            "apinumber": random_api(),
            "route": pick(ROUTES),
            "work_order_description": pick(EDGE_CASE_TEXTS),
            "work_order_priority_level": pick([None, 0, 1, 2, 5, 9]),
            "work_order_requester": pick([None, "tech_a"]),
            "work_order_status": pick(STATUSES),
            "created_date": random_date(None, -1, 0, 3, 7, 8, 30),
            "changed_at": random_timestamp(240, 12),
        }
        for _ in range(450)
    ]
    changes += [
        row | {"work_order_id": -row["work_order_id"]}
        for row in changes
        if row["work_order_id"] < 9
    ]
    forecasts = [
        {
            "api": pick([None, *(api + pick(["0000", "0100"]) for api in APIS)]),
            "well_name": "LABEL",
            "hours_until_flood": pick(
                [None, nan, inf, -6.0, 0.0, 12.3, 23.9, 24.0, 48.0, 72.0, 96.0, 500.0]
            ),
            "affected_flood_height": pick([None, nan, 0.0, 2.0, 2.35]),
            "earliest_predicted_flood_date": random_date(None, 0, -2),
            "issued_at": DEFAULT_RUN_TIME
            - timedelta(hours=pick([-2, 0, 0, 24, 72, 121])),
        }
        for _ in range(240)
    ]
    inspections = [
        {
            "apinumber": random_api(),
            "inspection_date": random_date(
                None, -1, 0, 60, 61, 74, 75, 89, 90, 121, 150
            ),
        }
        for _ in range(50)
    ]
    voltages = [
        "11",
        " 11.0 ",
        "+1.1e1",
        "11.01",
        "10.5",
        "12.49",
        "12.5",
        "13.",
        "-.3",
    ]
    success_rates = ["50", "50.0", "50.1", "60", "75", "75.1", "100", "100", "0", "-1"]
    tables = {
        "wells": duplicate_and_shuffle(wells),
        "clean_averages": duplicate_and_shuffle(averages),
        "daily_gas": build_log("snapshot_id", gas_snapshots),
        "well_codings": build_log("coding_id", codings),
        "work_order_changes": build_log("change_id", changes),
        "flood_forecasts": build_log("forecast_id", forecasts),
        "site_inspections": build_log("inspection_id", inspections),
        "battery_readings": build_log(
            "reading_id", make_readings("battery_voltage", voltages, 1200, 180, 6)
        ),
        "comms_readings": build_log(
            "reading_id",
            make_readings("percent_successful_comms", success_rates, 2000, 40, 1),
        ),
    }
    crews = [
        {
            "area": pick([None, "", "North", "North"]),
            "team": pick(
                [None, "operations", "Engineering", *["Operations", "Site Manager"] * 3]
            ),
            "depot_id": pick([None, *range(9)]),
            "depot_latitude": pick([None, nan, -28.0, 28.58, *[28.0, 28.1] * 5]),
            "depot_longitude": pick([inf, *[179.9, -179.95] * 5]),
            "shift_start_minute": pick([None, *[0, 420, 1200] * 4]),
            "shift_minutes": pick([None, 0, *[30, 240, 720] * 4]),
        }
        for _ in range(40)
    ]
    arrivals = [random_timestamp(120, 6) for _ in range(500)]
    durations = [
        timedelta(seconds=seconds)
        for seconds in (-60, 0, 0.5, 60, 1800, 1800.000001, 4500, 28_800, 28_800.5)
    ]
    visits = [
        {
            "corp_id": random_corp_id(),
            "priority": pick(
                [
                    None,
                    "deferment",
                    "Site Inspection",
                    *["Deferment", "Flood Alert"] * 2,
                ]
            ),
            "arrived_at": pick([None, *[arrived_at] * 9]),
            "left_at": pick([None, *(arrived_at + duration for duration in durations)]),
        }
        for arrived_at in arrivals
    ]
    return tables | {
        "crews": build_log("crew_id", crews),
        "alert_visits": build_log("visit_id", visits),
    }
