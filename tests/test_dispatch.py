import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, haversine_m, collect_sorted_rows
from wellqueue.alerts.layouts import DETAIL_SCHEMA, to_dispatch_feed
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.dispatch import driving
from wellqueue.dispatch.crews import StaffingConfig, build_crew_day_plan
from wellqueue.dispatch.jobs import dispatch_jobs, job_time_estimates
from wellqueue.dispatch.tours import route_visit_order
from wellqueue.functions.geo import position
from wellqueue.plans.queries import daily_priorities
from wellqueue.scratch import materialize
from wellqueue.sources.extract import read_tables
from wellqueue.sources.schemas import CREW_TABLE_SCHEMAS

MIDNIGHT = datetime(2024, 1, 31)


def generate_positions_with_ties(count, seed):
    rng = random.Random(seed)
    offsets = (rng.choice([0, 1e-6, rng.random() / 20]) for _ in range(count))
    return [(28 + rng.randrange(12) / 500, -119 + offset) for offset in offsets]


def brute_force_tour(stops):
    """Return (id, leg distance) pairs in visit order for stops given as (id, level, position)."""
    remaining, current, tour = list(stops), None, []
    while remaining:
        candidates = [
            (
                s[1] is None,
                s[1] or 0,
                haversine_m(current, s[2]) if current else 0,
                s[0],
                s,
            )
            for s in remaining
        ]
        *_, leg_m, stop_id, stop = min(candidates)
        remaining.remove(stop)
        tour.append((stop_id, leg_m))
        current = stop[2]
    return tour


@pytest.mark.parametrize("shortlist", [1, 16, 1000])
def test_nearest_neighbour_order_is_independent_of_shortlist_size(
    monkeypatch, shortlist
):
    monkeypatch.setattr(driving, "SHORTLIST", shortlist)
    points = generate_positions_with_ties(200, seed=1)
    tour = driving.iter_nearest_neighbours(np.array(points), np.array(points[0]))
    assert list(tour) == brute_force_tour(
        (index, 1, point) for index, point in enumerate(points)
    )


@pytest.mark.parametrize("stops_per_task", [20, 1000], ids=["in stretches", "whole"])
def test_visit_order_is_independent_of_stops_per_task(spark, stops_per_task):
    rng = random.Random(2)
    routes = {
        route: [
            (f"{route}{i:02}", rng.choice([None, 1, *[3] * 8]), point)
            for i, point in enumerate(points)
        ]
        for route, points in {
            "long": generate_positions_with_ties(50, seed=3),
            "short": generate_positions_with_ties(4, seed=4),
        }.items()
    }
    rows = [
        (corp_id, route, level, *point)
        for route, stops in routes.items()
        for corp_id, level, point in stops
    ]
    rows += [
        ("no route", None, 1, 28.0, -119.0),
        ("no position", "short", 1, None, -119.0),
    ]
    visits = create_df(
        spark,
        "corp_id string, route string, top_level int, latitude double, longitude double",
        rows,
    )
    result = route_visit_order(
        visits.withColumn("position", position()), stops_per_task
    )

    expected = [
        (route, rank, corp_id, leg_m, sum(distance for _, distance in tour[:rank]))
        for route, tour in (
            (route, brute_force_tour(stops)) for route, stops in routes.items()
        )
        for rank, (corp_id, leg_m) in enumerate(tour, start=1)
    ]
    assert (
        collect_sorted_rows(result, "route", "job_rank", "corp_id", "leg_m", "total_m")
        == expected
    )


def drive_minutes(start, end):
    return math.ceil(haversine_m(start, end) * 60 / 40_000)


@pytest.mark.parametrize("extract", ["awkward", "sample"])
def test_crew_plan_includes_full_drive_times_and_fits_shifts(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    detail, (visits, crews) = daily_priorities(spark, data_dir), read_tables(
        spark, data_dir, "alert_visits", "crews"
    )
    jobs = materialize(
        dispatch_jobs(
            detail, job_time_estimates(detail, visits, DEFAULT_RUN_TIME), crews
        )
    )
    plan = build_crew_day_plan(
        detail, jobs, crews, MIDNIGHT.date(), StaffingConfig(crews_per_territory=2)
    ).toArrow()
    feed = to_dispatch_feed(detail).drop("JobTime", "Job_Rank")
    assert_same_rows(plan.select(feed.columns), feed)

    jobs_by_key = {(job.corp_id, job.grouper): job for job in jobs.collect()}
    crews_by_id = {crew.crew_id: crew for crew in crews.collect()}
    slots = plan.group_by(
        ["LocationID", "Grouper", "JobTime", "Job_Rank", *plan.column_names[-5:]]
    ).aggregate([])
    assert slots.num_rows == len(jobs_by_key)
    tours = defaultdict(list)
    for slot in slots.sort_by("Job_Rank").to_pylist():
        assert (slot["Crew"] is None) != (slot["Unplanned"] is None)
        tours[slot["Crew"]].append(
            (slot, jobs_by_key[slot["LocationID"], slot["Grouper"]])
        )
    del tours[None]
    assert tours
    for crew, tour in ((crews_by_id[crew_id], tour) for crew_id, tour in tours.items()):
        assert [slot["Job_Rank"] for slot, _ in tour] == list(range(1, len(tour) + 1))
        assert {(job.area, job.grouper, job.depot_id) for _, job in tour} == {
            (crew.area, crew.team, crew.depot_id)
        }
        points = [(job.latitude, job.longitude) for _, job in tour]
        first_drive, *later_drives = (slot["DriveMinutes"] for slot, _ in tour)
        assert later_drives == list(map(drive_minutes, points, points[1:]))
        depots = {
            job.depot_position
            for job in jobs_by_key.values()
            if job.depot_id == crew.depot_id
        }
        return_drive = min(
            drive_minutes(points[-1], depot)
            for depot in depots
            if drive_minutes(depot, points[0]) == first_drive
        )
        current_minute = crew.shift_start_minute
        for slot, job in tour:
            assert slot["StartTime"] == MIDNIGHT + timedelta(
                minutes=current_minute + slot["DriveMinutes"]
            )
            current_minute += slot["DriveMinutes"] + job.job_minutes
        assert (
            current_minute + return_drive
            <= crew.shift_start_minute + crew.shift_minutes
        )


def build_small_plan(spark, alerts, shift_lengths, staffing):
    """Build a crew plan from (well, level, latitude) alerts of one hour each, with the depot at latitude 28."""
    defaults = {
        "Area": "North",
        "Grouper": "Operations",
        "Priority": "Deferment",
        "Longitude": 0.0,
    }
    records = [
        defaults | {"Corp_ID": well, "Priority_Level": level, "Latitude": lat}
        for well, level, lat in alerts
    ]
    crew_rows = [
        (crew_id, "North", "Operations", 1, 28.0, 0.0, 420, minutes)
        for crew_id, minutes in enumerate(shift_lengths)
    ]
    detail = create_df(spark, DETAIL_SCHEMA, records)
    crews = create_df(spark, CREW_TABLE_SCHEMAS["crews"], crew_rows)
    estimates = job_time_estimates(
        detail,
        create_df(spark, CREW_TABLE_SCHEMAS["alert_visits"], []),
        DEFAULT_RUN_TIME,
    )
    return build_crew_day_plan(
        detail,
        dispatch_jobs(detail, estimates, crews),
        crews,
        MIDNIGHT.date(),
        staffing,
    )


@pytest.mark.parametrize("jobs_per_pass", [2, 100])
def test_understaffed_depot_schedules_highest_priority_jobs_that_fit(
    spark, jobs_per_pass
):
    alerts = [
        ("north", 1, 28.4),
        ("north", 5, 28.4),
        ("south", 2, 27.6),
        ("on the way", 3, 28.1),
        ("last", 4, 28.2),
    ]
    alerts += [("mirrored", 1, -28.0), ("lost", 1, None)]
    plan = build_small_plan(
        spark, alerts, [300], StaffingConfig(jobs_per_pass=jobs_per_pass)
    )
    assert collect_sorted_rows(
        plan, "LocationID", "Job_Rank", "DriveMinutes", "Unplanned"
    ) == [
        ("last", None, None, "no_time"),
        ("lost", None, None, "no_position"),
        ("mirrored", None, None, "no_depot_in_reach"),
        ("north", 1, 67, None),
        ("north", 1, 67, None),
        ("on the way", 2, 51, None),
        ("south", None, None, "no_time"),
    ]


def test_no_well_is_shared_between_territories_or_crews(spark):
    alerts = [
        ("busy", 1, 28.01),
        ("busy", 2, 28.01),
        ("busy", 3, 28.01),
        ("quiet", 5, 28.02),
    ]
    plan = build_small_plan(
        spark, alerts, [600, 600], StaffingConfig(crews_per_territory=1)
    )
    assert set(collect_sorted_rows(plan, "LocationID", "Territory", "Crew")) == {
        ("busy", "North / Operations / 1-1", 0),
        ("quiet", "North / Operations / 1-2", 1),
    }
