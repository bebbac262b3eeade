"""Assign the day's jobs to rostered crews and schedule them within their shifts.

Each team's crews and jobs at a depot are partitioned into territories of a few crews and neighbouring routes, which
are planned in parallel. A job covers all of a team's work at one well, so no well spans two of its territories. Jobs
are inserted in priority order at the position that adds the least driving time (cheapest insertion), provided the
crew can still return to the depot by the end of its shift.
"""

from dataclasses import dataclass
from datetime import date, datetime, time

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    make_dt_interval,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellqueue.alerts.layouts import FEED_SCHEMA, with_feed_columns
from wellqueue.dispatch.driving import metres
from wellqueue.dispatch.jobs import get_valid_crews
from wellqueue.functions.ladders import first_match, priority_sort_key
from wellqueue.functions.times import timestamp_lit
from wellqueue.operators.joins import join_null_safe, skew_safe_lookup
from wellqueue.operators.ranking import number_rows, running_totals
from wellqueue.scratch import materialize
from wellqueue.shipping import register_pickle_by_value
from wellqueue.sources.schemas import INT, LONG, build_schema

register_pickle_by_value(__name__)

DEPOT_KEYS = ["area", "grouper", "depot_id"]
TERRITORY_KEYS = [*DEPOT_KEYS, "part"]
SLOT_SCHEMA = build_schema(
    crew_id=LONG, stop=INT, drive_minutes=INT, start_minute=LONG, spare_minutes=LONG
)


@dataclass(frozen=True)
class StaffingConfig:
    """Driving speed and territory size. ``jobs_per_pass`` limits task size without affecting the plan."""

    speed_kmh: float = 40
    crews_per_territory: int = 16
    jobs_per_pass: int = 20_000


def build_crew_day_plan(
    detail: DataFrame,
    jobs: DataFrame,
    crews: DataFrame,
    plan_date: date,
    config: StaffingConfig = StaffingConfig(),
) -> DataFrame:
    """Build the dispatch feed with each alert's crew, stop number (``Job_Rank``) and arrival time.

    ``jobs`` is the output of `jobs.dispatch_jobs`. Alerts in the same job share its slot and hours on site
    (``JobTime``). Every alert row is retained; unassigned alerts have a reason in ``Unplanned``.
    """
    jobs = materialize(jobs)
    roster = _assign_crews_to_territories(crews, config)
    queued_jobs = materialize(_assign_jobs_to_territories(jobs, roster))
    slots = _schedule_jobs(queued_jobs, roster, config).select(
        "corp_id", "grouper", *SLOT_SCHEMA.names
    )
    assignments = queued_jobs.select("corp_id", "grouper", "part").join(
        slots, ["corp_id", "grouper"], "left"
    )
    unplanned_reason = first_match(
        [
            (isnull("grouper"), "no_team"),
            (isnull("latitude"), "no_position"),
            (isnull("depot_id"), "no_depot_in_reach"),
            (isnull("crew_id"), "no_time"),
        ]
    )
    start_time = timestamp_lit(
        datetime.combine(plan_date, time.min)
    ) + make_dt_interval(secs=col("start_minute") * 60)
    plan = jobs.join(assignments, ["corp_id", "grouper"], "left").select(
        col("corp_id").alias("LocationID"),
        col("grouper").alias("Grouper"),
        (col("job_minutes") / 60).alias("JobTime"),
        col("stop").alias("Job_Rank"),
        expr(
            "concat(area, ' / ', grouper, ' / ', depot_id, '-', part + 1) AS Territory"
        ),
        col("crew_id").alias("Crew"),
        col("drive_minutes").alias("DriveMinutes"),
        start_time.alias("StartTime"),
        unplanned_reason.alias("Unplanned"),
    )
    feed = with_feed_columns(detail).drop("JobTime", "Job_Rank")
    return join_null_safe(feed, plan, ["LocationID", "Grouper"], "left").select(
        *FEED_SCHEMA.names, *plan.columns[4:]
    )


def _assign_crews_to_territories(crews: DataFrame, config: StaffingConfig) -> DataFrame:
    """Assign each depot's crews round-robin to its ``parts`` territories."""
    valid_crews = get_valid_crews(crews).withColumnRenamed("team", "grouper")
    numbered_crews = running_totals(valid_crews, ["crew_id"], {"n": lit(1)}, DEPOT_KEYS)
    with_territory_count = numbered_crews.withColumn(
        "parts", ceil(col("total_n") / config.crews_per_territory)
    )
    shift_columns = ["crew_id", "shift_start_minute", "shift_minutes"]
    return materialize(
        with_territory_count.selectExpr(
            *DEPOT_KEYS, "(running_n - 1) % parts AS part", "parts", *shift_columns
        )
    )


def _assign_jobs_to_territories(jobs: DataFrame, roster: DataFrame) -> DataFrame:
    """Split each depot's workload evenly across territories in route order, and rank each one's jobs by priority."""
    depot_jobs = skew_safe_lookup(
        jobs.where("depot_id IS NOT NULL"),
        roster.select(*DEPOT_KEYS, "parts").distinct(),
        DEPOT_KEYS,
    )
    with_work_totals = running_totals(
        depot_jobs,
        ["route", "latitude", "corp_id"],
        {"work": col("job_minutes")},
        DEPOT_KEYS,
    )
    territory_jobs = with_work_totals.withColumn(
        "part", expr("(running_work - job_minutes) * parts DIV total_work")
    )
    ranked_jobs = number_rows(
        territory_jobs,
        [priority_sort_key("top_level"), desc("alerts"), "depot_m", "corp_id"],
        "turn",
        TERRITORY_KEYS,
    )
    return ranked_jobs.select(
        *TERRITORY_KEYS,
        "corp_id",
        "turn",
        "job_minutes",
        "latitude",
        "longitude",
        "depot_position",
    )


def _schedule_jobs(
    queued_jobs: DataFrame, roster: DataFrame, config: StaffingConfig
) -> DataFrame:
    """Return scheduled jobs with `SLOT_SCHEMA` columns. Each pass extends a territory's tours with its next batch."""
    schema = StructType([*queued_jobs.schema, *SLOT_SCHEMA])
    slot_arrow_schema = to_arrow_schema(SLOT_SCHEMA)

    def schedule_territory(jobs: pa.Table, crews: pa.Table) -> pa.Table:
        return _extend_tours(
            jobs.sort_by("turn"),
            crews.sort_by("crew_id"),
            config.speed_kmh,
            slot_arrow_schema,
        )

    # Crews can have conflicting positions for one depot. Use the one matched to the first job, as it is near the wells.
    depots = queued_jobs.where("turn = 1").select(*TERRITORY_KEYS, "depot_position.*")
    crews_with_depot = materialize(roster.join(depots, TERRITORY_KEYS))
    scheduled_jobs = queued_jobs.limit(0).to(schema)
    max_rank = 0
    pending_jobs = queued_jobs
    while not pending_jobs.isEmpty():
        max_rank += config.jobs_per_pass
        candidate_jobs = scheduled_jobs.unionByName(
            pending_jobs.where(col("turn") <= max_rank), allowMissingColumns=True
        )
        territories = candidate_jobs.groupBy(*TERRITORY_KEYS).cogroup(
            crews_with_depot.groupBy(*TERRITORY_KEYS)
        )
        scheduled_jobs = materialize(
            territories.applyInArrow(schedule_territory, schema)
        )
        shifts = crews_with_depot.join(
            scheduled_jobs.select("crew_id", "spare_minutes").distinct(),
            "crew_id",
            "left",
        )
        spare_capacity = shifts.groupBy(*TERRITORY_KEYS).agg(
            F.max(coalesce("spare_minutes", "shift_minutes")).alias("room")
        )
        pending_jobs = (
            skew_safe_lookup(
                queued_jobs.where(col("turn") > max_rank),
                spare_capacity,
                TERRITORY_KEYS,
            )
            .where("job_minutes <= room")
            .drop("room")
        )
    return scheduled_jobs


def _extend_tours(
    jobs: pa.Table, crews: pa.Table, speed_kmh: float, slot_arrow_schema: pa.Schema
) -> pa.Table:
    """Insert unassigned jobs into the existing tours and return all scheduled jobs."""
    # The depot's coordinates come last, so index -1 refers to the depot in a tour.
    coordinates = np.column_stack(
        [
            [*jobs[axis].to_numpy(), crews[axis][0].as_py()]
            for axis in ("latitude", "longitude")
        ]
    )
    job_minutes = jobs["job_minutes"].to_numpy()
    assigned_crew_ids = jobs["crew_id"].to_pylist()
    stop_numbers = jobs["stop"].to_pylist()
    shifts = {crew["crew_id"]: crew for crew in crews.to_pylist()}

    def compute_drive_minutes(origin: int, destinations: list[int] | int) -> np.ndarray:
        return np.ceil(
            metres(coordinates[origin], coordinates[destinations])
            * 60
            / (1000 * speed_kmh)
        ).astype(int)

    def compute_tour_times(crew_id: int) -> tuple[np.ndarray, int]:
        leg_times = np.array(
            list(map(compute_drive_minutes, tours[crew_id], tours[crew_id][1:]))
        )
        return (
            leg_times,
            shifts[crew_id]["shift_minutes"]
            - leg_times.sum()
            - job_minutes[tours[crew_id][1:-1]].sum(),
        )

    tours = {crew_id: [-1, -1] for crew_id in shifts}
    for _, job_index in sorted(
        (stop, job_index) for job_index, stop in enumerate(stop_numbers) if stop
    ):
        tours[assigned_crew_ids[job_index]].insert(-1, job_index)
    tour_times = {crew_id: compute_tour_times(crew_id) for crew_id in shifts}
    for job_index in (
        job_index for job_index, stop in enumerate(stop_numbers) if not stop
    ):
        feasible_insertions = []
        for crew_id, (leg_times, spare_minutes) in tour_times.items():
            if spare_minutes >= job_minutes[job_index]:
                drive_minutes = compute_drive_minutes(job_index, tours[crew_id])
                detours = drive_minutes[:-1] + drive_minutes[1:] - leg_times
                if detours.min() + job_minutes[job_index] <= spare_minutes:
                    # Break ties by taking the last position, which keeps more urgent jobs earlier in the tour.
                    feasible_insertions.append(
                        (detours.min(), crew_id, len(detours) - detours[::-1].argmin())
                    )
        if feasible_insertions:
            _, crew_id, insert_index = min(feasible_insertions)
            tours[crew_id].insert(insert_index, job_index)
            tour_times[crew_id] = compute_tour_times(crew_id)

    scheduled_indices, slots = [], []
    for crew_id, (leg_times, spare_minutes) in tour_times.items():
        current_minute = shifts[crew_id]["shift_start_minute"]
        for stop, (job_index, leg_time) in enumerate(
            zip(tours[crew_id][1:-1], leg_times, strict=False), start=1
        ):
            scheduled_indices.append(job_index)
            slots.append(
                dict(
                    zip(
                        slot_arrow_schema.names,
                        (
                            crew_id,
                            stop,
                            leg_time,
                            current_minute + leg_time,
                            spare_minutes,
                        ),
                        strict=True,
                    )
                )
            )
            current_minute += leg_time + job_minutes[job_index]
    scheduled_jobs = jobs.drop_columns(slot_arrow_schema.names).take(
        pa.array(scheduled_indices, pa.int64())
    )
    slot_table = pa.Table.from_pylist(slots, slot_arrow_schema)
    return pa.table(
        [*scheduled_jobs.columns, *slot_table.columns],
        [*scheduled_jobs.column_names, *slot_table.column_names],
    )
