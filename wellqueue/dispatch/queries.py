"""Dispatch queries over the alerts computed from an extract."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.runs import DEFAULT_RUN_TIME, RunRange
from wellqueue.dispatch import crews, jobs, tours, visits, workload
from wellqueue.facts.production import read_volumes
from wellqueue.plans.queries import daily_priorities
from wellqueue.sources.extract import read_table


def alert_changes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify alerts as new, cleared, escalated, eased or unchanged since the previous day's run."""
    runs = RunRange(run_time - timedelta(days=1), run_time)
    return workload.alert_changes(
        daily_priorities(spark, data_dir, runs), runs.first.date(), runs.last.date()
    )


def team_workload(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the day's alerts by area, team and priority level, with the associated deferred gas."""
    return workload.compute_team_workload(daily_priorities(spark, data_dir, run_time))


def well_visit_list(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one visit per well, ranked within its route."""
    return visits.rank_well_visits(_load_visits(spark, data_dir, run_time))


def inspections_near_urgent_wells(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find the nearest urgent visit for each overdue inspection."""
    return visits.find_inspections_near_urgent_wells(
        _load_visits(spark, data_dir, run_time)
    )


def route_visit_order(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each route's visits in driving order, most urgent level first."""
    return tours.route_visit_order(_load_visits(spark, data_dir, run_time))


def job_time_estimates(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate the minutes on site per well and alert family from historical visits."""
    detail = daily_priorities(spark, data_dir, run_time)
    return jobs.job_time_estimates(
        detail, read_table(spark, data_dir, "alert_visits"), run_time
    )


def dispatch_jobs(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Group the day's alerts into jobs, each with a duration and its team's nearest in-range depot, if any."""
    return _build_jobs(
        daily_priorities(spark, data_dir, run_time), data_dir, run_time
    ).drop("route", "depot_position")


def crew_day_plan(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the dispatch feed with jobs assigned to rostered crews within their shifts."""
    detail = daily_priorities(spark, data_dir, run_time)
    roster = read_table(spark, data_dir, "crews")
    return crews.build_crew_day_plan(
        detail, _build_jobs(detail, data_dir, run_time), roster, run_time.date()
    )


def _load_visits(spark: SparkSession, data_dir: str, run_time: datetime) -> DataFrame:
    return visits.aggregate_well_visits(daily_priorities(spark, data_dir, run_time))


def _build_jobs(detail: DataFrame, data_dir: str, run_time: datetime) -> DataFrame:
    alert_visits, roster = (
        read_table(detail.sparkSession, data_dir, name)
        for name in ("alert_visits", "crews")
    )
    return jobs.dispatch_jobs(
        detail, jobs.job_time_estimates(detail, alert_visits, run_time), roster
    )
