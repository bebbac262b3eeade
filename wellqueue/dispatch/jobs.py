"""Aggregate daily alerts into jobs with estimated durations, and assign each job to a depot."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    struct,
    when,
)

from wellqueue.dispatch.visits import aggregate_well_visits
from wellqueue.functions.geo import position
from wellqueue.functions.times import timestamp_lit, seconds_between
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.operators.proximity import nearest_within
from wellqueue.scratch import materialize

# Longer visits are assumed to have an invalid sign-out time.
MAX_VISIT_MINUTES = 480
MIN_WELL_VISITS = 3
DEFAULT_JOB_MINUTES = 60
MAX_DEPOT_DISTANCE_M = 50_000


def job_time_estimates(
    detail: DataFrame, visits: DataFrame, run_time: datetime
) -> DataFrame:
    """Estimate job minutes per alerted well and family as the median duration of visits completed by ``run_time``.

    ``basis`` records the source: the ``well`` median if it has at least three visits, falling back to the
    ``family`` median and then the ``default``.
    """
    duration_minutes = ceil(seconds_between(col("arrived_at"), col("left_at")) / 60)
    valid_visits = visits.filter(
        (col("left_at") <= timestamp_lit(run_time))
        & duration_minutes.between(1, MAX_VISIT_MINUTES)
    )
    visit_counts = valid_visits.groupBy(
        "corp_id", "priority", duration_minutes.cast("int").alias("minutes")
    ).agg(count_distinct("visit_id").alias("visits"))
    well_medians = _compute_medians(visit_counts, "corp_id", "priority").toDF(
        "corp_id", "priority", "own_visits", "own_minutes"
    )
    family_medians = _compute_medians(visit_counts, "priority").selectExpr(
        "priority", "median AS family_minutes"
    )
    alerts = detail.selectExpr("Corp_ID AS corp_id", "Priority AS priority").distinct()
    alerts_with_medians = skew_safe_lookup(
        alerts.join(well_medians, ["corp_id", "priority"], "left"),
        family_medians,
        ["priority"],
    )
    has_enough_visits = col("own_visits") >= MIN_WELL_VISITS
    estimate = coalesce(
        when(has_enough_visits, col("own_minutes")),
        "family_minutes",
        lit(DEFAULT_JOB_MINUTES),
    )
    basis = (
        when(has_enough_visits, "well")
        .when(col("family_minutes").isNotNull(), "family")
        .otherwise("default")
    )
    well_visit_count = expr("nvl(own_visits, 0) AS own_visits")
    return alerts_with_medians.select(
        "corp_id",
        "priority",
        well_visit_count,
        estimate.alias("job_minutes"),
        basis.alias("basis"),
    )


def get_valid_crews(crews: DataFrame) -> DataFrame:
    """Return deduplicated crew records with no nulls and a positive shift length."""
    return crews.dropna().filter("shift_minutes > 0").distinct()


def dispatch_jobs(
    detail: DataFrame, estimates: DataFrame, crews: DataFrame
) -> DataFrame:
    """Build one job per well and team, with the nearest in-range depot that has a crew for that team and area.

    ``depot_id``, ``depot_m`` and ``depot_position`` are null if no depot matches. Distance ties are broken by crew ID.
    """
    family_totals = detail.groupBy(
        *(col(name).alias(name.lower()) for name in ("Corp_ID", "Grouper", "Priority"))
    ).agg(
        F.min("Area").alias("area"),
        count("*").alias("alerts"),
        F.min("Priority_Level").alias("top_level"),
    )
    job_totals = (
        family_totals.join(estimates, ["corp_id", "priority"])
        .groupBy("corp_id", "grouper")
        .agg(
            F.min("area").alias("area"),
            F.sum("alerts").alias("alerts"),
            F.min("top_level").alias("top_level"),
            F.sum("job_minutes").cast("int").alias("job_minutes"),
        )
    )
    jobs = materialize(
        job_totals.join(
            aggregate_well_visits(detail).select("corp_id", "route", "position"),
            "corp_id",
        )
    )

    # Jobs and crews share one proximity search, so the ID is a struct with a field for each point type.
    job_points = jobs.select(
        struct("corp_id", "grouper").alias("job"),
        "position",
        "area",
        col("grouper").alias("team"),
    )
    depots = get_valid_crews(crews).withColumn(
        "position", position("depot_latitude", "depot_longitude")
    )
    crew_points = depots.select(
        struct("crew_id", "depot_id", "position").alias("crew"),
        "position",
        "area",
        "team",
    )
    points = (
        job_points.dropna()
        .unionByName(crew_points, allowMissingColumns=True)
        .withColumn("id", struct("job", "crew"))
    )
    nearest_crews = nearest_within(
        points.filter("crew IS NULL"),
        points.filter("job IS NULL"),
        MAX_DEPOT_DISTANCE_M,
        ["area", "team"],
    )
    return jobs.join(
        nearest_crews, struct("corp_id", "grouper") == col("id.job"), "left"
    ).selectExpr(
        *job_totals.columns,
        "position.*",
        "nearest.crew.depot_id",
        "distance_m AS depot_m",
        "nearest.crew.position AS depot_position",
        "route",
    )


def _compute_medians(visit_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute total ``visits`` and the exact ``median`` duration per key. The window has one row per duration."""
    key_window = Window.partitionBy(*keys)
    is_at_or_above_median = 2 * F.sum("visits").over(
        key_window.orderBy("minutes")
    ) >= F.sum("visits").over(key_window)
    histogram = visit_counts.groupBy(*keys, "minutes").agg(
        F.sum("visits").alias("visits")
    )
    candidates = histogram.withColumn(
        "candidate", when(is_at_or_above_median, col("minutes"))
    )
    return candidates.groupBy(*keys).agg(
        F.sum("visits").alias("visits"), F.min("candidate").alias("median")
    )
