"""Fit a least-squares trend line per well or meter using Spark's regression aggregates."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    exp,
    expr,
    greatest,
    lit,
    log,
    regr_intercept,
    regr_slope,
    stddev_pop,
    when,
)

from wellqueue.alerts.rules import DEFAULT_RULES
from wellqueue.facts.telemetry import BATTERY, METER_KEYS, deduplicate_readings
from wellqueue.functions.times import SECONDS_PER_DAY, timestamp_lit, seconds_between

ZERO_TOLERANCE = 1e-9


def decline_curve_fit(volumes: DataFrame, today: date, min_days: int = 10) -> DataFrame:
    """Fit an exponential decline per well, returning fitted gas ``today``, the daily decline rate and log-space RMSE.

    The RMSE is computed from the residuals, because the sum-of-squares shortcut suffers from catastrophic
    cancellation when the fit is close.
    """
    well_window = Window.partitionBy("corp_id")
    points = volumes.filter("gas > 0").select(
        "corp_id",
        log("gas").alias("y"),
        datediff("production_date", lit(today)).alias("x"),
    )
    return (
        points.withColumn("slope", regr_slope("y", "x").over(well_window))
        .withColumn("level", expr("y - slope * x"))
        .groupBy("corp_id")
        .agg(
            count("*").alias("days_used"),
            exp(avg("level")).alias("fitted_gas"),
            _snap_to_zero(-F.max("slope")).alias("decline_per_day"),
            _snap_to_zero(stddev_pop("level")).alias("log_rmse"),
        )
        .filter(col("days_used") >= min_days)
    )


def battery_drain_forecast(
    readings: DataFrame,
    run_time: datetime,
    lookback: timedelta = timedelta(days=7),
    min_timestamps: int = 8,
    drain_slope_threshold: float = -0.05,
    limit_volts: float = DEFAULT_RULES.rtu.low_volts,
) -> DataFrame:
    """Estimate each meter's recent voltage trend and, if it is draining, the days until it reaches the alert limit."""
    ts = col("reading_ts")
    now = timestamp_lit(run_time)
    recent = deduplicate_readings(
        readings.filter((ts > timestamp_lit(run_time - lookback)) & (ts <= now)),
        BATTERY,
    )
    days_left = greatest(
        (limit_volts - col("fitted_voltage")) / col("volts_per_day"), lit(0.0)
    )
    return (
        recent.withColumn("x", seconds_between(now, ts) / SECONDS_PER_DAY)
        .groupBy(*METER_KEYS)
        .agg(
            count("*").alias("readings"),
            regr_intercept("value", "x").alias("fitted_voltage"),
            _snap_to_zero(regr_slope("value", "x")).alias("volts_per_day"),
            count_distinct(ts).alias("times"),
        )
        .filter(col("times") >= min_timestamps)
        .drop("times")
        .withColumn(
            "days_to_limit",
            when(col("volts_per_day") < drain_slope_threshold, days_left),
        )
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)
