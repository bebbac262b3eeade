"""Train each model on an extract. Recent days are held out and returned with their outcomes for evaluation."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.runs import DEFAULT_RUN_TIME, ONE_DAY, RUN_DATE
from wellqueue.facts.production import (
    build_deferment_history,
    read_deferment_history,
    read_volumes,
)
from wellqueue.functions.times import timestamp_lit
from wellqueue.models import behaviour, chances, forecast, trends, wording
from wellqueue.sources.extract import read_table, read_tables

HOLDOUT_PERIOD = timedelta(days=21)
# Long enough to include a storm whose outcome is known.
FLOOD_HOLDOUT_PERIOD = timedelta(days=31)


def decline_curve_fit(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Fit an exponential decline curve per well, to distinguish natural decline from deferment."""
    return trends.decline_curve_fit(read_volumes(spark, data_dir), run_time.date())


def battery_drain_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Estimate each meter's voltage trend and the days left until it reaches the alert limit."""
    return trends.battery_drain_forecast(
        read_table(spark, data_dir, "battery_readings"), run_time
    )


def gas_week_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Forecast each well's gas for the last seven complete days, using only earlier data."""
    last_known_day = run_time.date() - timedelta(days=forecast.HORIZON_DAYS + 1)
    return forecast.gas_week_forecast(read_volumes(spark, data_dir), last_known_day)


def deferment_persistence_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict the probability that a well is still deferring in three days, so crews can skip wells that recover."""
    return chances.deferment_persistence_model(
        read_deferment_history(spark, data_dir), run_time.date() - HOLDOUT_PERIOD
    )


def flood_shut_in_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict the probability that a flood forecast leads to a weather shut-in, training on earlier storms."""
    forecasts, codings = read_tables(spark, data_dir, "flood_forecasts", "well_codings")
    return chances.flood_shut_in_model(
        forecasts, codings, run_time.date() - FLOOD_HOLDOUT_PERIOD, run_time.date()
    )


def work_order_level_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict a priority level from the description, for work orders that would otherwise default to the lowest."""
    return wording.work_order_level_model(
        read_table(spark, data_dir, "work_order_changes"),
        run_time.date() - HOLDOUT_PERIOD,
    )


def coding_team_model(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Predict a team from the comments, for codings whose action does not map to one."""
    return wording.coding_team_model(
        read_table(spark, data_dir, "well_codings"), run_time.date() - HOLDOUT_PERIOD
    )


def well_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wells into four clusters by under-production pattern."""
    return behaviour.well_behaviour_clusters(read_deferment_history(spark, data_dir))
