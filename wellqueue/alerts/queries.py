"""Queries for an extract's snapshots, well context and alert families at a single run time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellqueue.alerts import context, families
from wellqueue.alerts.inputs import (
    CONTEXT_SOURCES,
    RawTables,
    read_snapshots,
    read_with_context,
)
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.scratch import materialize


def latest_coding(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each well's most recent status and action."""
    return RawTables.in_folder(data_dir).snapshot(spark, "coding", run_time)


def yesterday_production(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each well's gas production for the previous day, as of the run time."""
    return RawTables.in_folder(data_dir).snapshot(spark, "production", run_time)


def open_work_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return in-progress work orders created in the past week."""
    return RawTables.in_folder(data_dir).snapshot(spark, "work_orders", run_time)


def current_flood_forecast(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the latest flood forecast as of the run time, keyed by well."""
    return RawTables.in_folder(data_dir).snapshot(spark, "floods", run_time)


def deferment_streaks(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each deferring well's consecutive days of under-production and cumulative deferment."""
    return RawTables.in_folder(data_dir).snapshot(spark, "streaks", run_time)


def inspection_age(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the number of days since each well's last site inspection."""
    return RawTables.in_folder(data_dir).snapshot(spark, "inspections", run_time)


def latest_battery(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each meter's latest battery voltage."""
    return RawTables.in_folder(data_dir).snapshot(spark, "battery", run_time)


def latest_comms(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each meter's latest comms success rate."""
    return RawTables.in_folder(data_dir).snapshot(spark, "comms", run_time)


def latest_meter_telemetry(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each meter's latest battery and comms readings, including meters that have only one of the two."""
    return context.merge_telemetry(
        *read_snapshots(spark, data_dir, run_time, "battery", "comms")
    )


def well_context(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each registered well with its latest coding, yesterday's gas production and expected production."""
    return context.build_well_context(
        *read_snapshots(spark, data_dir, run_time, *CONTEXT_SOURCES)
    )


def deferment_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for wells that under-produced yesterday, graded by field-wide deferment quartile."""
    (context_df,) = read_with_context(spark, data_dir, run_time)
    return families.deferment_alerts(
        materialize(families.filter_deferring_wells(context_df))
    )


def work_order_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for open work orders, assigned to their requesters."""
    return families.work_order_alerts(
        *read_with_context(spark, data_dir, run_time, "work_orders")
    )


def flood_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for at-risk wells not yet shut in for weather, graded by hours until flooding."""
    return families.flood_alerts(
        *read_with_context(spark, data_dir, run_time, "floods")
    )


def cumulative_deferment_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for wells deferring for more than five days, graded by cumulative deferment."""
    return families.cumulative_deferment_alerts(
        *read_with_context(spark, data_dir, run_time, "streaks")
    )


def inspection_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for wells last inspected more than 60 days ago, graded by days since inspection."""
    return families.inspection_alerts(
        *read_with_context(spark, data_dir, run_time, "inspections")
    )


def rtu_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return alerts for wells whose remote terminal units have poor comms or a low battery."""
    return families.rtu_alerts(
        *read_with_context(spark, data_dir, run_time, "battery", "comms")
    )
