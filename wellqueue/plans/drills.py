"""Simulate failures that the daily job must tolerate, using real source tables and scratch targets."""

from contextlib import suppress
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.layouts import FEED_COLUMN_MAPPING
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.plans.daily import Targets, run_daily
from wellqueue.scratch import new_scratch_dir
from wellqueue.sources.extract import get_extract_locations
from wellqueue.sources.locations import Files

SHARED_COLUMNS = (
    "Corp_ID",
    "Priority",
    "Priority_Level",
    "Description",
    "Grouper",
    "Calc_Date",
)


class _UnavailableTarget(Files):
    """A target that simulates a storage outage by failing on write."""

    def replace(self, rows: DataFrame) -> None:
        raise ConnectionAbortedError(self.path)


def daily_run_missing_sources(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    missing: tuple[str, ...] = ("flood_forecasts", "comms_readings"),
) -> DataFrame:
    """Run the daily job without the ``missing`` rule sources and return the published detail table."""
    scratch_dir = new_scratch_dir(spark, "outage")
    missing_locations = {
        name: Files(f"{scratch_dir}/undelivered/{name}") for name in missing
    }
    targets = Targets.in_folder(scratch_dir)
    run_daily(
        spark,
        RawTables(get_extract_locations(data_dir) | missing_locations),
        targets,
        run_time,
    )
    return targets.detail.read(spark)


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Fail a run between its two writes, restart it, and return the contents of both output tables."""
    scratch_dir = new_scratch_dir(spark, "restart")
    inputs = RawTables.in_folder(data_dir)
    targets = Targets.in_folder(scratch_dir)
    journal_dir = f"{scratch_dir}/journal"
    run_daily(spark, inputs, targets, run_time - timedelta(days=1))
    with suppress(ConnectionAbortedError):
        run_daily(
            spark,
            inputs,
            replace(targets, feed=_UnavailableTarget(targets.feed.path)),
            run_time,
            journal_dir=journal_dir,
        )
    run_daily(spark, inputs, targets, run_time, journal_dir=journal_dir)

    detail = targets.detail.read(spark).select(lit("detail"), *SHARED_COLUMNS)
    feed = targets.feed.read(spark).select(
        lit("feed"), *(FEED_COLUMN_MAPPING.get(name, name) for name in SHARED_COLUMNS)
    )
    return detail.union(feed).toDF("table_name", *map(str.lower, SHARED_COLUMNS))
