"""Run the full daily job on an extract. Any published tables are written to a scratch directory and read back."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wellqueue.alerts import layouts
from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.rules import (
    ALL_FAMILIES,
    DEFAULT_ROUTING,
    DEFAULT_RULES,
    Rules,
    TeamRule,
)
from wellqueue.alerts.runs import DEFAULT_RUN_TIME, RUN_DATE, AsOf, RunRange
from wellqueue.plans import priorities
from wellqueue.scratch import new_scratch_dir


def daily_priorities(
    spark: SparkSession, data_dir: str, run_time: AsOf = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the daily job's detail table rows without publishing them."""
    return priorities.daily_priorities(
        spark, RawTables.in_folder(data_dir), run_time
    ).alerts


def dispatch_feed(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the daily job's dispatch feed rows without publishing them."""
    return layouts.to_dispatch_feed(daily_priorities(spark, data_dir, run_time))
