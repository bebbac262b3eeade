"""Daily gas volumes and deferment against each well's baseline.

After deduplication, a well has at most one row per calendar day. This bound makes it safe for other
jobs to process a well's full history in one window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, when

from wellqueue.functions.measures import deferment
from wellqueue.operators.calendar_windows import repartition_by_row_count
from wellqueue.operators.hot_keys import HotKeys
from wellqueue.operators.latest import latest_per_key
from wellqueue.sources.extract import read_table, read_tables

WELL_DAY_KEYS = ["corp_id", "production_date"]
LOAD_ORDER = ["loaded_at", "snapshot_id"]


def has_well_day_keys() -> Column:
    """Check that a raw load has a non-null well ID and production date."""
    return expr("corp_id IS NOT NULL AND production_date_utc IS NOT NULL")


def get_valid_gas_loads(daily_gas: DataFrame) -> DataFrame:
    """Return loads with non-null keys, including restatements and duplicates."""
    return daily_gas.filter(has_well_day_keys()).selectExpr(
        "corp_id",
        "production_date_utc AS production_date",
        "wellhead_extrapolated_24_hr_gas AS gas",
        "snapshot_id",
        "loaded_at",
    )


def daily_volumes(daily_gas: DataFrame) -> DataFrame:
    """Return ``gas`` from the latest load for each well and day, even if it is null.

    The result is partitioned by well and sorted by day, so downstream joins, windows and aggregations by
    well need no extra shuffle. Hot keys are deduplicated before repartitioning, and the partition count
    scales with the number of loads to keep partition size bounded.
    """
    loads = get_valid_gas_loads(daily_gas)
    hot_keys = HotKeys.of(loads, ["corp_id"])
    reduced_loads = hot_keys.thinned(
        loads, lambda hot_rows: latest_per_key(hot_rows, WELL_DAY_KEYS, LOAD_ORDER)
    )
    partitioned_loads = repartition_by_row_count(
        reduced_loads, hot_keys.keys, hot_keys.total_rows
    )
    next_day = lead("production_date").over(
        Window.partitionBy("corp_id").orderBy("production_date", *LOAD_ORDER)
    )
    return (
        partitioned_loads.withColumn("next_day", next_day)
        .filter("NOT next_day <=> production_date")
        .select(*WELL_DAY_KEYS, "gas")
    )


def get_well_baselines(clean_averages: DataFrame) -> DataFrame:
    """Return each well's ``average`` and lower ``bound``, taking the maximum if the model has several rows."""
    return clean_averages.groupBy("corp_id").agg(
        F.max("clean_avg_gas").alias("average"),
        F.max("clean_avg_lower_bound_gas").alias("bound"),
    )


def with_deferment(volumes: DataFrame, clean_averages: DataFrame) -> DataFrame:
    """Add the `get_well_baselines` columns, ``defers`` (null if gas or bound is) and ``loss`` on deferring days."""
    is_deferring = expr("gas < bound")
    return volumes.join(
        get_well_baselines(clean_averages), "corp_id", "left"
    ).withColumns(
        {
            "defers": is_deferring,
            "loss": when(is_deferring, deferment("average", "gas")),
        }
    )


def build_deferment_history(
    daily_gas: DataFrame, clean_averages: DataFrame
) -> DataFrame:
    """Return the latest volume and the deferment columns for every well-day in the history."""
    return with_deferment(daily_volumes(daily_gas), clean_averages)


def read_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract and apply `daily_volumes`."""
    return daily_volumes(read_table(spark, data_dir, "daily_gas"))


def read_deferment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an extract and apply `build_deferment_history`."""
    return build_deferment_history(
        *read_tables(spark, data_dir, "daily_gas", "clean_averages")
    )
