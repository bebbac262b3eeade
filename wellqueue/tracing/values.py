"""Source values alongside the values that the daily job derives from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from wellqueue.alerts import families
from wellqueue.alerts import queries as alerts
from wellqueue.alerts.routing import matches_team_keywords
from wellqueue.alerts.rules import DEFAULT_ROUTING
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.functions import ladders, measures, text, times
from wellqueue.sources.extract import read_table


def api10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's join key for codings, work orders, floods and inspections."""
    return read_table(spark, data_dir, "wells").select(
        "corp_id", "api", text.api10("api").alias("well_key")
    )


def to_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw battery voltage string with its parsed value and row count."""
    readings_df = read_table(spark, data_dir, "battery_readings")
    value_counts_df = readings_df.groupBy("battery_voltage").agg(
        count("*").alias("row_count")
    )
    return value_counts_df.withColumn(
        "volts", measures.to_measure(col("battery_voltage"))
    )


def production_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loads by production date and load date, to show when a day's data is complete."""
    loads_df = read_table(spark, data_dir, "daily_gas")
    parsed_date = times.production_date(col("production_date_utc")).alias(
        "production_date"
    )
    return loads_df.groupBy(
        parsed_date, times.day_of("loaded_at").alias("load_date")
    ).agg(count("*").alias("row_count"))


def deferment(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each well's expected gas minus yesterday's production, whether or not it is deferring."""
    loss = measures.deferment("clean_avg_gas", "gas_production").alias("deferment")
    return alerts.well_context(spark, data_dir, run_time).select(
        "corp_id", "clean_avg_gas", "gas_production", loss
    )


def default_level(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each open work order's source priority level and the level assigned to its alert."""
    level = ladders.default_level("work_order_priority_level").alias("priority_level")
    orders_df = alerts.open_work_orders(spark, data_dir, run_time)
    return orders_df.select("work_order_id", "work_order_priority_level", level)


def rule_ladder(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each meter's latest readings and the priority level, if any, resolved from the overlapping RTU rules."""
    return alerts.latest_meter_telemetry(spark, data_dir, run_time).withColumn(
        "priority_level", families.rtu_level()
    )


def render_message(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Render the message for each current flood forecast, whether or not its well gets an alert."""
    floods_df = alerts.current_flood_forecast(spark, data_dir, run_time)
    return floods_df.select(
        "forecast_id", families.flood_description().alias("description")
    )


def action_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which teams' keywords appear in each coding's action."""
    keyword_flags = [
        matches_team_keywords(rule).alias(f"names_{rule.team.lower()}")
        for rule in DEFAULT_ROUTING
        if rule.keywords
    ]
    return read_table(spark, data_dir, "well_codings").select(
        "coding_id", "choke_status_action", *keyword_flags
    )


def run_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each well's coding time and the run time in the same format, to show how stale its routing may be."""
    return alerts.latest_coding(spark, data_dir, run_time).select(
        "apinumber",
        times.format_run_time(col("choke_status_date")).alias("coded_at"),
        times.format_run_time(times.timestamp_lit(run_time)).alias("calc_date"),
    )
