"""Intermediate output of the daily job after each join, filter and grading step."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from wellqueue.alerts import context, families, layouts, routing
from wellqueue.alerts import queries as alerts
from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.rules import ALL_FAMILIES, DEFAULT_RULES, Rules
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.operators import ranking
from wellqueue.plans import priorities
from wellqueue.scratch import materialize


def join_work_orders(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the open work orders that match a well."""
    orders_df = alerts.open_work_orders(spark, data_dir, run_time)
    return context.join_work_orders(
        orders_df, alerts.well_context(spark, data_dir, run_time)
    )


def join_floods(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the current flood forecasts that match a well."""
    floods_df = alerts.current_flood_forecast(spark, data_dir, run_time)
    return context.join_floods(
        floods_df, alerts.well_context(spark, data_dir, run_time)
    )


def join_streaks(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the deferment streaks that match a well."""
    streaks_df = alerts.deferment_streaks(spark, data_dir, run_time)
    return context.join_streaks(
        streaks_df, alerts.well_context(spark, data_dir, run_time)
    )


def join_inspections(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the inspection ages that match a well."""
    inspection_ages_df = alerts.inspection_age(spark, data_dir, run_time)
    return context.join_inspections(
        inspection_ages_df, alerts.well_context(spark, data_dir, run_time)
    )


def join_telemetry(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the meters that match a well, including healthy meters."""
    telemetry_df = alerts.latest_meter_telemetry(spark, data_dir, run_time)
    return context.join_telemetry(
        telemetry_df, alerts.well_context(spark, data_dir, run_time)
    )


def deferring_wells(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the wells that produced less than their lower bound yesterday."""
    return families.filter_deferring_wells(
        alerts.well_context(spark, data_dir, run_time)
    )


def exclude_weather_shut_in(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the flood forecasts for wells that are not already shut in for weather."""
    return families.exclude_weather_shut_in(join_floods(spark, data_dir, run_time))


def sustained_deferment(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the deferment streaks that meet the duration and loss thresholds for an alert."""
    return families.filter_sustained_deferment(
        alerts.deferment_streaks(spark, data_dir, run_time)
    )


def overdue_inspections(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the API numbers with an overdue inspection, including those missing from the well registry."""
    return families.filter_overdue_inspections(
        alerts.inspection_age(spark, data_dir, run_time)
    )


def drop_unprioritised(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the meters that have a priority level, by name; alerts do not identify a well's faulty meter."""
    meters_df = alerts.latest_meter_telemetry(spark, data_dir, run_time)
    return families.drop_unprioritised(
        meters_df.withColumn("priority_level", families.rtu_level())
    )


def population_size(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the number of deferring rows used to compute the quartiles."""
    return ranking.population_size(deferring_wells(spark, data_dir, run_time))


def average_rank(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Rank the deferring wells by lost gas."""
    losses_df = deferring_wells(spark, data_dir, run_time).select(
        "corp_id", "api", "deferment"
    )
    return ranking.average_rank(materialize(losses_df), "deferment")


def rank_quartile(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return each deferring well's lost-gas quantile and the resulting priority level."""
    graded_df = families.grade_by_quartile(
        materialize(deferring_wells(spark, data_dir, run_time))
    )
    return graded_df.select("corp_id", "api", "deferment", "quantile", "priority_level")


def order_by_deferment(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Sort the deferring wells by ascending loss, with nulls last."""
    return deferring_wells(spark, data_dir, run_time).orderBy(
        asc_nulls_last("deferment"), "corp_id", "api"
    )


def priority_record(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the open work orders as priority records, before deduplication."""
    graded_df = families.grade_work_orders(join_work_orders(spark, data_dir, run_time))
    return families.to_priority_records(
        graded_df, DEFAULT_RULES.work_order.label, col("work_order_requester")
    )


def distinct_records(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one record per distinct flood threat to a well, including wells that are already shut in."""
    floods_df = alerts.current_flood_forecast(spark, data_dir, run_time)
    return families.build_flood_records(
        alerts.well_context(spark, data_dir, run_time), floods_df
    )


def union_priorities(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the union of the enabled alert families' records, before any are suppressed."""
    state = priorities.field_state(
        spark, RawTables.in_folder(data_dir), run_time, rules
    )
    return priorities.compute_available_priorities(state, rules).alerts


def available_priorities(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the records of every alert family whose sources are in the extract, including disabled families."""
    return union_priorities(
        spark, data_dir, run_time, replace(DEFAULT_RULES, families=ALL_FAMILIES)
    )


def route_to_teams(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return every record with its assigned team."""
    return routing.route_to_teams(union_priorities(spark, data_dir, run_time))


def exclude_abandonment(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the routed records, excluding wells awaiting abandonment."""
    return routing.exclude_abandonment(route_to_teams(spark, data_dir, run_time))


def detail_table(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the remaining records in the detail table schema, with the run timestamp."""
    return layouts.to_detail_table(
        exclude_abandonment(spark, data_dir, run_time), run_time
    )
