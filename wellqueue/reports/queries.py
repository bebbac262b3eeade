"""Entry points that run each report against a data extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wellqueue.alerts.inputs import (
    CONTEXT_SOURCES,
    RawTables,
    read_snapshots,
    read_with_context,
)
from wellqueue.alerts.queries import flood_alerts
from wellqueue.alerts.runs import DEFAULT_RUN_TIME
from wellqueue.facts.production import read_deferment_history, read_volumes
from wellqueue.plans.priorities import field_state
from wellqueue.reports import (
    audits,
    baselines,
    deferment,
    floods,
    inspections,
    records,
    sketches,
    telemetry,
    work_orders,
)
from wellqueue.scratch import new_scratch_dir
from wellqueue.sources.extract import read_table, read_tables
from wellqueue.sources.locations import Files

TELEMETRY_FEEDS = ("battery_readings", "comms_readings")


def deferment_ranking(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute exact field-wide ranks of yesterday's deferring wells by lost gas."""
    return deferment.deferment_ranking(*read_with_context(spark, data_dir, run_time))


def deferment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deferment episode with its total loss and whether the well recovered."""
    return deferment.deferment_episodes(read_deferment_history(spark, data_dir))


def deferment_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly lost gas by effective status and action."""
    wells, codings = read_tables(spark, data_dir, "wells", "well_codings")
    load_count = read_table(spark, data_dir, "daily_gas").count()
    return deferment.deferment_by_cause(
        read_deferment_history(spark, data_dir), wells, codings, well_days=load_count
    )


def deferment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly produced and lost gas to route, area and field level."""
    return deferment.deferment_rollup(
        read_deferment_history(spark, data_dir), read_table(spark, data_dir, "wells")
    )


def deferment_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank wells by total lost gas, with their cumulative share of the loss."""
    return deferment.deferment_pareto(read_deferment_history(spark, data_dir))


def deferment_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each well's days at each priority level of the quartile rule."""
    return deferment.deferment_level_history(read_deferment_history(spark, data_dir))


def facility_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which every well of a facility under-produced."""
    return deferment.facility_outages(
        read_deferment_history(spark, data_dir), read_table(spark, data_dir, "wells")
    )


def deferment_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first staff response, if any, to each deferment episode."""
    tables = read_tables(spark, data_dir, "wells", "well_codings", "work_order_changes")
    return deferment.deferment_responses(
        read_deferment_history(spark, data_dir), *tables
    )


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well-days on which a restated volume changed the deferment status."""
    return deferment.restatement_impact(
        *read_tables(spark, data_dir, "daily_gas", "clean_averages")
    )


def rolling_clean_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's daily expected gas and lower bound from its clean days in the trailing year."""
    wells, codings = read_tables(spark, data_dir, "wells", "well_codings")
    load_count = read_table(spark, data_dir, "daily_gas").count()
    return baselines.rolling_clean_average(
        read_volumes(spark, data_dir), wells, codings, well_days=load_count
    )


def clipped_clean_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each well's expected gas after removing outlier days, without relying on codings."""
    return baselines.clipped_clean_average(read_volumes(spark, data_dir))


def production_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's daily gas with missing days imputed."""
    return baselines.production_gap_fill(read_volumes(spark, data_dir))


def work_order_cycle_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time taken to close work orders, by month and priority level."""
    return work_orders.work_order_cycle_times(
        read_table(spark, data_dir, "work_order_changes")
    )


def work_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of unfinished work orders for each route."""
    return work_orders.work_order_backlog(
        read_table(spark, data_dir, "work_order_changes")
    )


def work_order_gas_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each well's gas in the week before and the week after a work order was closed."""
    changes, wells = read_tables(spark, data_dir, "work_order_changes", "wells")
    return work_orders.work_order_gas_uplift(
        changes, wells, read_volumes(spark, data_dir)
    )


def inspection_compliance(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarise inspection schedule compliance by route."""
    wells, site_inspections = read_tables(spark, data_dir, "wells", "site_inspections")
    return inspections.inspection_compliance(wells, site_inspections, run_time.date())


def flood_gas_at_risk(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Compute the daily gas each area would lose if every flood alert led to a shut-in."""
    return floods.flood_gas_at_risk(flood_alerts(spark, data_dir, run_time))


def flood_forecast_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often past flood forecasts were confirmed, by lead time."""
    return floods.flood_forecast_verification(
        *read_tables(spark, data_dir, "flood_forecasts", "well_codings")
    )


def flood_zones(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Cluster wells at risk of flooding into zones that one crew can shut in together."""
    return floods.flood_zones(
        *read_snapshots(spark, data_dir, run_time, "registry", "floods")
    )


def telemetry_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise telemetry arrival delays, duplicates and future-dated readings."""
    return telemetry.telemetry_arrival_delay(
        *read_tables(spark, data_dir, *TELEMETRY_FEEDS)
    )


def meter_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily health record for every meter and return the stored table."""
    table = telemetry.daily_health_table(spark, new_scratch_dir(spark, "health"))
    table.overwrite(
        telemetry.meter_daily_health(*read_tables(spark, data_dir, *TELEMETRY_FEEDS))
    )
    return table.read()


def comms_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's comms outage episodes and their recovery times."""
    return telemetry.comms_outage_episodes(
        read_table(spark, data_dir, "comms_readings")
    )


def meter_silences(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find gaps in which a meter sent no readings."""
    return telemetry.meter_silences(
        read_table(spark, data_dir, "comms_readings"), run_time
    )


def comms_by_battery_voltage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise comms quality by battery voltage, to help validate the voltage threshold."""
    return telemetry.comms_by_battery_voltage(
        *read_tables(spark, data_dir, *TELEMETRY_FEEDS)
    )


def route_radio_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most wells on a route lost comms at the same time."""
    return telemetry.route_radio_outages(
        *read_tables(spark, data_dir, "comms_readings", "wells")
    )


def approx_deferment_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each deferring well-day a priority level using that day's approximate loss quartiles."""
    return sketches.approx_deferment_levels(read_deferment_history(spark, data_dir))


def approx_voltage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate battery voltage percentiles by area and day."""
    return sketches.approx_voltage_percentiles(
        *read_tables(spark, data_dir, "battery_readings", "wells")
    )


def approx_troubled_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of unhealthy wells per area and day, then estimate daily and weekly counts from the sketches."""
    sketch_files = Files(new_scratch_dir(spark, "sketches"))
    sketch_files.replace(
        sketches.troubled_well_sketches(
            *read_tables(spark, data_dir, *TELEMETRY_FEEDS, "wells")
        )
    )
    return sketches.approx_troubled_wells(sketch_files.read(spark))


def approx_chattering_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters that send a disproportionate share of the comms feed."""
    return sketches.approx_chattering_meters(
        read_table(spark, data_dir, "comms_readings")
    )


def suppressed_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the alerts that the daily job suppresses, with the reason for each."""
    return audits.suppressed_alerts(
        field_state(spark, RawTables.in_folder(data_dir), run_time)
    )


def context_dropouts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find registered wells that cannot raise alerts because they are missing from a source."""
    return audits.context_dropouts(
        *read_snapshots(spark, data_dir, run_time, *CONTEXT_SOURCES, "floods")
    )


def orphan_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find well keys in each source that match no registered well."""
    wells, *sources = read_tables(spark, data_dir, "wells", *audits.WELL_KEY_COLUMNS)
    return audits.orphan_source_keys(
        wells, dict(zip(audits.WELL_KEY_COLUMNS, sources, strict=True))
    )


def action_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team that each action text is routed to."""
    return audits.action_routing_audit(read_table(spark, data_dir, "well_codings"))


def rule_threshold_sweep(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Count the wells that alternative inspection, comms and battery thresholds would flag."""
    return audits.rule_threshold_sweep(
        *read_with_context(spark, data_dir, run_time, "inspections", "battery", "comms")
    )


def well_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group corporate IDs that are linked by shared API numbers in the registry."""
    return audits.well_identity_groups(read_table(spark, data_dir, "wells"))


def status_conflicts(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Find wells whose coded status contradicts yesterday's gas production."""
    return records.status_conflicts(*read_with_context(spark, data_dir, run_time))


def misplaced_wells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry coordinates that are missing, have the wrong sign or lie far from their route."""
    return records.misplaced_wells(read_table(spark, data_dir, "wells"))


def duplicate_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work orders that duplicate an earlier request."""
    return records.duplicate_work_orders(
        read_table(spark, data_dir, "work_order_changes")
    )


def meter_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meters whose clock runs ahead or has been reset."""
    return records.meter_clock_faults(*read_tables(spark, data_dir, *TELEMETRY_FEEDS))
