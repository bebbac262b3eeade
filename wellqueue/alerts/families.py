"""The six alert families. Each builds priority records from the well context and any family-specific source."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wellqueue.alerts.context import (
    COPIES,
    join_floods,
    join_inspections,
    join_streaks,
    join_telemetry,
    join_work_orders,
    merge_telemetry,
)
from wellqueue.alerts.layouts import PRIORITY_RECORD_SCHEMA
from wellqueue.alerts.rules import (
    DEFAULT_RULES,
    CumulativeDefermentRule,
    DefermentRule,
    FloodRule,
    InspectionRule,
    RtuRule,
    WorkOrderRule,
)
from wellqueue.alerts.runs import select_schema_columns, run_keys
from wellqueue.functions.ladders import band_level, band_text, default_level, last_match
from wellqueue.functions.measures import deferment
from wellqueue.functions.text import (
    format_date_text,
    format_number_text,
    render_message,
)
from wellqueue.operators.ranking import rank_quantile


def to_priority_records(
    graded_df: DataFrame, label: str, assignee: Column | str | None
) -> DataFrame:
    """Convert context rows with a ``priority_level`` and ``description`` to the shared priority record schema."""
    return select_schema_columns(
        graded_df.withColumns({"priority": lit(label), "assigned_to": lit(assignee)}),
        PRIORITY_RECORD_SCHEMA,
    )


def to_distinct_priority_records(
    graded_df: DataFrame, label: str, assignee: Column | str | None
) -> DataFrame:
    """Apply `to_priority_records` and deduplicate the result."""
    return to_priority_records(graded_df, label, assignee).distinct()


def union_priorities(family_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the priority records of one or more alert families."""
    return reduce(DataFrame.unionByName, family_dfs)


def filter_deferring_wells(context: DataFrame) -> DataFrame:
    """Return wells that produced less than their lower bound, adding the lost gas volume as ``deferment``."""
    below_bound_df = context.filter("gas_production < clean_avg_lower_bound_gas")
    return below_bound_df.withColumn(
        "deferment", deferment("clean_avg_gas", "gas_production")
    )


def grade_by_quartile(
    deferring_df: DataFrame, rule: DefermentRule = DEFAULT_RULES.deferment
) -> DataFrame:
    """Assign each deferring well a priority level and description by its field-wide deferment quartile.

    Duplicate rows and wells awaiting abandonment count towards the ranking, so they must not be removed upstream.
    """
    ranked_df = rank_quantile(
        deferring_df,
        "deferment",
        run_keys(deferring_df),
        COPIES if COPIES in deferring_df.columns else None,
    )
    quantile = col("quantile")
    description = render_message(
        rule.message,
        band=band_text(quantile, rule.bands),
        gas=format_number_text("gas_production"),
        deferment=format_number_text("deferment"),
    )
    return _with_priority(ranked_df, band_level(quantile, rule.bands), description)


def deferment_alerts(
    context: DataFrame, rule: DefermentRule = DEFAULT_RULES.deferment
) -> DataFrame:
    """Build alerts for wells that under-produced yesterday. The level is null if the expected volume is missing."""
    return to_distinct_priority_records(
        grade_by_quartile(filter_deferring_wells(context), rule),
        rule.label,
        rule.assignee,
    )


def grade_work_orders(
    orders: DataFrame, rule: WorkOrderRule = DEFAULT_RULES.work_order
) -> DataFrame:
    """Use each work order's own description and priority level, even if the level is outside 1 to 5."""
    level = default_level("work_order_priority_level", rule.default_level)
    return _with_priority(orders, level, col("work_order_description"))


def work_order_alerts(
    context: DataFrame,
    orders: DataFrame,
    rule: WorkOrderRule = DEFAULT_RULES.work_order,
) -> DataFrame:
    """Build alerts for open work orders, assigned to their requesters."""
    alerts_df = _deduplicate_alerts(
        grade_work_orders(orders, rule), "apinumber", "route", "work_order_requester"
    )
    return to_distinct_priority_records(
        join_work_orders(alerts_df, context), rule.label, col("work_order_requester")
    )


def is_shut_in(rule: FloodRule = DEFAULT_RULES.flood) -> Column:
    """Return a null-safe predicate for wells that are already shut in for weather."""
    return col("choke_status_type").eqNullSafe(rule.shut_in_type)


def exclude_weather_shut_in(
    context: DataFrame, rule: FloodRule = DEFAULT_RULES.flood
) -> DataFrame:
    """Drop wells already shut in for weather, since they need no further action in a flood."""
    return context.filter(~is_shut_in(rule))


def flood_level(rule: FloodRule = DEFAULT_RULES.flood) -> Column:
    """Map ``hours_until_flood`` to a priority level."""
    return band_level(col("hours_until_flood"), rule.bands)


def flood_description(rule: FloodRule = DEFAULT_RULES.flood) -> Column:
    """Return the alert message for a forecast row, or null if ``hours_until_flood`` is unknown."""
    return render_message(
        rule.message,
        band=band_text(col("hours_until_flood"), rule.bands),
        height=format_number_text("affected_flood_height"),
        date=format_date_text("earliest_predicted_flood_date"),
    )


def build_flood_records(
    context: DataFrame, floods: DataFrame, rule: FloodRule = DEFAULT_RULES.flood
) -> DataFrame:
    """Build priority records for all forecasts that match a well in ``context``, including shut-in wells."""
    alerts_df = _deduplicate_alerts(
        _with_priority(floods, flood_level(rule), flood_description(rule)), "api"
    )
    return to_distinct_priority_records(
        join_floods(alerts_df, context), rule.label, rule.assignee
    )


def flood_alerts(
    context: DataFrame, floods: DataFrame, rule: FloodRule = DEFAULT_RULES.flood
) -> DataFrame:
    """Build alerts for wells at risk of flooding that are not yet shut in."""
    return build_flood_records(exclude_weather_shut_in(context, rule), floods, rule)


def filter_sustained_deferment(
    streaks: DataFrame,
    rule: CumulativeDefermentRule = DEFAULT_RULES.cumulative_deferment,
) -> DataFrame:
    """Return streaks that meet both the duration and volume thresholds for an alert."""
    exceeds_duration = col("consecutive_days") > rule.longer_than_days
    return streaks.filter(
        exceeds_duration & (col("cumulative_deferment") >= rule.min_volume)
    )


def cumulative_deferment_alerts(
    context: DataFrame,
    streaks: DataFrame,
    rule: CumulativeDefermentRule = DEFAULT_RULES.cumulative_deferment,
) -> DataFrame:
    """Build alerts for wells with sustained under-production."""
    graded_df = _with_priority(
        filter_sustained_deferment(streaks, rule),
        band_level(col("cumulative_deferment"), rule.bands),
        render_message(
            rule.message,
            volume=format_number_text("cumulative_deferment"),
            days=format_number_text("consecutive_days"),
        ),
    )
    return to_distinct_priority_records(
        join_streaks(graded_df, context), rule.label, rule.assignee
    )


def filter_overdue_inspections(
    ages: DataFrame, rule: InspectionRule = DEFAULT_RULES.inspection
) -> DataFrame:
    """Return wells whose last inspection is older than the inspection interval."""
    return ages.filter(col("days_since_inspection") > rule.interval_days)


def inspection_alerts(
    context: DataFrame, ages: DataFrame, rule: InspectionRule = DEFAULT_RULES.inspection
) -> DataFrame:
    """Build alerts for overdue inspections. Wells never inspected have no inspection age and get no alert."""
    graded_df = _with_priority(
        filter_overdue_inspections(ages, rule),
        band_level(col("days_since_inspection"), rule.bands),
        render_message(rule.message, days=format_number_text("days_since_inspection")),
    )
    return to_distinct_priority_records(
        join_inspections(graded_df, context), rule.label, rule.assignee
    )


def rtu_level(rule: RtuRule = DEFAULT_RULES.rtu) -> Column:
    """Map a meter's comms success rate and battery voltage to a priority level, or null if it is healthy."""
    comms = col("percent_successful_comms")
    volts = col("battery_voltage")
    return last_match(
        [
            (volts <= rule.low_volts, rule.failed_level),
            (comms <= rule.poor_comms, rule.poor_level),
            (comms <= rule.weak_comms, rule.weak_level),
            (comms <= rule.failed_comms, rule.failed_level),
        ]
    )


def drop_unprioritised(graded_df: DataFrame) -> DataFrame:
    """Drop rows with a null priority level."""
    return graded_df.filter("priority_level IS NOT NULL")


def rtu_alerts(
    context: DataFrame,
    battery: DataFrame,
    comms: DataFrame,
    rule: RtuRule = DEFAULT_RULES.rtu,
) -> DataFrame:
    """Build alerts for meters with poor comms or a low battery."""
    message_args = {
        "comms": format_number_text("percent_successful_comms"),
        "volts": format_number_text("battery_voltage"),
    }
    graded_df = _with_priority(
        merge_telemetry(battery, comms),
        rtu_level(rule),
        render_message(rule.message, **message_args),
    )
    return to_distinct_priority_records(
        join_telemetry(drop_unprioritised(graded_df), context),
        rule.label,
        rule.assignee,
    )


def _with_priority(df: DataFrame, level: Column, description: Column) -> DataFrame:
    return df.withColumns({"priority_level": level, "description": description})


def _deduplicate_alerts(graded_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate alerts before the join fans them out to every well that shares their API number."""
    return graded_df.selectExpr(
        *run_keys(graded_df), *columns, "priority_level", "description"
    ).distinct()
