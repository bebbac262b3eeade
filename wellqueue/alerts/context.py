"""Build the well context shared by all alert rules and join it to each rule's source.

Context joins are inner equi-joins, so rows with null join keys are dropped. Both sides scale with the
number of wells, so Spark chooses between broadcast and shuffle joins based on size statistics.
"""

from pyspark.sql import DataFrame

from wellqueue.alerts.runs import run_keys
from wellqueue.facts.telemetry import METER_KEYS
from wellqueue.functions.text import api10
from wellqueue.operators.copies import count_copies
from wellqueue.operators.joins import join_null_safe

COPIES = "copies"

CONTEXT_COLUMNS = (
    "well_name",
    "corp_id",
    "facility_id",
    "area",
    "route",
    "latitude",
    "longitude",
    "api",
    "choke_status_created_by",
    "choke_status_date",
    "choke_status_type",
    "choke_status_action",
    "choke_status_comments",
    "gas_production",
    "clean_avg_gas",
    "clean_avg_lower_bound_gas",
)


def build_well_context(
    registry: DataFrame, coding: DataFrame, production: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Join each registered well to its latest coding, yesterday's gas production and production baseline.

    Wells missing any of the three are dropped and raise no alerts. Duplicate registry and baseline
    rows fan out in the join.
    """
    joined = _join_sources(registry, coding, production, baselines)
    return joined.selectExpr(*run_keys(coding), *CONTEXT_COLUMNS)


def build_counted_context(
    registry: DataFrame, coding: DataFrame, production: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Build the well context with duplicates counted in ``copies`` to avoid join fan-out.

    Every rule produces the same alerts as with `build_well_context`, but duplicates do not increase the row count.
    """
    joined = _join_sources(
        count_copies(registry, "listings"),
        coding,
        production,
        count_copies(baselines, "averages"),
    )
    return joined.selectExpr(
        *run_keys(coding), *CONTEXT_COLUMNS, f"listings * averages AS {COPIES}"
    )


def _join_sources(
    registry: DataFrame, coding: DataFrame, production: DataFrame, baselines: DataFrame
) -> DataFrame:
    # Join the run-independent tables first, before each well fans out to one row per run.
    return (
        registry.withColumn("api", api10("api"))
        .join(baselines, "corp_id")
        .join(coding.withColumnRenamed("apinumber", "api"), "api")
        .join(production, [*run_keys(coding), "corp_id"])
    )


def join_work_orders(orders: DataFrame, context: DataFrame) -> DataFrame:
    """Join work orders to the well context, keeping the route from the work order."""
    return _join_context(
        orders.withColumnRenamed("apinumber", "api"), context.drop("route"), "api"
    )


def join_floods(floods: DataFrame, context: DataFrame) -> DataFrame:
    """Join flood forecasts to the well context, using the registry's well name instead of the flood model's."""
    return _join_context(
        floods.drop("well_name").withColumn("api", api10("api")), context, "api"
    )


def join_streaks(streaks: DataFrame, context: DataFrame) -> DataFrame:
    """Join deferment streaks to the well context."""
    return _join_context(streaks, context, "corp_id")


def join_inspections(inspection_ages: DataFrame, context: DataFrame) -> DataFrame:
    """Join inspection ages to the well context."""
    return _join_context(
        inspection_ages.withColumnRenamed("apinumber", "api"), context, "api"
    )


def merge_telemetry(battery: DataFrame, comms: DataFrame) -> DataFrame:
    """Combine each meter's battery and comms readings with a null-safe full outer join."""
    return join_null_safe(battery, comms, [*run_keys(battery), *METER_KEYS], "full")


def join_telemetry(telemetry: DataFrame, context: DataFrame) -> DataFrame:
    """Join meter readings to the well context."""
    return _join_context(telemetry, context, "corp_id")


def _join_context(source: DataFrame, context: DataFrame, join_key: str) -> DataFrame:
    return source.join(context, [*run_keys(context), join_key])
