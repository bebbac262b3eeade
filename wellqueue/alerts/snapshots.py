"""Build point-in-time snapshots of the raw tables as of the run time."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_add,
    datediff,
    dense_rank,
    greatest,
    least,
    row_number,
    struct,
    when,
)

from wellqueue.alerts.rules import DEFAULT_RULES, IN_PROGRESS
from wellqueue.alerts.runs import (
    RUN_DATE,
    AsOf,
    RunRange,
    explode_run_dates,
    run_keys,
    resolve_runs,
)
from wellqueue.facts.codings import CODING_ORDER
from wellqueue.facts.production import (
    LOAD_ORDER,
    WELL_DAY_KEYS,
    daily_volumes,
    get_valid_gas_loads,
    with_deferment,
)
from wellqueue.facts.telemetry import (
    BATTERY,
    COMMS,
    METER_KEYS,
    READING_ORDER,
    TelemetryFeed,
)
from wellqueue.facts.work_orders import CHANGE_ORDER
from wellqueue.functions.measures import to_measure
from wellqueue.functions.text import api10
from wellqueue.operators.latest import latest_per_key

ORDER_DETAILS = (
    "apinumber",
    "route",
    "work_order_description",
    "work_order_priority_level",
    "work_order_requester",
    "created_date",
)


def get_latest_coding(codings_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return the latest status and action per API number. An undated coding is used only if no dated one exists."""
    valid_df = codings_df.filter("apinumber IS NOT NULL")
    latest_df = resolve_runs(as_of).latest_known(
        valid_df, ["apinumber"], CODING_ORDER, "choke_status_date"
    )
    return latest_df.selectExpr(
        *run_keys(latest_df),
        "apinumber",
        *(name for name in codings_df.columns if name != "apinumber"),
    )


def get_yesterday_production(daily_gas_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return each well's gas production for the day before the run, using the latest load as of the run time."""
    runs = resolve_runs(as_of)
    loads_df = runs.on_eve(get_valid_gas_loads(daily_gas_df), "production_date")
    latest_df = latest_per_key(
        loads_df.filter(col("loaded_at") <= runs.time()),
        [*run_keys(loads_df), "corp_id"],
        LOAD_ORDER,
    )
    return latest_df.selectExpr(
        *run_keys(loads_df), "corp_id", "production_date", "gas AS gas_production"
    )


def get_open_work_orders(
    changes_df: DataFrame,
    as_of: AsOf,
    lookback_days: int = DEFAULT_RULES.work_order.lookback_days,
) -> DataFrame:
    """Return work orders in progress at run time, created on the run date or up to ``lookback_days`` before it."""
    runs = resolve_runs(as_of)
    is_recent = col("created_date").between(
        runs.first.date() - timedelta(days=lookback_days), runs.last.date()
    )
    # Any change can close an order, so keep every row, but null out non-reportable details to reduce shuffle size.
    details = when(
        is_recent & (col("work_order_status") == IN_PROGRESS), struct(*ORDER_DETAILS)
    )
    projected_df = changes_df.select(
        "work_order_id", *CHANGE_ORDER, details.alias("details")
    )
    latest_df = runs.latest_known(
        projected_df, ["work_order_id"], CHANGE_ORDER, "changed_at"
    )
    is_in_run_lookback = datediff(runs.date(), "details.created_date").between(
        0, lookback_days
    )
    return latest_df.filter(is_in_run_lookback).select(
        *run_keys(latest_df), "work_order_id", "details.*"
    )


def get_current_flood_forecast(forecasts_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return the latest forecast issued by the run time, keyed by well. Wells it omits are no longer at risk."""
    latest_issued_df = resolve_runs(as_of).latest_known(
        forecasts_df.select("issued_at"), [], ["issued_at"], "issued_at"
    )
    # latest_issued_df has one row per run, so it is small enough to broadcast.
    current_df = forecasts_df.filter("api IS NOT NULL").join(
        broadcast(latest_issued_df), "issued_at"
    )
    return current_df.select(
        *run_keys(latest_issued_df),
        "forecast_id",
        api10("api").alias("api"),
        "hours_until_flood",
        "affected_flood_height",
        "earliest_predicted_flood_date",
        "issued_at",
    ).distinct()


def compute_deferment_streaks(
    daily_gas_df: DataFrame, clean_averages_df: DataFrame, as_of: AsOf
) -> DataFrame:
    """Compute each well's consecutive deferring days ending the day before the run, and their total deferment."""
    runs = resolve_runs(as_of)
    if isinstance(as_of, RunRange):
        well_days_df = find_streak_candidates(daily_gas_df, clean_averages_df, as_of)
    else:
        well_days_df = with_deferment(
            daily_volumes(daily_gas_df.filter(col("loaded_at") <= runs.time())),
            clean_averages_df,
        )
    group_keys = [*run_keys(well_days_df), "corp_id"]
    return (
        well_days_df.withColumn("days_ago", datediff(runs.date(), "production_date"))
        .filter("defers AND days_ago > 0")
        .withColumn(
            "recency",
            row_number().over(Window.partitionBy(*group_keys).orderBy("days_ago")),
        )
        .filter("recency = days_ago")
        .groupBy(*group_keys)
        .agg(
            F.max("days_ago").alias("consecutive_days"),
            F.round(F.sum("loss"), 2).alias("cumulative_deferment"),
        )
    )


def find_streak_candidates(
    daily_gas_df: DataFrame, clean_averages_df: DataFrame, runs: RunRange
) -> DataFrame:
    """Return the deferring days as of each run, limited to those that could be part of that run's streak.

    Uses gaps-and-islands to group consecutive days that deferred in any load. A streak cannot extend past its
    island, so each day is exploded only for runs up to the day after the island ends, rather than for every run.
    """
    loads_df = runs.in_force(
        get_valid_gas_loads(daily_gas_df), WELL_DAY_KEYS, LOAD_ORDER, "loaded_at"
    )
    island_key = col("production_date") - dense_rank().over(
        Window.partitionBy("corp_id").orderBy("production_date")
    )
    island_end = F.max("production_date").over(Window.partitionBy("corp_id", "spell"))
    return explode_run_dates(
        with_deferment(loads_df, clean_averages_df)
        .filter("defers")
        .withColumn("spell", island_key)
        .withColumn("until", least("until", date_add(island_end, 1)))
        .withColumn(RUN_DATE, greatest(RUN_DATE, date_add("production_date", 1)))
    )


def compute_inspection_age(inspections_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Compute the days since each API number's last inspection. Future dates are ignored as data entry errors."""
    runs = resolve_runs(as_of)
    dates_df = inspections_df.selectExpr(
        "apinumber", "inspection_date AS last_inspection_date"
    )
    dates_df = dates_df.filter(
        "apinumber IS NOT NULL AND last_inspection_date IS NOT NULL"
    )
    latest_df = runs.latest_known(
        dates_df, ["apinumber"], ["last_inspection_date"], "last_inspection_date"
    )
    return latest_df.withColumn(
        "days_since_inspection", datediff(runs.date(), "last_inspection_date")
    )


def get_latest_battery(readings_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return each meter's latest battery voltage, regardless of age. Non-numeric readings become null."""
    return _get_latest_reading(readings_df, BATTERY, as_of)


def get_latest_comms(readings_df: DataFrame, as_of: AsOf) -> DataFrame:
    """Return each meter's latest comms success rate, regardless of age. Non-numeric readings become null."""
    return _get_latest_reading(readings_df, COMMS, as_of)


def _get_latest_reading(
    readings_df: DataFrame, feed: TelemetryFeed, as_of: AsOf
) -> DataFrame:
    valid_df = readings_df.filter("corp_id IS NOT NULL")
    latest_df = resolve_runs(as_of).latest_known(
        valid_df, METER_KEYS, READING_ORDER, "reading_ts", "received_at"
    )
    return latest_df.select(
        *run_keys(latest_df),
        *METER_KEYS,
        col("reading_ts").alias(f"{feed.name}_ts"),
        to_measure(col(feed.column)).alias(feed.column),
    )
