"""Work order reports: cycle times, daily backlog and gas uplift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    trunc,
    when,
)

from wellqueue.alerts.rules import (
    CLOSED,
    DEFAULT_RULES,
    IN_PROGRESS,
    UNFINISHED_STATUSES,
)
from wellqueue.facts.production import WELL_DAY_KEYS
from wellqueue.facts.wells import get_well_api_mapping
from wellqueue.facts.work_orders import CHANGE_ORDER, get_latest_order_states
from wellqueue.functions.ladders import default_level
from wellqueue.functions.times import day_of, hours_between
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.operators.latest import latest_per_key
from wellqueue.operators.ranking import cumulative_counts, exact_percentile
from wellqueue.scratch import materialize


def work_order_cycle_times(changes: DataFrame) -> DataFrame:
    """Summarise the hours from opening to first closure, by opening month and latest priority level."""
    status = col("work_order_status")
    changed_at = col("changed_at")
    orders = get_latest_order_states(
        changes,
        ["work_order_priority_level", "work_order_status"],
        F.min(changed_at).alias("opened"),
        F.min(when(status == CLOSED, changed_at)).alias("closed"),
        F.max(when(status == IN_PROGRESS, changed_at)).alias("last_started"),
    )
    group_keys = ["month_start", "priority_level"]
    durations = orders.groupBy(
        trunc(day_of("opened"), "month").alias("month_start"),
        default_level("work_order_priority_level").alias("priority_level"),
        hours_between(col("opened"), col("closed")).alias("hours"),
    ).agg(
        count("*").alias("orders"),
        count("closed").alias("ties"),
        count_if(expr("last_started > closed")).alias("reopened"),
    )
    return (
        cumulative_counts(durations, "hours", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("ties").alias("closed_count"),
            F.sum("reopened").alias("reopened_count"),
            expr("try_divide(sum(hours * ties), sum(ties)) AS mean_hours"),
            exact_percentile("hours", 50).alias("median_hours"),
            exact_percentile("hours", 90).alias("p90_hours"),
        )
    )


def work_order_backlog(
    changes: DataFrame, lookback_days: int = DEFAULT_RULES.work_order.lookback_days
) -> DataFrame:
    """Count unfinished orders per route and day, including those in progress but too old to raise an alert.

    To avoid exploding orders into daily rows, each state emits a delta of +1 when it starts and -1 when it ends.
    The backlog is the running sum of each route's net daily deltas.
    """
    since = day_of("changed_at").alias("since")
    change_log = changes.select(
        "work_order_id",
        since,
        *CHANGE_ORDER,
        "route",
        "work_order_status",
        "created_date",
    )
    states = latest_per_key(
        change_log, ["work_order_id", "since"], CHANGE_ORDER
    ).withColumn(
        "until",
        lead("since").over(Window.partitionBy("work_order_id").orderBy("since")),
    )
    in_progress = col("work_order_status") == IN_PROGRESS
    age_out_date = date_add("created_date", lookback_days + 1)
    metric_start_dates = {
        "unfinished": col("since"),
        "in_progress": when(in_progress, col("since")),
        "aged_out": when(
            in_progress & age_out_date.isNotNull(), greatest("since", age_out_date)
        ),
    }
    daily_deltas = (
        states.filter(col("work_order_status").isin(*UNFINISHED_STATUSES))
        .withColumns(metric_start_dates)
        .unpivot(["route", "until"], list(metric_start_dates), "measure", "start")
        .filter("start IS NOT NULL AND (until IS NULL OR start < until)")
        .selectExpr("route", "measure", "stack(2, start, 1, until, -1) AS (day, step)")
        .filter("day IS NOT NULL")
        .groupBy("route", "day")
        .agg(
            *(
                expr(f"sum(if(measure = '{name}', step, 0)) AS {name}")
                for name in metric_start_dates
            )
        )
    )
    route_window = Window.partitionBy("route").orderBy("day")
    running_totals = {
        name: F.sum(name).over(route_window) for name in metric_start_dates
    }
    backlog = daily_deltas.withColumns(
        {**running_totals, "next_day": lead("day").over(route_window)}
    )
    last_day = changes.agg(F.max("changed_at").cast("date")).scalar()
    return (
        backlog.filter("unfinished > 0")
        .withColumn("through", least(date_sub("next_day", 1), last_day))
        .filter("day <= through")
        .select(
            "route",
            explode(sequence("day", "through")).alias("backlog_date"),
            *metric_start_dates,
        )
    )


def work_order_gas_uplift(
    changes: DataFrame, wells: DataFrame, volumes: DataFrame, days: int = 7
) -> DataFrame:
    """For each closed order, compute the well's mean gas over the ``days`` before and after the closing date."""
    closed_orders = materialize(
        get_latest_order_states(changes, ["apinumber", "work_order_status"])
        .filter(col("work_order_status") == CLOSED)
        .join(get_well_api_mapping(wells), "apinumber")
        .select("work_order_id", "corp_id", day_of("changed_at").alias("closed_date"))
    )
    # Orders with the same well and closing date share their statistics, so compute them once per key.
    closure_keys = ["corp_id", "closed_date"]
    window_dates = sequence(
        date_sub("closed_date", days), date_add("closed_date", days)
    )
    gas_before, gas_after = (
        expr(f"if(production_date {op} closed_date, gas, NULL)") for op in "<>"
    )
    gas_stats = (
        closed_orders.select(*closure_keys)
        .distinct()
        .withColumn("production_date", explode(window_dates))
        .join(volumes, WELL_DAY_KEYS, "left")
        .groupBy(*closure_keys)
        .agg(
            count(gas_before).alias("days_before"),
            avg(gas_before).alias("mean_before"),
            count(gas_after).alias("days_after"),
            avg(gas_after).alias("mean_after"),
        )
    )
    return skew_safe_lookup(closed_orders, gas_stats, closure_keys).select(
        "work_order_id", *gas_stats.columns
    )
