"""Forecast each well's gas a week ahead.

The forecast is a weighted blend of a well's current and usual rates. The weight is fitted across the whole
field, for each well condition and forecast horizon, by backtesting on all weeks before the last known day
and selecting the weight with the lowest mean absolute error.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    date_add,
    datediff,
    element_at,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    last,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wellqueue.functions.ladders import first_match
from wellqueue.scratch import materialize

HORIZON_DAYS = 7
# Each day's offset from the last day of its week, in chronological order.
WEEK_DAY_OFFSETS = range(HORIZON_DAYS - 1, -1, -1)
# A well's usual rate is this quantile of its gas on flowing days in the trailing weeks.
USUAL_WEEKS, USUAL_QUANTILE = 4, 0.6
BLEND_WEIGHTS = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]

# Thresholds for classifying a day as low or as a spike, as multiples of the usual rate.
LOW, SPIKE = 0.8, 1.3


def gas_week_forecast(volumes: DataFrame, last_known_day: date) -> DataFrame:
    """Return seven days of ``predicted_gas`` per well, with its historical mean as a baseline and its actual gas.

    Predictions use no data from after ``last_known_day``.
    """
    examples = _build_forecast_examples(
        materialize(_build_weekly_snapshots(volumes, last_known_day))
    )
    prediction = expr("greatest(mixture * current + (1 - mixture) * usual, 0D)")
    best_weights = (
        examples.filter("weeks_back > 0 AND actual_gas IS NOT NULL")
        .withColumn("mixture", explode(lit(BLEND_WEIGHTS)))
        .groupBy("condition", "days_ahead", "mixture")
        .agg(F.round(avg(F.abs(prediction - col("actual_gas"))), 6).alias("error"))
        .groupBy("condition", "days_ahead")
        .agg(F.min(struct("error", "mixture"))["mixture"].alias("mixture"))
    )
    # Safe to broadcast: best_weights has at most one row per condition and horizon.
    upcoming = examples.filter("weeks_back = 0").join(
        broadcast(best_weights), ["condition", "days_ahead"], "left"
    )
    return upcoming.fillna(0.0, ["mixture"]).select(
        "corp_id",
        date_add(lit(last_known_day), "days_ahead").alias("production_date"),
        prediction.alias("predicted_gas"),
        "baseline_gas",
        "actual_gas",
    )


def _build_weekly_snapshots(volumes: DataFrame, last_known_day: date) -> DataFrame:
    """Snapshot each well as of the last known day and the end of each earlier week, with the next week's actuals."""
    days_back = datediff(lit(last_known_day), "production_date")
    daily = volumes.filter(col("gas").isNotNull() & (days_back >= -HORIZON_DAYS))
    week_index = floor(days_back / HORIZON_DAYS)
    # Also assign each well's first row to week 0, so the last known week exists even if the well reported nothing then.
    is_first = (
        row_number().over(Window.partitionBy("corp_id").orderBy("production_date")) == 1
    )
    with_weeks = daily.withColumn(
        "weeks", array_compact(array(week_index, when(is_first, 0)))
    )
    day_offset = days_back - col("weeks_back") * HORIZON_DAYS
    gas_by_day = (
        F.max(when(day_offset == offset, col("gas"))) for offset in WEEK_DAY_OFFSETS
    )
    weekly = (
        with_weeks.withColumn("weeks_back", explode("weeks"))
        .groupBy("corp_id", "weeks_back")
        .agg(array(*gas_by_day).alias("week"))
        .withColumn("known", array_compact("week"))
    )
    well_window = Window.partitionBy("corp_id").orderBy(-col("weeks_back"))
    week_sum = aggregate("known", lit(0.0), lambda acc, gas: acc + gas)
    recent_gas = flatten(
        collect_list("known").over(well_window.rangeBetween(1 - USUAL_WEEKS, 0))
    )
    snapshots = weekly.select(
        "corp_id",
        "weeks_back",
        try_divide(
            F.sum(week_sum).over(well_window), F.sum(size("known")).over(well_window)
        ).alias("baseline_gas"),
        sort_array(F.filter(recent_gas, lambda gas: gas > 0)).alias("flowing"),
        last(try_element_at("known", lit(-1)), ignorenulls=True)
        .over(well_window)
        .alias("current"),
        array_max(F.slice("week", -2, 2)).alias("two_day_high"),
        array_max("week").alias("week_high"),
        first("week").over(well_window.rangeBetween(1, 1)).alias("following"),
    )
    valid_snapshots = snapshots.filter("weeks_back >= 0 AND baseline_gas IS NOT NULL")
    return valid_snapshots.withColumn(
        "usual", _quantile(col("flowing"), USUAL_QUANTILE)
    ).drop("flowing")


def _quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the linearly interpolated quantile of a sorted array, or null if the array is empty."""
    position = (size(sorted_values) - 1) * quantile
    lower, upper = (
        get(sorted_values, index.cast("int"))
        for index in (floor(position), ceil(position))
    )
    return lower + (upper - lower) * (position - floor(position))


def _build_forecast_examples(snapshots: DataFrame) -> DataFrame:
    usual, current = col("usual"), col("current")
    state = first_match(
        [
            (current <= 0, "stopped"),
            (current < LOW * usual, "low"),
            (current > SPIKE * usual, "spike"),
        ]
    )
    duration = first_match(
        [
            (col("week_high") < LOW * usual, "a week"),
            (col("two_day_high") < LOW * usual, "days"),
        ]
    )
    return (
        snapshots.withColumn("usual", coalesce(usual, current))
        .withColumn("condition", concat_ws(" for ", state, duration))
        .withColumn("days_ahead", explode(expr(f"sequence(1, {HORIZON_DAYS})")))
        .withColumn("actual_gas", element_at("following", col("days_ahead")))
    )
