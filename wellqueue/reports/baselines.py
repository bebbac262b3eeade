"""Gas baselines computed from each well's history. ``volumes`` comes from `facts.production.daily_volumes`."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    datediff,
    explode,
    expr,
    greatest,
    lead,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from wellqueue.alerts.rules import PRODUCING
from wellqueue.facts.codings import with_effective_status
from wellqueue.facts.production import WELL_DAY_KEYS
from wellqueue.operators.calendar_windows import with_trailing_moments


def rolling_clean_average(
    volumes: DataFrame,
    wells: DataFrame,
    codings: DataFrame,
    window_days: int = 365,
    num_stddevs: float = 2,
    well_days: int | None = None,
) -> DataFrame:
    """Return each well-day's trailing mean and lower bound over prior days with positive gas and a producing status.

    See `with_effective_status` for ``well_days``.
    """
    clean_gas = when(
        (col("gas") > 0) & (col("choke_status_type") == PRODUCING), col("gas")
    )
    history = with_effective_status(volumes, wells, codings, well_days).select(
        *WELL_DAY_KEYS, clean_gas.alias("clean_gas")
    )
    return with_trailing_moments(
        history, ["corp_id"], "production_date", col("clean_gas"), window_days
    ).select(
        *WELL_DAY_KEYS,
        col("count").alias("clean_days"),
        col("mean").alias("average_gas"),
        (col("mean") - num_stddevs * col("deviation")).alias("lower_bound"),
    )


def production_gap_fill(volumes: DataFrame) -> DataFrame:
    """Return one row per day from each well's first reading to its last, filling gaps by linear interpolation."""
    well_window = Window.partitionBy("corp_id").orderBy("production_date")
    days_to_next = coalesce(
        datediff(lead("production_date").over(well_window), "production_date"), lit(1)
    )
    return (
        volumes.filter("gas IS NOT NULL")
        .withColumns({"span": days_to_next, "next_gas": lead("gas").over(well_window)})
        .withColumn("step", explode(expr("sequence(0, span - 1)")))
        .selectExpr(
            "corp_id",
            "date_add(production_date, step) AS production_date",
            "if(step = 0, gas, gas + (next_gas - gas) * step / span) AS gas",
            "if(step = 0, 0, span - 1) AS gap_days",
        )
    )


def clipped_clean_average(volumes: DataFrame, num_stddevs: float = 3) -> DataFrame:
    """Return each well's mean gas after iterative sigma clipping has removed all outlier days.

    A well has at most one value per calendar day, so its history is small enough to clip as one array. This takes
    a single shuffle, whereas a loop of Spark jobs would need one per iteration until the last well converges.
    """
    if num_stddevs < 1:
        raise ValueError("a limit under one deviation could discard every day")

    def remove_outliers(state: Column, _: Column) -> Column:
        inliers = F.filter(
            state["kept"], lambda gas: F.abs(gas - state["mean"]) <= state["tolerance"]
        )
        next_state = _evaluate_once(
            inliers,
            lambda values: _build_clipping_state(
                values, state["passes"] + 1, num_stddevs
            ),
        )
        return when(state["has_outliers"], next_state).otherwise(state)

    gas_by_well = (
        volumes.filter("gas > 0")
        .groupBy("corp_id")
        .agg(sort_array(collect_list("gas")).alias("days"))
    )
    # Each iteration removes at least one value until convergence, so one iteration per array element is enough.
    clipped = gas_by_well.withColumn(
        "final",
        aggregate(
            "days",
            _build_clipping_state(col("days"), lit(0), num_stddevs),
            remove_outliers,
        ),
    )
    return clipped.selectExpr(
        "corp_id",
        "bigint(size(final.kept)) AS days_kept",
        "bigint(size(days) - size(final.kept)) AS days_discarded",
        "final.passes AS rounds",
        "final.mean AS average_gas",
        "array_min(final.kept) AS lowest_kept_gas",
    )


def _build_clipping_state(
    values: Column, iterations: Column, num_stddevs: float
) -> Column:
    """Build the sigma clipping state struct for one well."""

    def build_from_mean(mean: Column) -> Column:
        def build_struct(sum_squares: Column) -> Column:
            tolerance = num_stddevs * sqrt(try_divide(sum_squares, size(values) - 1))
            max_deviation = greatest(array_max(values) - mean, mean - array_min(values))
            return struct(
                values.alias("kept"),
                iterations.alias("passes"),
                mean.alias("mean"),
                tolerance.alias("tolerance"),
                (max_deviation > tolerance).alias("has_outliers"),
            )

        return aggregate(
            values,
            lit(0.0),
            lambda acc, gas: acc + (gas - mean) * (gas - mean),
            build_struct,
        )

    return _evaluate_once(
        aggregate(values, lit(0.0), lambda acc, gas: acc + gas) / size(values),
        build_from_mean,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return transform(array(value), func)[0]
