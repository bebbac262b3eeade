"""Approximate reports built on bounded-size sketches, for cases where an exact result is not worth the cost."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from wellqueue.alerts.rules import DEFAULT_RULES, DefermentRule, RtuRule
from wellqueue.facts.production import WELL_DAY_KEYS
from wellqueue.facts.telemetry import (
    BATTERY,
    COMMS,
    METER_KEYS,
    parse_numeric_readings,
    deduplicate_readings,
)
from wellqueue.facts.wells import with_area
from wellqueue.functions.ladders import first_match
from wellqueue.functions.times import day_of
from wellqueue.operators.hot_keys import HotKeys
from wellqueue.scratch import materialize

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2 ** 14 registers take 8 KiB and give distinct counts a standard error of 0.8%.
SKETCH_LOG_SIZE = 14


def approx_deferment_levels(
    history: DataFrame, rule: DefermentRule = DEFAULT_RULES.deferment
) -> DataFrame:
    """Assign each deferring well-day a priority level from that day's approximate loss quartiles, without ranking."""
    losses = materialize(history.filter("defers").select(*WELL_DAY_KEYS, "loss"))
    # This key orders by descending loss with nulls last, matching the exact ranking.
    sort_key = coalesce(-col("loss"), lit(sys.float_info.max))
    *bounded_bands, last_band = rule.bands
    cutoffs = losses.groupBy("production_date").agg(
        percentile_approx(
            sort_key, [band.below for band in bounded_bands], QUANTILE_ACCURACY
        ).alias("cuts")
    )
    level = first_match(
        (sort_key < col("cuts")[index], band.level)
        for index, band in enumerate(bounded_bands)
    )
    # Safe to broadcast: cutoffs has one row per calendar day.
    return losses.join(broadcast(cutoffs), "production_date").select(
        *losses.columns,
        level.when(col("loss").isNotNull(), last_band.level).alias("priority_level")
    )


def approx_voltage_percentiles(battery: DataFrame, wells: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of battery voltage by area and day."""
    percentiles = percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (
        with_area(deduplicate_readings(battery, BATTERY), wells)
        .groupBy("area", day_of("reading_ts").alias("reading_date"))
        .agg(count("*").alias("readings"), percentiles.alias("p"))
        .selectExpr(
            "area",
            "reading_date",
            "readings",
            "p[0] AS p05",
            "p[1] AS p50",
            "p[2] AS p95",
        )
    )


def troubled_well_sketches(
    battery: DataFrame,
    comms: DataFrame,
    wells: DataFrame,
    rule: RtuRule = DEFAULT_RULES.rtu,
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the wells with a low battery or poor comms for each area and day."""
    low_battery = parse_numeric_readings(battery, BATTERY).filter(
        col("value") <= rule.low_volts
    )
    poor_comms = parse_numeric_readings(comms, COMMS).filter(
        col("value") <= rule.poor_comms
    )
    unhealthy_wells = (
        low_battery.union(poor_comms)
        .select("corp_id", day_of("reading_ts").alias("reading_date"))
        .distinct()
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("corp_id"), SKETCH_LOG_SIZE)
    return (
        with_area(unhealthy_wells, wells)
        .groupBy("area", "reading_date")
        .agg(sketch.alias("sketch"))
    )


def approx_troubled_wells(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct well counts per area, using only `troubled_well_sketches` output."""
    daily_estimate = when(col("days_later") == 0, hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_later", explode(expr("sequence(0, 6)")))
        .groupBy("area", date_add("reading_date", "days_later").alias("reading_date"))
        .agg(
            F.max(daily_estimate).alias("wells_that_day"),
            greatest(
                F.max(daily_estimate), hll_sketch_estimate(hll_union_agg("sketch"))
            ).alias("wells_last_7_days"),
        )
        .filter("wells_that_day IS NOT NULL")
    )


def approx_chattering_meters(comms: DataFrame, min_percent: float = 1) -> DataFrame:
    """Find heavy-hitter meters that send at least ``min_percent`` of all comms rows.

    The first pass finds candidates using a fixed number of counters; the second counts rows for those candidates only.
    """
    readings = comms.filter("corp_id IS NOT NULL")
    candidates = HotKeys.with_share(readings, METER_KEYS, min_percent / 100)
    return (
        readings.filter(candidates.is_hot)
        .groupBy(*METER_KEYS)
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", lit(candidates.total_rows).cast("long"))
        .filter(col("estimated_rows") * 100 >= col("total_rows") * min_percent)
    )
