"""Flood reports: gas at risk, affected zones and forecast accuracy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from wellqueue.alerts.families import flood_level
from wellqueue.alerts.rules import DEFAULT_RULES, FloodRule
from wellqueue.facts.floods import with_nearest_shut_ins
from wellqueue.functions.geo import position
from wellqueue.functions.measures import total
from wellqueue.functions.text import api10
from wellqueue.functions.times import SECONDS_PER_HOUR, day_of, epoch_seconds
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.operators.proximity import with_cluster
from wellqueue.scratch import materialize


def flood_gas_at_risk(
    flood_alerts: DataFrame, rule: FloodRule = DEFAULT_RULES.flood
) -> DataFrame:
    """Aggregate wells and daily gas at risk by area and priority level, assuming every alert ends in a shut-in."""
    at_risk_wells = (
        flood_alerts.filter("priority_level IS NOT NULL")
        .groupBy("area", "corp_id")
        .agg(
            F.min("priority_level").alias("own_level"),
            greatest(F.max("gas_production"), lit(0.0)).alias("gas"),
        )
    )
    at_level = expr("own_level = priority_level")
    up_to_level = expr("own_level <= priority_level")
    return (
        at_risk_wells.withColumn(
            "priority_level", explode(lit([band.level for band in rule.bands]))
        )
        .groupBy("area", "priority_level")
        .agg(
            count_if(at_level).alias("well_count"),
            total(when(at_level, col("gas"))).alias("gas_at_risk"),
            count_if(up_to_level).alias("cumulative_wells"),
            total(when(up_to_level, col("gas"))).alias("cumulative_gas"),
        )
    )


def flood_forecast_verification(
    forecasts: DataFrame, codings: DataFrame, tolerance_hours: float = 48
) -> DataFrame:
    """Count forecasts with a weather shut-in within tolerance, and their mean timing error, by issue date and level."""
    predicted_time = (
        epoch_seconds("issued_at") + col("hours_until_flood") * SECONDS_PER_HOUR
    )
    nearest_gap_hours = (
        expr("least(seconds - previous_shut_in, following_shut_in - seconds)")
        / SECONDS_PER_HOUR
    )
    error = when(nearest_gap_hours <= tolerance_hours, nearest_gap_hours)
    return (
        with_nearest_shut_ins(forecasts, codings, predicted_time)
        .groupBy(
            day_of("issued_at").alias("issue_date"),
            flood_level().alias("priority_level"),
        )
        .agg(
            count("*").alias("forecasts"),
            count(error).alias("confirmed"),
            avg(error).alias("mean_error_hours"),
        )
    )


def threatened_wells(wells: DataFrame, floods: DataFrame) -> DataFrame:
    """Return the ``id``, ``position`` and minimum ``hours`` until flooding for each well in the current forecast."""
    earliest_floods = floods.groupBy("api").agg(
        F.min("hours_until_flood").alias("hours"), count("*").alias("forecasts")
    )
    well_positions = wells.select(
        col("corp_id").alias("id"),
        api10("api").alias("api"),
        position().alias("position"),
    )
    return (
        skew_safe_lookup(
            well_positions.filter("id IS NOT NULL AND position IS NOT NULL"),
            earliest_floods,
            ["api"],
        )
        .filter("forecasts IS NOT NULL")
        .groupBy("id")
        .agg(F.min("position").alias("position"), F.min("hours").alias("hours"))
    )


def flood_zones(wells: DataFrame, floods: DataFrame, radius_m: int = 2000) -> DataFrame:
    """Cluster the wells in the current forecast into zones by linking wells within ``radius_m`` of each other."""
    clustered = with_cluster(materialize(threatened_wells(wells, floods)), radius_m)
    zones = clustered.groupBy("cluster").agg(
        F.min("id").alias("zone_id"),
        count("*").alias("zone_wells"),
        F.min("hours").alias("zone_hours"),
    )
    return skew_safe_lookup(clustered, zones, ["cluster"]).selectExpr(
        "id AS corp_id", "zone_id", "zone_wells", "zone_hours"
    )
