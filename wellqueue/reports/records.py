"""Data quality reports on records that misdirect or suppress alerts and need correcting at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, signum, struct, when

from wellqueue.alerts.families import is_shut_in
from wellqueue.alerts.routing import is_abandoned
from wellqueue.alerts.rules import PRODUCING
from wellqueue.facts.telemetry import METER_KEYS, union_feeds
from wellqueue.facts.work_orders import CHANGE_ORDER
from wellqueue.functions.geo import distance_m, position
from wellqueue.functions.ladders import first_match
from wellqueue.functions.times import hours_between
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.operators.latest import earliest_per_key, latest_per_key
from wellqueue.operators.ranking import cumulative_counts, exact_percentile

COORDINATE_COLUMNS = ["latitude", "longitude"]

# An unexpected sign that moves a well less than this may be valid if the field spans the equator or the date line.
SIGN_FLIP_THRESHOLD_M = 1_000_000

# Status type prefixes that indicate a well should not be flowing.
NOT_FLOWING_PATTERN = "^(Down|Shut In)"


def status_conflicts(context: DataFrame) -> DataFrame:
    """Find wells whose coded status contradicts yesterday's gas, and flag whether that status suppresses alerts."""
    status = col("choke_status_type")
    gas = col("gas_production")
    flows_normally = (gas > 0) & (gas >= col("clean_avg_lower_bound_gas"))
    conflict = first_match(
        [
            ((status == PRODUCING) & (gas <= 0), "stopped_but_coded_producing"),
            (
                status.rlike(NOT_FLOWING_PATTERN) & flows_normally,
                "flowing_but_coded_down",
            ),
        ]
    )
    classified = context.select(
        "corp_id",
        "api",
        conflict.alias("conflict"),
        status,
        "choke_status_date",
        gas,
        (is_shut_in() | is_abandoned()).alias("withholds_alerts"),
    )
    return classified.filter("conflict IS NOT NULL").distinct()


def misplaced_wells(wells: DataFrame, max_distance_m: int = 100_000) -> DataFrame:
    """Find registry coordinates that are missing, sign-flipped or far from their route, which disrupt route planning.

    The expected sign of each coordinate is the majority sign across the field. A route's centre is the median of each
    coordinate after sign correction; a route needs at least three positions to identify an outlier.
    """
    registry = (
        wells.filter("corp_id IS NOT NULL")
        .select("corp_id", "route", "latitude", "longitude")
        .distinct()
    )
    signs = (
        registry.filter(position().isNotNull())
        .agg(*(signum(F.sum(signum(axis))) for axis in COORDINATE_COLUMNS))
        .first()
    )
    signed_coords = [
        (F.abs(axis) * sign if sign else col(axis)).alias(axis)
        for axis, sign in zip(COORDINATE_COLUMNS, signs, strict=True)
    ]
    has_wrong_sign = (
        distance_m(position(), struct(*signed_coords)) > SIGN_FLIP_THRESHOLD_M
    )
    corrected = registry.withColumn(
        "place", when(has_wrong_sign, struct(*signed_coords)).otherwise(position())
    )
    positions = corrected.filter("place IS NOT NULL").select("route", "place.*")
    coordinates = positions.unpivot("route", COORDINATE_COLUMNS, "axis", "degrees")
    counts = coordinates.groupBy("route", "axis", "degrees").agg(
        count("*").alias("ties")
    )
    route_medians = (
        cumulative_counts(counts, "degrees", ["route", "axis"])
        .groupBy("route", "population")
        .pivot("axis", COORDINATE_COLUMNS)
        .agg(exact_percentile("degrees", 50))
        .select("route", "population", position().alias("middle"))
    )
    is_outlier = (col("distance_m") > max_distance_m) & (col("population") > 2)
    problem = first_match(
        [
            (position().isNull(), "no_position"),
            (has_wrong_sign, "wrong_sign"),
            (is_outlier, "far_from_route"),
        ]
    )
    distances = skew_safe_lookup(registry, route_medians, ["route"]).withColumn(
        "distance_m", distance_m(position(), col("middle"))
    )
    return distances.select(
        *registry.columns, problem.alias("problem"), "distance_m"
    ).filter("problem IS NOT NULL")


def duplicate_work_orders(changes: DataFrame) -> DataFrame:
    """Find work orders with the same well, creation date and description as an earlier one."""
    dedup_keys = ["apinumber", "created_date", "work_order_description"]
    first_changes = earliest_per_key(
        changes.select("work_order_id", *CHANGE_ORDER, *dedup_keys),
        ["work_order_id"],
        CHANGE_ORDER,
    )
    orders = first_changes.dropna(subset=dedup_keys).drop("change_id")
    originals = earliest_per_key(
        orders, dedup_keys, ["changed_at", "work_order_id"]
    ).withColumnsRenamed({"work_order_id": "original_id", "changed_at": "original_at"})
    duplicates = orders.join(originals, dedup_keys).filter(
        "work_order_id != original_id"
    )
    delay = hours_between(col("original_at"), col("changed_at"))
    return duplicates.select(
        "work_order_id", "original_id", *dedup_keys, delay.alias("hours_later")
    )


def meter_clock_faults(
    battery: DataFrame,
    comms: DataFrame,
    max_ahead_hours: float = 1,
    max_behind_hours: float = 24 * 30,
) -> DataFrame:
    """Find meters whose last received reading is dated in the future or far past, so the job reads a stale value."""
    readings = (
        union_feeds(battery, comms).filter("corp_id IS NOT NULL").drop("raw_value")
    )
    offset = hours_between(col("received_at"), col("reading_ts"))
    fault = first_match(
        [(offset > max_ahead_hours, "ahead"), (offset < -max_behind_hours, "reset")]
    )
    last_received = latest_per_key(
        readings, ["feed", *METER_KEYS], ["received_at", "reading_id"]
    )
    classified = last_received.select(
        "feed",
        *METER_KEYS,
        "received_at",
        offset.alias("offset_hours"),
        fault.alias("fault"),
    )
    return classified.filter("fault IS NOT NULL")
