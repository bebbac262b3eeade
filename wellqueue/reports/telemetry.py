"""Reports on remote terminal unit (RTU) health over time, complementing the daily rule's single-reading check."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from wellqueue.alerts.rules import DEFAULT_RULES, RtuRule
from wellqueue.facts.telemetry import (
    BATTERY,
    COMMS,
    METER_KEYS,
    READING_ORDER,
    union_feeds,
    parse_numeric_readings,
    deduplicate_readings,
)
from wellqueue.facts.wells import get_well_groups
from wellqueue.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    interval_lit,
    epoch_hour,
    epoch_hour_to_timestamp,
    hours_between,
    timestamp_lit,
    seconds_between,
)
from wellqueue.operators.calendar_windows import consecutive_run_id
from wellqueue.operators.hot_keys import HotKeys
from wellqueue.operators.ranking import cumulative_counts, exact_percentile
from wellqueue.operators.timelines import with_neighbours
from wellqueue.scratch import materialize
from wellqueue.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, build_schema
from wellqueue.sources.stored import StoredTable

DAILY_HEALTH_SCHEMA = build_schema(
    corp_id=TEXT,
    meter=TEXT,
    reading_date=DATE,
    battery_count=LONG,
    min_voltage=DOUBLE,
    mean_voltage=DOUBLE,
    comms_count=LONG,
    mean_comms=DOUBLE,
    poor_hours=INT,
)


def telemetry_arrival_delay(
    battery: DataFrame, comms: DataFrame, late_seconds: float = SECONDS_PER_HOUR
) -> DataFrame:
    """Count duplicate, future-dated and late readings, with exact delay percentiles, by feed and arrival date."""
    group_keys = ["feed", "received_date"]
    delay = seconds_between(col("reading_ts"), col("received_at"))
    delay_counts = (
        union_feeds(battery, comms)
        .groupBy("feed", "reading_id", "reading_ts", "received_at")
        .count()
        .groupBy(
            "feed", day_of("received_at").alias("received_date"), delay.alias("delay")
        )
        .agg(count("*").alias("ties"), F.sum(col("count") - 1).alias("repeats"))
    )
    return (
        cumulative_counts(delay_counts, "delay", group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("ties").alias("readings"),
            F.sum("repeats").alias("repeats"),
            F.sum(when(col("delay") < 0, col("ties")).otherwise(0)).alias(
                "early_readings"
            ),
            F.sum(when(col("delay") > late_seconds, col("ties")).otherwise(0)).alias(
                "late_readings"
            ),
            exact_percentile("delay", 50).alias("median_delay"),
            exact_percentile("delay", 99).alias("p99_delay"),
        )
    )


def meter_daily_health(
    battery: DataFrame, comms: DataFrame, rule: RtuRule = DEFAULT_RULES.rtu
) -> DataFrame:
    """Aggregate voltage, comms quality and the number of hours with poor comms by meter and day."""
    battery_readings = deduplicate_readings(battery, BATTERY).withColumnRenamed(
        "value", "volts"
    )
    comms_readings = deduplicate_readings(comms, COMMS).withColumnRenamed(
        "value", "comms"
    )
    # A bitmask with one bit per hour of the day counts distinct hours without a second shuffle.
    poor_hour_bit = when(
        col("comms") <= rule.poor_comms, expr("shiftleft(1, hour(reading_ts))")
    ).otherwise(0)
    return (
        battery_readings.unionByName(comms_readings, allowMissingColumns=True)
        .groupBy(*METER_KEYS, day_of("reading_ts").alias("reading_date"))
        .agg(
            count("volts").alias("battery_count"),
            F.min("volts").alias("min_voltage"),
            avg("volts").alias("mean_voltage"),
            count("comms").alias("comms_count"),
            avg("comms").alias("mean_comms"),
            bit_count(bit_or(poor_hour_bit)).alias("poor_hours"),
        )
    )


def daily_health_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores `meter_daily_health` output, partitioned by reading date."""
    return StoredTable(spark, path, DAILY_HEALTH_SCHEMA, "reading_date")


def comms_outage_episodes(
    comms: DataFrame, rule: RtuRule = DEFAULT_RULES.rtu
) -> DataFrame:
    """Group each meter's consecutive failed comms readings into outage episodes, with their recovery times.

    Failed readings belong to the same episode if they share the same next good reading.
    """
    good_reading = when(col("value") > rule.failed_comms, struct(*READING_ORDER))
    readings = parse_numeric_readings(comms, COMMS).withColumn("good", good_reading)
    hot_keys = HotKeys.of(comms, METER_KEYS)
    return (
        with_neighbours(
            readings, hot_keys, READING_ORDER, following=["good"], drop_repeats=True
        )
        .filter("good IS NULL")
        .groupBy(*METER_KEYS, "following_good")
        .agg(
            F.min(struct(*READING_ORDER)).alias("first"),
            F.max("reading_ts").alias("last_bad_at"),
            count("*").alias("readings"),
            F.min("value").alias("lowest_comms"),
        )
        .selectExpr(
            "first.reading_id AS first_reading_id",
            *METER_KEYS,
            "first.reading_ts AS started_at",
            "last_bad_at",
            "following_good.reading_ts AS recovered_at",
            "readings",
            "lowest_comms",
        )
    )


def meter_silences(
    comms: DataFrame, run_time: datetime, threshold_hours: int = 3
) -> DataFrame:
    """Find gaps longer than ``threshold_hours`` in each meter's readings, including gaps still open at run time.

    No such gap fits inside a time bucket of ``threshold_hours``, so only the first and last reading of each
    bucket are shuffled. This bounds the window partition size by the time range, even for high-volume meters.
    """
    run_ts = timestamp_lit(run_time)
    time_buckets = (
        comms.filter(
            col("corp_id").isNotNull()
            & (col("reading_ts") <= run_ts)
            & (col("received_at") <= run_ts)
        )
        .groupBy(*METER_KEYS, floor(epoch_hour("reading_ts") / threshold_hours))
        .agg(
            F.min("reading_ts").alias("first_heard"),
            F.max("reading_ts").alias("silent_from"),
        )
    )
    next_reading_ts = lead("first_heard").over(
        Window.partitionBy(xxhash64(*METER_KEYS), *METER_KEYS).orderBy("first_heard")
    )
    gap_start = col("silent_from")
    gap_end = coalesce("silent_to", run_ts)
    return (
        time_buckets.select(*METER_KEYS, gap_start, next_reading_ts.alias("silent_to"))
        .filter(gap_end - gap_start > interval_lit(timedelta(hours=threshold_hours)))
        .withColumn("silent_hours", hours_between(gap_start, gap_end))
    )


def comms_by_battery_voltage(
    battery: DataFrame,
    comms: DataFrame,
    band_volts: float = 0.5,
    max_age: timedelta = timedelta(hours=12),
    rule: RtuRule = DEFAULT_RULES.rtu,
) -> DataFrame:
    """Summarise comms quality by the meter's last reported voltage; a null band means no recent battery reading."""
    battery_readings = parse_numeric_readings(battery, BATTERY).withColumns(
        {"is_comms": lit(False), "battery": struct("reading_ts", "value")}
    )
    comms_readings = parse_numeric_readings(comms, COMMS).withColumn(
        "is_comms", lit(True)
    )
    matched = with_neighbours(
        comms_readings.unionByName(battery_readings, allowMissingColumns=True),
        HotKeys.of(union_feeds(battery, comms), METER_KEYS),
        ["reading_ts", "is_comms", "reading_id"],
        previous=["battery"],
        drop_repeats=True,
    )
    is_recent = expr("reading_ts - previous_battery.reading_ts") <= interval_lit(
        max_age
    )
    band = when(
        is_recent, floor(col("previous_battery.value") / band_volts) * float(band_volts)
    )
    return (
        matched.filter("is_comms")
        .groupBy(band.alias("voltage_band"))
        .agg(
            count("*").alias("readings"),
            count_if(col("value") <= rule.poor_comms).alias("poor_readings"),
            count_distinct(struct(*METER_KEYS)).alias("meters"),
            avg("value").alias("mean_comms"),
        )
    )


def route_radio_outages(
    comms: DataFrame,
    wells: DataFrame,
    min_wells: int = 3,
    min_share: float = 0.5,
    rule: RtuRule = DEFAULT_RULES.rtu,
) -> DataFrame:
    """Find runs of consecutive hours in which many wells on a route lost comms, which suggests a radio fault."""
    route_hour_keys = ["route", "hour"]
    well_hours = materialize(
        parse_numeric_readings(comms, COMMS)
        .groupBy("corp_id", epoch_hour("reading_ts").alias("hour"))
        .agg((F.min("value") <= rule.failed_comms).alias("fails"))
    ).join(get_well_groups(wells, "route"), "corp_id")
    failing_count = col("failing")
    outage_hours = (
        well_hours.groupBy(*route_hour_keys)
        .agg(count("*").alias("reporting"), count_if("fails").alias("failing"))
        .filter(
            (failing_count >= min_wells)
            & (failing_count >= col("reporting") * min_share)
        )
        .withColumn("spell", consecutive_run_id(["route"], "hour"))
    )
    return (
        well_hours.filter("fails")
        .join(outage_hours, route_hour_keys)
        .groupBy("route", "spell")
        .agg(
            epoch_hour_to_timestamp(F.min("hour")).alias("outage_start"),
            epoch_hour_to_timestamp(F.max("hour") + 1).alias("outage_end"),
            F.max(failing_count).alias("peak_failing_wells"),
            count_distinct("corp_id").alias("affected_wells"),
        )
        .drop("spell")
    )
