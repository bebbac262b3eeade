"""Readings from the two telemetry feeds. Meters are keyed by well and exact meter string, which may be null."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from wellqueue.functions.measures import is_finite, parse_decimal

METER_KEYS = ["corp_id", "meter"]
READING_ORDER = ["reading_ts", "reading_id"]


@dataclass(frozen=True)
class TelemetryFeed:
    """A telemetry feed and the string column that holds its value."""

    name: str
    column: str


BATTERY = TelemetryFeed("battery", "battery_voltage")
COMMS = TelemetryFeed("comms", "percent_successful_comms")


def parse_numeric_readings(readings: DataFrame, feed: TelemetryFeed) -> DataFrame:
    """Parse readings into ``value``, keeping rows with a well ID and a finite number. Duplicates are retained."""
    # The explode blocks predicate pushdown, which would make Spark parse each string again for the filter.
    value = explode(array(parse_decimal(col(feed.column)))).alias("value")
    return (
        readings.filter("corp_id IS NOT NULL")
        .select(*METER_KEYS, *READING_ORDER, value)
        .filter(is_finite(col("value")))
    )


def deduplicate_readings(readings: DataFrame, feed: TelemetryFeed) -> DataFrame:
    """Deduplicate the output of `parse_numeric_readings`. This adds a shuffle that min/max aggregations do not need."""
    return parse_numeric_readings(readings, feed).distinct()


def union_feeds(battery_readings: DataFrame, comms_readings: DataFrame) -> DataFrame:
    """Union the raw rows of both feeds, with the feed name in ``feed`` and the unparsed value in ``raw_value``."""
    battery, comms = (
        readings.withColumnRenamed(feed.column, "raw_value").withColumn(
            "feed", lit(feed.name)
        )
        for readings, feed in ((battery_readings, BATTERY), (comms_readings, COMMS))
    )
    return battery.unionByName(comms)
