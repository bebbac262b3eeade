"""Aggregate each area's comms quality over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, window

from wellqueue.facts.telemetry import COMMS, parse_numeric_readings
from wellqueue.facts.wells import with_area
from wellqueue.functions.times import epoch_hour, epoch_hour_to_timestamp
from wellqueue.sources.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_schema
from wellqueue.sources.stored import StoredTable, week_number
from wellqueue.streaming.job import StreamJob

WINDOW_LENGTH = "6 hours"

COUNT_FIELDS = {"readings": LONG, "poor_readings": LONG, "failed_readings": LONG}
COUNTED_READINGS_SCHEMA = build_schema(
    reading_id=LONG, corp_id=TEXT, hour=INT, value=DOUBLE, batch=LONG
)
HOURLY_TOTALS_SCHEMA = build_schema(
    area=TEXT, hour_start=TIMESTAMP, batch=LONG, **COUNT_FIELDS, comms_sum=DOUBLE
)
WINDOWS_SCHEMA = build_schema(
    area=TEXT,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    **COUNT_FIELDS,
    mean_comms=DOUBLE
)


class AreaCommsWindows(StreamJob):
    """Maintains six-hour windows that slide hourly; late readings update the stored windows.

    Deduplicating with unbounded lateness means tracking every reading, which is too much for a state store.
    Readings are written to a table instead, tagged with the batch in which they first arrived. Each batch
    pre-aggregates its new readings by area and hour, and the windows are computed from those partial aggregates.
    """

    streams = ("comms_readings",)

    @property
    def counted(self) -> StoredTable:
        """The deduplicated readings counted so far."""
        return self._table(
            "counted", COUNTED_READINGS_SCHEMA, "CAST(floor(hour / 24) AS INT)"
        )

    @property
    def hours(self) -> StoredTable:
        """Partial aggregates, one row per area, hour and batch."""
        return self._table("hours", HOURLY_TOTALS_SCHEMA, week_number("hour_start"))

    @property
    def windows(self) -> StoredTable:
        """One row per area and window."""
        return self._table("windows", WINDOWS_SCHEMA, week_number("window_start"))

    def changes(self, comms_df: DataFrame) -> DataFrame:
        readings_df = parse_numeric_readings(comms_df, COMMS)
        return readings_df.select(
            "reading_id", "corp_id", epoch_hour("reading_ts").alias("hour"), "value"
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_days = self.counted.append_new(
            batch_df.withColumn("batch", lit(batch_id)), "reading_id"
        )
        batch_totals_df = self._hourly_sums(
            self.counted.read(affected_days).filter(col("batch") == batch_id)
        )
        affected_weeks = {day // 7 for day in affected_days}
        self.hours.revise(
            affected_weeks,
            lambda stored_df: stored_df.filter(col("batch") != batch_id).unionByName(
                batch_totals_df
            ),
        )

        # Windows cross week boundaries: an hour can affect the previous week's windows, and a window can end next week.
        stale_weeks = {week - offset for week in affected_weeks for offset in (0, 1)}
        windows_df = _aggregate_sliding_windows(
            self.hours.read(stale_weeks | {week + 1 for week in stale_weeks})
        )
        self.windows.overwrite(
            windows_df.filter(expr(self.windows.partition_by).isin(*stale_weeks))
        )

    def result(self) -> DataFrame:
        return self.windows.read()

    def _hourly_sums(self, readings_df: DataFrame) -> DataFrame:
        value, rule = col("value"), self.rules.rtu
        well_totals_df = readings_df.groupBy("corp_id", "hour", "batch").agg(
            count("*").alias("readings"),
            count_if(value <= rule.poor_comms).alias("poor_readings"),
            count_if(value <= rule.failed_comms).alias("failed_readings"),
            F.sum(value).alias("comms_sum"),
        )
        return (
            with_area(well_totals_df, self._lookup("wells"))
            .groupBy("area", "hour", "batch")
            .agg(*(F.sum(name).alias(name) for name in (*COUNT_FIELDS, "comms_sum")))
            .withColumn("hour_start", epoch_hour_to_timestamp(col("hour")))
            .drop("hour")
        )


def _aggregate_sliding_windows(hourly_totals_df: DataFrame) -> DataFrame:
    return (
        hourly_totals_df.groupBy("area", window("hour_start", WINDOW_LENGTH, "1 hour"))
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_FIELDS),
            expr("sum(comms_sum) / sum(readings) AS mean_comms")
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )
