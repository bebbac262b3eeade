"""Monitor remote terminal units (RTUs) continuously rather than in a daily batch."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from wellqueue import filesystem
from wellqueue.alerts.families import drop_unprioritised, rtu_level
from wellqueue.facts.telemetry import (
    BATTERY,
    COMMS,
    METER_KEYS,
    READING_ORDER,
    TelemetryFeed,
    union_feeds,
    parse_numeric_readings,
)
from wellqueue.functions.measures import to_measure
from wellqueue.functions.times import (
    day_of,
    interval_lit,
    epoch_hour,
    epoch_hour_to_timestamp,
)
from wellqueue.operators.joins import join_null_safe
from wellqueue.operators.latest import aggregate_sorted
from wellqueue.scratch import materialize
from wellqueue.sources.appended import (
    DerivedTable,
    MergedTable,
    RowFilter,
    make_key_filter,
)
from wellqueue.sources.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, build_schema
from wellqueue.sources.stored import week_number
from wellqueue.streaming.job import StreamJob

_METER_FIELDS = {"corp_id": TEXT, "meter": TEXT}

ALERTS_SCHEMA = build_schema(
    **_METER_FIELDS,
    priority_level=INT,
    battery_voltage=DOUBLE,
    percent_successful_comms=DOUBLE,
)
FAULTS_SCHEMA = build_schema(
    **_METER_FIELDS, hour_start=TIMESTAMP, lowest_voltage=DOUBLE, lowest_comms=DOUBLE
)
LOW_READINGS_SCHEMA = build_schema(
    **_METER_FIELDS, reading_ts=TIMESTAMP, reading_id=LONG, value=DOUBLE
)
SESSIONS_SCHEMA = build_schema(
    **_METER_FIELDS,
    first_low_at=TIMESTAMP,
    last_low_at=TIMESTAMP,
    readings=LONG,
    lowest_voltage=DOUBLE,
)

SESSION_GAP = timedelta(days=1)


class RtuAlerts(StreamJob):
    """Raises, updates and clears each meter's alert. The state holds the latest reading per meter and feed."""

    streams = ("battery_readings", "comms_readings")

    @property
    def alerts(self) -> DerivedTable:
        """Active alerts, one row per meter that currently has a priority level."""
        return DerivedTable(self._bucketed_table("alerts", ALERTS_SCHEMA, "corp_id"))

    def events(self) -> DataFrame:
        """Return every ``raised``, ``changed`` or ``cleared`` alert event, with the ``batch`` that produced it."""
        return self.spark.read.parquet(f"{self.folder}/events")

    def changes(self, battery_df: DataFrame, comms_df: DataFrame) -> DataFrame:
        def get_latest_value(feed: TelemetryFeed) -> Column:
            latest_reading = F.max(
                when(col("feed") == feed.name, struct(*READING_ORDER, "raw_value"))
            )
            return to_measure(latest_reading["raw_value"]).alias(feed.column)

        readings_df = union_feeds(battery_df, comms_df).filter("corp_id IS NOT NULL")
        meters_df = aggregate_sorted(
            readings_df, METER_KEYS, get_latest_value(BATTERY), get_latest_value(COMMS)
        )
        return meters_df.withColumn("priority_level", rtu_level(self.rules.rtu))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Events are a diff against the stored alerts, so a replayed batch must keep the events from its first attempt.
        events_path = f"{self.folder}/events/batch={batch_id}"
        if not filesystem.exists(self.spark, f"{events_path}/_SUCCESS"):
            previous_df = self.alerts.read().selectExpr(
                *METER_KEYS, "priority_level AS previous_level"
            )
            changed_df = join_null_safe(
                batch_df, previous_df, METER_KEYS, "left"
            ).filter("NOT priority_level <=> previous_level")
            event_type = when(isnull("previous_level"), "raised").when(
                isnull("priority_level"), "cleared"
            )
            changed_df.withColumn("event", event_type.otherwise("changed")).hint(
                "rebalance"
            ).write.parquet(events_path, "overwrite")
        self.alerts.replace(
            make_key_filter(batch_df.select(*METER_KEYS)), drop_unprioritised(batch_df)
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class DoubleFaults(StreamJob):
    """Detects the hours in which a meter had both a low battery and poor comms.

    The feeds are unioned and aggregated rather than joined, which avoids a many-to-many join on meters that
    report very frequently.
    """

    streams = ("battery_readings", "comms_readings")

    @property
    def troubles(self) -> MergedTable:
        """One row per meter and hour with a low battery or poor comms."""
        return MergedTable(
            self._table("troubles", FAULTS_SCHEMA, week_number("hour_start")),
            _aggregate_hourly_minimums,
        )

    @property
    def faults(self) -> MergedTable:
        """The rows of `troubles` with both a low battery and poor comms."""
        return MergedTable(
            self._table("faults", FAULTS_SCHEMA, week_number("hour_start")),
            _aggregate_hourly_minimums,
        )

    def changes(self, battery_df: DataFrame, comms_df: DataFrame) -> DataFrame:
        value, rule = col("value"), self.rules.rtu
        low_battery_df = (
            parse_numeric_readings(battery_df, BATTERY)
            .filter(value <= rule.low_volts)
            .withColumn("lowest_voltage", value)
        )
        poor_comms_df = (
            parse_numeric_readings(comms_df, COMMS)
            .filter(value <= rule.poor_comms)
            .withColumn("lowest_comms", value)
        )
        combined_df = low_battery_df.unionByName(
            poor_comms_df, allowMissingColumns=True
        )
        return combined_df.withColumn(
            "hour_start", epoch_hour_to_timestamp(epoch_hour("reading_ts"))
        ).select(*FAULTS_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.troubles.add(batch_df)
        affected_df = self.troubles.read(
            self.troubles.log.partitions_of(batch_df),
            make_key_filter(batch_df.select(*METER_KEYS, "hour_start")),
        )
        self.faults.add(
            affected_df.filter(
                "lowest_voltage IS NOT NULL AND lowest_comms IS NOT NULL"
            )
        )

    def result(self) -> DataFrame:
        """Return the faults, flagged as ``demoted`` where the comms value lowers the battery alert's urgency."""
        return self.faults.read().withColumn(
            "demoted", col("lowest_comms") > self.rules.rtu.failed_comms
        )


class LowBatterySessions(StreamJob):
    """Sessionises each meter's low-voltage readings, so that one failing battery produces one ticket.

    Each batch rebuilds the sessions within a day of its readings, so a late reading can merge two sessions.
    """

    streams = ("battery_readings",)

    @property
    def low_readings(self) -> MergedTable:
        """All low-voltage readings, deduplicated."""
        log_table = self._table(
            "low_readings", LOW_READINGS_SCHEMA, week_number("reading_ts")
        )
        return MergedTable(log_table, lambda rows: rows.distinct())

    @property
    def sessions(self) -> DerivedTable:
        """One row per session, including open sessions."""
        return DerivedTable(
            self._table("sessions", SESSIONS_SCHEMA, week_number("last_low_at"))
        )

    def changes(self, battery_df: DataFrame) -> DataFrame:
        return parse_numeric_readings(battery_df, BATTERY).filter(
            col("value") <= self.rules.rtu.low_volts
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.low_readings.add(batch_df)
        rebuild_days_df = materialize(
            self._days_to_rebuild(
                batch_df.select(
                    *METER_KEYS, day_of("reading_ts").alias("day")
                ).distinct()
            )
        )
        affected_weeks = self.low_readings.log.partitions_of(
            rebuild_days_df.withColumnRenamed("day", "reading_ts")
        )

        def make_day_filter(timestamp_column: str) -> RowFilter:
            return lambda rows: make_key_filter(rebuild_days_df)(
                rows.withColumn("day", day_of(timestamp_column))
            ).drop("day")

        readings_df = self.low_readings.read(
            affected_weeks, make_day_filter("reading_ts")
        )
        self.sessions.replace(
            make_day_filter("last_low_at"),
            _sessionise_readings(readings_df),
            affected_weeks,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _days_to_rebuild(self, affected_days_df: DataFrame) -> DataFrame:
        """Return each meter's affected days, plus all days of any overlapping or adjacent session."""
        lookback_date = affected_days_df.agg(
            date_sub(F.min("day"), 1).cast("string")
        ).first()[0]

        def find_affected_sessions(sessions_df: DataFrame) -> DataFrame:
            is_within_one_day = col("day").between(
                date_sub(day_of("first_low_at"), 1), date_add(day_of("last_low_at"), 1)
            )
            # A literal lower bound lets the scan skip sessions that ended before it.
            recent_df = sessions_df.filter(
                col("last_low_at") >= lit(lookback_date).cast(TIMESTAMP)
            )
            return join_null_safe(recent_df, affected_days_df, METER_KEYS).filter(
                is_within_one_day
            )

        session_days = explode(sequence(day_of("first_low_at"), day_of("last_low_at")))
        return affected_days_df.union(
            self.sessions.traces(find_affected_sessions).select(
                *METER_KEYS, session_days
            )
        ).distinct()


def _aggregate_hourly_minimums(rows: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("lowest_voltage", "lowest_comms"))
    return rows.groupBy(*METER_KEYS, "hour_start").agg(*min_exprs)


def _sessionise_readings(low_readings_df: DataFrame) -> DataFrame:
    # Same-day low readings always share a session, so pre-aggregate to one row per meter and day for the window.
    daily_df = low_readings_df.groupBy(
        *METER_KEYS, day_of("reading_ts").alias("day")
    ).agg(
        F.min("reading_ts").alias("first_low_at"),
        F.max("reading_ts").alias("last_low_at"),
        count("*").alias("readings"),
        F.min("value").alias("lowest_voltage"),
    )
    meter_window = Window.partitionBy(*METER_KEYS).orderBy("day")
    is_new_session = col("first_low_at") - lag("last_low_at").over(
        meter_window
    ) > interval_lit(SESSION_GAP)
    return (
        daily_df.withColumn("starts_anew", is_new_session)
        .withColumn("session", count_if("starts_anew").over(meter_window))
        .groupBy(*METER_KEYS, "session")
        .agg(
            F.min("first_low_at").alias("first_low_at"),
            F.max("last_low_at").alias("last_low_at"),
            F.sum("readings").alias("readings"),
            F.min("lowest_voltage").alias("lowest_voltage"),
        )
        .drop("session")
    )
