"""Ingest both telemetry feeds into a typed archive, storing each reading exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, lit, when

from wellqueue.concurrency import map_concurrently
from wellqueue.facts.telemetry import BATTERY, COMMS, union_feeds
from wellqueue.functions.measures import to_measure
from wellqueue.functions.times import day_of
from wellqueue.operators.joins import union_all
from wellqueue.sources.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, build_schema
from wellqueue.sources.stored import StoredTable
from wellqueue.streaming.job import StreamJob

ARCHIVED = "archived"
FEED_NAMES = (BATTERY.name, COMMS.name)

_READING_FIELDS = {
    "reading_id": LONG,
    "corp_id": TEXT,
    "meter": TEXT,
    "reading_ts": TIMESTAMP,
    "received_at": TIMESTAMP,
    "reading_date": DATE,
}
ARCHIVE_SCHEMA = build_schema(**_READING_FIELDS, value=DOUBLE)
QUARANTINE_SCHEMA = build_schema(**_READING_FIELDS, raw_value=TEXT, outcome=TEXT)


class TelemetryArchive(StreamJob):
    """Appends valid readings to an archive partitioned by feed and date, and quarantines the rest.

    A duplicate has the same date as its original, so deduplication only needs to scan that partition. The job
    keeps no state that grows with the feed, however late duplicates arrive.
    """

    streams = ("battery_readings", "comms_readings")

    def archive(self, feed: str) -> StoredTable:
        """Return the table of a feed's valid readings, with values parsed as numbers."""
        return self._table(f"archive/feed={feed}", ARCHIVE_SCHEMA, "reading_date")

    def quarantine(self, feed: str) -> StoredTable:
        """Return the table of a feed's readings that lack a well key or numeric value, with their raw text."""
        return self._table(f"quarantine/feed={feed}", QUARANTINE_SCHEMA, "reading_date")

    def changes(self, battery_df: DataFrame, comms_df: DataFrame) -> DataFrame:
        parsed_df = union_feeds(battery_df, comms_df).withColumn(
            "value", to_measure(col("raw_value"))
        )
        outcome = (
            when(isnull("corp_id"), "no_key")
            .when(isnull("value"), "no_number")
            .otherwise(ARCHIVED)
        )
        return parsed_df.withColumns(
            {"outcome": outcome, "reading_date": day_of("reading_ts")}
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("outcome") == ARCHIVED
        writes = [
            (get_table(feed), batch_df.filter((col("feed") == feed) & condition))
            for feed in FEED_NAMES
            for get_table, condition in (
                (self.archive, is_valid),
                (self.quarantine, ~is_valid),
            )
        ]
        map_concurrently(
            lambda write_args: StoredTable.append_new(*write_args, "reading_id"), writes
        )

    def result(self) -> DataFrame:
        """Return the reading count, distinct well count and value sum by feed, date and outcome."""
        feed_dfs = [
            df.withColumn("feed", lit(feed))
            for feed in FEED_NAMES
            for df in (
                self.archive(feed).read().withColumn("outcome", lit(ARCHIVED)),
                self.quarantine(feed).read(),
            )
        ]
        stored_df = union_all(feed_dfs)
        return stored_df.groupBy("feed", "reading_date", "outcome").agg(
            count("*").alias("readings"),
            count_distinct("corp_id").alias("well_count"),
            F.sum("value").alias("value_sum"),
        )
