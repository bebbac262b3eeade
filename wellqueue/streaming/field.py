"""Streaming jobs that maintain well status, the work queue, production totals and flood notices."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    when,
)

from wellqueue.alerts.families import flood_level, grade_work_orders, is_shut_in
from wellqueue.alerts.routing import is_abandoned
from wellqueue.alerts.rules import IN_PROGRESS
from wellqueue.facts.codings import CODING_ORDER
from wellqueue.facts.production import get_valid_gas_loads, with_deferment
from wellqueue.facts.wells import get_well_api_mapping
from wellqueue.facts.work_orders import CHANGE_ORDER
from wellqueue.functions.measures import total
from wellqueue.functions.text import api10
from wellqueue.functions.times import interval_lit
from wellqueue.incremental.production import ProductionStore
from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.operators.latest import latest_per_key
from wellqueue.sources.appended import DerivedTable, MergedTable, make_key_filter
from wellqueue.sources.schemas import (
    DATE,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from wellqueue.sources.stored import month_number, week_number
from wellqueue.streaming.job import StreamJob

WELL_STATUS_SCHEMA = build_schema(
    apinumber=TEXT,
    coding_id=LONG,
    choke_status_date=TIMESTAMP,
    choke_status_type=TEXT,
    choke_status_action=TEXT,
    down_for_weather=FLAG,
    abandoned=FLAG,
)
QUEUE_ENTRY_SCHEMA = build_schema(
    apinumber=TEXT, route=TEXT, priority_level=INT, description=TEXT, assigned_to=TEXT
)
LAST_CHANGES_SCHEMA = build_schema(
    work_order_id=LONG, changed_at=TIMESTAMP, change_id=LONG, entry=QUEUE_ENTRY_SCHEMA
)
QUEUE_SCHEMA = build_schema(
    work_order_id=LONG,
    corp_id=TEXT,
    route=TEXT,
    priority_level=INT,
    description=TEXT,
    assigned_to=TEXT,
    changed_at=TIMESTAMP,
)
TOTALS_SCHEMA = build_schema(
    production_date=DATE,
    reporting_wells=LONG,
    produced_gas=DOUBLE,
    deferring_wells=LONG,
    lost_gas=DOUBLE,
)
_FORECAST_FIELDS = {"api": TEXT, "issued_at": TIMESTAMP, "hours_until_flood": DOUBLE}
FORECASTS_SCHEMA = build_schema(**_FORECAST_FIELDS)
NOTICES_SCHEMA = build_schema(
    **_FORECAST_FIELDS, priority_level=INT, previous_level=INT
)

# A well that has been absent from the forecasts for longer than this counts as newly threatened.
THREAT_TTL = timedelta(hours=48)


class WellStatus(StreamJob):
    """Tracks each well's latest coding. The table is the only state; a backdated coding never replaces a newer one."""

    streams = ("well_codings",)

    @property
    def statuses(self) -> MergedTable:
        """One row per API number."""
        log_table = self._bucketed_table("statuses", WELL_STATUS_SCHEMA, "apinumber")
        return MergedTable(
            log_table, lambda df: latest_per_key(df, ["apinumber"], CODING_ORDER)
        )

    def changes(self, codings_df: DataFrame) -> DataFrame:
        return (
            codings_df.filter("apinumber IS NOT NULL")
            .withColumn("down_for_weather", is_shut_in(self.rules.flood))
            .withColumn("abandoned", is_abandoned(self.rules.abandonment_action))
            .select(*WELL_STATUS_SCHEMA.names)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.statuses.add(batch_df)

    def result(self) -> DataFrame:
        return self.statuses.read()


class WorkQueue(StreamJob):
    """Tracks work orders in progress. Every order's latest change is kept so that stale changes cannot reopen it."""

    streams = ("work_order_changes",)

    @property
    def last_changes(self) -> MergedTable:
        """The latest change per order; ``entry`` is null unless the order is in progress."""
        log_table = self._bucketed_table(
            "last_changes", LAST_CHANGES_SCHEMA, "work_order_id"
        )
        return MergedTable(
            log_table, lambda df: latest_per_key(df, ["work_order_id"], CHANGE_ORDER)
        )

    @property
    def queue(self) -> DerivedTable:
        """One row per order in progress."""
        return DerivedTable(
            self._bucketed_table("queue", QUEUE_SCHEMA, "work_order_id")
        )

    def changes(self, order_changes_df: DataFrame) -> DataFrame:
        graded_df = grade_work_orders(order_changes_df, self.rules.work_order)
        entry = when(
            col("work_order_status") == IN_PROGRESS, struct(*QUEUE_ENTRY_SCHEMA.names)
        )
        assigned_df = graded_df.withColumnRenamed("work_order_requester", "assigned_to")
        return assigned_df.withColumn("entry", entry).select(*LAST_CHANGES_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.last_changes.add(batch_df)
        min_id, max_id = batch_df.agg(
            F.min("work_order_id"), F.max("work_order_id")
        ).first()

        def filter_affected_orders(df: DataFrame) -> DataFrame:
            # The range predicate lets the scan skip orders that were closed long ago.
            return make_key_filter(batch_df.select("work_order_id"))(
                df.filter(col("work_order_id").between(min_id, max_id))
            )

        well_lookup_df = (
            get_well_api_mapping(self._lookup("wells"))
            .groupBy("apinumber")
            .agg(F.min("corp_id").alias("corp_id"))
        )
        in_progress_df = self.last_changes.read(only=filter_affected_orders).filter(
            "entry IS NOT NULL"
        )
        entries_df = in_progress_df.select("work_order_id", "changed_at", "entry.*")
        self.queue.replace(
            filter_affected_orders,
            skew_safe_lookup(entries_df, well_lookup_df, ["apinumber"]),
        )

    def result(self) -> DataFrame:
        return self.queue.read()


class DefermentTotals(StreamJob):
    """Maintains daily field-wide totals of produced and lost gas.

    Loads are merged into a `ProductionStore` and the affected days are re-aggregated. Stored totals are never
    incremented, so a restatement or a replayed batch cannot be double-counted.
    """

    streams = ("daily_gas",)

    @property
    def totals(self) -> DerivedTable:
        """One row per production day."""
        return DerivedTable(
            self._table("totals", TOTALS_SCHEMA, month_number("production_date"))
        )

    def changes(self, daily_gas_df: DataFrame) -> DataFrame:
        return daily_gas_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        production_store = ProductionStore(self.spark, self.folder)
        production_store.merge(batch_df)
        day = col("production_date")
        week = expr(production_store.volumes.log.partition_by)
        affected_days, affected_weeks = (
            get_valid_gas_loads(batch_df)
            .agg(collect_set(day.cast("string")), collect_set(week))
            .first()
        )

        def filter_affected_days(df: DataFrame) -> DataFrame:
            return df.filter(
                day.isin([lit(date_str).cast("date") for date_str in affected_days])
            )

        deferment_df = with_deferment(
            production_store.volumes.read(affected_weeks, filter_affected_days),
            self._lookup("clean_averages"),
        )
        totals_df = deferment_df.groupBy("production_date").agg(
            count("gas").alias("reporting_wells"),
            total("gas").alias("produced_gas"),
            count_if("defers").alias("deferring_wells"),
            total("loss").alias("lost_gas"),
        )
        self.totals.replace(filter_affected_days, totals_df)

    def result(self) -> DataFrame:
        return self.totals.read()


class FloodEscalations(StreamJob):
    """Emits a notice for the site manager only when a forecast newly threatens a well or escalates its alert."""

    streams = ("flood_forecasts",)

    @property
    def listings(self) -> MergedTable:
        """Each well's most urgent forecast in each run of the flood model."""
        min_hours_until_flood = F.min("hours_until_flood").alias("hours_until_flood")
        log_table = self._table("listings", FORECASTS_SCHEMA, week_number("issued_at"))
        return MergedTable(
            log_table,
            lambda df: df.groupBy("api", "issued_at").agg(min_hours_until_flood),
        )

    @property
    def notices(self) -> DerivedTable:
        """The forecasts in `listings` that report a new or escalated threat."""
        return DerivedTable(
            self._table("notices", NOTICES_SCHEMA, week_number("issued_at"))
        )

    def changes(self, forecasts_df: DataFrame) -> DataFrame:
        valid_df = forecasts_df.filter(
            "api IS NOT NULL AND hours_until_flood IS NOT NULL"
        )
        return valid_df.withColumn("api", api10("api")).select(*FORECASTS_SCHEMA.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.add(batch_df)
        # A late forecast can invalidate a notice early in the next week, and a notice can depend on the previous week.
        stale_weeks = {
            week + offset
            for week in self.listings.log.partitions_of(batch_df)
            for offset in (0, 1)
        }
        well_filter = make_key_filter(batch_df.select("api"))
        well_window = Window.partitionBy("api").orderBy("issued_at")
        is_within_ttl = col("issued_at") - lag("issued_at").over(
            well_window
        ) <= interval_lit(THREAT_TTL)
        notices_df = (
            self.listings.read(
                stale_weeks | {week - 1 for week in stale_weeks}, well_filter
            )
            .withColumn("priority_level", flood_level(self.rules.flood))
            .withColumn(
                "previous_level",
                when(is_within_ttl, lag("priority_level").over(well_window)),
            )
            .filter("previous_level IS NULL OR previous_level > priority_level")
        )
        self.notices.replace(
            well_filter,
            notices_df.filter(expr(week_number("issued_at")).isin(list(stale_weeks))),
            stale_weeks,
        )

    def result(self) -> DataFrame:
        return self.notices.read()
