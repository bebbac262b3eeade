"""Maintain well status history as validity periods (SCD Type 2), recomputed when backdated codings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, least, lit, struct

from wellqueue.facts.codings import STATUS
from wellqueue.incremental.progress import catch_up
from wellqueue.operators.hot_keys import HotKeys
from wellqueue.operators.joins import skew_safe_lookup, union_all
from wellqueue.operators.latest import latest_per_key
from wellqueue.operators.timelines import with_neighbours
from wellqueue.scratch import materialize, working_tables
from wellqueue.sources.appended import (
    DerivedTable,
    MergedTable,
    RowFilter,
    make_key_filter,
)
from wellqueue.sources.schemas import LONG, TEXT, TIMESTAMP, build_schema
from wellqueue.sources.stored import (
    DEFAULT_BUCKETS,
    StoredTable,
    hash_bucket,
    month_number,
)

CODINGS_SCHEMA = build_schema(
    apinumber=TEXT,
    choke_status_date=TIMESTAMP,
    coding_id=LONG,
    choke_status_type=TEXT,
    choke_status_action=TEXT,
)
PERIODS_SCHEMA = build_schema(
    apinumber=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    choke_status_type=TEXT,
    choke_status_action=TEXT,
    codings=LONG,
)


def build_status_periods(codings: DataFrame) -> DataFrame:
    """Collapse consecutive codings with the same type and action into contiguous periods.

    Expects one coding per API number and timestamp. Codings are grouped by the time of the next status change.
    """
    hot_keys = HotKeys.of(codings, ["apinumber"])
    order_by = ["choke_status_date"]
    with_previous = with_neighbours(
        codings.withColumn("status", struct(*STATUS)),
        hot_keys,
        order_by,
        previous=["status"],
    )
    changes = with_previous.withColumn(
        "change", expr("if(status <=> previous_status, NULL, choke_status_date)")
    )
    return (
        with_neighbours(changes, hot_keys, order_by, following=["change"])
        .groupBy("apinumber", col("following_change").alias("valid_to"), *STATUS)
        .agg(
            F.min("choke_status_date").alias("valid_from"), count("*").alias("codings")
        )
        .select(*PERIODS_SCHEMA.names)
    )


class StatusHistoryStore:
    """Stores status ``periods`` and the underlying ``codings``, which are needed to split an existing period."""

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        codings = StoredTable(
            spark,
            f"{base_dir}/codings",
            CODINGS_SCHEMA,
            month_number("choke_status_date"),
        )
        self.codings = MergedTable(
            codings,
            lambda df: latest_per_key(df, CODINGS_SCHEMA.names[:2], ["coding_id"]),
        )
        self.periods = DerivedTable(
            StoredTable(
                spark,
                f"{base_dir}/periods",
                PERIODS_SCHEMA,
                hash_bucket("apinumber", buckets),
            )
        )
        self._progress = f"{base_dir}/progress.json"

    @working_tables()
    def merge(self, codings: DataFrame) -> None:
        """Merge a batch of codings, closing, splitting or combining periods for the affected wells only.

        Each well's history is recomputed from the start of the period preceding its earliest new coding.
        """
        valid_codings = codings.filter(
            "apinumber IS NOT NULL AND choke_status_date IS NOT NULL"
        ).select(*CODINGS_SCHEMA.names)
        self.codings.add(valid_codings)
        cutoffs = materialize(self._restarts(valid_codings))
        min_cutoff = cutoffs.agg(F.min("since").cast("string")).first()[0]

        def make_cutoff_filter(timestamp_col: str) -> RowFilter:
            # Filtering on the earliest cutoff as a literal lets the scan skip older files.
            in_range = (col(timestamp_col) >= lit(min_cutoff).cast(TIMESTAMP)) & (
                col(timestamp_col) >= col("since")
            )
            return (
                lambda df: df.join(cutoffs, "apinumber").filter(in_range).drop("since")
            )

        affected_codings = materialize(
            self.codings.read(only=make_cutoff_filter("choke_status_date"))
        )
        self.periods.replace(
            make_cutoff_filter("valid_from"), build_status_periods(affected_codings)
        )

    def catch_up(
        self, codings: DataFrame, batches: int = 1, stop_after: int | None = None
    ) -> int:
        """Merge unprocessed rows from the full coding log; see `progress.catch_up`."""
        return catch_up(
            codings, "coding_id", self.merge, self._progress, batches, stop_after
        )

    def _restarts(self, codings: DataFrame) -> DataFrame:
        earliest = codings.groupBy("apinumber").agg(
            F.min("choke_status_date").alias("earliest")
        )
        starts = self.periods.traces(
            make_key_filter(codings.select("apinumber"))
        ).select("apinumber", "valid_from", "present")
        # If an interrupted merge deleted the preceding period, it is safe to recompute from the well's earliest record.
        preceding_start = expr(
            "max(valid_from) FILTER (WHERE present AND valid_from < earliest)"
        )
        cutoff = coalesce(preceding_start, least(F.min("valid_from"), "earliest"))
        per_well = union_all(
            [skew_safe_lookup(starts, earliest, ["apinumber"]), earliest]
        ).groupBy("apinumber", "earliest")
        return per_well.agg(cutoff.alias("since")).drop("earliest")
