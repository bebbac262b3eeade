"""Incrementally maintain one gas volume per well and day, handling late-arriving and restated loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, trunc

from wellqueue.concurrency import map_concurrently
from wellqueue.facts.production import (
    LOAD_ORDER,
    WELL_DAY_KEYS,
    get_valid_gas_loads,
    has_well_day_keys,
)
from wellqueue.functions.times import day_of
from wellqueue.incremental.progress import catch_up
from wellqueue.operators.latest import latest_per_key
from wellqueue.sources.appended import MergedTable
from wellqueue.sources.schemas import (
    DATE,
    DOUBLE,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from wellqueue.sources.stored import StoredTable, week_number

VOLUMES_SCHEMA = build_schema(
    corp_id=TEXT,
    production_date=DATE,
    gas=DOUBLE,
    snapshot_id=LONG,
    loaded_at=TIMESTAMP,
    first_loaded_at=TIMESTAMP,
)


class ProductionStore:
    """Stores gas ``volumes`` and a ``quarantine`` of loads missing a well or date, both partitioned by week.

    Each batch writes one row per well-day it contains, regardless of the size of the history.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        volumes = StoredTable(
            spark,
            f"{base_dir}/volumes",
            VOLUMES_SCHEMA,
            week_number("production_date"),
            ("production_date",),
        )
        quarantine = StoredTable(
            spark,
            f"{base_dir}/quarantine",
            TABLE_SCHEMAS["daily_gas"],
            week_number("loaded_at"),
        )
        self.volumes = MergedTable(volumes, _get_latest_loads)
        self.quarantine = MergedTable(quarantine, lambda rows: rows.distinct())
        self._progress = f"{base_dir}/progress.json"

    def merge(self, loads: DataFrame) -> None:
        """Upsert a batch of raw loads, quarantining those missing a well or date."""
        valid_loads = get_valid_gas_loads(loads).withColumn(
            "first_loaded_at", col("loaded_at")
        )
        writes = (
            (self.volumes, valid_loads),
            (self.quarantine, loads.filter(~has_well_day_keys())),
        )
        map_concurrently(lambda write: MergedTable.add(*write), writes)

    def catch_up(
        self, loads: DataFrame, batches: int = 1, stop_after: int | None = None
    ) -> int:
        """Merge unprocessed rows from the full load log; see `progress.catch_up`."""
        return catch_up(
            loads, "snapshot_id", self.merge, self._progress, batches, stop_after
        )


def _get_latest_loads(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(
        rows, WELL_DAY_KEYS, LOAD_ORDER, F.min("first_loaded_at").alias("earliest")
    )
    return latest.withColumn("first_loaded_at", col("earliest"))


def split_into_monthly_batches(daily_gas: DataFrame) -> list[DataFrame]:
    """Split loads into one batch per calendar month of ``loaded_at``, oldest first."""
    month = trunc(day_of("loaded_at"), "month")
    month_ranges = daily_gas.select(month, add_months(month, 1)).distinct().collect()
    return [
        daily_gas.filter(
            f"loaded_at >= TIMESTAMP_NTZ '{start}' AND loaded_at < TIMESTAMP_NTZ '{end}'"
        )
        for start, end in sorted(month_ranges)
    ]
