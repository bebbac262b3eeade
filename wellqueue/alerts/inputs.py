"""Inputs to the daily job: either raw tables from which it derives snapshots, or precomputed snapshots."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wellqueue.alerts import snapshots
from wellqueue.alerts.context import build_counted_context
from wellqueue.alerts.rules import DEFAULT_RULES, Rules
from wellqueue.alerts.runs import AsOf, RunRange
from wellqueue.concurrency import map_concurrently
from wellqueue.sources.extract import get_extract_locations
from wellqueue.sources.locations import Location, read_source
from wellqueue.sources.schemas import SNAPSHOT_SCHEMAS, TABLE_SCHEMAS, SourceError

CONTEXT_SOURCES = ("registry", "coding", "production", "baselines")


@dataclass(frozen=True)
class RawTables:
    """Raw table locations, keyed by the names in `TABLE_SCHEMAS`."""

    locations: Mapping[str, Location]

    @classmethod
    def in_folder(cls, data_dir: str) -> "RawTables":
        """Create an instance for the extract in ``data_dir``."""
        return cls(get_extract_locations(data_dir))

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table listed in `TABLE_SCHEMAS`. Raises `SourceError` if it cannot be read."""
        return _read_named_source(spark, self.locations, name, TABLE_SCHEMAS[name])

    def snapshot(
        self, spark: SparkSession, name: str, as_of: AsOf, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Build a snapshot listed in `SNAPSHOT_SCHEMAS`. Raises `SourceError` if a source table cannot be read."""
        read_table = partial(self.table, spark)
        builders = {
            "registry": lambda: read_table("wells"),
            "coding": lambda: snapshots.get_latest_coding(
                read_table("well_codings"), as_of
            ),
            "production": lambda: snapshots.get_yesterday_production(
                read_table("daily_gas"), as_of
            ),
            "baselines": lambda: read_table("clean_averages"),
            "work_orders": lambda: snapshots.get_open_work_orders(
                read_table("work_order_changes"), as_of, rules.work_order.lookback_days
            ),
            "floods": lambda: snapshots.get_current_flood_forecast(
                read_table("flood_forecasts"), as_of
            ),
            "streaks": lambda: snapshots.compute_deferment_streaks(
                read_table("daily_gas"), read_table("clean_averages"), as_of
            ),
            "inspections": lambda: snapshots.compute_inspection_age(
                read_table("site_inspections"), as_of
            ),
            "battery": lambda: snapshots.get_latest_battery(
                read_table("battery_readings"), as_of
            ),
            "comms": lambda: snapshots.get_latest_comms(
                read_table("comms_readings"), as_of
            ),
        }
        return builders[name]()

    def export(
        self,
        spark: SparkSession,
        run_time: datetime,
        targets: Mapping[str, Location],
        rules: Rules = DEFAULT_RULES,
    ) -> "ReadySnapshots":
        """Write one run's snapshots to ``targets`` so it can be audited or rerun without the raw tables."""
        map_concurrently(
            lambda name: targets[name].replace(
                self.snapshot(spark, name, run_time, rules)
            ),
            targets,
        )
        return ReadySnapshots(targets)


@dataclass(frozen=True)
class ReadySnapshots:
    """Locations of precomputed point-in-time snapshots, keyed by the names in `SNAPSHOT_SCHEMAS`."""

    locations: Mapping[str, Location]

    def snapshot(
        self, spark: SparkSession, name: str, as_of: AsOf, rules: Rules = DEFAULT_RULES
    ) -> DataFrame:
        """Read a snapshot listed in `SNAPSHOT_SCHEMAS`. Raises `SourceError` if it is unreadable or lacks a column."""
        if isinstance(as_of, RunRange):
            raise ValueError(
                "snapshots describe one moment; a range of runs needs the raw tables"
            )
        return _read_named_source(spark, self.locations, name, SNAPSHOT_SCHEMAS[name])


Inputs = RawTables | ReadySnapshots


def read_snapshots(
    spark: SparkSession, data_dir: str, run_time: datetime, *names: str
) -> list[DataFrame]:
    """Return the named snapshots of an extract, in the order requested."""
    inputs = RawTables.in_folder(data_dir)
    return map_concurrently(lambda name: inputs.snapshot(spark, name, run_time), names)


def read_with_context(
    spark: SparkSession, data_dir: str, run_time: datetime, *names: str
) -> list[DataFrame]:
    """Return an extract's well context with duplicate counts, followed by the named snapshots."""
    snapshot_dfs = read_snapshots(spark, data_dir, run_time, *CONTEXT_SOURCES, *names)
    return [
        build_counted_context(*snapshot_dfs[: len(CONTEXT_SOURCES)]),
        *snapshot_dfs[len(CONTEXT_SOURCES) :],
    ]


def _read_named_source(
    spark: SparkSession,
    locations: Mapping[str, Location],
    name: str,
    schema: StructType,
) -> DataFrame:
    if name not in locations:
        raise SourceError(f"no location is given for {name}")
    return read_source(spark, locations[name], schema)
