"""Registry of built-in queries, incremental stores and streaming jobs, keyed by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wellqueue.alerts import queries as alerts
from wellqueue.dispatch import queries as dispatch
from wellqueue.incremental import queries as incremental
from wellqueue.incremental.production import ProductionStore
from wellqueue.incremental.status_periods import StatusHistoryStore
from wellqueue.incremental.work_orders import WorkOrderStore
from wellqueue.models import queries as models
from wellqueue.plans import drills
from wellqueue.plans import queries as plans
from wellqueue.reports import queries as reports
from wellqueue.sources import queries as sources
from wellqueue.streaming.archive import TelemetryArchive
from wellqueue.streaming.comms_windows import AreaCommsWindows
from wellqueue.streaming.field import (
    DefermentTotals,
    FloodEscalations,
    WellStatus,
    WorkQueue,
)
from wellqueue.streaming.rtu import DoubleFaults, LowBatterySessions, RtuAlerts
from wellqueue.tracing import stages, values


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``. Each takes a SparkSession and an extract directory."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    plans,
    drills,
    sources,
    alerts,
    stages,
    values,
    reports,
    dispatch,
    incremental,
    models,
)

# Incremental stores, keyed by source table name.
STORES = {
    "daily_gas": ProductionStore,
    "work_order_changes": WorkOrderStore,
    "well_codings": StatusHistoryStore,
}

STREAM_JOBS = {
    "telemetry_archive": TelemetryArchive,
    "rtu_alerts": RtuAlerts,
    "area_comms_windows": AreaCommsWindows,
    "double_faults": DoubleFaults,
    "low_battery_sessions": LowBatterySessions,
    "well_status": WellStatus,
    "work_queue": WorkQueue,
    "deferment_totals": DefermentTotals,
    "flood_escalations": FloodEscalations,
}
