"""Build the detail table rows from the sources, skipping alert families whose sources are unreadable."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wellqueue.alerts import families
from wellqueue.alerts.context import build_counted_context
from wellqueue.alerts.inputs import CONTEXT_SOURCES, Inputs
from wellqueue.alerts.layouts import PRIORITY_RECORD_SCHEMA, to_detail_table
from wellqueue.alerts.routing import exclude_abandonment, route_to_teams
from wellqueue.alerts.rules import DEFAULT_RULES, Rules
from wellqueue.alerts.runs import AsOf, select_schema_columns
from wellqueue.concurrency import map_concurrently
from wellqueue.scratch import materialize
from wellqueue.sources.locations import scan_failure
from wellqueue.sources.schemas import SourceError

log = logging.getLogger(__name__)

# Display-only snapshot columns. They do not affect whether an alert fires, its level or its team.
ANNOTATION_COLUMNS = (
    "well_name",
    "facility_id",
    "area",
    "route",
    "latitude",
    "longitude",
    "choke_status_created_by",
    "choke_status_date",
    "choke_status_comments",
    "work_order_description",
    "work_order_requester",
)


@dataclass(frozen=True)
class AlertFamily:
    """An alert family's function and the names of the snapshots passed to it after the well context."""

    alerts: Callable[..., DataFrame]
    sources: tuple[str, ...] = ()


ALERT_FAMILIES = {
    "deferment": AlertFamily(families.deferment_alerts),
    "work_order": AlertFamily(families.work_order_alerts, ("work_orders",)),
    "flood": AlertFamily(families.flood_alerts, ("floods",)),
    "cumulative_deferment": AlertFamily(
        families.cumulative_deferment_alerts, ("streaks",)
    ),
    "inspection": AlertFamily(families.inspection_alerts, ("inspections",)),
    "rtu": AlertFamily(families.rtu_alerts, ("battery", "comms")),
}


@dataclass(frozen=True)
class FieldState:
    """The materialized well context, the loaded snapshots, and the error message for each unreadable source."""

    context: DataFrame
    snapshots: Mapping[str, DataFrame]
    unreadable: Mapping[str, str]


@dataclass(frozen=True)
class Priorities:
    """The computed alerts and the error message for each skipped alert family."""

    alerts: DataFrame
    skipped: Mapping[str, str]


def field_state(
    spark: SparkSession,
    inputs: Inputs,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    annotated: bool = True,
) -> FieldState:
    """Load the sources for the enabled alert families and materialize their shared well context.

    Raises `SourceError` if a context source cannot be loaded, since every family depends on it.
    """

    def try_load_snapshot(name: str) -> DataFrame | str:
        try:
            return inputs.snapshot(spark, name, as_of, rules)
        except SourceError as error:
            if name in CONTEXT_SOURCES:
                raise
            return str(error)

    source_names = [
        *CONTEXT_SOURCES,
        *(
            source
            for family in rules.families
            for source in ALERT_FAMILIES[family].sources
        ),
    ]
    snapshots, unreadable = _run_concurrently(try_load_snapshot, source_names)
    if not annotated:
        snapshots = {name: _nullify_annotations(df) for name, df in snapshots.items()}
    context = build_counted_context(*(snapshots[name] for name in CONTEXT_SOURCES))
    return FieldState(materialize(context), snapshots, unreadable)


def compute_available_priorities(
    state: FieldState, rules: Rules = DEFAULT_RULES
) -> Priorities:
    """Compute alerts for each enabled family, skipping those with unreadable sources. Other failures propagate.

    Each family runs as a separate Spark job, so a corrupt file only affects the family that reads it.
    """

    def try_compute_alerts(name: str) -> DataFrame | str:
        family = ALERT_FAMILIES[name]
        errors = [
            state.unreadable[source]
            for source in family.sources
            if source in state.unreadable
        ]
        if errors:
            return "; ".join(errors)
        sources = [state.snapshots[source] for source in family.sources]
        try:
            return materialize(
                family.alerts(state.context, *sources, getattr(rules, name))
            )
        except (PySparkException, Py4JJavaError):
            # The job also reads the context, so re-raise unless a source fails when scanned in isolation.
            if not (errors := list(filter(None, map(scan_failure, sources)))):
                raise
            return "; ".join(errors)

    alerts_by_family, skipped = _run_concurrently(
        try_compute_alerts, [name for name in ALERT_FAMILIES if name in rules.families]
    )
    for name, reason in skipped.items():
        log.warning("Skipping %s alerts: %s", name, reason)
    records = list(alerts_by_family.values()) or [
        select_schema_columns(state.context.limit(0), PRIORITY_RECORD_SCHEMA)
    ]
    return Priorities(families.union_priorities(records), skipped)


def daily_priorities(
    spark: SparkSession,
    inputs: Inputs,
    as_of: AsOf,
    rules: Rules = DEFAULT_RULES,
    annotated: bool = True,
) -> Priorities:
    """Compute the detail table rows for one run or a range of runs.

    The sources are not read again after this returns, so all downstream outputs are consistent.

    Spark cannot prune columns across materialized intermediate tables. Callers that do not need `ANNOTATION_COLUMNS`
    can pass ``annotated=False``: those columns are then null, and alerts that differ only in them are deduplicated.
    """
    priorities = compute_available_priorities(
        field_state(spark, inputs, as_of, rules, annotated), rules
    )
    routed = route_to_teams(
        exclude_abandonment(priorities.alerts, rules.abandonment_action), rules.routing
    )
    return Priorities(to_detail_table(routed, as_of), priorities.skipped)


def _nullify_annotations(rows: DataFrame) -> DataFrame:
    annotation_fields = (
        field for field in rows.schema if field.name in ANNOTATION_COLUMNS
    )
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in annotation_fields}
    )


def _run_concurrently(
    func: Callable[[str], DataFrame | str], names: Sequence[str]
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Call ``func`` on each name concurrently and return the DataFrames and the error messages, each keyed by name."""
    results = list(zip(names, map_concurrently(func, names), strict=True))
    errors = {name: result for name, result in results if isinstance(result, str)}
    return {name: result for name, result in results if name not in errors}, errors
