"""Order each route's visits by priority level, using nearest-neighbour routing within each level.

Routes are processed in parallel, one task each. A route too large for one task is processed in segments:
Spark selects the stops closest to the crew's current position, and the task continues for as long as its
choices are guaranteed to match those it would make with the full set of stops.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, row_number, struct

from wellqueue.dispatch.driving import is_guaranteed_nearest, iter_nearest_neighbours
from wellqueue.functions.geo import distance_m, position
from wellqueue.functions.ladders import priority_sort_key
from wellqueue.operators.joins import union_all
from wellqueue.operators.latest import latest_per_key
from wellqueue.scratch import materialize
from wellqueue.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

STOPS_PER_TASK = 500_000
NUM_SALT_BUCKETS = 32

STOP_COLUMNS = ["corp_id", "route", "top_level", "latitude", "longitude"]
TOUR_SCHEMA = (
    "corp_id string, route string, top_level int, latitude double, longitude double, "
    "job_rank int, leg_m long, total_m long"
)


def route_visit_order(
    visits: DataFrame, stops_per_task: int = STOPS_PER_TASK
) -> DataFrame:
    """Compute ``job_rank`` and the leg and cumulative metres for each visit that has a route and a position."""
    routable_visits = visits.filter("route IS NOT NULL AND position IS NOT NULL")
    stops = routable_visits.select("corp_id", "route", "top_level", "position.*")
    initial_state_sql = "CAST(NULL AS struct<latitude: double, longitude: double, job_rank: int, total_m: long>)"
    remaining_stops = materialize(stops.withColumn("crew", expr(initial_state_sql)))
    segments = []
    while (
        not remaining_stops.groupBy("route")
        .count()
        .filter(col("count") > stops_per_task)
        .isEmpty()
    ):
        segment = materialize(
            _order_stops(
                _select_nearest_candidates(
                    _with_urgency_and_distance(remaining_stops), stops_per_task + 1
                ),
                stops_per_task,
            )
        )
        segments.append(segment)
        state_struct = struct("latitude", "longitude", "job_rank", "total_m").alias(
            "crew"
        )
        crew_states = latest_per_key(segment, ["route"], ["job_rank"]).select(
            "route", state_struct
        )
        remaining_stops = materialize(
            remaining_stops.drop("crew")
            .join(segment, "corp_id", "anti")
            .join(crew_states, "route")
        )
    segments.append(
        _order_stops(_with_urgency_and_distance(remaining_stops), stops_per_task)
    )
    return union_all(segments).drop("latitude", "longitude")


def _with_urgency_and_distance(stops: DataFrame) -> DataFrame:
    distance_from_crew = coalesce(distance_m(col("crew"), position()), lit(0))
    return stops.withColumns(
        {"urgency": priority_sort_key("top_level"), "reach": distance_from_crew}
    )


def _select_nearest_candidates(stops: DataFrame, limit: int) -> DataFrame:
    """Select each route's top ``limit`` stops by urgency and distance, first per salt bucket and then per route."""
    for partition_keys in (
        ["route", pmod(F.hash("corp_id"), lit(NUM_SALT_BUCKETS))],
        ["route"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy("urgency", "reach", "corp_id")
        )
        stops = (
            stops.withColumn("place", rank).filter(col("place") <= limit).drop("place")
        )
    return stops


def _order_stops(stops: DataFrame, stops_per_task: int) -> DataFrame:
    def order_route(route: pa.Table) -> pa.Table:
        route = route.sort_by("corp_id")
        crew_state = route["crew"][0].as_py()
        indices, leg_distances = zip(
            *_iter_route_legs(route, crew_state, is_whole=len(route) <= stops_per_task),
            strict=True,
        )
        leg_distances = np.array(leg_distances, dtype=np.int64)
        last_rank, previous_total_m = (
            (crew_state["job_rank"], crew_state["total_m"]) if crew_state else (0, 0)
        )
        return (
            route.select(STOP_COLUMNS)
            .take(list(indices))
            .append_column(
                "job_rank",
                pa.array(last_rank + 1 + np.arange(len(leg_distances)), pa.int32()),
            )
            .append_column("leg_m", pa.array(leg_distances))
            .append_column(
                "total_m", pa.array(previous_total_m + leg_distances.cumsum())
            )
        )

    return stops.groupBy("route").applyInArrow(order_route, TOUR_SCHEMA)


def _iter_route_legs(
    route: pa.Table, crew_state: dict | None, is_whole: bool
) -> Iterator[tuple[int, float]]:
    coordinates = np.column_stack(
        [route["latitude"].to_numpy(), route["longitude"].to_numpy()]
    )
    urgencies = route["urgency"].to_numpy()
    distances = route["reach"].to_numpy()
    origin = (
        np.array([crew_state["latitude"], crew_state["longitude"]])
        if crew_state
        else coordinates[urgencies.argmin()]
    )
    if not is_whole and not crew_state:
        # Without a crew position, candidates were selected by urgency and ID, which only determines the first stop.
        yield urgencies.argmin(), 0
        return
    current_position = origin
    for level in np.unique(urgencies):
        level_indices = np.flatnonzero(urgencies == level)
        # Only the last level present can be truncated, and no omitted stop is closer than its furthest candidate.
        radius_m = (
            math.inf
            if is_whole or level < urgencies.max()
            else distances[level_indices].max()
        )
        for index, leg_m in iter_nearest_neighbours(
            coordinates[level_indices], current_position
        ):
            if not is_guaranteed_nearest(leg_m, current_position, origin, radius_m):
                return
            yield level_indices[index], leg_m
            current_position = coordinates[level_indices[index]]
