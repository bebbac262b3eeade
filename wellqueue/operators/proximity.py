"""Exact radius searches that avoid comparing all pairs of points in a dense cluster.

Space is divided into cubic grid cells twice the radius wide, so each probe only searches eight cells. Sparse cells
are compared point by point. A *dense* cell is tested by its bounding box: it is pruned if outside the radius,
counted in full if entirely inside it, and otherwise split into octants and tested again. Input points must have
``id`` and ``position`` columns.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from wellqueue.concurrency import map_concurrently
from wellqueue.functions.geo import EARTH_RADIUS_M, to_cartesian, chord_to_distance_m
from wellqueue.operators.components import with_component
from wellqueue.operators.joins import union_all
from wellqueue.scratch import materialize

CROWDED_TARGETS = 128
MAX_DEPTH = 24

# At this depth or deeper, any two points in the same cell are within the radius of each other.
TILE_DEPTH = 2
TILE_BITS = 21
MIN_CLUSTER_RADIUS_M = 15

AXES = ("x", "y", "z")


def nearest_within(
    probes: DataFrame, targets: DataFrame, radius_m: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return each probe's count of ``nearby`` targets, the ``nearest`` of them and its ``distance_m``.

    Ties are broken by the smallest id. A point that is both a probe and a target does not match itself.
    Points only match if they have the same values in the ``by`` columns.
    """
    # A target up to a metre beyond the bound can still tie after rounding. The rest are counted but not sorted.
    is_candidate = expr("target != probe AND (bound IS NULL OR chord <= bound + 1)")
    candidate = when(
        is_candidate,
        struct(chord_to_distance_m(col("chord")).alias("distance_m"), "target"),
    )

    def sum_weights(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("probe", candidate.alias("contender")).agg(
            F.sum("weight").alias("weight")
        )

    summary = (
        _search_within_radius(
            probes, targets, radius_m, sum_weights, find_nearest=True, by=by
        )
        .groupBy(col("probe").alias("id"))
        .agg(F.sum("weight").alias("in_reach"), F.min("contender").alias("best"))
    )
    self_matches = targets.selectExpr("id", "1 AS itself")
    return (
        probes.join(summary, "id", "left")
        .join(self_matches, "id", "left")
        .fillna(0, ["in_reach", "itself"])
        .selectExpr(
            "id",
            "in_reach - itself AS nearby",
            "best.target AS nearest",
            "best.distance_m",
        )
    )


def with_cluster(points: DataFrame, radius_m: int) -> DataFrame:
    """Add a ``cluster`` id for each connected component, linking points that are within the radius of each other."""
    if radius_m < MIN_CLUSTER_RADIUS_M:
        raise ValueError(f"the radius must be at least {MIN_CLUSTER_RADIUS_M} m")
    tile_ids = [
        _patch(col(name), radius_m).alias(name) for name in ("probe_at", "target_at")
    ]
    edges = _search_within_radius(
        points,
        points,
        radius_m,
        lambda pairs: pairs.select(*tile_ids).distinct(),
        find_nearest=False,
    )
    tiled = points.withColumn("_patch", _patch(to_cartesian(col("position")), radius_m))
    return (
        with_component(tiled, "_patch", edges)
        .withColumnRenamed("component", "cluster")
        .drop("_patch")
    )


def _search_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius_m: int,
    reduce_pairs: Callable[[DataFrame], DataFrame],
    find_nearest: bool,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find probe-target pairs within the radius and apply ``reduce_pairs`` to them.

    Each pair represents ``weight`` targets within the radius of ``probe``, including ``target``.

    At each depth, ``active_targets`` holds the targets still in dense cells, and ``frontier`` the cells that each
    probe has yet to search. A frontier row is ``counted`` if its cell was already counted in full and is searched
    only for the nearest target, which is at most ``bound`` away. All distances are chord lengths through the Earth.
    """
    max_chord = 2 * EARTH_RADIUS_M * math.sin((radius_m + 0.5) / (2 * EARTH_RADIUS_M))
    # Each group has its own grid, identified by the fourth element of the cell key.
    point = to_cartesian(col("position")).withField(
        "grid", xxhash64(*by) if by else expr("0L")
    )
    frontier = probes.select(
        col("id").alias("probe"), point.alias("probe_at"), lit(False).alias("counted")
    )
    frontier = frontier.withColumn("bound", lit(None).cast("double"))
    frontier = frontier.withColumn(
        "parent", explode(_neighbouring_cells(col("probe_at"), radius_m))
    )
    active_targets = targets.select(
        col("id").alias("target"), point.alias("target_at"), expr("1L AS weight")
    )
    active_targets = active_targets.withColumn("cube", _cell_key(radius_m, 0))
    pair_metrics = {
        "weight": expr("if(counted, 0, weight)"),
        "chord": _chord_distance(),
    }

    def filter_and_reduce(*pairs: DataFrame) -> DataFrame:
        return reduce_pairs(
            union_all(pairs).withColumns(pair_metrics).filter(col("chord") < max_chord)
        )

    results = []
    for depth in range(MAX_DEPTH + 1):
        active_targets = active_targets.withColumns(
            {"parent": col("cube"), "cube": _cell_key(radius_m, depth)}
        )
        dense_cells = _summarise_dense_cells(active_targets)
        if depth == MAX_DEPTH or dense_cells.isEmpty():
            break
        dense_cells = materialize(dense_cells)
        # Frontier rows are small but expensive to process, so data size is a poor guide to the partition count.
        frontier = frontier.repartition(
            probes.sparkSession.sparkContext.defaultParallelism, "probe"
        )
        sparse_pairs = frontier.join(
            active_targets.join(dense_cells, "cube", "anti"), "parent"
        )
        dense_pairs = _with_distance_bounds(
            frontier.join(dense_cells, "parent")
        ).filter(col("near") < max_chord)
        dense_pairs = dense_pairs.withColumn(
            "whole", (col("far") < max_chord) & lit(depth >= TILE_DEPTH)
        )
        dense_targets = active_targets.join(dense_cells, "cube", "semi")
        outputs = (
            filter_and_reduce(
                sparse_pairs,
                dense_pairs.withColumn("weight", expr("if(whole, weight, 0)")),
            ),
            _select_cells_to_refine(dense_pairs, find_nearest),
            _collapse_colocated_targets(dense_targets) if depth == 0 else dense_targets,
        )
        matches, frontier, active_targets = map_concurrently(materialize, outputs)
        results.append(matches)
    return union_all(
        [*results, filter_and_reduce(frontier.join(active_targets, "parent"))]
    )


def _summarise_dense_cells(active_targets: DataFrame) -> DataFrame:
    """Return each dense cell's total weight, bounding box and target with the smallest id."""
    cells = active_targets.groupBy("parent", "cube").agg(
        count("*").alias("size"),
        F.sum("weight").alias("weight"),
        F.min(struct("target", "target_at")).alias("first"),
        struct(*(F.min(f"target_at.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"target_at.{axis}").alias(axis) for axis in AXES)).alias(
            "high"
        ),
    )
    return cells.filter(col("size") > CROWDED_TARGETS).select(
        "parent", "cube", "weight", "first.*", "low", "high"
    )


def _with_distance_bounds(pairs: DataFrame) -> DataFrame:
    """Add the minimum (``near``) and maximum (``far``) distance from the probe to the cell's bounding box."""
    offsets = [
        (expr(f"low.{axis} - probe_at.{axis}"), expr(f"probe_at.{axis} - high.{axis}"))
        for axis in AXES
    ]
    min_distance = _euclidean_norm(
        [greatest(below, above, lit(0.0)) for below, above in offsets]
    )
    max_distance = _euclidean_norm([least(below, above) for below, above in offsets])
    return pairs.withColumns({"near": min_distance, "far": max_distance})


def _select_cells_to_refine(dense_pairs: DataFrame, find_nearest: bool) -> DataFrame:
    """Select dense cells that are not yet fully counted or could improve on the nearest dense-cell target so far."""
    columns = ("probe", "probe_at", "whole AS counted", "bound", "cube AS parent")
    is_candidate = expr("bound IS NULL OR near <= bound + 1") & lit(find_nearest)
    partial_cells = dense_pairs.filter(~is_candidate & ~col("whole")).selectExpr(
        *columns
    )

    def build_sort_key(chord: Column) -> Column:
        return struct(chord_to_distance_m(chord).alias("metres"), "target")

    is_not_self = expr("target != probe")
    probe_window = Window.partitionBy("probe")
    nearest = F.min(when(is_not_self, build_sort_key(_chord_distance()))).over(
        probe_window
    )
    bound = least(
        "bound", F.min(when(is_not_self, _chord_distance())).over(probe_window)
    )
    candidates = dense_pairs.filter(is_candidate).withColumns(
        {"beaten": build_sort_key(col("near")) >= nearest, "bound": bound}
    )
    return partial_cells.union(
        candidates.filter("beaten IS NOT TRUE OR NOT whole").selectExpr(*columns)
    )


def _collapse_colocated_targets(active_targets: DataFrame) -> DataFrame:
    """Collapse targets at the same position into at most two weighted rows.

    Subdividing a cell cannot separate them. Two rows are kept because one may be the probe itself.
    """
    numbered = active_targets.withColumn(
        "nth", row_number().over(Window.partitionBy("target_at").orderBy("target"))
    )
    representatives = numbered.filter("nth <= 2").join(
        active_targets.groupBy("target_at").count(), "target_at"
    )
    return representatives.withColumn("weight", expr("if(nth = 1, 1, count - 1)")).drop(
        "nth", "count"
    )


def _chord_distance() -> Column:
    return _euclidean_norm(
        [expr(f"probe_at.{axis} - target_at.{axis}") for axis in AXES]
    )


def _euclidean_norm(components: list[Column]) -> Column:
    return sqrt(sum(component * component for component in components))


def _grid_coordinates(point: Column, radius_m: int) -> list[Column]:
    """Return a point's coordinates in units of top-level cell width. The extra metre allows for distance rounding."""
    return [point[axis] / (2 * (radius_m + 1)) for axis in AXES]


def _cell_key(radius_m: int, depth: int) -> Column:
    point = col("target_at")
    return array(
        *(
            floor(coordinate * 2**depth)
            for coordinate in _grid_coordinates(point, radius_m)
        ),
        point["grid"],
    )


def _neighbouring_cells(point: Column, radius_m: int) -> Column:
    corner = array(
        *(floor(coordinate - 0.5) for coordinate in _grid_coordinates(point, radius_m)),
        point["grid"],
    )
    return transform(
        expr("sequence(0, 7)"),
        lambda octant: transform(
            corner, lambda start, axis: start + getbit(octant, axis)
        ),
    )


def _patch(point: Column, radius_m: int) -> Column:
    """Encode a point's cell at `TILE_DEPTH` as an integer tile id. Clustering runs on tiles rather than points."""
    x, y, z = (
        floor(coordinate * 2**TILE_DEPTH)
        for coordinate in _grid_coordinates(point, radius_m)
    )
    return (x * 2**TILE_BITS + y) * 2**TILE_BITS + z
