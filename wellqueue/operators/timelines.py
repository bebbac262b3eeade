"""Skew-safe lag and lead over per-key time series, some of which may be too large for one task.

Regular keys use a single window partition. Hot keys are range-partitioned into slices of roughly equal size that run
in separate tasks. Each slice gets a boundary row at either end with the nearest values from outside the slice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    rank,
    row_number,
    struct,
    when,
    xxhash64,
)

from wellqueue.operators.hot_keys import HotKeys
from wellqueue.operators.joins import union_all
from wellqueue.operators.ranking import with_range_number


def with_neighbours(
    df: DataFrame,
    hot_keys: HotKeys,
    order: Sequence[str],
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    drop_repeats: bool = False,
) -> DataFrame:
    """Add ``previous_<name>`` and ``following_<name>``: the nearest non-null value before or after each row.

    Works like ``lag`` and ``lead``, or as an as-of join when applied to the union of two tables. If
    ``drop_repeats`` is set, rows are deduplicated on the key and order columns.
    """
    keys = hot_keys.keys
    sliced = df.filter(~hot_keys.is_hot).withColumns(
        {"_slice": lit(0), "_edge": lit(0)}
    )
    if hot_keys.counters:
        hot_rows = df.filter(hot_keys.is_hot)
        hot_rows = with_range_number(
            hot_rows.distinct() if drop_repeats else hot_rows, [*keys, *order], "_slice"
        )
        sliced = union_all(
            [
                sliced,
                hot_rows.withColumn("_edge", lit(0)),
                *_build_boundary_rows(hot_rows, keys, order, previous, following),
            ]
        )
    # A leading hash column speeds up the sort; see `latest.aggregate_sorted`.
    sliced = sliced.withColumn("_hash", xxhash64(*keys, "_slice"))

    slice_window = Window.partitionBy("_hash", *keys, "_slice")
    added_columns = []
    for prefix, names, direction in (
        ("previous", previous, asc),
        ("following", following, desc),
    ):
        window = slice_window.orderBy(*map(direction, ["_edge", *order]))
        neighbours = {
            f"{prefix}_{name}": _previous_non_null(name, window) for name in names
        }
        # Keep the first duplicate in window order: it is the only one whose neighbour is not another duplicate.
        is_first = (
            rank().over(window) == row_number().over(window)
            if drop_repeats and names
            else lit(True)
        )
        sliced = sliced.withColumns({**neighbours, "_is_first": is_first}).filter(
            "_is_first"
        )
        added_columns += neighbours
    return sliced.filter("_edge = 0").select(*df.columns, *added_columns)


def _build_boundary_rows(
    hot_rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> list[DataFrame]:
    def build_sort_key(name: str) -> Column:
        return when(col(name).isNotNull(), struct(*order))

    endpoints = hot_rows.groupBy(*keys, "_slice").agg(
        *(
            max_by(name, build_sort_key(name)).alias(f"last_{name}")
            for name in previous
        ),
        *(
            min_by(name, build_sort_key(name)).alias(f"first_{name}")
            for name in following
        ),
    )
    key_window = Window.partitionBy(*keys)
    previous_values = [
        _previous_non_null(f"last_{name}", key_window.orderBy("_slice")).alias(name)
        for name in previous
    ]
    following_values = [
        _previous_non_null(f"first_{name}", key_window.orderBy(desc("_slice"))).alias(
            name
        )
        for name in following
    ]
    return [
        endpoints.select(*keys, "_slice", lit(edge).alias("_edge"), *boundary_values)
        for edge, boundary_values in ((-1, previous_values), (1, following_values))
        if boundary_values
    ]


def _previous_non_null(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
