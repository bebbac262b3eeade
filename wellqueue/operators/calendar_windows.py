"""Window helpers for data with one row per key and day or hour, where the date range bounds each group's size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    pmod,
    row_number,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

ROWS_PER_TASK = 2**18


def repartition_by_row_count(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition roughly ``row_count`` rows by ``keys`` to bound the rows that downstream windows sort per task.

    Adaptive execution coalesces partitions by compressed size, which greatly underestimates sort memory, and never
    creates more than ``spark.sql.shuffle.partitions``.
    """
    if row_count <= ROWS_PER_TASK:
        return rows
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(row_count // ROWS_PER_TASK + 1, shuffle_partitions), *keys
    )


def consecutive_run_id(keys: Sequence[str], order_col: str) -> Column:
    """Return a gaps-and-islands ID shared by a key's rows with consecutive ``order_col`` dates or integers."""
    return col(order_col) - row_number().over(
        Window.partitionBy(*keys).orderBy(order_col)
    )


def with_trailing_moments(
    rows: DataFrame, keys: Sequence[str], day: str, value: Column, days: int
) -> DataFrame:
    """Add the ``count``, ``mean`` and sample standard ``deviation`` of ``value`` over the ``days`` preceding each row.

    Spark recomputes a sliding frame for every row. To avoid that, dates are bucketed into periods of ``days``, so
    each frame is a prefix of the current period plus a suffix of the previous one. Both are running aggregates and
    no value is ever subtracted out, so a spike leaves no rounding error behind once it exits the frame.
    """
    epoch_day = unix_date(day)
    exploded = rows.withColumn("_age", explode(array(lit(0), lit(1)))).filter(
        expr("_age = 0") | value.isNotNull()
    )
    exploded = exploded.withColumns(
        {
            "_period": floor(epoch_day / days) + col("_age"),
            "_offset": pmod(epoch_day, lit(days)),
        }
    )
    period_window = Window.partitionBy(*keys, "_period")
    prefix_frame = period_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_frame = period_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partial_moments = exploded.withColumns(
        {
            "_new": _window_moments(when(col("_age") == 0, value), prefix_frame),
            "_old": _window_moments(when(col("_age") == 1, value), suffix_frame),
        }
    )
    count = expr("_new.count + _old.count")
    delta = expr("_old.mean - _new.mean")
    old_weight = try_divide(col("_old.count"), count)
    sum_squares = expr(
        "_new.squares + _old.squares"
    ) + delta * old_weight * delta * col("_new.count")
    return partial_moments.filter("_age = 0").select(
        *rows.columns,
        count.alias("count"),
        (col("_new.mean") + delta * old_weight).alias("mean"),
        when(count > 1, sqrt(sum_squares / (count - 1))).alias("deviation"),
    )


def _window_moments(value: Column, frame: WindowSpec) -> Column:
    count = F.count(value).over(frame)
    return struct(
        count.alias("count"),
        coalesce(avg(value).over(frame), lit(0.0)).alias("mean"),
        coalesce(var_pop(value).over(frame) * count, lit(0.0)).alias("squares"),
    )
