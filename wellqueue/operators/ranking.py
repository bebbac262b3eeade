"""Exact ranks, percentiles and running totals for groups, or whole tables, that are too large for one task.

Each group is range-partitioned by sort order into *blocks* of roughly equal size. Blocks are summed independently,
so the window over the whole group only processes one subtotal per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    struct,
    when,
)

from wellqueue.operators.joins import join_null_safe
from wellqueue.scratch import materialize


def cumulative_counts(
    counts: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the cumulative frequency of each value within its group.

    ``counts`` has one row per group and numeric ``value``, with its frequency in ``ties``. The result
    adds ``at_or_below`` and the group's ``population``. Nulls sort first.
    """
    totals = running_totals(counts, [value], {"ties": col("ties")}, by)
    return totals.withColumnsRenamed(
        {"running_ties": "at_or_below", "total_ties": "population"}
    )


def exact_percentile(value: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile over the output of `cumulative_counts`."""
    return F.min(
        when(col("at_or_below") * 100 >= col("population") * percent, col(value))
    )


def population_size(
    rows: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return each group's row count, or its sum of ``weight`` if given, as ``population``."""
    size = count("*") if weight is None else coalesce(F.sum(weight), lit(0))
    return rows.groupBy(*by).agg(size.alias("population"))


def average_rank(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add ``mean_rank`` and ``population``. Ranks start at 1 for the largest ``value``, and ties get their mean rank.

    Rows with a null value are unranked but count towards the population. ``rows`` is read more than once,
    so persist it first if it is expensive to compute.
    """
    counts = population_size(rows, [*by, value], weight).withColumnRenamed(
        "population", "ties"
    )
    mean_rank = when(
        col(value).isNotNull(), expr("population - at_or_below + (ties + 1) / 2")
    )
    ranks = cumulative_counts(counts, value, by).select(
        *by, value, mean_rank.alias("mean_rank"), "population"
    )
    return join_null_safe(rows, ranks, [*by, value])


def rank_quantile(
    rows: DataFrame, value: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add the `average_rank` columns and ``quantile``, the rank as a fraction of the population, in (0, 1]."""
    return average_rank(rows, value, by, weight).withColumn(
        "quantile", expr("mean_rank / population")
    )


def with_range_number(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Range-partition the rows by ``order`` into roughly equal partitions and add the partition id as ``name``.

    The result is materialized because Spark samples the range boundaries, so they could change on recomputation.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(name, spark_partition_id())
    )


def running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each amount, add its cumulative sum by ``order`` (``running_<name>``) and group total (``total_<name>``)."""
    partitioned = with_range_number(rows, [*by, *order], "_range")
    return _sum_by_blocks(partitioned, col("_range"), by, order, amounts).drop("_range")


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows consecutively from 1, like ``row_number`` but for groups of any size."""
    numbered = running_totals(rows, order, {"rows": lit(1)}, by)
    return numbered.withColumnRenamed("running_rows", name).drop("total_rows")


def _sum_by_blocks(
    rows: DataFrame,
    block: Column,
    by: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    # Use one struct as both the join key and the window partition key, so they share a shuffle and null groups match.
    keyed = rows.withColumn("_block", struct(*by, block.alias("_index")))
    group_window = Window.partitionBy(*(f"_block.{key}" for key in by)).orderBy(
        "_block._index"
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        keyed.groupBy("_block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_block",
            *(
                coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(
                    f"running_{name}"
                )
                for name in amounts
            ),
            *(F.sum(name).over(all_blocks).alias(f"total_{name}") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"running_{name}": col(f"running_{name}") + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return keyed.join(offsets, "_block").withColumns(running_sums).drop("_block")
