"""Deduplicate a DataFrame to one row per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, xxhash64


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any ``extra_aggs``. Nulls sort as oldest.

    Uses an aggregate rather than a window, so each input partition is partially aggregated before the shuffle
    and even a skewed key with a third of the rows costs no more than any other. It also works on streams.
    """
    return _pick_per_key(df, keys, order, F.max, extra_aggs)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the earliest row per key by ``order``. See `latest_per_key` for details."""
    return _pick_per_key(df, keys, order, F.min, extra_aggs)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in order
    ]
    aggregated = aggregate_sorted(
        df, keys, agg_func(struct(*order, *value_columns)).alias("_row"), *extra_aggs
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.selectExpr(*columns, *aggregated.columns[len(keys) + 1 :])


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(...)``, optimised for the sort-based aggregation Spark uses for structs and strings.

    Spark sorts fastest when keys differ in their first eight bytes. Well ids share a common prefix, so a hash
    of the keys is prepended to the grouping columns.
    """
    if not keys:
        return df.agg(*aggregates)
    return (
        df.groupBy(xxhash64(*keys).alias("_hash"), *keys).agg(*aggregates).drop("_hash")
    )
