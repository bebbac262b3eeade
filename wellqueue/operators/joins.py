"""Helpers for null-safe joins, skew-safe joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, but treat null join keys as equal."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), join_conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def skew_safe_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a possibly skewed ``df`` to ``lookup_df``, an aggregate grouped by ``keys``.

    Adaptive execution splits a skewed join only when both sides come directly from a shuffle, but Spark would
    reuse the aggregate's partitioning instead. Wrapping the join keys in an expression forces a new shuffle.
    """
    rekeyed = lookup_df.withColumns(
        {key: when(col(key).isNotNull(), col(key)) for key in keys}
    )
    return df.join(rekeyed, list(keys), "left")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
