"""Detect hot keys: the few keys with enough rows to overload a task.

Partial aggregation protects against skew, but on nearly unique rows it reduces nothing and adds a full
shuffle. Detecting the hot keys lets a job pre-aggregate only their rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, expr, lit, struct, when

COUNTERS = 2**16
HOT_KEY_ROWS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """A table's key columns and the hash buckets (``counters``) with high row counts.

    There are no false negatives, since a bucket counts all rows of its keys. A normal key that hashes to a hot
    bucket is a false positive, which adds a little overhead but does not affect results.
    """

    keys: Sequence[str]
    counters: Sequence[int]
    total_rows: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find the keys with too many rows for one task."""
        return cls.with_share(rows, keys, 2 / COUNTERS, HOT_KEY_ROWS)

    @classmethod
    def with_share(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        min_share: float,
        row_threshold: int = 0,
    ) -> "HotKeys":
        """Find the keys with at least ``min_share`` of the rows, in a single scan with bounded output size."""
        bucket_counts = rows.groupBy(
            expr(_hash_bucket_expr(keys)).alias("counter")
        ).count()
        large_buckets = collect_list(
            when(col("count") > row_threshold, struct("counter", "count"))
        )
        total_rows, candidates = bucket_counts.agg(
            coalesce(F.sum("count"), lit(0)), large_buckets
        ).first()
        return cls(
            keys,
            [
                bucket
                for bucket, count in candidates
                if count >= int(total_rows * min_share)
            ],
            total_rows,
        )

    @property
    def is_hot(self) -> Column:
        """Whether a row has a hot key."""
        if not self.counters:
            return lit(False)
        return expr(
            f"{_hash_bucket_expr(self.keys)} IN ({', '.join(map(str, self.counters))})"
        )

    def thinned(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``reduce_fn`` to the rows with hot keys and pass the rest through unchanged."""
        if not self.counters:
            return rows
        return rows.filter(~self.is_hot).unionByName(
            reduce_fn(rows.filter(self.is_hot))
        )


def _hash_bucket_expr(keys: Sequence[str]) -> str:
    # Avoid Spark's partitioning hash, which would put all keys of a bucket in the same few partitions.
    return f"pmod(xxhash64({', '.join(keys)}), {COUNTERS})"
