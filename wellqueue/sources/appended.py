"""Merge-on-read state tables, to which each batch appends only its changes.

Reads merge the appended rows with a single aggregation. Partitions are compacted to keep reads cheap, but only after
enough appends to amortise the cost of the rewrite.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from wellqueue import filesystem
from wellqueue.operators.joins import join_null_safe, union_all
from wellqueue.sources.schemas import LONG
from wellqueue.sources.stored import Partition, StoredTable

# Compact a partition above FEW_WRITES writes if it is at least 25% larger than its largest write,
# and above MANY_WRITES writes regardless of size.
FEW_WRITES, MANY_WRITES = 16, 512
COMPACTION_GROWTH_FACTOR = 1.25

# Captures a file's partition value and the UUID that Spark assigns to all files of one write.
PART_FILE_PATTERN = re.compile(r"=([^/]+)/part-\d+-([0-9a-f-]{36})[^/]*$")

RowFilter = Callable[[DataFrame], DataFrame]


def make_key_filter(keys_df: DataFrame) -> RowFilter:
    """Build a filter that keeps the rows matching ``keys_df``, using a null-safe semi join."""
    return lambda rows: join_null_safe(
        rows, keys_df.distinct(), keys_df.columns, "semi"
    )


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table that ``combine`` reduces to one row per key.

    ``combine`` must be associative, commutative and idempotent, so that batches can be appended without reading
    existing rows and can safely be replayed or reordered.
    """

    log: StoredTable
    combine: Callable[[DataFrame], DataFrame]

    def add(self, batch: DataFrame) -> None:
        """Upsert the batch by key."""
        self.log.append(self.combine(batch))
        compact(self.log, self.combine)

    def read(
        self,
        partitions: Collection[Partition] | None = None,
        only: RowFilter | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally limited to ``partitions``. ``only`` must filter on key columns."""
        log_df = self.log.read(partitions)
        return self.combine(only(log_df) if only else log_df).to(self.log.schema)


class DerivedTable:
    """A table of distinct rows that is recomputed incrementally and supports deletes.

    Each insert or delete appends the row with its ``version`` incremented: odd versions are live and even versions
    are tombstones.
    """

    def __init__(self, base_table: StoredTable) -> None:
        self._columns = base_table.schema.names
        self.log = replace(
            base_table,
            schema=StructType([*base_table.schema, StructField("version", LONG)]),
        )

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._present(self.log.read()).drop("version")

    def traces(self, only: RowFilter) -> DataFrame:
        """Return the rows matching ``only`` with a ``present`` flag, including those deleted since the last compaction.

        Only the table's writer should call this.
        """
        self.log.finish_pending()
        return (
            only(self.log.read())
            .groupBy(*self._columns)
            .agg(expr("max(version) % 2 = 1 AS present"))
        )

    def replace(
        self,
        scope: RowFilter,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Replace the rows matching ``scope`` (within ``partitions``, if given) with ``rows``, writing only changes."""
        self.log.finish_pending()
        combined_df = union_all(
            [scope(self.log.read(partitions)), rows.select(*self._columns)]
        )
        versioned_df = combined_df.groupBy(*self._columns).agg(
            expr("nvl(max(version), 0) + 1 AS version"),
            expr("any(version IS NULL) AS wanted"),
        )
        self.log.append(versioned_df.filter("wanted = (version % 2 = 1)"))
        compact(self.log, self._present)

    def _present(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self._columns)
            .agg(F.max("version").alias("version"))
            .filter("version % 2 = 1")
        )


def compact(log: StoredTable, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Rewrite the partitions that exceed the compaction thresholds, applying ``merge`` to their rows."""
    files_by_partition = defaultdict(list)
    for url in log.read().inputFiles():
        if match := PART_FILE_PATTERN.search(url):
            files_by_partition[match[1]].append((match[2], url))

    def needs_compaction(partition: str) -> bool:
        if (
            len({write_id for write_id, _ in files_by_partition[partition]})
            <= FEW_WRITES
        ):
            return False
        sizes = Counter()
        for write_id, url in files_by_partition[partition]:
            sizes[write_id] += filesystem.get_size_and_mtime(log.spark, url)[0]
        return len(
            sizes
        ) > MANY_WRITES or sizes.total() >= COMPACTION_GROWTH_FACTOR * max(
            sizes.values()
        )

    log.revise(
        list(filter(needs_compaction, files_by_partition)), merge, may_empty=True
    )
