"""Base class and shared helpers for streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wellqueue.alerts.rules import DEFAULT_RULES, Rules
from wellqueue.scratch import working_tables
from wellqueue.sources.locations import Location, read_source, nullify_non_finite
from wellqueue.sources.schemas import TABLE_SCHEMAS
from wellqueue.sources.stored import DEFAULT_BUCKETS, StoredTable, hash_bucket

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, table: str, input_dir: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that land in ``input_dir``, using the declared schema of the raw ``table``."""
    return nullify_non_finite(
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .options(**options)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """A streaming query whose tables and checkpoint are stored under ``folder``.

    Spark replays a micro-batch if the job stopped before committing it. Every `store` is idempotent,
    which gives exactly-once results across restarts.
    """

    streams: ClassVar[tuple[str, ...]]
    """The raw tables that `start` takes as streams, in order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lookups: Mapping[str, Location] | None = None,
        rules: Rules = DEFAULT_RULES,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        """``lookups`` maps static lookup tables to their locations. ``buckets`` must not change once set."""
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self._lookups = lookups or {}
        self._buckets = buckets

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming plan, which emits the new or updated rows in each micro-batch."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of `changes` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(
        self,
        *streams: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query. ``every`` is the trigger interval; if unset, process the available data and stop.

        ``state_partitions`` cannot change after the first start. Spark never coalesces state partitions, so the
        default, the session's shuffle partition count, can be far too high for a small stream.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.changes(*streams).writeStream.outputMode("update").trigger(**trigger)
        )
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_KEY)
        self.spark.conf.set(
            SHUFFLE_PARTITIONS_KEY, state_partitions or original_partitions
        )
        try:
            return writer.foreachBatch(self._store_batch).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS_KEY, original_partitions)

    @working_tables()
    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Use the job's session: the stream's own disables adaptive execution, which handles skewed joins and writes.
        view_name = f"batch_{uuid.uuid4().hex}"
        batch_df.createGlobalTempView(view_name)
        cached_df = self.spark.table(f"global_temp.{view_name}").persist()
        try:
            self.store(cached_df, batch_id)
        finally:
            cached_df.unpersist()
            self.spark.catalog.dropGlobalTempView(view_name)

    def _lookup(self, table: str) -> DataFrame:
        return read_source(self.spark, self._lookups[table], TABLE_SCHEMAS[table])

    def _table(
        self, name: str, schema: StructType, partition_by: str, *sort_columns: str
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, sort_columns
        )

    def _bucketed_table(self, name: str, schema: StructType, key: str) -> StoredTable:
        return self._table(name, schema, hash_bucket(key, self._buckets), key)
