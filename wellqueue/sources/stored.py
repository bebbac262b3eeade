"""Partitioned Parquet tables that support appends and dynamic partition overwrites."""

import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.types import StructField, StructType

from wellqueue import filesystem
from wellqueue.sources.schemas import INT

DEFAULT_BUCKETS = 8

# A partition value or its string representation.
Partition = int | date | str


def hash_bucket(key: str, num_buckets: int) -> str:
    """Return a hash partition expression, for tables without a suitable date column."""
    return f"pmod(hash({key}), {num_buckets})"


def week_number(date_expr: str) -> str:
    """Return a partition expression that groups dates into seven-day periods since the Unix epoch."""
    return f"CAST(floor(unix_date(CAST({date_expr} AS DATE)) / 7) AS INT)"


def month_number(date_expr: str) -> str:
    """Return a partition expression that groups dates by calendar month, as ``yyyyMM``."""
    return f"year(CAST({date_expr} AS DATE)) * 100 + month(CAST({date_expr} AS DATE))"


@dataclass(frozen=True)
class StoredTable:
    """A plain Parquet table with a single writer.

    ``partition_by`` is either a date column of ``schema`` or an integer SQL expression over its columns. Files
    are sorted by the ``order`` columns to enable data skipping for filters on those columns.

    Partition overwrites are not atomic: Spark deletes the old partition before moving the new one in. To avoid data
    loss on a crash, rows derived from the table itself are staged first, and the next write completes the commit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    order: tuple[str, ...] = ()

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. Return an empty DataFrame if it does not exist yet."""
        if not filesystem.exists(self.spark, self.path):
            return self.spark.range(0).filter("false").to(self.schema)
        derived_fields = (
            []
            if self._column in self.schema.names
            else [StructField(self._column, INT)]
        )
        df = self.spark.read.schema(
            StructType([*self.schema, *derived_fields])
        ).parquet(self.path)
        if partitions is not None:
            # Pass values as strings, because PySpark cannot convert the year 1 dates that a clock reset produces.
            df = df.filter(col(self._column).isin(*map(str, partitions)))
        return df.to(self.schema)

    def overwrite(
        self, df: DataFrame, partitions_to_clear: Collection[Partition] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions_to_clear``.

        Use this only for data that can be recomputed without reading this table.
        """
        self.finish_pending()
        self._swap_in(df, self._left_empty(partitions_to_clear, df))

    def revise(
        self,
        partitions: Collection[Partition],
        transform: Callable[[DataFrame], DataFrame],
        may_empty: bool = False,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``. Set ``may_empty`` if it can leave a partition empty."""
        self.finish_pending()
        if partitions:
            transform(self.read(partitions)).to(self.schema).write.parquet(
                f"{self._pending}/rows", "overwrite"
            )
            empty_partitions = (
                self._left_empty(partitions, self._pending_rows()) if may_empty else []
            )
            filesystem.write_json(
                self.spark, f"{self._pending}/state.json", {"emptied": empty_partitions}
            )
            self.finish_pending()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self.finish_pending()
        self._write(df, "append")

    def append_new(self, df: DataFrame, id_column: str) -> list[Partition]:
        """Deduplicate ``df`` by id, append the rows with new ids, and return the partitions present in ``df``.

        Only existing ids within those partitions and the batch's id range are read. When ids increase with
        arrival time, Parquet statistics limit the scan to a few recent files.
        """
        partitions_agg = collect_set(expr(self.partition_by))
        affected_partitions, min_id, max_id = df.agg(
            partitions_agg, F.min(id_column), F.max(id_column)
        ).first()
        if affected_partitions:
            existing_df = self.read(affected_partitions).filter(
                col(id_column).between(min_id, max_id)
            )
            self._write(
                df.dropDuplicates([id_column]).join(existing_df, id_column, "anti"),
                "append",
            )
        return affected_partitions

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values of ``df``."""
        return [row[0] for row in df.selectExpr(self.partition_by).distinct().collect()]

    def finish_pending(self) -> None:
        """Commit any staged rewrite, including one whose previous commit was interrupted."""
        state = filesystem.read_json(self.spark, f"{self._pending}/state.json")
        if state:
            self._swap_in(self._pending_rows(), state["emptied"])
            filesystem.write_json(self.spark, f"{self._pending}/state.json", {})

    @property
    def _column(self) -> str:
        return self.partition_by if self.partition_by in self.schema.names else "part"

    @property
    def _pending(self) -> str:
        return f"{self.path}.pending"

    def _pending_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self._pending}/rows")

    def _left_empty(
        self, partitions: Collection[Partition], df: DataFrame
    ) -> list[str]:
        return (
            sorted(set(map(str, partitions)) - set(map(str, self.partitions_of(df))))
            if partitions
            else []
        )

    def _swap_in(self, df: DataFrame, empty_partitions: Collection[Partition]) -> None:
        self._write(df, "overwrite")
        for partition in empty_partitions:
            partition_path = f"{self.path}/{self._column}={partition}"
            if filesystem.exists(self.spark, partition_path):
                df.to(self.schema).drop(self._column).limit(0).write.parquet(
                    partition_path, "overwrite"
                )

    def _write(self, df: DataFrame, mode: str) -> None:
        output_df = df.to(self.schema).withColumn(self._column, expr(self.partition_by))
        # Rebalancing writes a small partition as one file and splits a large one across many tasks.
        sorted_df = output_df.hint("rebalance", self._column).sortWithinPartitions(
            self._column, *self.order
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        # With the default attempt id, Hadoop would also commit the completed tasks of a previously killed append.
        writer.option("mapreduce.job.application.attempt.id", 1 + secrets.randbits(30))
        writer.parquet(self.path, mode, partitionBy=self._column)
