"""Incrementally maintain each work order's current state from an out-of-order change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from wellqueue.facts.work_orders import CHANGE_ORDER
from wellqueue.incremental.progress import catch_up
from wellqueue.operators.latest import latest_per_key
from wellqueue.sources.appended import MergedTable
from wellqueue.sources.schemas import TABLE_SCHEMAS, TIMESTAMP
from wellqueue.sources.stored import DEFAULT_BUCKETS, StoredTable, hash_bucket

_CHANGE_SCHEMA = TABLE_SCHEMAS["work_order_changes"]
ORDERS_SCHEMA = StructType(
    [
        _CHANGE_SCHEMA["work_order_id"],
        *(field for field in _CHANGE_SCHEMA if field.name != "work_order_id"),
        StructField("opened_at", TIMESTAMP),
    ]
)


class WorkOrderStore:
    """Stores each order's latest change and first change timestamp in ``orders``, including closed orders."""

    def __init__(
        self, spark: SparkSession, base_dir: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        orders = StoredTable(
            spark,
            f"{base_dir}/orders",
            ORDERS_SCHEMA,
            hash_bucket("work_order_id", buckets),
        )
        self.orders = MergedTable(orders, _get_latest_changes)
        self._progress = f"{base_dir}/progress.json"

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes. An older change never overwrites a newer one, but may update ``opened_at``."""
        self.orders.add(changes.withColumn("opened_at", col("changed_at")))

    def catch_up(
        self, changes: DataFrame, batches: int = 1, stop_after: int | None = None
    ) -> int:
        """Merge unprocessed rows from the full change log; see `progress.catch_up`."""
        return catch_up(
            changes, "change_id", self.merge, self._progress, batches, stop_after
        )


def _get_latest_changes(rows: DataFrame) -> DataFrame:
    latest = latest_per_key(
        rows, ["work_order_id"], CHANGE_ORDER, F.min("opened_at").alias("earliest")
    )
    return latest.withColumn("opened_at", col("earliest"))
