"""Queries that incrementally build tables from an extract in a scratch directory and read them back."""

from pyspark.sql import DataFrame, SparkSession

from wellqueue.incremental.status_periods import StatusHistoryStore
from wellqueue.incremental.work_orders import WorkOrderStore
from wellqueue.scratch import new_scratch_dir
from wellqueue.sources.extract import read_table


def work_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each work order's current state, merged in three batches with a restart after the first."""
    changes = read_table(spark, data_dir, "work_order_changes")
    base_dir = new_scratch_dir(spark, "orders")
    WorkOrderStore(spark, base_dir).catch_up(changes, batches=3, stop_after=1)
    resumed_store = WorkOrderStore(spark, base_dir)
    resumed_store.catch_up(changes)
    return resumed_store.orders.read()


def coding_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's status periods, merged in two batches."""
    store = StatusHistoryStore(spark, new_scratch_dir(spark, "periods"))
    store.catch_up(read_table(spark, data_dir, "well_codings"), batches=2)
    return store.periods.read()
