"""Derive the current state of each work order from its change log."""

from pyspark.sql import Column, DataFrame

from wellqueue.operators.latest import latest_per_key

CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_order_states(
    changes: DataFrame, columns: list[str], *extra_aggs: Column
) -> DataFrame:
    """Return ``columns`` from each order's latest change, plus ``extra_aggs`` computed over all its changes."""
    change_log = changes.select("work_order_id", *CHANGE_ORDER, *columns)
    return latest_per_key(change_log, ["work_order_id"], CHANGE_ORDER, *extra_aggs)
