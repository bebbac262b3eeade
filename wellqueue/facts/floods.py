"""Match flood forecasts to the preceding and following weather shut-ins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wellqueue.alerts.rules import DOWN_FOR_WEATHER
from wellqueue.functions.text import api10
from wellqueue.functions.times import epoch_seconds
from wellqueue.operators.hot_keys import HotKeys
from wellqueue.operators.joins import union_all
from wellqueue.operators.timelines import with_neighbours


def with_nearest_shut_ins(
    forecasts: DataFrame, codings: DataFrame, reference_seconds: Column
) -> DataFrame:
    """Deduplicate forecasts and add each well's nearest weather shut-ins around a reference time.

    ``reference_seconds`` uses the same scale as `epoch_seconds` and is added as the ``seconds`` column.
    ``previous_shut_in`` is at or before that time, and ``following_shut_in`` is after it. Forecasts without
    an API number or a reference time are dropped.
    """
    forecast_events = forecasts.drop("well_name").withColumns(
        {"api": api10("api"), "seconds": reference_seconds}
    )
    coded_at = epoch_seconds("choke_status_date")
    shut_ins = codings.filter(col("choke_status_type") == DOWN_FOR_WEATHER).select(
        col("apinumber").alias("api"),
        coded_at.alias("seconds"),
        coded_at.alias("shut_in"),
    )
    events = union_all([forecast_events, shut_ins]).filter(
        "api IS NOT NULL AND seconds IS NOT NULL"
    )
    # Shut-ins have a null forecast_id, so they sort before forecasts with the same timestamp.
    events_with_neighbours = with_neighbours(
        events,
        HotKeys.of(events, ["api"]),
        ["seconds", "forecast_id"],
        previous=["shut_in"],
        following=["shut_in"],
        drop_repeats=True,
    )
    return events_with_neighbours.filter("forecast_id IS NOT NULL").drop("shut_in")
