"""Point-in-time lookup of the well status recorded by field staff."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from wellqueue.facts.production import WELL_DAY_KEYS
from wellqueue.facts.wells import get_well_api_mapping
from wellqueue.functions.times import day_of
from wellqueue.operators.calendar_windows import repartition_by_row_count
from wellqueue.operators.latest import latest_per_key

CODING_ORDER = ["choke_status_date", "coding_id"]
STATUS = ["choke_status_type", "choke_status_action"]


def with_effective_status(
    well_days: DataFrame,
    wells: DataFrame,
    codings: DataFrame,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Add the latest status type and action as of the end of each well-day, across all of the well's API numbers.

    Codings are first deduplicated to the latest per day, so even a frequently coded well adds at most
    one coding per day to its window. ``estimated_rows`` is the approximate row count of ``well_days``,
    used to size partitions; if omitted, the rows are counted.
    """
    valid_codings = codings.filter(
        "apinumber IS NOT NULL AND choke_status_date IS NOT NULL"
    ).select(
        "apinumber",
        day_of("choke_status_date").alias("production_date"),
        *CODING_ORDER,
        *STATUS
    )
    latest_per_api = latest_per_key(
        valid_codings, ["apinumber", "production_date"], CODING_ORDER
    )
    latest_per_well = latest_per_key(
        latest_per_api.join(get_well_api_mapping(wells), "apinumber").drop("apinumber"),
        WELL_DAY_KEYS,
        CODING_ORDER,
    )
    status_changes = latest_per_well.select(
        *WELL_DAY_KEYS, struct(*STATUS).alias("coded")
    )

    codings_first_window = Window.partitionBy("corp_id").orderBy(
        "production_date", col("coded").isNull()
    )
    forward_fill_window = codings_first_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_count = (
        well_days.count() if estimated_rows is None else estimated_rows
    ) + codings.count()
    return (
        repartition_by_row_count(
            well_days.unionByName(status_changes, allowMissingColumns=True),
            ["corp_id"],
            row_count,
        )
        .withColumn(
            "in_force", last("coded", ignorenulls=True).over(forward_fill_window)
        )
        .filter("coded IS NULL")
        .select(*well_days.columns, "in_force.*")
    )
