"""Aggregate alerts into one visit per well."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc_nulls_last,
    sort_array,
)

from wellqueue.alerts.rules import DEFAULT_RULES
from wellqueue.functions.geo import position
from wellqueue.functions.measures import deferment
from wellqueue.operators.proximity import nearest_within
from wellqueue.operators.ranking import number_rows
from wellqueue.scratch import materialize


def aggregate_well_visits(detail: DataFrame) -> DataFrame:
    """Aggregate each well's alerts into one visit, with a ``families`` array and a ``position`` struct."""
    return detail.groupBy(col("Corp_ID").alias("corp_id")).agg(
        F.min("Route").alias("route"),
        F.min("Priority_Level").alias("top_level"),
        count("*").alias("alerts"),
        sort_array(collect_set("Priority")).alias("families"),
        F.max(deferment("Clean_Average_Gas", "Yesterday_Gas_Production")).alias(
            "deferment_gas"
        ),
        F.min(position()).alias("position"),
    )


def rank_well_visits(visits: DataFrame) -> DataFrame:
    """Rank visits within each route by most urgent level, then by highest deferred gas."""
    order_by = [
        asc_nulls_last("top_level"),
        desc_nulls_last("deferment_gas"),
        "corp_id",
    ]
    return number_rows(visits, order_by, "route_rank", by=["route"]).selectExpr(
        "corp_id",
        "route",
        "int(route_rank) AS route_rank",
        "top_level",
        "alerts",
        "array_join(families, '|') AS families",
        "deferment_gas",
        "position.*",
    )


def find_inspections_near_urgent_wells(
    visits: DataFrame,
    radius_m: int = 5000,
    urgent_level: int = 2,
    inspection_label: str = DEFAULT_RULES.inspection.label,
) -> DataFrame:
    """Count the urgent visits near each overdue inspection and find the nearest, so that trips can be combined."""
    visits_with_position = materialize(
        visits.filter("position IS NOT NULL").withColumnRenamed("corp_id", "id")
    )
    overdue_inspections = visits_with_position.filter(
        array_contains("families", inspection_label)
    )
    urgent_visits = visits_with_position.filter(col("top_level") <= urgent_level)
    return nearest_within(overdue_inspections, urgent_visits, radius_m).toDF(
        "corp_id", "urgent_nearby", "nearest_corp_id", "distance_m"
    )
