"""Summaries of the detail table for dispatchers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from wellqueue.alerts.runs import RUN_DATE
from wellqueue.functions.ladders import (
    LEAST_URGENT_LEVEL,
    first_match,
    priority_sort_key,
)
from wellqueue.functions.measures import deferment, total


def compute_team_workload(detail: DataFrame) -> DataFrame:
    """Count alerts by level for each area and team, and sum deferred gas counting each well once."""
    level = col("Priority_Level")
    level_conditions = {
        f"level_{number}": level == number
        for number in range(1, LEAST_URGENT_LEVEL + 1)
    }
    count_conditions = {
        "alerts": lit(True),
        **level_conditions,
        "other_level": level.isNull() | ~level.between(1, LEAST_URGENT_LEVEL),
    }
    per_well = detail.groupBy(
        col("Area").alias("area"), col("Grouper").alias("grouper"), "Corp_ID"
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.max(deferment("Clean_Average_Gas", "Yesterday_Gas_Production")).alias("loss"),
    )
    return per_well.groupBy("area", "grouper").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        count("*").alias("well_count"),
        total(greatest("loss", lit(0.0))).alias("deferment_gas"),
    )


def alert_changes(
    history: DataFrame, previous_date: date, current_date: date
) -> DataFrame:
    """Classify each well and alert family as new, cleared, escalated, eased or unchanged between two runs."""
    run_filters = {
        "previous": col(RUN_DATE) == previous_date,
        "current": col(RUN_DATE) == current_date,
    }
    run_comparison = (
        history.filter(col(RUN_DATE).isin(previous_date, current_date))
        .groupBy(col("Corp_ID").alias("corp_id"), col("Priority").alias("priority"))
        .agg(
            *(
                count_if(in_run).alias(f"{name}_alerts")
                for name, in_run in run_filters.items()
            ),
            *(
                F.min(when(in_run, col("Priority_Level"))).alias(f"{name}_level")
                for name, in_run in run_filters.items()
            ),
        )
    )
    previous_level = priority_sort_key("previous_level")
    current_level = priority_sort_key("current_level")
    change_kind = first_match(
        [
            (col("previous_alerts") == 0, "new"),
            (col("current_alerts") == 0, "cleared"),
            (current_level < previous_level, "escalated"),
            (current_level > previous_level, "eased"),
        ]
    )
    return run_comparison.withColumn("change_kind", change_kind.otherwise("unchanged"))
