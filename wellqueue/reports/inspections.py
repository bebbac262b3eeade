"""Inspection schedule compliance report."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, lit, try_divide

from wellqueue.alerts.rules import DEFAULT_RULES
from wellqueue.facts.wells import get_well_api_mapping, get_well_locations


def inspection_compliance(
    wells: DataFrame,
    inspections: DataFrame,
    run_date: date,
    interval_days: int = DEFAULT_RULES.inspection.interval_days,
) -> DataFrame:
    """Summarise inspection intervals, overdue wells and never-inspected wells (which raise no alert) by route."""
    inspection_dates = (
        inspections.filter(col("inspection_date") <= run_date)
        .select("apinumber", "inspection_date")
        .distinct()
        .join(get_well_api_mapping(wells), "apinumber")
        .select("corp_id", "inspection_date")
        .distinct()
    )
    previous_date = lag("inspection_date").over(
        Window.partitionBy("corp_id").orderBy("inspection_date")
    )
    well_stats = (
        inspection_dates.withColumn("gap", datediff("inspection_date", previous_date))
        .groupBy("corp_id")
        .agg(
            datediff(lit(run_date), F.max("inspection_date")).alias("age"),
            count("gap").alias("intervals"),
            count_if(col("gap") > interval_days).alias("late_intervals"),
            F.max("gap").alias("longest"),
            F.sum("gap").alias("days"),
        )
    )
    return (
        get_well_locations(wells, "route")
        .join(well_stats, "corp_id", "left")
        .fillna(0, ["intervals", "late_intervals"])
        .groupBy("route")
        .agg(
            count("*").alias("well_count"),
            count_if(col("age").isNull()).alias("never_inspected"),
            count_if(col("age") > interval_days).alias("overdue"),
            F.sum("intervals").alias("intervals"),
            F.sum("late_intervals").alias("late_intervals"),
            F.max("longest").alias("longest_interval"),
            try_divide(F.sum("days"), F.sum("intervals")).alias("mean_interval"),
        )
    )
