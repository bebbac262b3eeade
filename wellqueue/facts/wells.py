"""Well registry lookups that deduplicate rows and resolve conflicting values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellqueue.functions.text import api10
from wellqueue.operators.joins import skew_safe_lookup


def get_well_api_mapping(wells: DataFrame) -> DataFrame:
    """Return the distinct (corp_id, apinumber) pairs that map between the two well keys."""
    return get_well_groups(wells.withColumn("apinumber", api10("api")), "apinumber")


def get_well_groups(wells: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct non-null pairs of ``corp_id`` and ``group_col``."""
    return (
        wells.filter(f"corp_id IS NOT NULL AND {group_col} IS NOT NULL")
        .select("corp_id", group_col)
        .distinct()
    )


def get_well_locations(wells: DataFrame, *location_cols: str) -> DataFrame:
    """Return one row per well with the minimum non-null value of each location column, such as area or route."""
    return (
        wells.filter("corp_id IS NOT NULL")
        .groupBy("corp_id")
        .agg(*(F.min(name).alias(name) for name in location_cols))
    )


def with_area(df: DataFrame, wells: DataFrame) -> DataFrame:
    """Add the ``area`` of each row's well, or null if the well is not in the registry."""
    return skew_safe_lookup(df, get_well_locations(wells, "area"), ["corp_id"])
