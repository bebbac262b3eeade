"""Queries that read, validate and write the tables of an extract."""

from pyspark.sql import DataFrame, SparkSession

from wellqueue.scratch import new_scratch_dir
from wellqueue.sources.extract import get_extract_locations, read_table
from wellqueue.sources.locations import Files
from wellqueue.sources.validation import validate_sources


def source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows without a valid key, date or measure, and count each table's rows by validation result."""
    return validate_sources(
        spark, get_extract_locations(data_dir), new_scratch_dir(spark, "validated")
    )


def read_source(
    spark: SparkSession, data_dir: str, table: str = "site_inspections"
) -> DataFrame:
    """Read a raw table as the jobs do: validated against its schema, with non-finite measures set to null."""
    return read_table(spark, data_dir, table)


def well_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers, area, route and coordinates of each well."""
    return read_table(spark, data_dir, "wells")


def clean_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well's expected gas production and the threshold below which it is deferring."""
    return read_table(spark, data_dir, "clean_averages")


def flood_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all forecasts issued by the flood model."""
    return read_table(spark, data_dir, "flood_forecasts")


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a scratch copy of the registry, replace it with a deduplicated version, and read the result back."""
    registry = well_registry(spark, data_dir)
    target = Files(new_scratch_dir(spark, "registry"))
    target.replace(registry)
    target.replace(registry.distinct())
    return target.read(spark)
