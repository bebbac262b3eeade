"""Read a gas field extract: a directory that holds each raw table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from wellqueue.concurrency import map_concurrently
from wellqueue.sources.locations import Files, Location, read_source
from wellqueue.sources.schemas import ALL_TABLE_SCHEMAS, TABLE_SCHEMAS

# Use small input splits for gas loads, which are shuffled without map-side aggregation. A task that writes to over
# 200 shuffle partitions buffers all its rows in memory, at roughly 20 times their size on disk.
SPLIT_BYTES = {"daily_gas": 8 * 2**20}


def get_extract_locations(data_dir: str) -> dict[str, Location]:
    """Return the location of each of the daily job's source tables in an extract."""
    return {name: get_table_location(data_dir, name) for name in TABLE_SCHEMAS}


def get_table_location(data_dir: str, name: str) -> Files:
    """Return the location of one table in an extract."""
    return Files(f"{data_dir}/{name}.parquet", split_bytes=SPLIT_BYTES.get(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from an extract and validate it against its schema."""
    return read_source(
        spark, get_table_location(data_dir, name), ALL_TABLE_SCHEMAS[name]
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables from an extract and return them in the order of ``names``."""
    return map_concurrently(lambda name: read_table(spark, data_dir, name), names)
