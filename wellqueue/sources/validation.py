"""Validate the raw tables on ingestion and quarantine the rows that no job can use."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnull, lit

from wellqueue.concurrency import map_concurrently
from wellqueue.functions.ladders import first_match
from wellqueue.functions.measures import finite, to_measure
from wellqueue.operators.joins import union_all
from wellqueue.scratch import materialize, working_tables
from wellqueue.sources.locations import Files, Location, read_validated
from wellqueue.sources.schemas import TABLE_SCHEMAS

VERDICT_OK = "ok"

# Columns that require a value in every table that has them.
KEY_COLUMNS = ("corp_id", "api", "apinumber")
DATE_COLUMNS = (
    "production_date_utc",
    "choke_status_date",
    "created_date",
    "inspection_date",
)
MEASURE_COLUMNS = (
    "wellhead_extrapolated_24_hr_gas",
    "clean_avg_gas",
    "clean_avg_lower_bound_gas",
    "hours_until_flood",
)
TEXT_MEASURE_COLUMNS = ("battery_voltage", "percent_successful_comms")


def with_verdict(df: DataFrame) -> DataFrame:
    """Add a ``verdict`` column to any raw table, holding each row's first failed check or ``ok``."""

    def get_existing_columns(names: tuple[str, ...]) -> list[Column]:
        return [col(name) for name in names if name in df.columns]

    required_by_verdict = {
        "no_key": get_existing_columns(KEY_COLUMNS),
        "no_date": get_existing_columns(DATE_COLUMNS),
        "no_measure": [
            *map(finite, get_existing_columns(MEASURE_COLUMNS)),
            *get_existing_columns(TEXT_MEASURE_COLUMNS),
        ],
        "not_numeric": [*map(to_measure, get_existing_columns(TEXT_MEASURE_COLUMNS))],
    }
    failure_cases = [
        (reduce(or_, map(isnull, columns)), verdict)
        for verdict, columns in required_by_verdict.items()
        if columns
    ]
    return df.withColumn("verdict", first_match(failure_cases).otherwise(VERDICT_OK))


@working_tables()
def validate_sources(
    spark: SparkSession, locations: Mapping[str, Location], output_dir: str
) -> DataFrame:
    """Split each table into ``accepted/<table>`` and ``quarantine/<table>``, and count the rows by verdict.

    Accepted telemetry is stored as numbers; quarantined rows keep their raw values. If any table fails
    schema validation, `SourceError` is raised before any output is written.

    CSV files and databases are read only once: parsing is expensive, and a database may change between two reads, which
    would put a row in both outputs or in neither.
    """

    def load_table(table_name: str) -> DataFrame:
        df = read_validated(spark, locations[table_name], TABLE_SCHEMAS[table_name])
        return materialize(df) if locations[table_name].parses_text else df

    tables = zip(locations, map_concurrently(load_table, locations), strict=True)
    return union_all(
        map_concurrently(
            lambda table: _quarantine_and_count(*table, output_dir), tables
        )
    )


def _quarantine_and_count(table_name: str, df: DataFrame, output_dir: str) -> DataFrame:
    validated_df = with_verdict(df)
    is_accepted = col("verdict") == VERDICT_OK
    numeric_columns = {
        name: to_measure(col(name))
        for name in TEXT_MEASURE_COLUMNS
        if name in df.columns
    }
    outputs = {
        "accepted": validated_df.filter(is_accepted).withColumns(numeric_columns),
        "quarantine": validated_df.filter(~is_accepted),
    }
    first_column = df.columns[0]

    def write_and_read_back(output_name: str) -> DataFrame:
        path = f"{output_dir}/{output_name}/{table_name}"
        Files(path).overwrite(outputs[output_name])
        return (
            df.sparkSession.read.schema(outputs[output_name].schema)
            .parquet(path)
            .select(first_column, "verdict")
        )

    stored_df = union_all(map_concurrently(write_and_read_back, outputs))
    return stored_df.groupBy(lit(table_name).alias("table_name"), "verdict").agg(
        count("*").alias("row_count"),
        count_distinct(first_column).alias("distinct_ids"),
    )
