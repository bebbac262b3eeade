"""Import source system exports into an extract, normalising their data types and date formats."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from wellqueue.concurrency import map_concurrently
from wellqueue.sources.extract import get_table_location
from wellqueue.sources.locations import Location, read_validated
from wellqueue.sources.schemas import (
    TABLE_SCHEMAS,
    TEXT,
    conform_to_schema,
    resolve_source_field,
)
from wellqueue.sources.validation import DATE_COLUMNS

RAW_DATE = "raw_date"


class ImportResult(NamedTuple):
    """Accepted rows in the declared schema, and rows without a valid date, with the original text in ``raw_date``."""

    accepted: DataFrame
    quarantined: DataFrame


def import_exports(
    spark: SparkSession, exports: Mapping[str, Location], data_dir: str
) -> dict[str, ImportResult]:
    """Write each export to the extract at ``data_dir``, routing rows without a valid date to ``quarantine`` under it.

    No rows are dropped. API numbers exported as numeric values are cast to strings, so missing leading zeros are not
    restored. If any export is missing a column, `SourceError` is raised before anything is written.
    """
    map_concurrently(
        lambda name: read_validated(spark, exports[name], TABLE_SCHEMAS[name]), exports
    )

    def import_table(name: str) -> ImportResult:
        targets = get_table_location(data_dir, name), get_table_location(
            f"{data_dir}/quarantine", name
        )
        for target, df in zip(
            targets,
            _conform_and_split_export(spark, exports[name], TABLE_SCHEMAS[name]),
            strict=True,
        ):
            target.replace(df)
        return ImportResult(*(target.read(spark) for target in targets))

    return dict(zip(exports, map_concurrently(import_table, exports), strict=True))


def _conform_and_split_export(
    spark: SparkSession, export: Location, schema: StructType
) -> ImportResult:
    df = export.read(spark)
    raw_date = lit(None)
    has_valid_date = lit(True)
    if date_column := next(
        (name for name in DATE_COLUMNS if name in schema.names), None
    ):
        raw_date = df[f"`{resolve_source_field(df.schema, date_column).name}`"]
        has_valid_date = col(date_column).isNotNull()
    full_schema = StructType([*schema, StructField(RAW_DATE, TEXT)])
    typed_df = conform_to_schema(
        df.withColumn(RAW_DATE, raw_date.cast(TEXT)),
        full_schema,
        export.parses_text,
        export.date_format,
    )
    return ImportResult(
        typed_df.filter(has_valid_date).drop(RAW_DATE), typed_df.filter(~has_valid_date)
    )
