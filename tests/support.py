"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wellqueue.session import build_session
from wellqueue.sources.schemas import ALL_TABLE_SCHEMAS

Record = Mapping[str, Any]

# Tests run many jobs that are too short to benefit from the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a small local session with a daylight saving time zone to expose any session time zone dependence."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.buffer.pageSize": "2m",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(name: str) -> str:
    """Return the path to the named sample extract."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def create_arrow_table(schema: StructType, rows: Iterable[Record | tuple]) -> pa.Table:
    """Build a typed Arrow table from records or tuples. Columns missing from a record are null."""
    records = [
        dict(zip(schema.names, row, strict=True)) if isinstance(row, tuple) else row
        for row in rows
    ]
    unknown_columns = {name for record in records for name in record} - set(
        schema.names
    )
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Record | tuple]
) -> DataFrame:
    """Build a DataFrame from records or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_extract(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all raw tables as Parquet under ``data_dir``. Tables are empty unless records are provided."""
    for name, schema in ALL_TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(name, [])),
            data_dir / f"{name}.parquet",
        )
    assert not tables, f"no such tables: {list(tables)}"
    return str(data_dir)


def run_sql(data_dir: str, sql: str, **extra_tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB over the raw tables of an extract and any additional named tables."""
    with duckdb.connect() as connection:
        for name in ALL_TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        for name, table in extra_tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*column_values, strict=True), key=sort_key)


def sort_key(row: tuple) -> tuple:
    """Return a key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_key = tuple(
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    )
    return exact_key, tuple(
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows != {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def haversine_m(start: tuple[float, float], end: tuple[float, float]) -> int:
    """Return the great-circle distance between two (latitude, longitude) pairs, rounded to the nearest metre."""
    lat1, lon1, lat2, lon2 = map(math.radians, (*start, *end))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat1) * math.cos(lat2) * sin_half_dlon**2
    return math.floor(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))) + 0.5)


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
