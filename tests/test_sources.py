import re
import uuid
from datetime import date, datetime
from decimal import Decimal
from math import isnan, nan
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter

from tests.awkward import DST_GAP_TIMESTAMP, EDGE_CASE_TEXTS
from tests.support import create_df, collect_sorted_rows, write_extract
from wellqueue import scratch
from wellqueue.concurrency import map_concurrently
from wellqueue.sources import locations as location_types
from wellqueue.sources.extract import get_extract_locations
from wellqueue.sources.locations import (
    CatalogTable,
    CsvFiles,
    Files,
    JdbcTable,
    read_source,
)
from wellqueue.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    SNAPSHOT_SCHEMAS,
    TEXT,
    TIMESTAMP,
    SourceError,
    conform_to_schema,
    build_schema,
)
from wellqueue.sources.validation import validate_sources

SCHEMA = build_schema(
    note=TEXT, id=INT, measure=DOUBLE, taken_on=DATE, taken_at=TIMESTAMP
)
ROWS = [
    (
        note,
        i,
        0.1 + 0.2 * i,
        date(2024, 1, 30),
        DST_GAP_TIMESTAMP.replace(microsecond=i),
    )
    for i, note in enumerate(EDGE_CASE_TEXTS)
] + [(None,) * 5] * 2


@pytest.fixture
def database():
    """Return JDBC options for an embedded in-memory Derby database."""
    return {"url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"}


@pytest.fixture(params=["parquet", "orc", "csv", "catalog", "jdbc"])
def location(request, tmp_path, database):
    overrides = {
        "csv": CsvFiles(str(tmp_path)),
        "catalog": CatalogTable("notes"),
        "jdbc": JdbcTable("notes", database),
    }
    return overrides.get(request.param, Files(str(tmp_path), request.param))


def test_replace_overwrites_table_and_round_trips_rows(spark, location):
    for rows in (ROWS[:3], ROWS, []):
        df = create_df(spark, SCHEMA, rows)
        location.replace(df)
        assert collect_sorted_rows(
            read_source(spark, location, SCHEMA)
        ) == collect_sorted_rows(df)


def test_replace_preserves_existing_table_when_input_evaluation_fails(spark, location):
    location.replace(spark.range(3))
    with pytest.raises(PySparkException, match="broken row"):
        location.replace(
            spark.range(0, 9, 1, 3).selectExpr(
                "if(id < 7, id, raise_error('broken row')) AS id"
            )
        )
    assert collect_sorted_rows(read_source(spark, location, build_schema(id=INT))) == [
        (0,),
        (1,),
        (2,),
    ]


def test_replace_rolls_back_partial_write(spark, tmp_path):
    class DiskFullFiles(Files):
        def overwrite(self, df):
            super().overwrite(df.limit(5))
            if df.count() > 5:
                raise OSError("no space left")

    table = DiskFullFiles(f"{tmp_path}/table")
    table.replace(spark.range(3))
    with pytest.raises(OSError, match="no space left"):
        table.replace(spark.range(10, 20))
    assert collect_sorted_rows(table.read(spark)) == [(0,), (1,), (2,)]


def test_replace_preserves_readable_table_when_backup_fails(
    spark, tmp_path, monkeypatch
):
    def fail_on_backup(df):
        failing_df = df.selectExpr("if(id < 0, id, raise_error('no space left')) AS id")
        return scratch.materialize(failing_df if df.inputFiles() else df)

    table = Files(f"{tmp_path}/table")
    table.replace(spark.range(3))
    monkeypatch.setattr(location_types, "materialize", fail_on_backup)
    with pytest.raises(PySparkException, match="no space left"):
        table.replace(spark.range(10, 20))
    assert collect_sorted_rows(table.read(spark)) == [(0,), (1,), (2,)]


def test_replace_overwrites_corrupt_table(spark, tmp_path):
    # Simulate a corrupt Parquet file.
    (tmp_path / "part-0.parquet").write_bytes(b"not a table")
    Files(str(tmp_path)).replace(spark.range(2))
    assert collect_sorted_rows(Files(str(tmp_path)).read(spark)) == [(0,), (1,)]


@given(st.lists(st.none() | st.text(',"\\\r\n\t #N\0\ufeffé') | st.text(), min_size=40))
@example(["\r", "a\r", '""', "\\N", "#", "\0", ""])
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, texts):
    files = CsvFiles(str(tmp_path_factory.mktemp("csv")))
    schema = build_schema(first=TEXT, last=TEXT)
    df = create_df(spark, schema, zip(texts, reversed(texts), strict=True))
    files.replace(df)
    assert collect_sorted_rows(
        read_source(spark, files, schema)
    ) == collect_sorted_rows(df)


def test_external_csv_columns_are_matched_by_name_and_parsed(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b"Extra,wellhead_extrapolated_24_hr_gas,CorpID,Production_Date\r\n"
        b"x, 12.50 ,007,2024-01-30 00:00:00\r\n"
        b"x,N/A,008,soon\r\n"
    )
    df = read_source(
        spark,
        CsvFiles(str(tmp_path), line_separator="\r\n"),
        SNAPSHOT_SCHEMAS["production"],
    )
    assert collect_sorted_rows(df) == [
        ("007", date(2024, 1, 30), 12.5),
        ("008", None, None),
    ]


def test_reads_decimal_api_numbers_and_custom_date_format(spark, tmp_path):
    rows = [
        (Decimal(42 * 10**12), "01/30/2024"),
        (Decimal(7), "02/30/2024"),
        (None, "2024-01-30"),
    ]
    export = Files(f"{tmp_path}/export", date_format="MM/dd/yyyy")
    export.replace(create_df(spark, "api decimal(38, 0), day string", rows))
    typed_df = read_source(spark, export, build_schema(api=TEXT, day=DATE))
    assert collect_sorted_rows(typed_df) == [
        (None, None),
        ("42000000000000", date(2024, 1, 30)),
        ("7", None),
    ]


def test_integer_cast_returns_null_for_fractional_values(spark):
    df = create_df(
        spark, "text string, number double", [("2.9", 2.9), ("3.0", 3.0), ("1e99", nan)]
    )
    conformed_df = conform_to_schema(
        df, build_schema(text=INT, number=INT), parse_text=True
    )
    assert collect_sorted_rows(conformed_df) == [(None, None), (None, None), (3, 3)]


def test_missing_column_or_type_mismatch_raises_source_error(spark):
    df = create_df(spark, "id long, measure string", [])
    assert conform_to_schema(df, build_schema(id=DOUBLE)).dtypes == [("id", "double")]
    with pytest.raises(SourceError, match="column note is missing"):
        conform_to_schema(df, SCHEMA)
    with pytest.raises(SourceError, match="measure is string, not double"):
        conform_to_schema(df, build_schema(measure=DOUBLE))


def test_zoned_timestamp_is_read_as_utc_regardless_of_session_time_zone(spark):
    df = spark.sql(
        "SELECT at AS taken_on, at AS taken_at FROM VALUES (TIMESTAMP '2024-01-31 00:30:00.5Z') AS t (at)"
    )
    conformed_df = conform_to_schema(
        df, build_schema(taken_on=DATE, taken_at=TIMESTAMP)
    )
    assert collect_sorted_rows(conformed_df) == [
        (date(2024, 1, 31), datetime(2024, 1, 31, 0, 30, 0, 500_000))
    ]


def test_missing_or_corrupt_table_raises_source_error(spark, tmp_path, database):
    # Simulate a corrupt Parquet file.
    (tmp_path / "broken.parquet").write_bytes(b"not parquet")
    unreadable = [
        Files(f"{tmp_path}/none"),
        Files(str(tmp_path)),
        CatalogTable("absent"),
        JdbcTable("absent", database),
    ]
    for location in unreadable:
        with pytest.raises(SourceError):
            read_source(spark, location, SCHEMA)


def test_error_messages_do_not_leak_connection_options(spark, database):
    # Dummy password for testing.
    with pytest.raises(SourceError) as exc_info:
        read_source(
            spark, JdbcTable("absent", database | {"password": "opensesame"}), SCHEMA
        )
    assert "opensesame" not in str(exc_info.value)


def test_jdbc_query_supports_partitioned_reads(spark, database):
    JdbcTable("notes", database).replace(create_df(spark, SCHEMA, ROWS))
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "9",
        "numPartitions": "3",
    }
    df = read_source(
        spark,
        JdbcTable.from_query(
            "SELECT * FROM notes -- all of them", database | partition_options
        ),
        SCHEMA,
    )
    assert df.rdd.getNumPartitions() == 3
    assert collect_sorted_rows(df) == collect_sorted_rows(
        create_df(spark, SCHEMA, ROWS)
    )


def test_jdbc_replace_rewrites_table_when_task_retry_inserts_duplicates(
    spark, database, monkeypatch
):
    original_save, attempts = DataFrameWriter.save, []

    def save_twice_on_first_attempt(writer, **options):
        original_save(writer, **options)
        if not attempts:
            original_save(writer, **options | {"mode": "append"})
        attempts.append(options)

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_attempt)
    table = JdbcTable("notes", database)
    table.replace(create_df(spark, SCHEMA, ROWS))
    assert (len(attempts), table.read(spark).count()) == (2, len(ROWS))


def test_validation_casts_accepted_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    reading = {
        "corp_id": "W1",
        "reading_ts": datetime(2024, 1, 1),
        "received_at": datetime(2024, 1, 1),
    }
    data_dir = write_extract(
        tmp_path,
        battery_readings=[
            reading | {"reading_id": 1, "battery_voltage": " 12.50 "},
            reading | {"reading_id": 2, "battery_voltage": "12,4"},
            reading | {"reading_id": 3, "battery_voltage": "12,4", "corp_id": None},
        ],
        clean_averages=[
            {"corp_id": "W1", "clean_avg_gas": nan, "clean_avg_lower_bound_gas": 1.0}
        ],
    )
    validate_sources(spark, get_extract_locations(data_dir), f"{tmp_path}/out")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/accepted/battery_readings"),
        "battery_voltage",
    ) == [(12.5,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/quarantine/battery_readings")
    assert collect_sorted_rows(rejected_df, "battery_voltage", "verdict") == [
        ("12,4", "no_key"),
        ("12,4", "not_numeric"),
    ]
    assert isnan(
        spark.read.parquet(f"{tmp_path}/out/quarantine/clean_averages").first()[
            "clean_avg_gas"
        ]
    )


def test_validation_writes_each_row_of_nondeterministic_source_exactly_once(
    spark, tmp_path
):
    class NondeterministicSource(CsvFiles):
        def read(self, spark):
            # Each scan sets a different random half of the keys to null.
            key_expr = "if(java_method('java.util.UUID', 'randomUUID') < '8', string(id), NULL) AS corp_id"
            return spark.range(500).selectExpr(
                key_expr,
                "double(id) AS clean_avg_gas",
                "1D AS clean_avg_lower_bound_gas",
            )

    validate_sources(
        spark, {"clean_averages": NondeterministicSource("unused")}, str(tmp_path)
    )
    output_df = spark.read.parquet(f"{tmp_path}/*/clean_averages")
    assert collect_sorted_rows(output_df, "clean_avg_gas") == [(i,) for i in range(500)]


def test_validation_writes_nothing_if_any_table_has_schema_mismatch(
    spark, empty, tmp_path
):
    locations = get_extract_locations(empty)
    with pytest.raises(SourceError):
        validate_sources(
            spark,
            locations | {"comms_readings": locations["battery_readings"]},
            str(tmp_path),
        )
    assert not list(Path(tmp_path).iterdir())


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    df = spark.range(100)
    for _ in range(4):
        df = scratch.materialize(df.join(df, "id").join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert all(
        scratch.get_shared_root(spark).removeprefix("file://") in path
        for path in df.inputFiles()
    )


def test_cleanup_deletes_only_working_tables_created_in_scope(spark, tmp_path):
    def files_exist(urls):
        return all(Path(urlparse(url).path).exists() for url in urls)

    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    outer_df = scratch.materialize(spark.range(3))
    with scratch.working_tables():
        (scoped_files,) = map_concurrently(
            lambda df: scratch.materialize(df).inputFiles(), [external_df]
        )
        scratch.release(external_df)
        assert files_exist(scoped_files)
    assert list(
        map(
            files_exist, (scoped_files, external_df.inputFiles(), outer_df.inputFiles())
        )
    ) == [False, True, True]


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(spark)
