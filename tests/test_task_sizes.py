"""Test that task count scales with the number of well-days while task size stays bounded."""

from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from wellqueue.alerts.inputs import RawTables
from wellqueue.facts.production import daily_volumes, build_deferment_history
from wellqueue.models import chances
from wellqueue.operators import calendar_windows
from wellqueue.reports.baselines import rolling_clean_average
from wellqueue.reports.deferment import deferment_episodes
from wellqueue.sources.extract import read_table

WELLS, DAYS, ROWS_PER_TASK = 1000, 20, 1000
DELIVERIES = 50


@pytest.fixture
def loads(spark, monkeypatch):
    """Return daily gas loads for wells with zero production every other day."""
    monkeypatch.setattr(calendar_windows, "ROWS_PER_TASK", ROWS_PER_TASK)
    return spark.range(WELLS * DAYS).selectExpr(
        "id AS snapshot_id",
        f"string(id DIV {DAYS}) AS corp_id",
        f"DATE '2024-01-01' + int(id % {DAYS}) AS production_date_utc",
        "id % 2 * 100D AS wellhead_extrapolated_24_hr_gas",
        "TIMESTAMP_NTZ '2024-01-31' AS loaded_at",
    )


@pytest.fixture
def large_extract(spark, loads, tmp_path):
    """Write a million rows to one file of over 30 MB, and stop Spark from splitting it just to use idle cores."""
    arrow_table = loads.toArrow()
    with pq.ParquetWriter(
        tmp_path / "daily_gas.parquet",
        arrow_table.schema,
        compression="none",
        use_dictionary=False,
    ) as writer:
        for _ in range(DELIVERIES):
            writer.write_table(arrow_table)
    with setting(spark, "spark.sql.files.minPartitionNum", "1"):
        yield str(tmp_path)


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def rows_per_task(rows):
    return rows.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()


def create_per_well_df(spark, *columns):
    return spark.range(WELLS).selectExpr("string(id) AS corp_id", *columns)


def make_deferment_history(loads):
    averages_df = create_per_well_df(
        loads.sparkSession, "100D AS clean_avg_gas", "80D AS clean_avg_lower_bound_gas"
    )
    return build_deferment_history(loads, averages_df)


def assert_task_size_bounded(rows):
    pandas_df = rows.withColumn("task", spark_partition_id()).toArrow().to_pandas()
    wells_per_task = pandas_df.groupby("task").corp_id.nunique()
    assert wells_per_task.sum() == WELLS
    assert wells_per_task.max() * DAYS < 1.5 * ROWS_PER_TASK


def test_rolling_average_task_size_is_bounded(spark, loads):
    codings_df = create_per_well_df(
        spark,
        "id AS coding_id",
        "string(id) AS apinumber",
        "TIMESTAMP_NTZ '2023-12-01' AS choke_status_date",
        "'Producing' AS choke_status_type",
        "'No Action' AS choke_status_action",
    )
    assert_task_size_bounded(
        rolling_clean_average(
            daily_volumes(loads),
            create_per_well_df(spark, "string(id) AS api"),
            codings_df,
        )
    )


def test_persistence_features_task_size_is_bounded(loads, monkeypatch):
    captured_dfs = []
    original_materialize = chances.materialize
    monkeypatch.setattr(
        chances,
        "materialize",
        lambda rows: captured_dfs.append(rows) or original_materialize(rows),
    )
    assert (
        chances.deferment_persistence_model(
            make_deferment_history(loads), date(2024, 1, 11)
        ).count()
        == WELLS * 5
    )
    assert_task_size_bounded(captured_dfs[0])


def test_deferment_episodes_task_size_is_bounded(loads):
    episodes_df = deferment_episodes(make_deferment_history(loads))
    assert episodes_df.count() == WELLS * DAYS // 2
    assert_task_size_bounded(episodes_df)


def test_daily_gas_scan_task_size_is_bounded(spark, large_extract):
    report_input_df = read_table(spark, large_extract, "daily_gas")
    alert_input_df = RawTables.in_folder(large_extract).table(spark, "daily_gas")
    for row_counts in map(rows_per_task, (report_input_df, alert_input_df)):
        assert sum(row_counts) == WELLS * DAYS * DELIVERIES
        assert max(row_counts) < 300_000


def test_daily_gas_scan_respects_smaller_max_partition_bytes(spark, large_extract):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1m"):
        assert (
            max(rows_per_task(read_table(spark, large_extract, "daily_gas"))) < 50_000
        )


def test_daily_gas_scan_uses_caller_session_and_preserves_config(spark, large_extract):
    original_conf = spark.conf.getAll
    read_table(spark, large_extract, "daily_gas").createTempView("scanned_loads")
    assert spark.catalog.dropTempView("scanned_loads")
    assert spark.conf.getAll == original_conf


def test_daily_gas_scan_exposes_file_metadata(spark, large_extract):
    file_names_df = (
        read_table(spark, large_extract, "daily_gas")
        .select("_metadata.file_name")
        .distinct()
    )
    assert file_names_df.collect() == [("daily_gas.parquet",)]
