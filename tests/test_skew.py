"""Test that skewed data stays distributed across tasks and does not cause row explosion."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import physical_plan, collect_sorted_rows
from wellqueue.alerts.runs import DEFAULT_RUN_TIME, RunRange
from wellqueue.alerts.snapshots import compute_deferment_streaks, find_streak_candidates
from wellqueue.operators import ranking
from wellqueue.reports.audits import context_dropouts
from wellqueue.reports.floods import threatened_wells
from wellqueue.scratch import materialize
from wellqueue.sources.extract import read_tables

# Lower Spark's size thresholds so that it plans these small tables as it would large ones.
TINY_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def as_if_huge(spark):
    for config_key, value in TINY_THRESHOLDS.items():
        spark.conf.set(config_key, value)
    yield
    for config_key in TINY_THRESHOLDS:
        spark.conf.unset(config_key)


def test_skew_join_is_used_when_half_the_wells_share_an_api_number(spark, as_if_huge):
    columns = (
        "string(id) AS corp_id",
        "string(id * (id % 2)) AS api",
        "1D AS latitude",
        "1D AS longitude",
    )
    wells = materialize(spark.range(0, 60_000, 1, 8).selectExpr(*columns))
    join_keys = (f"string(id) AS {name}" for name in ("corp_id", "api"))
    source_df = materialize(
        spark.range(5000).selectExpr(*join_keys, "1D AS hours_until_flood")
    )
    codings = source_df.selectExpr("api AS apinumber")
    for result, expected_skew_joins in (
        (context_dropouts(wells, codings, source_df, source_df, source_df), 2),
        (threatened_wells(wells, source_df), 1),
    ):
        result.collect()
        final_plan = physical_plan(result).partition("== Initial Plan ==")[0]
        assert final_plan.count("skew=true") == expected_skew_joins


def test_narrow_value_range_is_ranked_across_multiple_partitions(
    spark, as_if_huge, monkeypatch
):
    original, captured = ranking.with_range_number, []
    monkeypatch.setattr(
        ranking,
        "with_range_number",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    ranked_df = ranking.average_rank(
        spark.range(40_000).selectExpr("id", "300 + id / 1e6 AS loss"), "loss"
    )
    assert ranked_df.filter("mean_rank != 40000 - id").isEmpty()
    assert max(collect_sorted_rows(captured[0].groupBy("_range").count(), "count")) < (
        10_000,
    )


def test_streak_candidates_avoid_row_explosion_over_a_month_of_runs(spark, sample):
    tables = read_tables(spark, sample, "daily_gas", "clean_averages")
    runs = RunRange(DEFAULT_RUN_TIME - timedelta(days=29), DEFAULT_RUN_TIME)
    streak_days = (
        compute_deferment_streaks(*tables, runs)
        .agg(F.sum("consecutive_days"))
        .first()[0]
    )
    assert find_streak_candidates(*tables, runs).count() < min(
        1.5 * streak_days, tables[0].count()
    )
