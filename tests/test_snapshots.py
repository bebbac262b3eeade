from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows, physical_plan
from wellqueue.alerts import queries
from wellqueue.alerts.inputs import RawTables
from wellqueue.alerts.runs import DEFAULT_RUN_TIME, RUN_DATE, RunRange
from wellqueue.tracing.stages import order_by_deferment


@pytest.mark.parametrize("hour", [0, 6])
@pytest.mark.parametrize(
    "name",
    [
        "coding",
        "production",
        "work_orders",
        "floods",
        "streaks",
        "inspections",
        "battery",
    ],
)
def test_run_range_snapshot_matches_union_of_single_runs(spark, awkward, name, hour):
    inputs = RawTables.in_folder(awkward)
    last_run_time = DEFAULT_RUN_TIME.replace(hour=hour)
    run_times = [last_run_time - timedelta(days=days_ago) for days_ago in (2, 1, 0)]
    first_df, second_df, third_df = (
        inputs.snapshot(spark, name, run_time).withColumn(
            RUN_DATE, lit(run_time.date())
        )
        for run_time in run_times
    )
    range_df = inputs.snapshot(spark, name, RunRange(run_times[0], last_run_time))
    assert_same_rows(
        range_df.select(*first_df.columns), first_df.union(second_df).union(third_df)
    )


def test_run_range_requires_whole_number_of_days():
    with pytest.raises(ValueError, match="whole number of days"):
        RunRange(datetime(2024, 1, 1, 6), datetime(2024, 1, 2, 7))


def test_date_and_cutoff_filters_are_pushed_down(spark, sample):
    plan = physical_plan(queries.yesterday_production(spark, sample))
    (pushed_filters,) = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert "EqualTo(production_date_utc,2024-01-30)" in pushed_filters
    assert "LessThanOrEqual(loaded_at" in pushed_filters


def test_inspection_age_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, sample
):
    plan = physical_plan(queries.inspection_age(spark, sample))
    assert "ReadSchema: struct<apinumber:string,inspection_date:date>" in plan
    assert "partial_max" in plan
    assert plan.count(") Exchange") == 1


def test_order_by_deferment_sorts_ascending_with_nulls_last(spark, awkward):
    losses = order_by_deferment(spark, awkward).toArrow()["deferment"].to_pylist()
    assert None in losses
    assert losses == sorted(losses, key=lambda loss: (loss is None, loss or 0))
