"""Test that each approximate query stays within its error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import collect_sorted_rows, run_sql
from wellqueue.definitions import render_sql
from wellqueue.operators import hot_keys
from wellqueue.reports import queries


@pytest.fixture(params=["awkward", "sample", "empty"])
def extract(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return run_sql(data_dir, render_sql(sql)).to_pylist()


def test_approx_deferment_levels_are_within_rank_error(spark, extract):
    result = queries.approx_deferment_levels(spark, extract).toArrow()
    expected_sql = render_sql(
        "SELECT corp_id, production_date, loss FROM {{judged_history}} WHERE defers"
    )
    assert collect_sorted_rows(
        result.drop_columns("priority_level")
    ) == collect_sorted_rows(run_sql(extract, expected_sql))

    rows_by_day = defaultdict(list)
    for day, loss, level in collect_sorted_rows(
        result, "production_date", "loss", "priority_level"
    ):
        assert (loss is None) == (level is None)
        rows_by_day[day].append((loss, level))
    for day_rows in rows_by_day.values():
        row_count = len(day_rows)
        non_null_rows = sorted(
            (-loss, level) for loss, level in day_rows if loss is not None
        )
        losses = [loss for loss, _ in non_null_rows]
        levels = [level for _, level in non_null_rows]
        assert levels == sorted(levels)
        assert len(set(non_null_rows)) == len(set(losses))
        for loss, level in non_null_rows:
            rank_bounds = (
                bisect_left(losses, loss) - row_count / 100,
                bisect_right(losses, loss) + row_count / 100 + 1,
            )
            min_level, max_level = (
                2 + bisect_right([0.25, 0.5, 0.75], rank / row_count)
                for rank in rank_bounds
            )
            assert min_level <= level <= max_level


def test_approx_voltage_percentiles_are_within_one_percent_rank_error(spark, extract):
    groups = run_exact_query(
        extract,
        """SELECT area, reading_ts::DATE AS day, list(value ORDER BY value) AS volts
           FROM {{unique_readings}} LEFT JOIN {{well_places}} USING (corp_id) WHERE feed = 'battery' GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_voltage_percentiles(spark, extract)
        )
    }
    assert len(estimates) == len(groups)
    for group in groups:
        count, *percentiles = estimates[group["area"], group["day"]]
        assert count == len(group["volts"])
        for quantile, estimate in zip((0.05, 0.5, 0.95), percentiles, strict=True):
            assert (
                bisect_left(group["volts"], estimate) <= (quantile + 0.01) * count + 1
            )
            assert (
                bisect_right(group["volts"], estimate) >= (quantile - 0.01) * count - 1
            )


def test_approx_troubled_well_counts_are_within_five_percent(spark, extract):
    groups = run_exact_query(
        extract,
        """SELECT area, reading_ts::DATE AS day, list(DISTINCT corp_id) AS wells
           FROM {{unique_readings}} LEFT JOIN {{well_places}} USING (corp_id)
           WHERE value <= if(feed = 'battery', 11, 75) GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.approx_troubled_wells(spark, extract))
    }
    assert len(estimates) == len(groups)
    for group in groups:
        area_groups = [other for other in groups if other["area"] == group["area"]]
        trailing_week = [
            other
            for other in area_groups
            if 0 <= (group["day"] - other["day"]).days < 7
        ]
        exact_counts = len(group["wells"]), len(
            {well for other in trailing_week for well in other["wells"]}
        )
        assert estimates[group["area"], group["day"]] == pytest.approx(
            exact_counts, rel=0.05
        )


@pytest.mark.parametrize("counters", [16, 4096])
def test_chattering_meters_are_exact_despite_hash_collisions(
    spark, extract, monkeypatch, counters
):
    monkeypatch.setattr(hot_keys, "COUNTERS", counters)
    expected_sql = """SELECT corp_id, meter, count(*) AS sent, (sum(sent) OVER ())::BIGINT AS total
                  FROM comms_readings WHERE corp_id IS NOT NULL GROUP BY 1, 2 QUALIFY sent * 100 >= total"""
    assert collect_sorted_rows(
        queries.approx_chattering_meters(spark, extract)
    ) == collect_sorted_rows(run_sql(extract, expected_sql))
