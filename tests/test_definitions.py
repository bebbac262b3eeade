"""Check that every query with a SQL definition returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import assert_same_rows, physical_plan, run_sql
from wellqueue.catalog import QUERIES, STREAM_JOBS
from wellqueue.definitions import load_sql_definition, has_sql_definition
from wellqueue.operators import hot_keys
from wellqueue.operators.hot_keys import HotKeys

# Together, these queries read every table and use every operator.
BROAD_QUERIES = (
    "route_visit_order",
    "flood_zones",
    "comms_outage_episodes",
    "deferment_pareto",
)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward):
    """Return a (rows, plan) future per selected query. They run concurrently as overhead dominates on small inputs."""

    def run_query(name):
        result_df = QUERIES[name](spark, awkward)
        return result_df.toArrow(), physical_plan(result_df)

    selected_tests = [
        test for test in request.session.items if "awkward_results" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in (test.callspec.params["name"] for test in selected_tests)
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql_definition(name)])
def test_query_matches_sql_on_edge_cases(awkward, awkward_results, name):
    actual, plan = awkward_results[name].result()
    expected = run_sql(awkward, load_sql_definition(name))
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]


@pytest.mark.parametrize("extract", ["sample", "empty"])
@pytest.mark.parametrize("name", BROAD_QUERIES)
def test_query_matches_sql_on_sample_and_empty_extracts(spark, request, name, extract):
    data_dir = request.getfixturevalue(extract)
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_sql_definition(name))
    )


@pytest.mark.parametrize(
    "name",
    [
        "deferment_episodes",
        "comms_outage_episodes",
        "comms_by_battery_voltage",
        "flood_forecast_verification",
    ],
)
def test_query_matches_sql_with_hot_key_handling(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(
        HotKeys, "of", lambda df, keys: HotKeys(keys, [0], total_rows=0)
    )
    monkeypatch.setattr(hot_keys, "COUNTERS", 2)
    assert_same_rows(
        QUERIES[name](spark, awkward), run_sql(awkward, load_sql_definition(name))
    )


def test_every_query_and_job_is_documented():
    guide = (Path(__file__).parent.parent / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert not [
        name for name in (*QUERIES, *STREAM_JOBS) if f"| `{name}` |" not in guide
    ]
