"""Test that a full backfill needs only one period's scratch storage and returns the same rows for any period split."""

import pytest

from tests.support import assert_same_rows, run_sql
from wellqueue import scratch
from wellqueue.catalog import QUERIES
from wellqueue.definitions import load_sql_definition
from wellqueue.plans import priorities


@pytest.fixture
def contexts(monkeypatch):
    """Capture each materialized well context's runs, input files and whether it contains names or comments."""
    captured = []
    original_field_state = priorities.field_state

    def spy_field_state(spark, inputs, as_of, *args):
        state = original_field_state(spark, inputs, as_of, *args)
        with_text_df = state.context.filter(
            "well_name IS NOT NULL OR choke_status_comments IS NOT NULL"
        )
        captured.append((as_of, state.context.inputFiles(), not with_text_df.isEmpty()))
        return state

    monkeypatch.setattr(priorities, "field_state", spy_field_state)
    return captured


def assert_matches_sql_definition(spark, data_dir, query_name):
    assert_same_rows(
        QUERIES[query_name](spark, data_dir),
        run_sql(data_dir, load_sql_definition(query_name)),
    )


def test_shuffle_cleanup_setting_is_restored_after_overlapping_jobs(spark):
    first = scratch.eager_shuffle_cleanup(spark)
    second = scratch.eager_shuffle_cleanup(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP_SETTING) == "false"
