"""Test that the models beat a naive baseline on held-out data, do not leak future data and handle edge-case rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, create_df, collect_sorted_rows, sample_dir
from wellqueue.facts.production import read_deferment_history, read_volumes
from wellqueue.models import chances, forecast, queries, wording
from wellqueue.models.behaviour import SHARE_COLUMNS
from wellqueue.scratch import materialize
from wellqueue.sources.extract import read_tables


@pytest.fixture(scope="module")
def field():
    """Return the path to an extract large enough for meaningful accuracy metrics."""
    return sample_dir("sf0.1")


def area_under_curve(predictions, label_col):
    pdf = predictions.where(col(label_col).isNotNull()).toArrow().to_pandas()
    n_pos = pdf[label_col].sum()
    return (
        pdf["probability"].rank()[pdf[label_col]].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * (len(pdf) - n_pos))


def test_gas_forecast_beats_per_well_mean_baseline(spark, field):
    predictions = queries.gas_week_forecast(spark, field).toArrow().to_pandas().dropna()
    mae = (
        predictions[["predicted_gas", "baseline_gas"]]
        .sub(predictions.actual_gas, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_gas <= 0.8 * mae.baseline_gas


def test_gas_forecast_does_not_leak_future_data(spark, awkward):
    volumes = read_volumes(spark, awkward)
    cutoff_date = date(2024, 1, 23)
    with_future, without_future = (
        forecast.gas_week_forecast(df, cutoff_date).drop("actual_gas")
        for df in (volumes, volumes.where(col("production_date") <= cutoff_date))
    )
    assert_same_rows(with_future, without_future)


def test_deferment_persistence_model_meets_auc_threshold(spark, field):
    assert (
        area_under_curve(
            queries.deferment_persistence_model(spark, field), "still_deferring"
        )
        >= 0.7
    )


def test_deferment_persistence_model_does_not_leak_future_data(spark, awkward):
    history = read_deferment_history(spark, awkward)
    cutoff_date = date(2024, 1, 20)
    up_to_cutoff = col("production_date") <= cutoff_date
    with_future, without_future = (
        chances.deferment_persistence_model(df, cutoff_date)
        .where(up_to_cutoff)
        .select("corp_id", F.round("probability", 6))
        for df in (history, history.where(up_to_cutoff))
    )
    assert_same_rows(with_future, without_future)


def test_flood_shut_in_model_meets_auc_threshold(spark, field):
    assert (
        area_under_curve(queries.flood_shut_in_model(spark, field), "shut_in") >= 0.65
    )


def test_flood_shut_in_model_does_not_leak_future_codings(spark, sample):
    forecasts, codings = read_tables(spark, sample, "flood_forecasts", "well_codings")
    forecasts = forecasts.where("issued_at < TIMESTAMP_NTZ '2024-01-28'")
    with_future, without_future = (
        chances.flood_shut_in_model(
            forecasts, df, date(2023, 12, 31), date(2024, 1, 31)
        )
        for df in (
            codings,
            codings.where("choke_status_date < TIMESTAMP_NTZ '2024-01-28'"),
        )
    )
    assert_same_rows(
        *(
            result.select("forecast_id", F.round("probability", 6))
            for result in (with_future, without_future)
        )
    )


def test_work_order_level_model_beats_majority_class_baseline(spark, field):
    orders = queries.work_order_level_model(spark, field).toArrow().to_pandas().dropna()
    baseline_accuracy = orders.given_level.value_counts(normalize=True).max()
    assert (
        orders.given_level == orders.predicted_level
    ).mean() >= baseline_accuracy + 0.25


def test_coding_team_model_meets_recall_threshold_for_every_team(spark, field):
    codings = queries.coding_team_model(spark, field).toArrow().to_pandas().dropna()
    assert (codings.rule_team == codings.predicted_team).groupby(
        codings.rule_team
    ).mean().min() >= 0.6


def test_text_classifier_is_case_insensitive_and_does_not_truncate(spark):
    filler = "and " * 20_000
    rows = [
        (1, 1, "gas leak"),
        (2, 4, "paint fence"),
        (3, None, filler + "LEAK"),
        (4, None, filler + "Fence"),
    ]
    predictions = wording.classify_texts(
        create_df(spark, "id int, label int, text string", rows), lit(True), fallback=5
    )
    assert collect_sorted_rows(predictions.select("id", "predicted")) == [
        (3, 1),
        (4, 4),
    ]


def test_four_clusters_explain_most_of_the_variance(spark, sample):
    wells = queries.well_behaviour_clusters(spark, sample).toArrow().to_pandas()
    features = wells[SHARE_COLUMNS]
    within_cluster_sse = (
        ((features - features.groupby(wells.cluster_id).transform("mean")) ** 2)
        .sum()
        .sum()
    )
    assert wells.cluster_id.nunique() == 4
    assert within_cluster_sse <= 0.4 * ((features - features.mean()) ** 2).sum().sum()
