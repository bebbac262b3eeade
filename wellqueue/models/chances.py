"""Logistic regression models for whether a deferment persists and whether a flood forecast leads to a shut-in."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    log1p,
    try_divide,
    unix_date,
    when,
)

from wellqueue.facts.floods import with_nearest_shut_ins
from wellqueue.facts.production import WELL_DAY_KEYS
from wellqueue.functions.measures import clamp
from wellqueue.functions.times import day_of, epoch_seconds
from wellqueue.scratch import materialize

PERSISTENCE_DAYS = 3
SHUT_IN_WITHIN = timedelta(days=7)


def deferment_persistence_model(days: DataFrame, split_date: date) -> DataFrame:
    """For each deferring day from ``split_date`` on, predict the probability of still deferring three days later.

    To avoid leakage, training uses only days whose outcome was known before that date, and features use no
    future data. ``still_deferring`` is the observed outcome, where available.
    """
    epoch_day = unix_date("production_date")
    well_window = Window.partitionBy("corp_id").orderBy("day")
    is_stopped = col("gas") <= 0
    gas_ratio = clamp(try_divide("gas", "bound"), 0, 1, 0)
    last_normal_day = F.max(when(~col("defers"), col("day"))).over(well_window)
    streak_length = col("day") - coalesce(
        last_normal_day, F.min("day").over(well_window) - 1
    )
    features = _assemble_features(
        [
            is_stopped,
            gas_ratio,
            gas_ratio > 0.9,
            col("spell") == 1,
            log("spell"),
            when(is_stopped, log("spell")).otherwise(0),
            col("share_so_far"),
        ]
    )
    examples = materialize(
        days.filter("defers IS NOT NULL")
        .withColumn("day", epoch_day)
        .withColumns(
            {
                "spell": streak_length,
                "share_so_far": avg(col("defers").cast("double")).over(well_window),
                "still_deferring": F.max("defers").over(
                    well_window.rangeBetween(PERSISTENCE_DAYS, PERSISTENCE_DAYS)
                ),
            }
        )
        .filter("defers")
        .select(*WELL_DAY_KEYS, "still_deferring", features)
    )
    train_df = examples.filter(
        col("production_date") < split_date - timedelta(days=PERSISTENCE_DAYS)
    )
    probability = _fit_probability_model(train_df, "still_deferring")
    return examples.filter(col("production_date") >= split_date).select(
        *WELL_DAY_KEYS, "still_deferring", probability
    )


def flood_shut_in_model(
    forecasts: DataFrame, codings: DataFrame, split_date: date, today: date
) -> DataFrame:
    """For each forecast issued from ``split_date`` on, predict the probability of a weather shut-in within a week.

    To avoid leakage, training uses only forecasts whose week ended before that date, and features use no data from
    after the issue time. ``shut_in`` is the observed outcome, for forecasts whose week ended before ``today``.
    """
    hours = col("hours_until_flood")
    height = col("affected_flood_height")
    window_seconds = SHUT_IN_WITHIN.total_seconds()
    features = _assemble_features(
        [
            clamp(hours / 24, -1, 7, 0),
            (hours < 0).eqNullSafe(True),
            hours.isNull(),
            log1p(clamp(height, 0, 100, 0)),
            height.isNull(),
            expr(f"(seconds - previous_shut_in <= {window_seconds}) IS TRUE"),
        ]
    )
    outcome = expr(f"(following_shut_in - seconds <= {window_seconds}) IS TRUE")
    examples = materialize(
        with_nearest_shut_ins(forecasts, codings, epoch_seconds("issued_at"))
        .withColumn("day", day_of("issued_at"))
        .select(
            "forecast_id",
            "day",
            when(col("day") < today - SHUT_IN_WITHIN, outcome).alias("shut_in"),
            features,
        )
    )
    probability = _fit_probability_model(
        examples.filter(col("day") < split_date - SHUT_IN_WITHIN), "shut_in"
    )
    return examples.filter(col("day") >= split_date).select(
        "forecast_id", "shut_in", probability
    )


def _assemble_features(columns: Sequence[Column]) -> Column:
    return array(*(column.cast("double") for column in columns)).alias("features")


def _fit_probability_model(examples: DataFrame, outcome: str) -> Column:
    """Fit a model on the labelled examples and return ``probability`` as an expression over ``features``."""
    labelled = examples.filter(col(outcome).isNotNull())
    num_examples, num_positives = labelled.agg(count("*"), count_if(outcome)).first()
    if num_positives in (0, num_examples):
        # With fewer than two classes there is nothing to fit, so fall back to Laplace's rule of succession.
        return lit((num_positives + 1) / (num_examples + 2)).alias("probability")
    train_df = labelled.select(
        col(outcome).cast("double"), array_to_vector("features")
    ).toDF("label", "features")
    model = LogisticRegression(regParam=0.001, maxIter=20, tol=1e-4).fit(train_df)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return (1 / (1 + exp(-sum(terms, lit(model.intercept))))).alias("probability")
