"""Naive Bayes bag-of-words classifiers that predict a work order's level and a coding's team from free text."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    translate,
    when,
)

from wellqueue.alerts.routing import team_for_action
from wellqueue.facts.work_orders import CHANGE_ORDER
from wellqueue.functions.ladders import LEAST_URGENT_LEVEL
from wellqueue.functions.times import day_of
from wellqueue.operators.latest import earliest_per_key
from wellqueue.scratch import materialize

# Feature hashing bounds the model size regardless of the vocabulary size.
NUM_HASH_FEATURES = 2**15
DEFAULT_TEAM = "Operations"


def work_order_level_model(changes: DataFrame, split_date: date) -> DataFrame:
    """Infer ``predicted_level`` from the description of every order raised from ``split_date`` on or with no level."""
    level = col("work_order_priority_level")
    descriptions = changes.select(
        "work_order_id",
        *CHANGE_ORDER,
        when(level.between(1, LEAST_URGENT_LEVEL), level).alias("label"),
        col("work_order_description").alias("text"),
    )
    orders = earliest_per_key(descriptions, ["work_order_id"], CHANGE_ORDER)
    predictions = classify_texts(
        orders, day_of("changed_at") < split_date, fallback=LEAST_URGENT_LEVEL
    )
    return predictions.selectExpr(
        "work_order_id", "label AS given_level", "predicted AS predicted_level"
    )


def coding_team_model(codings: DataFrame, split_date: date) -> DataFrame:
    """Infer ``predicted_team`` from the comments of every coding that is recent, undated or has no team.

    Class weights are balanced, since rare teams would otherwise never be predicted.
    """
    comments = codings.select(
        "coding_id",
        "choke_status_date",
        team_for_action().alias("label"),
        col("choke_status_comments").alias("text"),
    )
    is_before_split = day_of("choke_status_date") < split_date
    predictions = classify_texts(
        comments.distinct(), is_before_split, fallback=DEFAULT_TEAM, balanced=True
    )
    return predictions.selectExpr(
        "coding_id", "label AS rule_team", "predicted AS predicted_team"
    )


def classify_texts(
    df: DataFrame, train_filter: Column, fallback: int | str, balanced: bool = False
) -> DataFrame:
    """Train on the ``label`` and full ``text`` of rows matching ``train_filter``; return the rest with ``predicted``.

    Unlabelled rows are excluded from training. If the training set is empty, every prediction is ``fallback``.
    """
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    words = array_distinct(regexp_extract_all(lowercased, lit(r"\p{L}+"), 0))
    is_train = (train_filter & col("label").isNotNull()).eqNullSafe(True)
    tokenized = materialize(
        df.withColumns({"words": words, "trains": is_train}).drop("text")
    )
    featurized = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(tokenized)
    train_df = featurized.filter("trains")
    predict_df = featurized.filter("NOT trains")

    class_counts = dict(sorted(train_df.groupBy("label").count().collect()))
    if not class_counts:
        return predict_df.withColumn("predicted", lit(fallback))
    labels = lit(list(class_counts))
    weights = lit(
        [
            max(class_counts.values()) / count if balanced else 1.0
            for count in class_counts.values()
        ]
    )
    indexed = train_df.withColumn(
        "class", (array_position(labels, col("label")) - 1).cast("int")
    )
    model = NaiveBayes(
        labelCol="class", weightCol="weight", probabilityCol="", rawPredictionCol=""
    ).fit(indexed.withColumn("weight", weights[col("class")]))
    return model.transform(predict_df).withColumn(
        "predicted", labels[col("prediction").cast("int")]
    )
