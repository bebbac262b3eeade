"""Cluster wells by under-production pattern: steady, stopped, throttled or erratic."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
)

from wellqueue.scratch import materialize

SHARE_COLUMNS = ["stopped_share", "throttled_share", "flip_share"]


def well_behaviour(well_days: DataFrame) -> DataFrame:
    """Return the share of each well's evaluated days on which it was stopped, flowed below its bound, or crossed it."""
    defers = col("defers")
    state_changed = defers != lag(defers).over(
        Window.partitionBy("corp_id").orderBy("production_date")
    )
    flags = [col("gas") <= 0, defers & (col("gas") > 0), col("flips")]
    shares = [
        (count_if(flag) / count("*")).alias(name)
        for name, flag in zip(SHARE_COLUMNS, flags, strict=True)
    ]
    return (
        well_days.filter(defers.isNotNull())
        .withColumn("flips", state_changed)
        .groupBy("corp_id")
        .agg(*shares)
    )


def well_behaviour_clusters(
    well_days: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return `well_behaviour` with a k-means ``cluster_id``, numbered from the most to the least steady cluster."""
    wells = materialize(well_behaviour(well_days))
    if wells.isEmpty():
        return wells.withColumn("cluster_id", lit(0))
    # Many wells have identical features. Deduplicate them into weighted points to avoid duplicate initial centres.
    points = (
        wells.groupBy(*SHARE_COLUMNS)
        .count()
        .withColumn("features", array_to_vector(array(*SHARE_COLUMNS)))
    )
    model = KMeans(k=num_clusters, weightCol="count", seed=seed, tol=1e-3).fit(points)
    centres = sorted((centre.tolist() for centre in model.clusterCenters()), key=sum)
    distances = array(*map(_squared_distance, centres))
    return wells.withColumn(
        "cluster_id", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _squared_distance(centre: list[float]) -> Column:
    return sum(
        (col(name) - share) ** 2
        for name, share in zip(SHARE_COLUMNS, centre, strict=True)
    )
