"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration
count is logarithmic in path length, the edge count never grows, and no step collects all of a node's
neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from wellqueue.operators.joins import skew_safe_lookup
from wellqueue.scratch import materialize, release


def with_component(df: DataFrame, node_col: str, edge_list: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node connected to each row's ``node_col`` in the two-column ``edge_list``."""
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
    )
    edges = materialize(edges.filter("child > parent").distinct())
    while not _is_star_forest(edges):
        edges, previous_edges = materialize(_small_star(_large_star(edges))), edges
        release(previous_edges)
    labelled = df.join(edges.toDF(node_col, "component"), node_col, "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to the smallest parent of its parent, if there is one."""
    grandparents = _min_parent_per_child(edges).withColumnRenamed("child", "parent")
    return skew_safe_lookup(edges, grandparents, ["parent"]).selectExpr(
        "child", "coalesce(smallest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to the child's smallest parent."""
    with_min_parent = skew_safe_lookup(edges, _min_parent_per_child(edges), ["child"])
    return with_min_parent.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    ).distinct()


def _min_parent_per_child(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children."""
    nodes = edges.selectExpr("stack(2, child, true, parent, false) AS (node, is_child)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
