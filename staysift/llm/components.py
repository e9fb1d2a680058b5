"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysift.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's ``root``, given edges with ``high`` > ``low``.

    The root is the component's smallest node and has no row of its own. In each iteration, a node
    takes its smallest neighbour as its parent. Parent edges are shortcut to the grandparent, and
    other edges move to the parents of their endpoints, which halves long paths (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019).

    Both sides of each join are materialized, which lets adaptive query execution split the skewed
    partition of a high-degree node, and lets an iteration resume after executor loss.
    """
    high, low = F.col("high"), F.col("low")
    edges = materialize(edges.select(high, low).distinct())
    while True:
        parents = materialize(edges.groupBy(high).agg(F.min(low)))
        high_parent = F.col("above_high")
        low_parent = F.coalesce("above_low", low)
        endpoint = F.when(low == high_parent, high).otherwise(high_parent)
        edges = materialize(
            edges.join(parents.toDF("high", "above_high"), "high")
            .join(parents.toDF("low", "above_low"), "low", "left")
            .where(endpoint != low_parent)
            .select(
                F.greatest(endpoint, low_parent).alias("high"),
                F.least(endpoint, low_parent).alias("low"),
                ((endpoint != high) | (low_parent != low)).alias("moved"),
            )
            .groupBy(high, low)
            .agg(F.max("moved").alias("moved"))
        )
        if not edges.agg(F.max("moved")).first()[0]:
            return edges.select(high.alias("node"), low.alias("root"))
