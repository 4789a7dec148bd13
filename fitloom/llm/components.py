"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and the number of steps is roughly logarithmic in the component size. Every step is
checkpointed to the shared directory, and joins are salted to spread the edges of high-degree nodes across tasks.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fitloom.operators.joins import salted_join
from fitloom.runtime.storage import pin


def _with_min_neighbour(links: DataFrame, join_key: str) -> DataFrame:
    min_neighbours = links.groupBy(col("high").alias("node")).agg(
        F.min("low").alias("lowest")
    )
    return salted_join(
        links, min_neighbours.withColumnRenamed("node", join_key), join_key
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(links, "low")
    return joined.selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = _with_min_neighbour(links, "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low != lowest AS moved"
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Find the connected components of a two-column edge list of numeric node IDs.

    Each ``node`` is returned with its ``root``, the smallest ID in its component. Root nodes have no row of their own.
    """
    edges = links.toDF("one", "other").filter("one != other")
    links = pin(
        edges.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated = pin(
            next(steps)(links).groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        unchanged_steps = 0 if updated.filter("moved").count() else unchanged_steps + 1
        links = updated.drop("moved")
    return links.toDF("node", "root")
