"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
exceeds its initial value, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    when,
)

from cinemetry.operators.joins import salted_join
from cinemetry.operators.skew import find_hot_keys
from cinemetry.session import create_iteration_session, run_concurrently
from cinemetry.sources.scratch import stash


def connected_components(df: DataFrame, members_col: str) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's minimum node.

    ``members_col`` is an array column whose nodes are connected to each other. Each node gets an edge
    to the array's minimum, which gives the same connectivity as enumerating all pairs.
    """
    raw_edges = df.withColumn("low", array_min(members_col)).select(
        "low", explode(members_col).alias("high")
    )
    edges = stash(
        raw_edges.where(col("high") != col("low")).distinct(), moved=count("*")
    )
    iteration_session = create_iteration_session(df.sparkSession, edges.row_count)
    while edges.observed["moved"]:
        prev_edges = edges
        next_edges = _star_steps(
            prev_edges.rows_in(iteration_session).select("high", "low"),
            prev_edges.row_count,
        )
        edges = stash(next_edges, moved=count_if("moved"))
        prev_edges.folder.remove()
    nodes = df.select(explode(members_col).alias("node")).distinct()
    roots = edges.rows_in(df.sparkSession).withColumnRenamed("high", "node")
    return nodes.join(roots, "node", "left").select(
        "node", coalesce("low", "node").alias("component")
    )


def _star_steps(edges: DataFrame, edge_count: int) -> DataFrame:
    """Run one large-star and one small-star step. Edges are directed from ``high`` to ``low``."""
    hot_low_keys, hot_high_keys = run_concurrently(
        edges.sparkSession,
        lambda: find_hot_keys(edges, ["low"], row_count=edge_count),
        lambda: find_hot_keys(edges, ["high"], row_count=edge_count),
    )

    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    large_star_edges = salted_join(
        edges, min_neighbours, ["low"], hot_low_keys, "left"
    ).select(
        "high",
        coalesce("least", "low").alias("low"),
        col("least").isNotNull().alias("moved"),
    )

    needs_relink = col("low") != col("least")
    return (
        salted_join(
            large_star_edges, _min_neighbours(large_star_edges), ["high"], hot_high_keys
        )
        .groupBy(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"), "least"
        )
        .agg(bool_or(col("moved") | needs_relink).alias("moved"))
        .withColumnRenamed("least", "low")
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))
