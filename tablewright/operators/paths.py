"""Shortest path lengths in a directed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize_with_counts


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Return ``source``, ``target`` and ``hops`` for each pair of distinct nodes connected in ``edges_df`` (from, to).

    Runs a breadth-first search from all nodes at once, with each iteration extending only the frontier (the longest
    paths found so far). The frontier is extended by single edges at first, while it is large, and later by known
    paths of up to half the current depth, so a long chain takes a logarithmic number of iterations.
    """
    one_hop_df = (
        edges_df.toDF("source", "target")
        .filter("source != target")
        .distinct()
        .withColumn("hops", lit(1))
    )
    depth = 1
    paths_df, (frontier_size,) = materialize_with_counts(
        one_hop_df, col("hops") == depth
    )
    new_paths_df = paths_df
    while frontier_size:
        stride = max(1, depth // 2)
        frontier_df = new_paths_df.filter(col("hops") == depth).select(
            "source", col("target").alias("via")
        )
        suffixes_df = paths_df.filter(col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_df = (
            lookup_join(frontier_df, suffixes_df, ["via"])
            .filter("source != target")
            .groupBy("source", "target")
            .agg((F.min("hops") + depth).alias("hops"))
            .join(paths_df, ["source", "target"], "left_anti")
        )
        depth += stride
        new_paths_df, (frontier_size,) = materialize_with_counts(
            extended_df, col("hops") == depth
        )
        paths_df = paths_df.unionByName(new_paths_df)
    return paths_df
