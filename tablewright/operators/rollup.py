"""Aggregate over all descendants in a hierarchy without building the transitive closure.

As in ``hierarchy``, this uses pointer jumping: each node's ``shortcut`` points to its ancestor n levels up.
Its ``size`` and ``total`` cover the top n levels of its subtree, so adding those of the nodes that point to
it covers 2n levels. A node is ``growing`` while any shortcut points to it, which only holds indefinitely
in a cycle. ``lowest``, the minimum node ID along the path to the shortcut, then identifies the cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, posexplode, when

from tablewright.operators.hierarchy import jumps_per_pass
from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize, materialize_with_counts
from tablewright.plans.sizing import with_reliable_size_estimate


def descendant_totals(nodes: DataFrame) -> DataFrame:
    """Aggregate the descendants of each node in ``nodes`` (one row per ``node``, with ``parent`` and ``amount``).

    Returns ``node``, ``descendants`` and ``descendant_amount``; the totals exclude the node itself. For
    a node in a cycle, every other node in or below that cycle counts as a descendant exactly once.
    """
    subtrees, has_cycles = _expand_subtrees(nodes)
    totals = subtrees.filter("NOT growing").select("node", "amount", "size", "total")
    if has_cycles:
        totals = totals.unionByName(_cycle_totals(subtrees))
    return totals.selectExpr(
        "node", "size - 1 AS descendants", "total - amount AS descendant_amount"
    )


def _expand_subtrees(nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Expand subtrees until only nodes in cycles still grow. Converged nodes are excluded from later iterations."""
    active_df = materialize(nodes.select("node", "parent", "amount")).selectExpr(
        "*", "parent AS shortcut", "node AS lowest", "1L AS size", "amount AS total"
    )
    is_active = col("growing") | col("shortcut").isNotNull()
    converged_dfs, prev_growing_count = [], None
    while True:
        subtrees, (growing_count, relabelled_count) = materialize_with_counts(
            _extend(active_df), col("growing"), col("growing") & col("relabelled")
        )
        if growing_count in (0, prev_growing_count) and not relabelled_count:
            return reduce(DataFrame.union, converged_dfs, subtrees), growing_count > 0
        converged_dfs.append(subtrees.filter(~is_active))
        active_df = subtrees.filter(is_active).drop("growing")
        prev_growing_count = growing_count


def _extend(subtrees: DataFrame) -> DataFrame:
    pointers = subtrees.select("node", "shortcut", "lowest")
    hop_cols = [f"stop_{hop}" for hop in range(jumps_per_pass(pointers))]
    paths = subtrees
    for hop_col in hop_cols:
        next_hops = pointers.toDF(hop_col, "shortcut", f"lowest_from_{hop_col}")
        paths = lookup_join(
            paths.withColumnRenamed("shortcut", hop_col), next_hops, [hop_col], "left"
        )

    is_last_hop = col("jump") == len(hop_cols)
    increments = (
        paths.select(
            posexplode(array(*hop_cols, "shortcut")).alias("jump", "node"),
            "size",
            "total",
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.sum(when(~is_last_hop, col("size"))).alias("size_gain"),
            F.sum(when(~is_last_hop, col("total"))).alias("total_gain"),
            bool_or(is_last_hop).alias("growing"),
        )
    )
    min_node_expr = (
        f"least(lowest, {', '.join(f'lowest_from_{hop_col}' for hop_col in hop_cols)})"
    )
    return paths.join(increments, "node", "left").selectExpr(
        "node",
        "parent",
        "amount",
        "shortcut",
        f"{min_node_expr} < lowest AS relabelled",
        f"{min_node_expr} AS lowest",
        "size + coalesce(size_gain, 0) AS size",
        "total + coalesce(total_gain, 0) AS total",
        "coalesce(growing, false) AS growing",
    )


def _cycle_totals(subtrees: DataFrame) -> DataFrame:
    """For each node in a cycle, return the totals of the whole cycle and its attached subtrees."""
    cycle_nodes = with_reliable_size_estimate(
        subtrees.filter("growing").selectExpr("node", "amount", "lowest AS loop")
    )
    subtotals = subtrees.selectExpr(
        "parent", "IF(growing, 1, size) AS size", "IF(growing, amount, total) AS total"
    )
    cycle_totals = (
        lookup_join(
            subtotals, cycle_nodes.selectExpr("node AS parent", "loop"), ["parent"]
        )
        .groupBy("loop")
        .agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
    )
    return lookup_join(cycle_nodes, cycle_totals, ["loop"]).drop("loop")
