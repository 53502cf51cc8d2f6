"""Parent-child order hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from tablewright.jobs.orders.inputs import ORDER_DETAILS
from tablewright.operators.hierarchy import find_roots
from tablewright.operators.joins import lookup_join
from tablewright.operators.rollup import descendant_totals


def build_order_nodes(events: DataFrame) -> DataFrame:
    """Aggregate events into one ``node`` per order, with its minimum ``parent`` and maximum ``amount``."""
    return (
        events.filter("sys_order_id IS NOT NULL")
        .groupBy(col("sys_order_id").alias("node"))
        .agg(
            F.min("sys_parent_order_id").alias("parent"),
            coalesce(F.max("total_executed_qty"), lit(0))
            .cast("decimal(38,4)")
            .alias("amount"),
        )
    )


def order_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's depth and whether its ancestor chain reaches a root, a missing parent or a cycle."""
    chains = find_roots(build_order_nodes(ORDER_DETAILS.read(spark, data_dir)))
    return chains.selectExpr(
        "node AS sys_order_id", "ending AS chain_end", "int(depth) AS depth"
    )


def order_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the descendants of each non-leaf order and sum their executed quantity."""
    totals = descendant_totals(build_order_nodes(ORDER_DETAILS.read(spark, data_dir)))
    return totals.filter("descendants > 0").toDF(
        "sys_order_id", "descendant_count", "descendant_qty"
    )


def missing_parent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referenced parent orders that are missing from the table, as a load completeness check."""
    events = ORDER_DETAILS.read(spark, data_dir)
    referenced_parents = (
        events.filter("sys_parent_order_id IS NOT NULL")
        .groupBy("sys_parent_order_id")
        .agg(
            count("*").alias("referring_rows"),
            count_distinct("sys_order_id").alias("referring_orders"),
        )
    )
    order_ids = events.select(
        col("sys_order_id").alias("sys_parent_order_id")
    ).distinct()
    return referenced_parents.join(order_ids, "sys_parent_order_id", "left_anti")


def order_routing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct child and parent orders for each pair of parent and child source systems.

    Both sides are deduplicated before the join, so an order matches its parent once per system.
    """
    events = ORDER_DETAILS.read(spark, data_dir).filter("sys_order_id IS NOT NULL")
    children = events.selectExpr(
        "sys_parent_order_id AS parent", "sys_order_id AS child", "src_sys AS child_sys"
    )
    parents = events.selectExpr("sys_order_id AS parent", "src_sys AS parent_sys")
    return (
        lookup_join(
            children.filter("parent IS NOT NULL").distinct(),
            parents.distinct(),
            ["parent"],
        )
        .groupBy("parent_sys", "child_sys")
        .agg(
            count_distinct("child").alias("child_orders"),
            count_distinct("parent").alias("parent_orders"),
        )
    )
