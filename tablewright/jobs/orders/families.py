"""Jobs over order families (all events sharing a root order) that involve a given source system."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    grouping,
    isnull,
    lit,
    struct,
    when,
)

from tablewright.functions.numbers import sum_or_zero
from tablewright.functions.times import to_epoch_seconds
from tablewright.jobs.orders.inputs import ORDER_DETAILS, SINCE, SYSTEM
from tablewright.operators.components import connected_components
from tablewright.operators.joins import lookup_join, filter_groups_with_match, semi_join
from tablewright.operators.ranking import sort_rows
from tablewright.plans.sizing import with_reliable_size_estimate
from tablewright.session import run_concurrently
from tablewright.streaming.related import MatchingGroupsSink
from tablewright.streaming.replay import StreamReplay
from tablewright.streaming.streams import Streams
from tablewright.tables.warehouse import Warehouse

FAMILY_KEY = "glb_root_order_id"

# Source tag written to the first column of the family extract.
EXTRACT_TAG = "5-CTFIX_ORDER"

EVENTS_WITH_ROOTS = f"""
SELECT events.*, roots.{FAMILY_KEY} IS NOT NULL AS has_root, root_ts, root_sys
FROM events LEFT JOIN roots ON events.{FAMILY_KEY} = roots.{FAMILY_KEY}
"""


def filter_recent_family_events(events: DataFrame, since: str) -> DataFrame:
    """Filter to events with a non-null family key and a trade date on or after ``since``, compared as strings."""
    return events.filter((col("trd_date") >= since) & col(FAMILY_KEY).isNotNull())


def extract_family_events(
    events: DataFrame, since: str = SINCE, system: str = SYSTEM, tag: str = EXTRACT_TAG
) -> DataFrame:
    """Return the recent events of each family with a recent event from ``system``, tagged and sorted."""
    matched = filter_groups_with_match(
        filter_recent_family_events(events, since),
        [FAMILY_KEY],
        col("src_sys") == system,
    )
    return sort_rows(
        matched.select(lit(tag).alias("srcfl"), "*"),
        [FAMILY_KEY, "trd_date", "single_order_did"],
    )


def order_family(
    spark: SparkSession, data_dir: str, since: str = SINCE, system: str = SYSTEM
) -> DataFrame:
    """Extract the recent events, with all columns, of the families that have a recent event from ``system``."""
    return extract_family_events(ORDER_DETAILS.read(spark, data_dir), since, system)


def order_family_summary(
    spark: SparkSession, data_dir: str, since: str = SINCE, system: str = SYSTEM
) -> DataFrame:
    """Summarise each family in the extract: event, order and system counts, time span and executed quantity.

    Grouping sets pre-aggregate by order and by system in a single scan, and a second aggregation rolls those up
    per family. This avoids a join and distributes a skewed family across tasks by order ID.
    """
    partial_aggs = (
        filter_recent_family_events(ORDER_DETAILS.read(spark, data_dir), since)
        .groupingSets(
            [[FAMILY_KEY, "sys_order_id"], [FAMILY_KEY, "src_sys"]],
            FAMILY_KEY,
            "sys_order_id",
            "src_sys",
        )
        .agg(
            when(grouping("src_sys") == 0, count("*")).alias("system_events"),
            F.min("event_ts").alias("first_event"),
            F.max("event_ts").alias("last_event"),
            F.max("total_executed_qty").alias("quantity"),
        )
    )
    order_quantity = when(
        col("sys_order_id").isNotNull(), col("quantity").cast("decimal(38,4)")
    )
    return (
        partial_aggs.groupBy(FAMILY_KEY)
        .agg(
            F.sum("system_events").alias("event_rows"),
            count("sys_order_id").alias("order_count"),
            count("src_sys").alias("system_count"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
            sum_or_zero(order_quantity).alias("executed_qty"),
            bool_or(col("src_sys") == system).alias("selected"),
        )
        .filter("selected")
        .drop("selected")
    )


def merged_order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group families into connected components, linked directly or transitively by order merges.

    Each family that contains or merges into a target order gets an edge to the lowest family key containing
    that order. This yields the same components as pairwise edges, with only one edge per family and target.
    """
    events = ORDER_DETAILS.read(spark, data_dir).filter(col(FAMILY_KEY).isNotNull())
    merges = events.select(
        col("merged_to_order_id").alias("sys_order_id"), FAMILY_KEY
    ).filter("sys_order_id IS NOT NULL")
    targets = with_reliable_size_estimate(
        semi_join(
            events.select("sys_order_id", FAMILY_KEY), merges, ["sys_order_id"]
        ).distinct()
    )
    hubs = targets.groupBy("sys_order_id").agg(F.min(FAMILY_KEY).alias("hub"))
    edges = lookup_join(merges.unionByName(targets), hubs, ["sys_order_id"]).select(
        FAMILY_KEY, "hub"
    )

    components = connected_components(edges).toDF(FAMILY_KEY, "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    families = events.select(FAMILY_KEY).distinct().join(components, FAMILY_KEY, "left")
    family_groups = families.withColumn("group_id", coalesce("group_id", FAMILY_KEY))
    return lookup_join(family_groups, group_sizes, ["group_id"], "left").fillna(
        {"group_size": 1}
    )


def stream_order_family(
    spark: SparkSession, data_dir: str, since: str = SINCE, system: str = SYSTEM
) -> DataFrame:
    """Stream matching families to a table and return its rows, backfilling a family's events on its first match."""
    columns = [
        "single_order_did",
        FAMILY_KEY,
        "sys_order_id",
        "sys_order_ver",
        "src_sys",
        "trd_date",
        "event_ts",
    ]
    events = ORDER_DETAILS.read(spark, data_dir).select(*columns, "event_rcv_ts")
    replay = StreamReplay(events, arrival=to_epoch_seconds(col("event_rcv_ts")))
    recent_events = filter_recent_family_events(replay.stream(), since).select(*columns)

    warehouse = Warehouse.for_job(spark, "family_stream")
    table = warehouse.create_table("family_events", recent_events.schema)
    streams = Streams(warehouse)
    sink = MatchingGroupsSink(table, FAMILY_KEY, col("src_sys") == system)
    streams.follow("families", recent_events, sink)
    replay.play(streams.catch_up)
    sink.forget_released()
    return table.read()


def keyed_tables_join(
    spark: SparkSession, data_dir: str, buckets: int = 8
) -> DataFrame:
    """Bucket events and root orders by family, then join in SQL to add the root's start time and system to each event.

    A skewed family can be far too large for one task, so the join ignores the bucketing.
    """
    orders = ORDER_DETAILS.read(spark, data_dir)
    events = orders.select("single_order_did", "sys_order_id", FAMILY_KEY, "event_ts")
    first_event = F.min(
        struct(isnull("event_ts"), "event_ts", isnull("src_sys"), "src_sys")
    )
    grouped_roots = orders.filter(col("sys_order_id") == col(FAMILY_KEY)).groupBy(
        FAMILY_KEY
    )
    roots = grouped_roots.agg(
        first_event["event_ts"].alias("root_ts"),
        first_event["src_sys"].alias("root_sys"),
    )

    warehouse = Warehouse.for_job(spark, "family_join")
    table_options = {"partition_by": FAMILY_KEY, "buckets": buckets}
    load_tasks = [
        partial(
            warehouse.create_table(name, df.schema, options=table_options).append, df
        )
        for name, df in {"events": events, "roots": roots}.items()
    ]
    run_concurrently(spark, load_tasks)
    return warehouse.append(
        "rooted_events", warehouse.ignoring_buckets().sql(EVENTS_WITH_ROOTS)
    ).read()
