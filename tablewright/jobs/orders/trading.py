"""Order pricing, trading volume and current order state."""

from __future__ import annotations

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tablewright.functions.numbers import exact_arithmetic
from tablewright.functions.times import to_epoch_seconds
from tablewright.jobs.orders.inputs import ORDER_DETAILS
from tablewright.session import create_isolated_session
from tablewright.streaming.replay import range_partition_id
from tablewright.tables.table import Table
from tablewright.tables.warehouse import Warehouse

VERSION_ORDER = ["sys_order_ver", "event_ts", "single_order_did"]
STATE_COLUMNS = [
    "sys_order_id",
    *VERSION_ORDER,
    "glb_root_order_id",
    "src_sys",
    "sys_order_stat_cd",
    "order_qty",
    "total_executed_qty",
]

RECENT_ORDERS_FOR_SYSTEM = """
    select Sys_Order_Id, GLB_ROOT_ORDER_ID, trd_datE, ticker_symbol, order_qty
    from ORDER_DETAILS where trd_date>='20160413' and SRC_SYS='CRIO'
"""


def sql_text_query(
    spark: SparkSession, data_dir: str, text: str = RECENT_ORDERS_FOR_SYSTEM
) -> DataFrame:
    """Run a SQL query against ``order_details`` in an isolated session, with case-insensitive identifiers."""
    warehouse = Warehouse.for_job(create_isolated_session(spark), "sql_text")
    warehouse.register_dataset(ORDER_DETAILS, data_dir)
    warehouse.sql("SET spark.sql.caseSensitive = false")
    result = warehouse.sql(text)
    return result.toDF(*(name.lower() for name in result.columns))


def order_price_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's notional value, fill ratio, bid-ask spread, mid price and marketable flag."""
    ask = col("ask_price")
    bid = col("bid_price")
    limit = col("limit_price")
    quantity = col("order_qty").cast("double")
    is_marketable = when(col("side") == "BUY", limit >= ask).when(
        col("side").isin("SELL", "SHORT"), limit <= bid
    )
    return ORDER_DETAILS.read(spark, data_dir).select(
        "single_order_did",
        (quantity * limit).alias("notional"),
        try_divide("total_executed_qty", quantity).alias("fill_ratio"),
        exact_arithmetic(operator.sub, ask, bid).alias("spread"),
        (exact_arithmetic(operator.add, ask, bid) / 2).alias("mid_price"),
        when(is_marketable, 1).otherwise(0).alias("marketable"),
    )


def ticker_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute filled volume and volume-weighted average price per ticker and day from deduplicated fills."""
    fills = (
        ORDER_DETAILS.read(spark, data_dir)
        .filter("sys_order_stat_cd = 'FILLED' AND total_executed_qty > 0")
        .select(
            "sys_order_id",
            "ticker_symbol",
            "trd_date",
            "total_executed_qty",
            "avg_price",
        )
        .dropna()
        .distinct()
    )
    quantity = col("total_executed_qty")
    volume = F.sum(quantity.cast("decimal(38,4)"))
    return fills.groupBy("ticker_symbol", "trd_date").agg(
        count("*").alias("fills"),
        volume.alias("executed_qty"),
        (F.sum(quantity.cast("double") * col("avg_price")) / volume).alias(
            "weighted_price"
        ),
    )


def merge_order_events(
    warehouse: Warehouse, table_name: str, events: DataFrame
) -> Table:
    """Upsert a batch of events into ``table_name``, which holds the latest event for each order.

    Batches may arrive out of order or more than once. Each batch writes one row per order it contains,
    without rewriting existing files.
    """
    updates = events.filter("sys_order_id IS NOT NULL").select(*STATE_COLUMNS)
    options = {"unique_by": "sys_order_id", "newest_by": ", ".join(VERSION_ORDER)}
    table = warehouse.create_table(
        table_name, updates.schema, options=options, if_not_exists=True
    )
    table.append(updates)
    return table


def order_state_upsert(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Upsert events into the order state table, batched by arrival time, and return its rows."""
    warehouse = Warehouse.for_job(spark, "order_state")
    events = ORDER_DETAILS.read(spark, data_dir)
    batch_id_col = range_partition_id(
        events, to_epoch_seconds(col("event_rcv_ts")), batches
    )
    for batch_id in range(batches):
        merge_order_events(
            warehouse, "order_state", events.filter(batch_id_col == batch_id)
        )
    return warehouse.read("order_state")
