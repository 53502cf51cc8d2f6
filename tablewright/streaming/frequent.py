"""Approximate frequent items (heavy hitters) of a stream, using a bounded-size summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import Warehouse


class FrequentItemsSink:
    """A sink that maintains a Misra-Gries summary of the non-null strings in a single-column stream.

    The summary is persisted as a table of at most ``counters`` items, plus a row with a null item that holds the
    exact total. Counts are never overestimated, and are underestimated by at most ``total / (counters + 1)``
    (Agarwal et al., "Mergeable summaries", 2012).
    """

    def __init__(self, warehouse: Warehouse, name: str, counters: int) -> None:
        self.counters = counters
        self.summary = warehouse.create_table(
            name, "item string, uses bigint", "row", if_not_exists=True
        )

    def __call__(self, batch_df: DataFrame, load: LoadId) -> None:
        """Merge the batch's exact counts, then decrement each item by the largest count outside the top ``counters``."""
        increments_df = (
            batch_df.toDF("item")
            .filter("item IS NOT NULL")
            .selectExpr("explode(array(item, NULL))", "1")
        )
        merged_df = (
            self.summary.read()
            .union(increments_df)
            .groupBy("item")
            .agg(F.sum("uses").alias("uses"))
        )
        top_df = merged_df.orderBy(col("item").isNotNull(), desc("uses"), "item").limit(
            self.counters + 2
        )
        global_window = Window.partitionBy()
        over_capacity = count("*").over(global_window) == self.counters + 2
        decrement = when(
            over_capacity & col("item").isNotNull(), F.min("uses").over(global_window)
        ).otherwise(0)
        self.summary.overwrite(
            top_df.withColumn("uses", col("uses") - decrement).filter("uses > 0"),
            load=load,
        )

    def above(self, min_support: float) -> DataFrame:
        """Return ``item``, ``estimate`` and ``total`` for items whose relative frequency may reach ``min_support``."""
        total = F.max("uses").over(Window.partitionBy())
        items_df = self.summary.read().select(
            "item", col("uses").alias("estimate"), total.alias("total")
        )
        min_estimate = col("total") * (min_support - 1 / (self.counters + 1))
        return items_df.filter(
            col("item").isNotNull() & (col("estimate") >= min_estimate)
        )
