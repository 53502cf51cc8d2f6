"""Global sorting, row numbering and top-N queries."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tablewright.functions.sqltext import quoted
from tablewright.plans.lineage import checkpoint_partitions

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def sort_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, breaking ties by source partition ID so duplicate sort keys do not skew a single task."""
    return (
        df.withColumn("_task", spark_partition_id())
        .orderBy(*order_by, "_task")
        .drop("_task")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "row_no"
) -> DataFrame:
    """Sort globally and prepend a column of consecutive row numbers starting at 1.

    An unpartitioned window would run in a single task. Instead, each sorted partition numbers its own rows,
    starting at an offset computed from the row counts of the preceding partitions.
    """
    sorted_df = checkpoint_partitions(sort_rows(df, order_by))
    row_counts = dict(sorted_df.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            row_counts.get(partition, 0)
            for partition in range(max(row_counts, default=0))
        ),
        initial=1,
    )
    offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return sorted_df.select(
        (offset + monotonically_increasing_id().bitwiseAND(_POSITION_MASK)).alias(
            output_col
        ),
        "*",
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task emits at most ``n`` rows."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their rank in ``place``.

    Spark also applies the limit before the shuffle, so large groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    Partial aggregation reduces each task's output to one row per key before the shuffle.
    """
    max_expr, select_exprs = max_row_sql(df.columns, keys, order_by)
    return df.groupBy(*map(quoted, keys)).agg(expr(max_expr)).selectExpr(*select_exprs)


def max_row_sql(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> tuple[str, list[str]]:
    """Return the SQL aggregate for ``max_row_per_key`` and the expressions that unpack its result into columns."""
    sort_cols = [
        *order_by,
        *(name for name in columns if name not in {*keys, *order_by}),
    ]
    select_exprs = [
        quoted(name) if name in keys else f"_greatest.{quoted(name)}"
        for name in columns
    ]
    return (
        f"max(struct({', '.join(map(quoted, sort_cols))})) AS _greatest",
        select_exprs,
    )
