"""Column profiling that scans each column once, regardless of table width."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tablewright.functions.sqltext import literal, quoted
from tablewright.schema import Columns, as_struct, is_bounded_text, runtime_type

# Whole-stage codegen only fuses a scan with its aggregation when there are fewer than 100 columns.
COLUMNS_PER_SCAN = 50


def profile_columns(df: DataFrame, schema: Columns) -> DataFrame:
    """Return each column's null count and, for strings, the empty count, max length and over-length count."""
    fields = as_struct(schema).fields
    string_flags = [runtime_type(field.dataType) == StringType() for field in fields]
    length_exprs = [
        (
            f"length({quoted(field.name)})"
            if is_string
            else f"IF({quoted(field.name)} IS NULL, NULL, 0)"
        )
        for field, is_string in zip(fields, string_flags, strict=True)
    ]
    limit = constant_by_position(
        str(f.dataType.length) if is_bounded_text(f.dataType) else "int(NULL)"
        for f in fields
    )
    is_string_col = constant_by_position(map(str, string_flags))
    length = col("value")
    profile_df = aggregate_by_column(
        df,
        length_exprs,
        count(length).alias("filled_rows"),
        when(is_string_col, count_if(length == 0)).alias("empty_rows"),
        when(is_string_col, F.max(length)).alias("max_length"),
        when(is_string_col, count_if(length > limit)).alias("too_long_rows"),
    )
    return profile_df.select(
        constant_by_position(literal(field.name.lower()) for field in fields).alias(
            "column_name"
        ),
        (df.agg(count("*")).scalar() - col("filled_rows")).alias("null_rows"),
        *profile_df.drop("position").columns,
    )


def estimate_cardinalities(df: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Return the non-null count and approximate distinct count of each column.

    Uses one HyperLogLog sketch of ``2 ** sketch_bits`` registers per column. The default has about 1% relative error.
    """
    hash_exprs = [
        f"IF({name} IS NULL, NULL, xxhash64({name}))"
        for name in map(quoted, df.columns)
    ]
    return aggregate_by_column(
        df,
        hash_exprs,
        constant_by_position(literal(name.lower()) for name in df.columns).alias(
            "column_name"
        ),
        count("value").alias("filled_rows"),
        hll_sketch_estimate(hll_sketch_agg("value", sketch_bits)).alias(
            "distinct_estimate"
        ),
    ).drop("position")


def profile_key_skew(df: DataFrame, candidate_cols: Sequence[str]) -> DataFrame:
    """Profile candidate distribution keys by cardinality and the share of rows with the most frequent value.

    Null counts as a value. Ties for the most frequent value are broken by ascending string order, nulls first.
    """
    string_exprs = [f"CAST({quoted(name)} AS STRING)" for name in candidate_cols]
    value_counts_df = _unpivot(df, string_exprs).groupBy("position", "value").count()
    most_frequent = F.min(struct((-col("count")).alias("fewer"), "value"))
    return (
        value_counts_df.groupBy("position")
        .agg(
            constant_by_position(map(literal, candidate_cols)).alias("key_column"),
            count("*").alias("distinct_values"),
            most_frequent["value"].alias("top_value"),
            F.max("count").alias("top_rows"),
            (F.max("count") / F.sum("count")).alias("top_share"),
        )
        .drop("position")
    )


def aggregate_by_column(
    df: DataFrame, exprs: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Apply the same aggregates to each SQL expression in ``exprs``, which must all have the same type.

    The aggregates read the ``value`` column and must ignore nulls. Returns one row per expression, even for
    empty input, with the expression's zero-based index in ``position``.
    """
    non_null_df = _unpivot(df, exprs).filter("value IS NOT NULL")
    positions_df = df.sparkSession.range(len(exprs), numPartitions=1).selectExpr(
        "int(id)", "NULL"
    )
    return non_null_df.union(positions_df).groupBy("position").agg(*aggregates)


def constant_by_position(constants: Iterable[str]) -> Column:
    """Return the SQL constant at the index given by the ``position`` column."""
    return expr(f"array({', '.join(constants)})[position]")


def _unpivot(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Unpivot each row into one ``(position, value)`` row per SQL expression."""
    scans = []
    for start in range(0, len(exprs), COLUMNS_PER_SCAN):
        exploded_df = df.selectExpr(
            f"posexplode(array({', '.join(exprs[start : start + COLUMNS_PER_SCAN])}))"
        )
        scans.append(
            exploded_df.selectExpr(f"pos + {start} AS position", "col AS value")
        )
    return reduce(DataFrame.union, scans)
