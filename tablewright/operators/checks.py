"""Data quality checks: match ratios, table diffs and duplicate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    elt,
    lit,
    try_divide,
    xxhash64,
)

from tablewright.functions.sqltext import quoted
from tablewright.operators.joins import lookup_join
from tablewright.plans.sizing import with_reliable_size_estimate
from tablewright.session import run_concurrently


class CountMismatch(RuntimeError):
    """Raised when row counts do not reconcile."""


def check_row_counts_match(
    source_df: DataFrame, split_dfs: Sequence[DataFrame]
) -> None:
    """Raise ``CountMismatch`` unless the row counts of ``split_dfs`` sum to the row count of ``source_df``."""
    total, *counts = run_concurrently(
        source_df.sparkSession, [df.count for df in (source_df, *split_dfs)]
    )
    if sum(counts) != total:
        raise CountMismatch(f"{total} rows became {' + '.join(map(str, counts))}")


def compute_match_ratio(df: DataFrame, condition: Column) -> DataFrame:
    """Return one row with ``all_rows``, ``matching_rows`` and the match ratio ``share`` (null for empty input)."""
    counts_df = df.agg(
        count("*").alias("all_rows"), count_if(condition).alias("matching_rows")
    )
    return counts_df.withColumn("share", try_divide("matching_rows", "all_rows"))


def symmetric_difference(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the distinct rows present on only one side, named in ``found_in``. The comparison is null-safe.

    Uses a single aggregation over the union instead of two set differences, each of which would shuffle both sides.
    """
    columns = [quoted(name) for name in left.columns]
    union_df = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(2))
    )
    return (
        union_df.groupBy(*columns)
        .agg(bit_or("_side").alias("_sides"))
        .filter(col("_sides") != 3)
        .select(elt("_sides", *map(lit, names)).alias("found_in"), *columns)
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``key_rows``) and distinct (``distinct_rows``) row counts.

    The first pass shuffles only key hashes. Full rows are then compared only for duplicate hashes.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*map(quoted, keys)))
    duplicate_hashes_df = (
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    candidates_df = lookup_join(
        hashed_df,
        with_reliable_size_estimate(duplicate_hashes_df),
        ["_hash"],
        "left_semi",
    )
    counts_df = candidates_df.groupBy(*map(quoted, df.columns)).agg(
        count("*").alias("_copies")
    )
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("_copies").alias("key_rows"), count("*").alias("distinct_rows")
    )
    return totals_df.filter(col("key_rows") > 1)
