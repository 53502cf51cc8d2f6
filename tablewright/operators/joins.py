"""Equi-joins between a large, possibly skewed DataFrame and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.types import NumericType, StringType

from tablewright.functions.sqltext import quoted
from tablewright.plans.lineage import materialize_with_counts
from tablewright.plans.sizing import can_broadcast, with_reliable_size_estimate

# Target number of rows per salt bucket of a skewed key.
ROWS_PER_SALT = 20_000

# Only this many of the most frequent keys are salted, which bounds the broadcast size. Any other key is
# joined unsalted and accounts for less than 0.01% of the rows.
SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on shared key columns without sending all of a skewed key's rows in ``df`` to a single task.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If either side is within the broadcast
    threshold, a full shuffle of the other is avoided. Otherwise, rows are first counted per key; skewed keys are
    salted and their lookup rows are replicated to every salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"not a lookup join: {how}")
    if can_broadcast(lookup_df):
        return _join(df, broadcast(lookup_df), keys, how, nulls_match)
    if can_broadcast(df):
        keys_df = broadcast(df.selectExpr(*map(quoted, keys)))
        return _join(
            df,
            _join(lookup_df, keys_df, keys, "left_semi", nulls_match),
            keys,
            how,
            nulls_match,
        )
    return _salted_join(df, lookup_df, keys, how, nulls_match)


def semi_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return rows whose key is in ``other_df``, like ``IN (SELECT ...)``. Multiple matches do not duplicate rows."""
    return lookup_join(
        df, distinct_keys(other_df, keys), keys, "left_semi", nulls_match=nulls_match
    )


def anti_join(
    df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Return rows whose key is not in ``other_df``. Unlike ``NOT IN``, a null key there does not empty the result."""
    return lookup_join(
        df, distinct_keys(other_df, keys), keys, "left_anti", nulls_match=nulls_match
    )


def filter_groups_with_match(
    df: DataFrame, keys: Sequence[str], condition: Column
) -> DataFrame:
    """Return all rows of the key groups in which at least one row satisfies ``condition``."""
    return semi_join(df, df.filter(condition), keys)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys, with a size estimate reliable enough to choose a join strategy."""
    return with_reliable_size_estimate(df.selectExpr(*map(quoted, keys)).distinct())


def filter_by_key_ranges(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the min/max range of each column in ``keys_df`` before joining on those columns.

    Unlike the join, this filter is pushed down to the scan, which can then skip row groups.
    """
    ranges = keys_df.agg(
        *(array(F.min(quoted(key)), F.max(quoted(key))) for key in keys_df.columns)
    ).first()
    for key, (min_value, max_value) in zip(keys_df.columns, ranges, strict=True):
        df = df.filter(col(quoted(key)).between(min_value, max_value))
    return df


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys and rows with keys that a join would salt. Null is a regular key.

    Key counts are computed eagerly in a separate pass. Only the counts are shuffled, not the rows.
    """
    salts_df, (skewed_key_count,) = materialize_with_counts(
        _get_skewed_key_salts(df, keys), lit(True)
    )
    if not skewed_key_count:
        return df, df.limit(0)
    non_skewed_df = _join(df, broadcast(salts_df), keys, "left_anti", nulls_match=True)
    skewed_df = _join(df, broadcast(salts_df), keys, "left_semi", nulls_match=True)
    return non_skewed_df, skewed_df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    # Materialize the skewed keys so the plan gains one small scan instead of two more copies of the plan for ``df``.
    salts_df, (skewed_key_count,) = materialize_with_counts(
        _get_skewed_key_salts(df, keys), lit(True)
    )
    if not skewed_key_count:
        return _join(df, lookup_df, keys, how, nulls_match)
    salts_df = broadcast(salts_df)
    row_salt = when(col("_salts").isNull(), 0).otherwise(pmod(_row_salt(df), "_salts"))
    all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    salted_df = _join(df, salts_df, keys, "left", nulls_match=True).withColumn(
        "_salt", row_salt
    )
    replicated_df = _join(
        lookup_df, salts_df, keys, "left", nulls_match=True
    ).withColumn("_salt", all_salts)
    joined_df = _join(
        salted_df.drop("_salts"),
        replicated_df.drop("_salts"),
        [*keys, "_salt"],
        how,
        nulls_match,
    )
    return joined_df.drop("_salt")


def _get_skewed_key_salts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    key_cols = [quoted(key) for key in keys]
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.groupBy(*key_cols)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *key_cols)
        .limit(SALTED_KEYS)
        .select(
            *key_cols,
            least(ceil(col("_rows") / ROWS_PER_SALT), lit(max_salts)).alias("_salts"),
        )
    )


def _row_salt(df: DataFrame) -> Column:
    """Return a row hash that is stable across retries and differs for identical rows in different partitions."""
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    return expr(f"xxhash64({', '.join(['spark_partition_id()', *hash_cols])})")


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    operator = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quoted(key)} {operator} {alias}" for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )
