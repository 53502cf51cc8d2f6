"""Stratified random sampling with exact sample sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rand, row_number, sqrt

from tablewright.functions.sqltext import quoted
from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize


def stratified_sample(
    df: DataFrame,
    stratum_col: str,
    one_in: int,
    at_least: int = 1,
    seed: int = 0,
    margin: float = 6.0,
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum, rounded up, with a minimum of ``at_least`` rows where available.

    Sampling is uniform and without replacement, and null is its own stratum. ``sample_weight`` is the
    number of input rows that each sampled row represents.

    Selects the rows with the smallest random keys without sorting a whole stratum (based on Meng,
    "Scalable simple random sampling and stratified sampling", 2013). Keys well below the expected
    threshold are accepted and those well above are rejected; only those within ``margin`` standard
    deviations are waitlisted and ranked. If the actual threshold falls outside that range, sampling is
    retried with a wider margin.
    """
    quotas = materialize(
        df.groupBy(stratum_col).agg(count("*").alias("_rows"))
    ).selectExpr(
        "*",
        f"least(_rows, greatest({at_least:d}, (_rows + {one_in:d} - 1) DIV {one_in:d})) AS _wanted",
    )
    keyed_df = df.withColumn("_lot", rand(seed))
    while True:
        threshold = col("_wanted") / col("_rows")
        delta = margin * (sqrt("_wanted") + margin) / col("_rows")
        bounds = quotas.withColumns(
            {"_low": threshold - delta, "_high": threshold + delta}
        )
        candidates = materialize(
            lookup_join(keyed_df, bounds, [stratum_col], nulls_match=True)
            .filter("_lot < _high")
            .withColumn("_certain", col("_lot") < col("_low"))
        )
        remaining_quotas = materialize(
            _count_remaining_quota(candidates, quotas, stratum_col)
        )
        if remaining_quotas.filter("_vacant NOT BETWEEN 0 AND _undecided").isEmpty():
            break
        margin *= 2

    waitlist_df = candidates.filter("NOT _certain").withColumn(
        "_place", row_number().over(Window.partitionBy(stratum_col).orderBy("_lot"))
    )
    selected_df = lookup_join(
        waitlist_df, remaining_quotas, [stratum_col], nulls_match=True
    ).filter("_place <= _vacant")
    output_exprs = [*map(quoted, df.columns), "_rows / _wanted AS sample_weight"]
    return (
        candidates.filter("_certain")
        .selectExpr(*output_exprs)
        .union(selected_df.selectExpr(*output_exprs))
    )


def _count_remaining_quota(
    candidates: DataFrame, quotas: DataFrame, stratum_col: str
) -> DataFrame:
    """Return each stratum's quota minus its accepted rows, and its number of waitlisted rows."""
    initial_counts = quotas.selectExpr(
        quoted(stratum_col), "_wanted AS _vacant", "0 AS _undecided"
    )
    adjustments = candidates.selectExpr(
        quoted(stratum_col), "-int(_certain)", "int(NOT _certain)"
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("_vacant", "_undecided")]
    return initial_counts.union(adjustments).groupBy(stratum_col).agg(*agg_exprs)
