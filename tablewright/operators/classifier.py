"""A naive Bayes classifier for categorical features, trained with a single aggregation."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, expr, lit, log, posexplode

from tablewright.operators.joins import lookup_join
from tablewright.plans.lineage import materialize


@dataclass(frozen=True)
class OddsModel:
    """A fitted model: the prior log odds and a table of log-odds adjustments (``shifts``) per feature value."""

    features: Sequence[Column]
    base_log_odds: float
    shifts: DataFrame

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability as ``output_col``. Unseen feature values do not affect the score."""
        scored_df = df.withColumn("_log_odds", lit(self.base_log_odds))
        for index, feature in enumerate(self.features):
            keyed_df = scored_df.withColumns(
                {"_feature": lit(index), "_value": feature.cast("string")}
            )
            joined_df = lookup_join(
                keyed_df, self.shifts, ["_feature", "_value"], "left", nulls_match=True
            )
            scored_df = joined_df.withColumn(
                "_log_odds", expr("_log_odds + coalesce(_shift, 0)")
            ).drop("_shift")
        return scored_df.withColumn(output_col, expr("1 / (1 + exp(-_log_odds))")).drop(
            "_feature", "_value", "_log_odds"
        )


def fit_odds_model(
    df: DataFrame, features: Sequence[Column], label: Column, smoothing: int = 100
) -> OddsModel:
    """Estimate the positive rate of ``label`` for each feature value, treating null as its own category.

    Each value gets ``smoothing`` pseudo-observations at the base rate, which shrinks rare values toward the prior.
    """
    values = posexplode(array(*(feature.cast("string") for feature in features))).alias(
        "_feature", "_value"
    )
    counts_df = materialize(
        df.select(values, label.alias("label"))
        .groupBy("_feature", "_value")
        .agg(count_if("label").alias("hits"), count_if(~col("label")).alias("misses"))
    )
    positives, negatives = (
        counts_df.filter("_feature = 0").agg(F.sum("hits"), F.sum("misses")).first()
    )
    base_rate = ((positives or 0) + 1) / ((positives or 0) + (negatives or 0) + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))
    log_odds = log(
        (col("hits") + smoothing * base_rate)
        / (col("misses") + smoothing * (1 - base_rate))
    )
    shifts_df = counts_df.select(
        "_feature", "_value", (log_odds - base_log_odds).alias("_shift")
    )
    return OddsModel(features, base_log_odds, shifts_df)
