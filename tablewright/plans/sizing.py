"""Size estimates and settings that determine broadcast eligibility and shuffle partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.lineage import materialize


def broadcast_limit(spark: SparkSession) -> int:
    """Return ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, before AQE coalesces small partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return a conservative size estimate that is at least the total size of the plan's inputs.

    The optimizer's own estimate assumes that all columns take equal space, which greatly underestimates
    a densely populated column in a wide, sparse table.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    return max(
        _get_plan_size_bytes(plan),
        sum(
            _get_plan_size_bytes(leaves.apply(index)) for index in range(leaves.size())
        ),
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return estimate_size_bytes(df) <= broadcast_limit(df.sparkSession)


def with_reliable_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if needed to get a reliable size estimate for broadcast decisions.

    A few keys selected from a large table inherit its size estimate. Materializing them gives Spark
    their actual size, which often avoids shuffling the other side of a join.
    """
    if broadcast_limit(df.sparkSession) < 0 or can_broadcast(df):
        return df
    return materialize(df)


def _get_plan_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
