"""Truncate DataFrame lineage in ways that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, count_if, explode

from tablewright.storage import Location, get_shared_folder, work_folder

_scope: ContextVar[list[Location] | None] = ContextVar(
    "intermediate_results", default=None
)


@contextmanager
def intermediate_results() -> Iterator[None]:
    """On exit, delete the files that ``materialize`` wrote within this context.

    Outside this context, intermediate results are kept until the application exits, because a lazily
    evaluated DataFrame may still depend on them.
    """
    folders: list[Location] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove_if_own()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read them back, so Spark knows their size.

    The returned DataFrame belongs to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    folder = work_folder(spark, "intermediate")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit_if_own()
    else:
        scope.append(folder)
    rows.write.mode("append").parquet(folder.uri)
    return spark.read.schema(rows.schema).parquet(folder.uri)


def materialize_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and count the rows matching each condition in the same pass."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(f"count_{index}")
        for index, condition in enumerate(conditions)
    ]
    materialized_df = materialize(rows.observe(observation, *count_exprs))
    return materialized_df, list(observation.get.values())


class RowCounter:
    """Counts rows during an action using an ``Observation``, without triggering a separate job."""

    def __init__(self) -> None:
        self._seen = Observation()

    def on(self, rows: DataFrame, condition: Column | None = None) -> DataFrame:
        return rows.observe(
            self._seen,
            (count("*") if condition is None else count_if(condition)).alias("rows"),
        )

    @property
    def total(self) -> int | None:
        """The row count after the action has run, or None if Spark pruned the metric along with an empty stage."""
        try:
            return self._seen.get["rows"]
        except Py4JJavaError:
            return None


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so each partition's contents and row order are stable."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def with_column_no_inline(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Spark inlines a projected expression into every filter that references it, but does not inline the
    output of a generator such as ``explode``.
    """
    return rows.withColumn(name, explode(array(expr)))
