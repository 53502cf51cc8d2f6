"""A streaming self semi join with no time bound between matching rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tablewright.operators.joins import lookup_join, filter_by_key_ranges
from tablewright.plans.lineage import materialize_with_counts
from tablewright.session import run_concurrently
from tablewright.tables.table import LoadId, Table


class MatchingGroupsSink:
    """A sink that appends to ``output`` every row that shares its join key with a row satisfying ``condition``.

    Spark's stream-stream semi join requires a time bound and keeps all rows for a key in one state
    partition. This sink stores its state in two tables instead: the qualified keys, and a buffer of rows that
    arrived before their key qualified. Each key qualifies in exactly one micro-batch, which emits its buffered rows.

    The buffer is scanned only when a batch has new keys, and only within the range of those keys. Emitted rows
    are pruned once they make up half of the buffer, so pruning costs no more than emitting them did.
    """

    def __init__(self, output: Table, key: str, condition: Column) -> None:
        self.output = output
        self.key = key
        self.condition = condition
        schema = output.definition.schema
        create = output.warehouse.create_table
        self.qualified = create(
            f"{output.name}_keys", StructType([schema[key]]), if_not_exists=True
        )
        self.waiting = create(f"{output.name}_waiting", schema, if_not_exists=True)
        self._released = 0

    def __call__(self, batch_df: DataFrame, load: LoadId) -> None:
        # Don't prune on a retry: an interrupted batch may have stored keys without emitting their buffered rows.
        if (
            self._released
            and not self.qualified.has_load(load)
            and 2 * self._released >= self.waiting.count()
        ):
            self.forget_released()

        join_keys = [self.key]
        batch_df = batch_df.filter(col(self.key).isNotNull())
        candidates_df = batch_df.filter(self.condition).select(*join_keys).distinct()
        self.qualified.append(
            lookup_join(candidates_df, self.qualified.read(), join_keys, "left_anti"),
            load=load,
        )

        qualified_df = self.qualified.read()
        new_keys_df = self.qualified.read_load(load)
        output_df = lookup_join(batch_df, qualified_df, join_keys, "left_semi")
        if not new_keys_df.isEmpty():
            matched_df = lookup_join(
                filter_by_key_ranges(self.waiting.scan(), new_keys_df),
                new_keys_df,
                join_keys,
                "left_semi",
            )
            flushed_df, (flushed_count,) = materialize_with_counts(
                matched_df, lit(True)
            )
            output_df, self._released = (
                flushed_df.unionByName(output_df),
                self._released + flushed_count,
            )
        unmatched_df = lookup_join(batch_df, qualified_df, join_keys, "left_anti")
        writes = [
            lambda: self.output.append(output_df, load=load),
            lambda: self.waiting.append(unmatched_df, load=load),
        ]
        run_concurrently(self.output.spark, writes)

    def forget_released(self) -> None:
        """Prune already emitted rows from the buffer. Only safe between completed batches."""
        self.waiting.overwrite(
            lookup_join(
                self.waiting.read(), self.qualified.read(), [self.key], "left_anti"
            )
        )
        self._released = 0
