"""Upsert rows into a stored table by key.

Parquet files are immutable, so an upsert rewrites them. Partition large tables with ``folder_by`` columns that
are part of the key so that only the affected partitions are read and rewritten. For frequent small updates
to a table with one row per key, declare it with ``unique_by`` and append instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tablewright.operators.joins import distinct_keys, lookup_join
from tablewright.plans.lineage import intermediate_results, materialize
from tablewright.plans.sizing import can_broadcast
from tablewright.tables.conform import SchemaConformer, refusing_misfits
from tablewright.tables.layout import MAX_FILES_PER_TASK, repartition_by_folder
from tablewright.tables.table import Table


def upsert(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``updates_df``, replacing all existing rows with a matching key.

    The operation is idempotent, and key comparison is null-safe.
    """
    definition = table.definition
    if missing_columns := set(definition.folder_columns) - {
        key.lower() for key in keys
    }:
        raise ValueError(
            f"the key must include {sorted(missing_columns)}, or its rows could lie in any folder"
        )
    with intermediate_results():
        with refusing_misfits(table.name):
            updates_df = materialize(
                SchemaConformer(updates_df, definition).all_or_fail(), table.spark
            )
        affected_df, folder_count = _read_affected_folders(table, updates_df)
        needs_repartition = (
            folder_count * (definition.buckets or 1) > MAX_FILES_PER_TASK
        )

        def repartition_if_needed(df: DataFrame) -> DataFrame:
            return repartition_by_folder(df, definition) if needs_repartition else df

        updated_keys_df = distinct_keys(updates_df, keys)
        unchanged_df = lookup_join(
            affected_df, updated_keys_df, keys, "left_anti", nulls_match=True
        )
        # If the updated keys can be broadcast, the unchanged rows are copied without a shuffle.
        table.overwrite(
            unchanged_df.union(repartition_if_needed(updates_df))
            if can_broadcast(updated_keys_df)
            else repartition_if_needed(unchanged_df.union(updates_df))
        )


def _read_affected_folders(
    table: Table, updates_df: DataFrame
) -> tuple[DataFrame, int]:
    """Return the rows in the affected partitions and the partition count, or all rows and 0 if unpartitioned."""
    if not table.definition.folder_columns:
        return table.scan(), 0
    partition_key = to_json(struct(*table.definition.folder_columns))
    affected_partitions = [
        row[0] for row in updates_df.select(partition_key).distinct().collect()
    ]
    return table.read().filter(partition_key.isin(affected_partitions)), len(
        affected_partitions
    )
