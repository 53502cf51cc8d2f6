"""Running distinct counts per group that support arbitrarily late and out-of-order data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

from tablewright.operators.joins import distinct_keys, lookup_join
from tablewright.plans.lineage import materialize
from tablewright.schema import Columns, runtime_schema
from tablewright.tables.table import LoadId
from tablewright.tables.warehouse import Warehouse


class DistinctCountSink:
    """A sink that maintains the table ``name``, with the grouping columns and a distinct count in ``members``.

    ``columns`` lists the grouping columns, then the member column to count, and finally a period column, such as
    the day, that is determined by the group. Spark's built-in deduplication either keeps all members in the state
    store or, with a watermark, drops late rows. This sink stores them in a table partitioned by period instead,
    so each micro-batch reads only the affected partitions.
    """

    def __init__(self, warehouse: Warehouse, name: str, columns: Columns) -> None:
        schema = runtime_schema(columns)
        create = warehouse.create_table
        *self._group, _, self._period = schema.names
        self.members = create(
            f"{name}_members",
            schema,
            options={"folder_by": self._period},
            if_not_exists=True,
        )
        options = {"unique_by": ", ".join(self._group), "newest_by": "members"}
        self.counts = create(
            name,
            schema[:-2].add("members", "long"),
            options=options,
            if_not_exists=True,
        )

    def __call__(self, batch_df: DataFrame, load: LoadId) -> None:
        """Append new members and recompute the counts of the affected groups. Both steps are idempotent."""
        deduped_df = materialize(batch_df.distinct(), self.members.spark)
        period = to_json(struct(self._period))
        period_filter = period.isin(
            [row[0] for row in deduped_df.select(period).distinct().collect()]
        )
        existing_df = self.members.read().filter(period_filter)
        self.members.append(
            lookup_join(
                deduped_df,
                existing_df,
                deduped_df.columns,
                "left_anti",
                nulls_match=True,
            )
        )

        groups_df = distinct_keys(deduped_df, self._group)
        members_df = lookup_join(
            self.members.read().filter(period_filter),
            groups_df,
            self._group,
            "left_semi",
            nulls_match=True,
        )
        self.counts.append(members_df.groupBy(*self._group).count(), load=load)
