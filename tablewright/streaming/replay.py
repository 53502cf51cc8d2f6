"""Replay stored rows as a stream, one partition at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, least, lit

from tablewright.storage import work_folder


class StreamReplay:
    """Replays all ``rows``, unchanged, through a file stream in partitions ordered by ``arrival``.

    This runs historical data through the same code as live input, and allows stopping or querying between partitions.
    ``arrival`` is split into exactly ``parts`` equal-width ranges, regardless of data or cluster size.
    """

    def __init__(self, rows: DataFrame, arrival: Column, parts: int = 2) -> None:
        self._rows = rows
        work_dir = work_folder(rows.sparkSession, "replay")
        work_dir.remove_at_exit_if_own()
        self._pending = work_dir.new_folder("pending")
        self._inbox = work_dir.new_folder("inbox")
        partitioned_df = rows.withColumn(
            "_part", range_partition_id(rows, arrival, parts)
        )
        partitioned_df.write.mode("append").partitionBy("_part").parquet(
            self._pending.uri
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the partitions published so far."""
        reader = self._rows.sparkSession.readStream.schema(self._rows.schema)
        return reader.parquet(self._inbox.uri, recursiveFileLookup=True)

    def deliveries(self) -> Iterator[int]:
        """Publish the next non-empty partition on each iteration, and yield the number published so far."""
        partitions = sorted(
            self._pending.folder_names(), key=lambda name: int(name.partition("=")[2])
        )
        for published_count, dir_name in enumerate(partitions, start=1):
            (self._pending / dir_name).publish_as(
                self._inbox / f"part-{dir_name.partition('=')[2]}"
            )
            yield published_count

    def play(self, callback: Callable[[], None]) -> None:
        """Publish all partitions, invoking ``callback`` after each."""
        for _ in self.deliveries():
            callback()


def range_partition_id(rows: DataFrame, column: Column, parts: int) -> Column:
    """Return the zero-based index of ``column`` among ``parts`` equal-width ranges. Nulls map to 0."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    width = ((max_value or 0) - (min_value or 0) + 1) / parts
    partition_id = coalesce(
        floor((column.cast("double") - lit(min_value)) / width), lit(0)
    )
    return least(partition_id, lit(parts - 1))
