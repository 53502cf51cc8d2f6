"""Register streaming queries and manage their lifecycle as a group."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tablewright.functions.sqltext import quoted
from tablewright.schema import Columns, as_struct, runtime_schema
from tablewright.streaming.converters import REJECT_REASON, convert
from tablewright.streaming.runner import POLL_SECONDS, QueryRunner, Sink
from tablewright.tables.table import LoadId, Table
from tablewright.tables.warehouse import Warehouse

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


class Streams:
    """Manages the streams of a warehouse, which also stores their checkpoints by stream name.

    Every operation can be retried. A stream that is registered again, even by a later application, resumes
    from its checkpoint.

    Two options are fixed when a stream first starts: ``state_partitions``, which defaults to one per core, and
    ``state_on_disk``, which uses RocksDB for state that grows with the input rate and may not fit in memory.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        state_partitions: int | None = None,
        state_on_disk: bool = False,
    ) -> None:
        self.warehouse = warehouse
        self.interval_seconds = 0.0
        partitions = state_partitions or warehouse.spark.sparkContext.defaultParallelism
        self._settings = {"spark.sql.shuffle.partitions": partitions} | (
            _ROCKSDB_STATE_SETTINGS if state_on_disk else {}
        )
        self._streams: dict[str, QueryRunner] = {}

    def init(self, interval_seconds: float) -> None:
        """Set the trigger interval for streams started after this call."""
        if interval_seconds < 0:
            raise ValueError("the batch interval cannot be negative")
        self.interval_seconds = interval_seconds

    def create_table(
        self,
        name: str,
        columns: Columns,
        source_df: DataFrame,
        converter: str | None = None,
        *,
        into: str | None = None,
    ) -> Table:
        """Register a streaming table, and return the target table that stores all of its rows.

        ``source_df`` is any streaming DataFrame. The declared columns are selected by name from the
        converter's output and appended exactly once to the table ``into`` (``<name>_history`` by
        default). Rejected messages go to ``<name>_rejects``. The temp view ``name`` exposes the current micro-batch.
        """
        stream_df = convert(source_df, converter) if converter else source_df
        declared_columns = [quoted(column) for column in as_struct(columns).names]
        if REJECT_REASON not in stream_df.columns:
            stream_df = stream_df.select(*declared_columns)
        self._require_free(name)
        table = self.warehouse.create_table(
            into or f"{name}_history", columns, if_not_exists=True
        )
        is_valid = col(REJECT_REASON).isNull()

        def select_valid_rows(batch_df: DataFrame) -> DataFrame:
            return batch_df.filter(is_valid).select(*declared_columns)

        def write_batch(batch_df: DataFrame, load: LoadId) -> None:
            is_new = not table.has_load(load)
            if REJECT_REASON in batch_df.columns:
                table.append_parsed(
                    batch_df,
                    select_valid_rows,
                    batch_df.filter(~is_valid),
                    f"{name}_rejects",
                    load,
                )
            else:
                table.append(batch_df, load=load)
            if is_new:
                table.read_load(load).createOrReplaceTempView(name)

        self.follow(name, stream_df, write_batch)
        table.read().filter(lit(False)).createOrReplaceTempView(name)
        return table

    def maintain_table(
        self,
        name: str,
        stream_df: DataFrame,
        keys: Sequence[str],
        version_columns: Sequence[str],
        options: Mapping[str, object] | None = None,
    ) -> Table:
        """Register a stream that upserts into a table, keeping the latest row per key by ``version_columns``.

        For a running aggregate, any monotonically increasing column, such as its count, can be the version. Each
        micro-batch writes only its own rows; ``compact`` removes the superseded ones.
        """
        self._require_free(name)
        options = {
            **(options or {}),
            "unique_by": ", ".join(keys),
            "newest_by": ", ".join(version_columns),
        }
        table = self.warehouse.create_table(
            name, runtime_schema(stream_df.schema), options=options, if_not_exists=True
        )
        self.follow(
            name,
            stream_df,
            lambda batch_df, load: table.append(batch_df, load=load),
            "update",
        )
        return table

    def follow(
        self, name: str, stream_df: DataFrame, sink: Sink, output_mode: str = "append"
    ) -> None:
        """Register a streaming query. After a failure, ``sink`` receives its last batch again with the same load ID."""
        self._require_free(name)
        checkpoint = self.warehouse.root / f"_streams/{self.warehouse.qualify(name)}"
        self._streams[name.lower()] = QueryRunner(
            stream_df, sink, output_mode, checkpoint, self._settings
        )

    @property
    def running(self) -> list[str]:
        return [name for name, stream in self._streams.items() if stream.is_running]

    def start(self) -> None:
        """Start all inactive streams with the configured trigger interval."""
        for stream in self._streams.values():
            stream.start(
                processingTime=f"{int(self.interval_seconds * 1000)} milliseconds"
            )

    def stop(self) -> None:
        """Stop the running streams, letting in-flight writes finish first."""
        for stream in self._streams.values():
            stream.stop()

    def catch_up(self) -> None:
        """Process all available input without waiting for the trigger interval. Stopped streams stay stopped."""
        for await_and_resume in [stream.hurry() for stream in self._streams.values()]:
            await_and_resume()

    def await_batches(self, name: str, count: int) -> None:
        """Block until a running stream has written ``count`` micro-batches since it was registered."""
        stream = self._streams[name.lower()]
        while stream.stored_batches < count:
            if stream.query is None or stream.query.awaitTermination(POLL_SECONDS):
                raise RuntimeError(f"stream {name} is not running")

    def drop_table(self, name: str, *, if_exists: bool = False) -> None:
        """Unregister a stopped stream, keeping its stored rows and checkpoint."""
        if name.lower() in self.running:
            raise RuntimeError(f"stop the streams before dropping {name}")
        if self._streams.pop(name.lower(), None):
            self.warehouse.spark.catalog.dropTempView(name)
        elif not if_exists:
            raise LookupError(f"no stream {name}")

    def _require_free(self, name: str) -> None:
        if name.lower() in self._streams:
            raise ValueError(f"stream {name} is already declared")
