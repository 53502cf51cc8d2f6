"""Run a checkpointed streaming query that writes its micro-batches to a sink."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.lineage import intermediate_results
from tablewright.session import scoped_settings
from tablewright.storage import Location
from tablewright.tables.table import LoadId

Sink = Callable[[DataFrame, LoadId], None]

POLL_SECONDS = 0.02


class QueryRunner:
    """Starts and gracefully stops a streaming query, never interrupting an in-flight sink write."""

    def __init__(
        self,
        rows: DataFrame,
        sink: Sink,
        output_mode: str,
        checkpoint: Location,
        settings: Mapping[str, object],
    ) -> None:
        self.query: StreamingQuery | None = None
        self.stored_batches = 0
        self._spark = rows.sparkSession
        self._sink = sink
        self._checkpoint = checkpoint
        self._writer = rows.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint.uri
        )
        # In update mode, a no-data micro-batch would have nothing to emit.
        self._settings = {
            **settings,
            "spark.sql.streaming.noDataMicroBatches.enabled": output_mode != "update",
        }
        self._writing = threading.Lock()
        self._stopping = False
        self._trigger: dict[str, object] = {}
        self._batches_begun_earlier: list[str] = []

    @property
    def is_running(self) -> bool:
        return self.query is not None and self.query.isActive

    def start(self, **trigger: object) -> None:
        """Start the query unless it is already running."""
        if self.is_running:
            return
        self._stopping, self._trigger = False, trigger
        self._batches_begun_earlier = (self._checkpoint / "offsets").file_names()
        with scoped_settings(self._spark, self._settings):
            self.query = (
                self._writer.trigger(**trigger).foreachBatch(self._take_batch).start()
            )

    def hurry(self) -> Callable[[], None]:
        """Start an ``availableNow`` run. Return a callable that awaits it and resumes any previously active trigger."""
        previous_trigger = self._trigger if self.is_running else None
        while self.is_running and not self.query.status["message"].startswith(
            "Waiting"
        ):
            self.query.awaitTermination(POLL_SECONDS)
        self.stop()
        self.start(availableNow=True)

        def await_and_resume() -> None:
            self.query.awaitTermination()
            if previous_trigger:
                self.start(**previous_trigger)

        return await_and_resume

    def stop(self) -> None:
        if self.is_running:
            with self._writing:
                self._stopping = True
            self.query.stop()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so batch IDs from a fresh checkpoint are not mistaken for replays.
        query_id = self._spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with self._writing, intermediate_results():
            if self._stopping:
                raise InterruptedError(
                    "the stream is stopping; its next start takes this batch"
                )
            if str(batch_id) in self._batches_begun_earlier:
                # Force evaluation: the sink may skip a replayed batch, but state only advances when a batch is read.
                batch_df.write.format("noop").mode("append").save()
            self._sink(batch_df, LoadId(query_id, batch_id))
        self.stored_batches += 1
