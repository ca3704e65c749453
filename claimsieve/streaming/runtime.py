"""Lifecycle management for a job's streaming queries: start, resume and stop."""

import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimsieve.functions import times
from claimsieve.session import machine_defaults, scratch_scope
from claimsieve.settings import SettingsError, StreamSettings
from claimsieve.sources.tables import AtomicMetadata
from claimsieve.workspace import Workspace

# Applied to the job's queries unless already set in the session.
_STREAMING_DEFAULTS = {
    # RocksDB keeps state on disk, so it can exceed executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge sessions locally before the shuffle to reduce skew from high-volume patients.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


class CheckpointError(SettingsError):
    """Raised when a stream cannot resume from its checkpoint without losing or duplicating rows."""


class StreamJob:
    """The streaming queries of one job. Each saves its progress and state under the `checkpoints`
    output, so that a later run with the same `output_dir` resumes where this one stopped.
    """

    def __init__(self, workspace: Workspace, name: str):
        self.checkpoints = f"{workspace.output('checkpoints')}/{name}"
        self._workspace = workspace
        self._spark = workspace.spark
        self._settings = workspace.settings.stream
        self._writers: list[DataStreamWriter] = []
        self._refusal: CheckpointError | None = None

    def append_to(
        self,
        path: str,
        df: DataFrame,
        query: str = "main",
        partition: str | None = None,
    ) -> None:
        """Register a query that appends `df` to a Parquet table with exactly-once semantics."""
        writer = self._writer(df, query).format("parquet").option("path", path)
        self._writers.append(writer.partitionBy(partition) if partition else writer)

    def for_each_batch(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        query: str = "main",
    ) -> None:
        """Register a `foreachBatch` query. After a crash, the last micro-batch is replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                handler(batch_df, batch_id)

        self._writers.append(self._writer(df, query).foreachBatch(process_batch))

    def run(self) -> list[StreamingQuery]:
        """Run the queries until all available input is processed or, in follow mode, until stopped.

        Returns the terminated queries so that callers can inspect their progress reports.
        """
        self._require_same_sources()
        if not self._settings.follow:
            return self._run_queries(
                writer.trigger(availableNow=True) for writer in self._writers
            )
        interval = times.interval(self._settings.interval)
        writers = [writer.trigger(processingTime=interval) for writer in self._writers]
        return self._run_queries(writers, _deadline(self._settings))

    def refuse_after_final_run(self, batch_df: DataFrame) -> None:
        """Fail the job on a non-empty batch without committing it, as all windows are closed."""
        if not batch_df.isEmpty():
            self._refusal = CheckpointError(
                f"a final run has closed {self.checkpoints}: new input needs another output_dir"
            )
            raise self._refusal

    def _writer(self, df: DataFrame, query: str) -> DataStreamWriter:
        return df.writeStream.option(
            "checkpointLocation", f"{self.checkpoints}/{query}"
        )

    def _require_same_sources(self) -> None:
        """Reject changed sources: Spark tracks files by path and would reprocess moved input."""
        sources = AtomicMetadata(self._spark, f"{self.checkpoints}/sources")
        if not sources.updates:
            sources.update(**self._workspace.followed)
        elif sources.values != self._workspace.followed:
            raise CheckpointError(
                f"{self.checkpoints} follows {sources.values}, not {self._workspace.followed}"
            )

    def _start(
        self, writer: DataStreamWriter, overrides: Mapping[str, str]
    ) -> StreamingQuery:
        defaults = _STREAMING_DEFAULTS | machine_defaults(self._spark)
        unset_defaults = {
            name: value
            for name, value in defaults.items()
            if not self._spark.conf.get(name, None)
        }
        with _override_session_settings(self._spark, unset_defaults | overrides):
            return writer.start()

    def _run_queries(
        self, writers: Iterable[DataStreamWriter], deadline: float = math.inf
    ) -> list[StreamingQuery]:
        queries: list[StreamingQuery] = []
        try:
            for writer in writers:
                queries.append(self._start(writer, {}))
            # Poll the queries round-robin so that a failure in any of them is detected promptly.
            running = queries
            while running and time.monotonic() < deadline:
                running = [query for query in running if not query.awaitTermination(1)]
        except StreamingQueryException:
            if self._refusal:
                raise self._refusal from None
            raise
        finally:
            for query in queries:
                query.stop()
        return queries


def poll_until_deadline(settings: StreamSettings) -> Iterator[None]:
    """Yield when a poll is due: once, or in follow mode every `interval` until the deadline."""
    deadline = _deadline(settings)
    while True:
        next_poll_time = time.monotonic() + settings.interval.total_seconds()
        yield
        if not settings.follow or max(next_poll_time, time.monotonic()) >= deadline:
            return
        time.sleep(max(next_poll_time - time.monotonic(), 0))


def _deadline(settings: StreamSettings) -> float:
    timeout = settings.stop_after
    return time.monotonic() + (timeout.total_seconds() if timeout else math.inf)


@contextmanager
def _override_session_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
