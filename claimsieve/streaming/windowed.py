"""Event-time windowed queries that lose no rows to backlogs, batch sizes or bad timestamps.

By default, Spark advances the watermark from the maximum event time it has read. That drops stored
rows it has not read yet, lets one bad timestamp close every window, and discards late rows. A
windowed job therefore runs in two stages:

1. Stateless ingestion queries read and parse all available input into a staging area (the spool),
   partitioned into on-time (`due`), late (`late`) and side-output (`aside`) rows.
2. Staged rows are fed to the windowed query in event-time slices, oldest first. Each slice has a
   heartbeat row (tick) that advances the watermark. State holds one slice plus the open windows.
   Staged data that fits in a single slice is published by renaming its directories.

A row is late only if its window closed before the row was stored. Late rows are written to the
`late_rows` output, in a directory named after the job.
"""

import logging
import time
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import TimestampType

from claimsieve.functions import times
from claimsieve.schemas import CLAIMS
from claimsieve.session import materialize, scratch_scope, shuffle_partitions
from claimsieve.settings import StreamSettings
from claimsieve.sources import folders
from claimsieve.sources.tables import BatchTable, AtomicMetadata, KeyedTable
from claimsieve.streaming.runtime import StreamJob, poll_until_deadline
from claimsieve.workspace import Workspace

log = logging.getLogger(__name__)

# Event times are supported within 36,000 years of the epoch. The final watermark is well past that.
_MAX_EVENT_TIME_MICROS = 2**60
_FINAL_WATERMARK_MICROS = 2**61
_SLICE_ROWS_PER_TASK = 250_000
_MAX_SLICES = 10_000
_CLOCK_CANDIDATES = 1000
_PERIODS_PER_LATENESS = 16
_SLICE_POLL_INTERVAL = timedelta(milliseconds=50)
# Data rows get an effectively infinite delay, so only heartbeats advance the watermark.
_UNBOUNDED_WATERMARK_DELAY = f"{2 * _FINAL_WATERMARK_MICROS} microseconds"
_MAX_WATERMARK_POLICY_CONF = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}
# A task that writes to fewer partitions than this can skip sorting its rows.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class _EventTimeClock(NamedTuple):
    """The latest event time confirmed by another shortly before it, plus later unconfirmed times.

    Unconfirmed times are kept only until the feed's next rows arrive. Those rows confirm a real gap
    in the data, but not a bad timestamp.
    """

    micros: int
    unconfirmed: list[int]


class WindowedJob(StreamJob):
    """A streaming job whose queries read from `in_time_order`.

    Windows start at multiples of `step`. Pass None for session windows, which start at any time.
    """

    def __init__(self, workspace: Workspace, name: str, step: timedelta | None):
        super().__init__(workspace, name)
        self._name = name
        self._step = times.micros(step) if step else 1
        # A row exactly at the watermark could still extend a session that ends there.
        self._tick_lag = 0 if step else 1
        # Spark drops event times before 1970, so shift them all forward by a whole number of steps.
        self._shift = (_MAX_EVENT_TIME_MICROS // self._step + 1) * self._step
        self._progress = AtomicMetadata(
            self._spark,
            f"{self.checkpoints}/progress",
            spooled={},
            clocks={},
            horizon=-_MAX_EVENT_TIME_MICROS,
            borders=[],
            moves_spool=False,
            slices=0,
        )
        self._refreshers: list[Callable[[], None]] = []
        self._queries: list[StreamingQuery] = []
        # Staging directories written by this run, mapped to their on-time row counts.
        self._own_spool: dict[str, int] = {}
        self._own_slices: set[str] = set()

    def claims(self) -> DataFrame:
        """Return a stream that emits each claim once.

        A versioned table rewrites existing claims to new files, so its new ids are first appended
        to a log.
        """
        if self._workspace.current_version("claims") is None:
            return self._workspace.stream("claims")
        path = f"{self.checkpoints}/claims_log"
        logged_files = []
        claims_log = KeyedTable(self._spark, path, CLAIMS, "id")

        def log_new_claims() -> None:
            claims_df = self._workspace.table("claims")
            if (files := sorted(claims_df.inputFiles())) != logged_files:
                claims_log.append(claims_df)
                logged_files[:] = files

        self._refreshers.append(log_new_claims)
        self._workspace.followed["claims"] = "a table with versions"
        return folders.stream_parquet_recursive(self._spark, path, "bucket=*", CLAIMS)

    def in_time_order(
        self, side_output: str | None = None, **feeds: DataFrame
    ) -> DataFrame:
        """Union `feeds` into one stream with a watermark on the event-time column `ts`.

        The watermark trails the slowest feed by the allowed lateness. `ts` is shifted, so pass
        results through `in_real_time`. A row with a null event time counts as late unless it has an
        `aside` struct, which is written to `side_output`.
        """
        self._feeds = {
            name: df.withColumns({"feed": F.lit(name), "micros": F.unix_micros("ts")})
            for name, df in feeds.items()
        }
        staged_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            self._feeds.values(),
        )
        self._schema, self._aside, output = (
            staged_df.schema,
            None,
            self._workspace.output,
        )
        late_schema = staged_df.drop("micros", "aside").schema
        self._late = BatchTable(
            self._spark, f"{output('late_rows')}/{self._name}", late_schema
        )
        if side_output:
            side_output_schema = staged_df.schema["aside"].dataType
            self._aside = BatchTable(
                self._spark, output(side_output), side_output_schema
            )

        schema = _to_slice(staged_df).schema
        slices_df = folders.stream_parquet_recursive(
            self._spark, f"{self.checkpoints}/slices", "[0-9]*", schema
        )
        slices_df = slices_df.withColumn(
            "ts", F.timestamp_micros(F.col("micros") + self._shift)
        )
        events_df = slices_df.filter(~F.col("is_tick")).withWatermark(
            "ts", _UNBOUNDED_WATERMARK_DELAY
        )
        # Spark does not push an event-time filter below the watermark, so heartbeats advance it
        # before they are filtered out.
        heartbeats_df = (
            slices_df.filter("is_tick")
            .withWatermark("ts", "0 seconds")
            .filter(F.isnull("ts"))
        )
        return events_df.unionByName(heartbeats_df).drop("micros", "is_tick")

    def in_real_time(self, df: DataFrame) -> DataFrame:
        """Undo the event-time shift on every timestamp column of `df`."""
        timestamp_cols = [
            field.name for field in df.schema if field.dataType == TimestampType()
        ]
        offset = timedelta(microseconds=-self._shift)
        return df.withColumns(
            {name: times.add_interval(name, offset) for name in timestamp_cols}
        )

    def run_into(self, path: str, result_df: DataFrame) -> DataFrame:
        """Stream `result_df` into a table with its timestamps restored, and read the table back."""
        result_df = self.in_real_time(result_df)
        self.append_to(path, result_df)
        self.run()
        return folders.read_table(self._spark, path, result_df.schema)

    def run(self) -> list[StreamingQuery]:
        self._require_same_sources()
        ingest_writers = [
            self._writer(df, f"intake_{feed}").foreachBatch(partial(self._spool, feed))
            for feed, df in self._feeds.items()
        ]
        try:
            self._feed_slices()
            for _ in poll_until_deadline(self._settings):
                for refresh in self._refreshers:
                    refresh()
                self._run_queries(
                    writer.trigger(availableNow=True) for writer in ingest_writers
                )
                self._plan_slices()
                self._feed_slices()
        finally:
            for query in self._queries:
                query.stop()
        return self._queries

    def _start(
        self, writer: DataStreamWriter, required_conf: Mapping[str, str]
    ) -> StreamingQuery:
        return super()._start(writer, {**_CONCURRENT_WRITERS_CONF, **required_conf})

    def _spool(self, feed: str, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._planned_batches(feed):
            return
        if self._progress["horizon"] == _FINAL_WATERMARK_MICROS:
            self.refuse_after_final_run(batch_df)
        path = f"{self.checkpoints}/spool/{feed}/{batch_id}"
        status = self._fate(batch_df)
        observation = Observation()
        df = batch_df.observe(observation, F.count_if(status == "due").alias("due"))
        df = df.withColumns({"is_tick": F.lit(False), "fate": status})
        folders.create_overwrite_writer(df, path, "fate").parquet(path)
        self._own_spool[path] = observation.get["due"]

    def _fate(self, df: DataFrame) -> Column:
        """Classify each unplanned row as `due` (on time), `aside` (side output) or `late`."""
        is_on_time = F.col("micros").between(
            self._progress["horizon"], _MAX_EVENT_TIME_MICROS - 1
        )
        is_side_output = (
            F.isnotnull("aside")
            if self._aside and "aside" in df.columns
            else F.lit(False)
        )
        return F.when(is_on_time, "due").when(is_side_output, "aside").otherwise("late")

    def _planned_batches(self, feed: str) -> int:
        return self._progress["spooled"].get(feed, [0, 0])[1]

    def _spool_folders(self, batch_ranges: dict[str, list[int]]) -> list[str]:
        return [
            f"{self.checkpoints}/spool/{feed}/{batch_id}"
            for feed, (start, end) in batch_ranges.items()
            for batch_id in range(start, end)
        ]

    def _read_spool(self, staging_dirs: list[str], status: str = "") -> DataFrame:
        """Read the staged files that may contain rows with `status`, or all files by default.

        Unpartitioned files may contain any status, so they are always read.
        """
        paths = [
            f"{directory}/{name}"
            for directory in staging_dirs
            for name in folders.entries(self._spark, directory)
            if name.startswith((f"fate={status}", "part-"))
        ]
        return folders.read_folders(self._spark, paths, self._schema)

    def _unplanned(self, staging_dirs: list[str], status: str) -> DataFrame:
        """Return the rows with `status` from staged batches that have not been planned yet."""
        df = self._read_spool(staging_dirs, status)
        return df.filter(self._fate(df) == status)

    def _plan_slices(self) -> None:
        """Write newly staged late and side-output rows, and save a slice plan for the rest."""
        batch_ranges = {}
        for feed in self._feeds:
            batch_dirs = folders.entries(
                self._spark, f"{self.checkpoints}/spool/{feed}"
            )
            start = self._planned_batches(feed)
            batch_ranges[feed] = [
                start,
                max([start, *(int(name) + 1 for name in batch_dirs)]),
            ]
        batch_count = max(end - start for start, end in batch_ranges.values())
        is_final = self._workspace.settings.input_is_final
        prev_watermark = self._progress["horizon"]
        if not batch_count and (
            not is_final or prev_watermark == _FINAL_WATERMARK_MICROS
        ):
            return

        staging_dirs = self._spool_folders(batch_ranges)
        on_time_count = self._store_the_rest(staging_dirs)
        clocks, watermark = {}, _FINAL_WATERMARK_MICROS
        if not is_final:
            staged_df = self._read_spool(staging_dirs)
            clocks = {feed: self._clock(staged_df, feed) for feed in self._feeds}
            min_clock_micros = min(
                _now_micros(), *(clock.micros for clock in clocks.values())
            )
            lateness_cutoff = min_clock_micros - times.micros(self._settings.lateness)
            watermark = max(prev_watermark, lateness_cutoff // self._step * self._step)

        # Keep slices within the configured batch size.
        rows_per_slice = _SLICE_ROWS_PER_TASK * shuffle_partitions(self._spark)
        target_slices = max(
            batch_count,
            -(-on_time_count // (self._settings.records_per_batch or rows_per_slice)),
        )
        num_slices = min(target_slices, on_time_count, _MAX_SLICES)
        split_points = []
        if num_slices > 1:
            quantiles = [i / num_slices for i in range(1, num_slices)]
            on_time_df = self._unplanned(staging_dirs, "due")
            split_points = on_time_df.agg(
                F.percentile_approx("micros", quantiles)
            ).first()[0]
        boundaries = [*sorted({prev_watermark, *split_points}), _MAX_EVENT_TIME_MICROS]
        self._progress.update(
            spooled=batch_ranges,
            clocks=clocks,
            horizon=watermark,
            borders=boundaries,
            moves_spool=len(boundaries) == 2 and self._is_own(staging_dirs),
        )

    def _is_own(self, staging_dirs: list[str]) -> bool:
        return all(directory in self._own_spool for directory in staging_dirs)

    def _store_the_rest(self, staging_dirs: list[str]) -> int:
        """Write side-output and late rows to their outputs, and return the on-time row count."""
        side_df = self._unplanned(staging_dirs, "aside")
        late_df = self._unplanned(staging_dirs, "late")
        if side_df.inputFiles() and not side_df.isEmpty():
            self._aside.write(side_df.select("aside.*"), self._progress["slices"])
        if late_df.inputFiles() and (count := late_df.count()):
            self._late.write(late_df.drop("micros", "aside"), self._progress["slices"])
            log.warning(
                "%d rows came too late for %s; see the output late_rows",
                count,
                self._name,
            )
        if self._is_own(staging_dirs):
            return sum(self._own_spool[directory] for directory in staging_dirs)
        return self._unplanned(staging_dirs, "due").count()

    def _clock(self, df: DataFrame, feed: str) -> _EventTimeClock:
        """Compute a feed's new clock from the min and max of the latest time buckets in `df`."""
        previous = _EventTimeClock(
            *self._progress["clocks"].get(feed, (-_MAX_EVENT_TIME_MICROS, []))
        )
        max_gap = times.micros(self._settings.max_leap)
        buckets_df = (
            df.filter(
                (F.col("feed") == feed) & (F.col("micros") <= _now_micros() + max_gap)
            )
            .groupBy(times.time_bucket("ts", self._settings.max_leap).alias("stretch"))
            .agg(F.min("micros"), F.max("micros"))
            .orderBy(F.desc("stretch"))
        )
        if not (
            candidates := {
                ts for row in buckets_df.take(_CLOCK_CANDIDATES) for ts in row[1:]
            }
        ):
            return previous
        pairs = pairwise(sorted({*candidates, previous.micros, *previous.unconfirmed}))
        micros = max(
            [
                previous.micros,
                *(later for earlier, later in pairs if later - earlier <= max_gap),
            ]
        )
        return _EventTimeClock(micros, [ts for ts in candidates if ts > micros])

    def _feed_slices(self) -> None:
        """Feed the planned slices to the queries in order, resuming after any interruption."""
        boundaries = self._progress["borders"]
        watermark = self._progress["horizon"]
        if len(boundaries) < 2:
            return
        staging_dirs = self._spool_folders(self._progress["spooled"])
        if self._progress["moves_spool"]:
            self._feed_slice(
                partial(self._move_spool, staging_dirs, watermark),
                self._is_own(staging_dirs),
            )
        else:
            self._cut_spool(staging_dirs, boundaries, watermark)
        self._remove(self._own_spool)

    def _move_spool(self, staging_dirs: list[str], watermark: int, path: str) -> None:
        """Atomically publish on-time rows as the slice at `path`. A retry resumes the move."""
        temp_dir = f"{self.checkpoints}/slices/_moved"
        if not folders.exists(self._spark, f"{temp_dir}/tick"):
            folders.publish_folder(self._tick(watermark), f"{temp_dir}/tick")
        for i, directory in enumerate(staging_dirs):
            if folders.exists(self._spark, on_time_dir := f"{directory}/fate=due"):
                folders.move(self._spark, on_time_dir, f"{temp_dir}/{i}")
        folders.move(self._spark, temp_dir, path)

    def _cut_spool(
        self, staging_dirs: list[str], boundaries: list[int], watermark: int
    ) -> None:
        """Copy the on-time rows between consecutive `boundaries` into slices, and feed each one."""
        with scratch_scope():
            df = _to_slice(self._read_spool(staging_dirs, "due"))
            if len(boundaries) > 2:
                # Sorting lets each slice skip the row groups of the other slices.
                df = materialize(df.orderBy("micros"))
            for low, high in pairwise(boundaries):
                heartbeat_df = self._tick(
                    watermark
                    if high == _MAX_EVENT_TIME_MICROS
                    else min(high, watermark)
                )
                slice_df = df.filter(F.col("micros").between(low, high - 1))
                slice_df = slice_df.unionByName(heartbeat_df, allowMissingColumns=True)
                self._feed_slice(partial(folders.publish_folder, slice_df), is_own=True)

    def _tick(self, watermark: int) -> DataFrame:
        micros = watermark - self._tick_lag
        heartbeat_df = self._spark.range(micros, micros + 1, numPartitions=1).toDF(
            "micros"
        )
        return heartbeat_df.withColumn("is_tick", F.lit(True))

    def _feed_slice(self, publish: Callable[[str], None], is_own: bool) -> None:
        """Publish and process the next slice. `is_own` means this run writes all of its files."""
        path = f"{self.checkpoints}/slices/{self._progress['slices']}"
        is_new = not folders.exists(self._spark, path)
        if is_new:
            publish(path)
        for writer in self._writers[len(self._queries) :]:
            interval = (
                self._settings.interval
                if self._settings.follow
                else _SLICE_POLL_INTERVAL
            )
            writer = writer.trigger(processingTime=times.interval(interval))
            self._queries.append(self._start(writer, _MAX_WATERMARK_POLICY_CONF))
        for query in self._queries:
            query.processAllAvailable()
            if not query.isActive:
                raise query.exception() or InterruptedError(f"{self._name} was stopped")
        self._progress.update(
            borders=self._progress["borders"][1:], slices=self._progress["slices"] + 1
        )

        # Spark revisits its last batch on restart, so retain a slice until another batch follows.
        self._remove(self._own_slices)
        if is_new and is_own:
            self._own_slices.add(path)
        if all(
            query.lastProgress and not query.lastProgress.numInputRows
            for query in self._queries
        ):
            self._remove(self._own_slices)

    def _remove(self, owned_paths: set[str] | dict[str, int]) -> None:
        for path in owned_paths:
            folders.delete_owned_path(self._spark, path)
        owned_paths.clear()


def compute_buffer_period(time_range: timedelta, settings: StreamSettings) -> timedelta:
    """Return the event-time span to emit at once when rows depend on others within `time_range`.

    Rows near a boundary are buffered for both periods, so longer periods need less state. They also
    add alert latency, which is kept to a small fraction of the allowed lateness.
    """
    return max(time_range, settings.lateness // _PERIODS_PER_LATENESS)


def _to_slice(staged_df: DataFrame) -> DataFrame:
    return staged_df.drop("ts", "feed", "aside").withColumn("is_tick", F.lit(False))


def _now_micros() -> int:
    return time.time_ns() // 1000
