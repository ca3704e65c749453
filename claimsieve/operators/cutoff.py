"""Windowed duplicate alerts with a watermark that is evaluated per message."""

import json
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import times
from claimsieve.operators.duplicates import (
    CASE_KEY,
    case_summary_aggs,
    has_multiple_names,
    merge_summary_aggs,
)
from claimsieve.operators.ordered import OrderedGroups, max_aggregate
from claimsieve.session import materialize

_MIN_TIMESTAMP_MICROS = -(2**63)


class EventTimeState(NamedTuple):
    """Event-time progress, in microseconds.

    Per partition, `newest` is the maximum plausible event time and `last` is the event time of the
    last arrival. `common` is the minimum of `newest` across partitions and never decreases.
    """

    newest: dict[str, int] = {}
    last: dict[str, int] = {}
    common: int = _MIN_TIMESTAMP_MICROS


class BatchResult(NamedTuple):
    """The output and updated state after processing one batch."""

    alerts: DataFrame
    dropped: DataFrame
    still_open: DataFrame
    clocks: EventTimeState


@dataclass(frozen=True)
class LatenessPolicy:
    """Closes a window when a prescription arrives that is `lateness` or more past its end.

    Late messages for a closed window are dropped. Arrival order is defined by `message_id`, so the
    result does not depend on batch boundaries.

    An event time does not advance the watermark if it is the very first, or more than `max_leap`
    ahead of the previous arrival or the current time. If ids are ordered only within a partition
    (`message_id` modulo `lanes`), each tracks its own event time and alerts wait for the slowest.
    """

    window: timedelta
    lateness: timedelta
    max_leap: timedelta
    lanes: int = 1

    def advance(
        self, open_windows: DataFrame, state: EventTimeState, batch: DataFrame
    ) -> BatchResult:
        """Merge a materialized batch of prescriptions into the previous batch's open windows."""
        group_keys = ["window_start", *CASE_KEY]
        flagged = materialize(self._judged(batch, state))
        windows = materialize(
            flagged.filter(~F.col("is_late"))
            .groupBy(*group_keys)
            .agg(*case_summary_aggs())
            .unionByName(open_windows, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(*merge_summary_aggs())
            .select(*open_windows.columns)
        )
        state = _advance_event_time(state, flagged)
        is_closed = self._is_closed_at(F.lit(state.common))
        return BatchResult(
            alerts=windows.filter(is_closed & has_multiple_names()),
            dropped=flagged.filter("is_late").select(*batch.columns),
            still_open=windows.filter(~is_closed),
            clocks=state,
        )

    def account(self, alerts: DataFrame, dropped: DataFrame) -> DataFrame:
        """Union the alerts with per-window counts of dropped prescriptions and messages."""
        dropped_counts = dropped.groupBy(
            times.time_bucket_start("ts", self.window).alias("window_start")
        ).agg(
            F.count("*").alias("rx_count"),
            F.count_distinct("message_id").alias("dropped_messages"),
        )
        return alerts.unionByName(dropped_counts, allowMissingColumns=True).select(
            F.when(F.isnull("dropped_messages"), "alert")
            .otherwise("dropped")
            .alias("row_kind"),
            "window_start",
            times.add_interval("window_start", self.window).alias("window_end"),
            *CASE_KEY,
            F.coalesce("drugs", F.array()).alias("drugs"),
            "rx_count",
            F.zeroifnull("dropped_messages").alias("dropped_messages"),
        )

    def _judged(self, batch: DataFrame, state: EventTimeState) -> DataFrame:
        """Add `lane`, `arrival`, `window_start`, `is_late` and `credible` (event time, if plausible)."""
        event_micros = F.unix_micros("ts")
        max_leap_micros = times.micros(self.max_leap)
        partition = F.pmod("message_id", self.lanes).cast("string")
        arrival = F.struct("message_id", "rxe_no", event_micros.alias("micros"))
        events = batch.withColumns({"lane": partition, "arrival": arrival})

        delta = event_micros - F.coalesce(
            "previous.micros", _lookup_by_partition(state.last)
        )
        # Ignore a repeat of the previous event time, so an implausible one cannot confirm itself.
        is_plausible = (
            (delta != 0)
            & (delta <= max_leap_micros)
            & (event_micros - F.unix_micros(F.now()) <= max_leap_micros)
        )
        max_event_time = F.greatest(
            "newest", _lookup_by_partition(state.newest), F.lit(state.common)
        )
        return (
            OrderedGroups.balanced(events, ["lane"], ["message_id", "rxe_no"])
            .earlier(previous=max_aggregate(F.col("arrival")))
            .earlier(newest=max_aggregate(F.when(is_plausible, event_micros)))
            .rows.withColumn("window_start", times.time_bucket_start("ts", self.window))
            .withColumn("credible", F.when(is_plausible, event_micros))
            .withColumn("is_late", self._is_closed_at(max_event_time))
        )

    def _is_closed_at(self, event_time: Column) -> Column:
        return (
            F.unix_micros("window_start") + times.micros(self.window + self.lateness)
            <= event_time
        )


def _lookup_by_partition(values: dict[str, int]) -> Column:
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(values)), "map<string, long>"), "lane"
    )


def _advance_event_time(state: EventTimeState, flagged: DataFrame) -> EventTimeState:
    max_times = dict(state.newest)
    last_times = dict(state.last)
    partition_stats = flagged.groupBy("lane").agg(
        F.max("credible"), F.max("arrival").micros
    )
    for partition, batch_max, batch_last in partition_stats.collect():
        previous_max, last_times[partition] = (
            max_times.get(partition, _MIN_TIMESTAMP_MICROS),
            batch_last,
        )
        max_times[partition] = (
            previous_max if batch_max is None else max(previous_max, batch_max)
        )
    return EventTimeState(
        max_times,
        last_times,
        max(state.common, min(max_times.values(), default=state.common)),
    )
