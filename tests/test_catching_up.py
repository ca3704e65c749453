"""Tests for windowed streams with backlogs, clock skew and new input. All rows are synthetic."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest

from claimsieve.catalog import JOBS
from claimsieve.operators import duplicates
from claimsieve.sources import folders
from claimsieve.streaming.runtime import CheckpointError
from claimsieve.streaming.windowed import WindowedJob
from claimsieve.workspace import Workspace
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, frame
from tests.test_streams import append_prescription_messages, make_resumable_settings

LATENESS = timedelta(hours=2)
MINUTES_PER_YEAR = 365 * 24 * 60


def make_starter_dictionary_settings(base_dir, **stream):
    return replace(
        make_resumable_settings(base_dir, lateness=LATENESS, **stream),
        starter_dictionary=True,
    )


def run_hourly_job(spark, data_dir, settings):
    """Build a job with one state row per hourly window and return it with its alert stream."""
    workspace = Workspace(spark, str(data_dir), settings)
    job = WindowedJob(workspace, "windows", settings.window)
    resolved_df = job.in_time_order(messages=workspace.prescription_stream())
    return job, job.in_real_time(duplicates.duplicate_rx_windowed(resolved_df))


def test_backlog_state_is_bounded_and_restart_loses_no_alerts(spark, tmp_path):
    hours = random.Random(0).sample(range(200), 200)
    for file_index in range(4):
        append_prescription_messages(
            tmp_path, *[(hour, 60 * hour, "Lortab") for hour in hours[file_index::4]]
        )
    append_prescription_messages(
        tmp_path, *[(1000 + hour, 60 * hour, "Norco") for hour in range(0, 200, 10)]
    )
    settings = make_starter_dictionary_settings(tmp_path, files_per_batch=1)
    alerts_by_batch = {}
    failing_batch_ids = [3]

    def collect_alerts(batch_df, batch_id):
        alerts = collect_sorted_rows(batch_df, "window_start")
        if batch_id in failing_batch_ids:
            raise RuntimeError(f"stopped at {failing_batch_ids.pop()}")
        alerts_by_batch[batch_id] = alerts

    def run_job():
        job, alerts_df = run_hourly_job(spark, tmp_path, settings)
        job.for_each_batch(alerts_df, collect_alerts)
        return job.run()

    with pytest.raises(Exception, match="stopped at 3"):
        run_job()
    (query,) = run_job()
    state_row_counts = [
        operator.numRowsTotal
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    assert max(state_row_counts) < 50 and state_row_counts[-1] == 3
    assert sum(alerts_by_batch.values(), []) == [
        (timestamp_at(hours=hour),) for hour in range(0, 200, 10)
    ]


def test_follow_mode_closes_windows_as_files_arrive(spark, tmp_path):
    append_prescription_messages(tmp_path, (1, 5, "Lortab"), (2, 6, "Norco"))
    timing = {
        "interval": timedelta(milliseconds=100),
        "stop_after": timedelta(minutes=2),
    }
    job, alerts_df = run_hourly_job(
        spark,
        tmp_path,
        make_starter_dictionary_settings(tmp_path, follow=True, **timing),
    )

    def process_batch(batch_df, batch_id):
        if alerts := collect_sorted_rows(batch_df, "rx_count"):
            raise RuntimeError(f"alerted {alerts}")
        if batch_id == 0:
            append_prescription_messages(tmp_path, (3, 7, "Adol"), (4, 500, "Adol"))

    job.for_each_batch(alerts_df, process_batch)
    with pytest.raises(Exception, match=r"alerted \[\(3,\)\]"):
        job.run()
    assert spark.streams.active == []


@pytest.mark.parametrize(
    "name", ["duplicate_rx_alert_stream", "duplicate_rx_late_cutoff_stream"]
)
def test_clock_skew_loses_no_alerts_and_finalized_job_rejects_input(
    spark, tmp_path, name
):
    def run_and_collect_alerts(**stream):
        alerts_df = JOBS[name](
            spark, str(tmp_path), make_starter_dictionary_settings(tmp_path, **stream)
        )
        return collect_sorted_rows(alerts_df, "window_start", "grp", "rx_count")

    future_dated_rows = [
        (3, MINUTES_PER_YEAR, "Adol"),
        (4, MINUTES_PER_YEAR, "Hycet"),
        (5, 900 * MINUTES_PER_YEAR, "Adol"),
        (6, 900 * MINUTES_PER_YEAR + 1, "Adol"),
    ]
    append_prescription_messages(
        tmp_path, (1, 4, "Lortab"), (2, 5, "Lortab"), *future_dated_rows
    )
    assert run_and_collect_alerts() == []
    append_prescription_messages(tmp_path, (7, 6, "Norco"))
    expected = [
        (timestamp_at(), "hydrocodone", 3),
        (timestamp_at(MINUTES_PER_YEAR), "hydrocodone", 2),
    ]
    assert (
        run_and_collect_alerts(final=True)
        == run_and_collect_alerts(final=True)
        == expected
    )
    append_prescription_messages(tmp_path, (8, 7, "Norco"))
    for _ in range(2):
        with pytest.raises(CheckpointError, match="final run"):
            run_and_collect_alerts()
