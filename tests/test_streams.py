"""Tests for streaming restarts, crash recovery and late data. All test data is synthetic."""

import itertools
import json
import random
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from claimsieve.catalog import JOBS
from claimsieve.operators import duplicates, messages
from claimsieve.schemas import TABLES
from claimsieve.settings import Settings, StreamSettings, TopicSettings
from claimsieve.statements import has_statement, load_statement
from claimsieve.streaming.runtime import StreamJob
from claimsieve.streaming.windowed import WindowedJob
from claimsieve.workspace import Workspace
from tests.comparison import assert_matches_statement, collect_sorted_rows, run_sql
from tests.odd_tables import generate_edge_case_tables
from tests.rows import (
    timestamp_at,
    append_rows,
    make_message,
    make_message_row,
    write_tables,
)

STREAMING_JOBS = [
    name for name in JOBS if name.endswith("_stream") and has_statement(name)
]
TIME_COLUMNS = {
    "hl7_messages": "ts",
    "claims": "created_at",
    "claim_submissions": "sent_at",
    "rx_orders": "ordered_at",
}
LATENESS = timedelta(hours=2)
NUM_INPUT_BATCHES = 3


def make_resumable_settings(base_dir, **stream):
    return Settings(output_dir=str(base_dir / "out"), stream=StreamSettings(**stream))


def simulate_arrival_order(table, rows):
    """Sort rows by event time plus a random delay of up to the allowed lateness."""
    rng = random.Random(0)
    time_index = TABLES[table].names.index(TIME_COLUMNS[table])
    return sorted(
        rows,
        key=lambda row: (row[time_index] or timestamp_at(days=30))
        + LATENESS * rng.random(),
    )


def simulate_crash_before_last_commit(output_dir):
    """Delete each checkpoint's latest commit, as if the job crashed just after writing its last batch."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/*/commits"):
        last_batch_id = max(
            (int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()),
            default=0,
        )
        for file in commits_dir.iterdir():
            if file.name.strip(".").split(".")[0] == str(last_batch_id):
                file.unlink()


def append_prescription_messages(data_dir, *prescriptions):
    """Append one message per `(message_id, minute, drug)` tuple, all for the same patient."""
    records = [
        make_message_row(n, timestamp_at(minute), make_message("0000001", drug))
        for n, minute, drug in prescriptions
    ]
    append_rows(data_dir, "hl7_messages", records)


def test_alert_waits_for_watermark_and_late_messages_are_dropped(
    spark, tmp_path, caplog
):
    settings = replace(
        make_resumable_settings(tmp_path, lateness=timedelta(minutes=10)),
        starter_dictionary=True,
    )

    def ingest_and_get_alerts(*prescriptions):
        append_prescription_messages(tmp_path, *prescriptions)
        alerts_df = JOBS["duplicate_rx_alert_stream"](spark, str(tmp_path), settings)
        return collect_sorted_rows(alerts_df, "window_start", "rx_count")

    assert (
        ingest_and_get_alerts(
            (1, 5, "Lortab"), (2, 6, "Norco"), (3, 69, "Adol"), (4, 69, "5HT")
        )
        == []
    )
    assert ingest_and_get_alerts((5, 7, "Norco"), (6, 71, "Adol")) == [
        (timestamp_at(), 3)
    ]
    assert "too late" not in caplog.text
    assert ingest_and_get_alerts((7, 8, "Hycet")) == [(timestamp_at(), 3)]
    assert "too late" in caplog.text
    late_df = spark.read.parquet(f"{settings.output_dir}/late_rows/window_alerts")
    assert collect_sorted_rows(late_df, "message_id", "ts", "rxe_drug") == [
        (7, timestamp_at(8), "Hycet")
    ]
    quarantine_df = spark.read.parquet(
        f"{settings.output_dir}/window_alerts_quarantine"
    )
    assert collect_sorted_rows(quarantine_df, "message_id", "reason") == [
        (4, "no_drug")
    ]


def test_chained_parsing_and_alert_streams_recover_from_crash(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    records = tables["hl7_messages"]
    parsed_path = f"{tmp_path}/out/message_records"
    data_dir = write_tables(tmp_path, drug_synonyms=tables["drug_synonyms"])
    inputs = {
        "message_records": parsed_path,
        "drug_synonyms": f"{data_dir}/drug_synonyms.parquet",
    }
    for input_batch in ([], records):
        append_rows(tmp_path, "hl7_messages", input_batch)
        JOBS["message_records_stream"](
            spark, data_dir, make_resumable_settings(tmp_path)
        )
        simulate_crash_before_last_commit(tmp_path / "out")
        settings = replace(
            make_resumable_settings(tmp_path, final=bool(input_batch)), inputs=inputs
        )
        alerts_df = JOBS["duplicate_rx_alert_stream"](spark, None, settings)
    assert_matches_statement(alerts_df, "duplicate_rx_alert_stream", odd_dir)

    rejected_sql = (
        f"FROM ({load_statement('hl7_quarantine')}) WHERE reason <> 'tombstone'"
    )
    quarantine_df = messages.filter_rejected(spark.read.parquet(parsed_path)).drop(
        "msg_value"
    )
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        run_sql(rejected_sql, odd_dir)
    )


def test_late_prescription_merges_two_sessions(spark, tmp_path):
    append_prescription_messages(tmp_path, (1, 0, "Lortab"), (2, 100, "Norco"))
    append_prescription_messages(tmp_path, (3, 50, "Lortab"))
    settings = Settings(
        starter_dictionary=True, stream=StreamSettings(files_per_batch=1)
    )
    alerts_df = JOBS["duplicate_rx_sessions_stream"](spark, str(tmp_path), settings)
    assert collect_sorted_rows(alerts_df, "first_ts", "last_ts", "rx_count") == [
        (timestamp_at(), timestamp_at(100), 3)
    ]


def test_producer_retries_with_epoch_zero_timestamp_are_not_lost(spark, tmp_path):
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    append_rows(
        tmp_path,
        "hl7_messages",
        [make_message_row(2, epoch, "text"), make_message_row(1, epoch, "text")],
    )
    JOBS["message_dedup_stream"](
        spark, str(tmp_path), make_resumable_settings(tmp_path, final=True)
    )
    deduped_df = spark.read.parquet(f"{tmp_path}/out/distinct_messages")
    assert collect_sorted_rows(deduped_df) == [(1, epoch, 2, b"text")]


def test_closed_windows_are_evicted_from_state_store(spark, tmp_path):
    append_prescription_messages(
        tmp_path, *[(hour, 60 * hour, "Lortab") for hour in range(100)]
    )
    settings = replace(
        make_resumable_settings(tmp_path, lateness=LATENESS), starter_dictionary=True
    )
    workspace = Workspace(spark, str(tmp_path), settings)
    job = WindowedJob(workspace, "windows", settings.window)
    prescriptions_df = job.in_time_order(messages=workspace.prescription_stream())
    job.append_to(
        workspace.output("alerts"), duplicates.duplicate_rx_windowed(prescriptions_df)
    )
    (query,) = job.run()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_monitor_prints_ten_messages_per_batch_but_stores_all(spark, tmp_path, capsys):
    append_rows(
        tmp_path,
        "hl7_messages",
        [make_message_row(n, timestamp_at(), f"text {n:02}") for n in range(12, 0, -1)],
    )
    messages_df = JOBS["message_monitor_stream"](spark, str(tmp_path))
    stdout = capsys.readouterr().out
    assert messages_df.count() == 12
    assert [n for n in range(1, 13) if f"text {n:02}" in stdout] == list(range(1, 11))


def test_print_consumer_groups_resume_independently_without_storing_payloads(
    spark, tmp_path, capsys
):
    def run_consumer(group):
        settings = replace(
            make_resumable_settings(tmp_path), topic=TopicSettings(group=group)
        )
        JOBS["message_print_stream"](spark, str(tmp_path), settings)

    append_rows(
        tmp_path,
        "hl7_messages",
        [
            make_message_row(3, timestamp_at(), "first text"),
            make_message_row(9, timestamp_at(), None),
        ],
    )
    run_consumer("slow")
    run_consumer("quick")
    simulate_crash_before_last_commit(tmp_path / "out")
    append_rows(
        tmp_path,
        "hl7_messages",
        [make_message_row(n, timestamp_at(-n), f"text {n}") for n in (12, 15, 16)],
    )
    run_consumer("quick")
    assert "'text 16'" in capsys.readouterr().out
    assert not any(
        b"text 16" in file.read_bytes() for file in tmp_path.glob("out/**/*.parquet")
    )
    assert collect_sorted_rows(
        JOBS["consumer_group_lag"](
            spark, str(tmp_path), make_resumable_settings(tmp_path)
        )
    ) == [
        ("quick", "hl7", 0, 4, 15, 0, None),
        ("quick", "hl7", 1, 1, 16, 0, None),
        ("slow", "hl7", 0, 2, 9, 2, timestamp_at(-15)),
        ("slow", "hl7", 1, 0, None, 1, timestamp_at(-16)),
    ]


def test_follow_mode_processes_files_added_while_running(spark, tmp_path):
    append_rows(
        tmp_path, "hl7_messages", [make_message_row(0, timestamp_at(), "first")]
    )
    interval = timedelta(milliseconds=100)
    timeout = timedelta(minutes=1)
    settings = make_resumable_settings(
        tmp_path, follow=True, interval=interval, stop_after=timeout
    )
    workspace = Workspace(spark, str(tmp_path), settings)
    seen_ids = []

    def process_batch(batch_df, batch_id):
        seen_ids.extend(collect_sorted_rows(batch_df, "message_id"))
        if batch_id:
            raise RuntimeError("seen enough")
        append_rows(
            tmp_path, "hl7_messages", [make_message_row(1, timestamp_at(), "second")]
        )

    job = StreamJob(workspace, "follower")
    job.for_each_batch(workspace.stream("hl7_messages"), process_batch)
    job.append_to(
        workspace.output("copy"), workspace.stream("hl7_messages"), query="copy"
    )
    with pytest.raises(Exception, match="seen enough"):
        job.run()
    assert seen_ids == [(0,), (1,)]
    assert spark.streams.active == []


@pytest.mark.parametrize(
    ("mode", "store"), [("k", "published_messages"), ("d", "claims_store")]
)
def test_order_feed_writes_only_to_sink_for_selected_mode(
    spark, odd_dir, tmp_path, mode, store
):
    JOBS["order_feed_stream"](
        spark, odd_dir, Settings(output_dir=str(tmp_path), feed_mode=mode)
    )
    assert {path.name for path in tmp_path.iterdir()} == {"checkpoints", store}
