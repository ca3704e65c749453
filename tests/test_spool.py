"""Tests for feeding spooled rows into a windowed query. All test data is synthetic."""

from datetime import timedelta

import pytest

from claimsieve.catalog import JOBS
from claimsieve.sources import folders
from claimsieve.sources.tables import AtomicMetadata
from claimsieve.streaming.windowed import WindowedJob
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, append_rows, make_message_row
from tests.test_streams import make_resumable_settings


def stop(*_):
    raise InterruptedError("stopped")


def test_on_time_rows_are_read_only_by_windowed_query(spark, tmp_path, monkeypatch):
    spool_reads = []
    original_read_folders = folders.read_folders

    def spy_read_folders(session, paths, schema):
        spool_reads.extend(
            path.partition("/spool/")[2] for path in paths if "/spool/" in path
        )
        return original_read_folders(session, paths, schema)

    monkeypatch.setattr(folders, "read_folders", spy_read_folders)
    payloads = [(1, "text"), (1, "text"), (2, "text"), (3, ""), (4, ""), (5, None)]
    records = [make_message_row(n, timestamp_at(), payload) for n, payload in payloads]
    append_rows(
        tmp_path,
        "hl7_messages",
        [
            *records,
            make_message_row(6, timestamp_at(1), "text"),
            make_message_row(7, None, "text"),
        ],
    )
    deduped_df = JOBS["message_dedup_stream"](
        spark, str(tmp_path), make_resumable_settings(tmp_path, final=True)
    )

    assert collect_sorted_rows(deduped_df) == [
        (1, timestamp_at(), 3),
        (3, timestamp_at(), 2),
        (6, timestamp_at(1), 1),
    ]
    late_df = spark.read.parquet(f"{tmp_path}/out/late_rows/dedup")
    assert collect_sorted_rows(late_df) == [(7, None, b"text", "messages", 0)]
    assert not list(tmp_path.glob("out/checkpoints/**/*.parquet"))
    assert spool_reads == ["messages/0/fate=late"]


def test_empty_and_tombstone_only_batches_leave_windows_open(spark, tmp_path):
    settings = make_resumable_settings(tmp_path, lateness=timedelta(hours=1))
    for records in (
        [],
        [make_message_row(1, timestamp_at(), "text")],
        [make_message_row(2, timestamp_at(), None)],
    ):
        append_rows(tmp_path, "hl7_messages", records)
        assert JOBS["message_dedup_stream"](spark, str(tmp_path), settings).isEmpty()
    deduped_df = JOBS["message_dedup_stream"](
        spark, str(tmp_path), make_resumable_settings(tmp_path, final=True)
    )
    assert collect_sorted_rows(deduped_df) == [(1, timestamp_at(), 1)]


@pytest.mark.parametrize("left_by_a_stop", [None, "in folders", "loose"])
def test_large_spool_is_split_into_slices(spark, tmp_path, monkeypatch, left_by_a_stop):
    records = [make_message_row(n, timestamp_at(n // 2), "text") for n in range(8)]
    append_rows(tmp_path, "hl7_messages", [*records, make_message_row(8, None, "text")])
    settings = make_resumable_settings(tmp_path, final=True, records_per_batch=4)
    checkpoints = tmp_path / "out/checkpoints/dedup"
    if left_by_a_stop:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(WindowedJob, "_plan_slices", stop)
            JOBS["message_dedup_stream"](spark, str(tmp_path), settings)
    if left_by_a_stop == "loose":
        for index, file in enumerate(
            sorted(checkpoints.glob("spool/*/*/fate=*/part-*"))
        ):
            file.rename(file.parent.parent / f"part-{index}.parquet")

    deduped_df = JOBS["message_dedup_stream"](spark, str(tmp_path), settings)
    assert collect_sorted_rows(deduped_df) == [
        (2 * minute, timestamp_at(minute), 2) for minute in range(4)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/late_rows/dedup"), "message_id"
    ) == [(8,)]
    assert AtomicMetadata(spark, f"{checkpoints}/progress")["slices"] == 2
