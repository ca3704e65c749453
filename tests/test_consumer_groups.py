"""Tests for the print-only monitor's reads, console output and counts. All rows are synthetic."""

from claimsieve.catalog import JOBS
from claimsieve.operators import topic
from claimsieve.streaming.runtime import StreamJob
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, append_rows, frame, make_message_row
from tests.test_streams import make_resumable_settings


def test_monitor_reads_each_record_once(spark, tmp_path, monkeypatch, capsys):
    queries, original_run = [], StreamJob.run
    monkeypatch.setattr(StreamJob, "run", lambda job: queries.extend(original_run(job)))
    for ids in (range(30, 0, -2), range(1, 30, 2)):
        append_rows(
            tmp_path,
            "hl7_messages",
            [make_message_row(n, timestamp_at(-n), f"text {n}") for n in ids],
        )
    positions_df = JOBS["message_print_stream"](spark, str(tmp_path))

    output_lines = capsys.readouterr().out.splitlines()
    assert output_lines == ["Batch 0", *(f"{n}: 'text {n}'" for n in range(1, 11))]
    assert collect_sorted_rows(positions_df) == [
        ("hl7", 0, 10, 30),
        ("hl7", 1, 10, 28),
        ("hl7", 2, 10, 29),
    ]
    assert (
        spark.conf.get(
            "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", None
        )
        is None
    )
    assert sum(progress.numInputRows for progress in queries[0].recentProgress) == 30


def test_malformed_records_are_counted_and_empty_batches_are_noops(
    spark, tmp_path, capsys
):
    def run_and_capture_output(records):
        append_rows(tmp_path, "hl7_messages", records)
        JOBS["message_print_stream"](
            spark, str(tmp_path), make_resumable_settings(tmp_path)
        )
        return capsys.readouterr().out.splitlines()

    # The invalid UTF-8 bytes are synthetic test data.
    malformed_rows = [
        make_message_row(3, timestamp_at(), b"\xff"),
        make_message_row(3, timestamp_at(), b"\xff"),
        (4, None, None, None, None, b""),
    ]
    assert run_and_capture_output([]) == ["Batch 0"]
    assert run_and_capture_output([make_message_row(1, timestamp_at(), None)]) == [
        "Batch 1"
    ]
    assert run_and_capture_output(
        [*malformed_rows, (None, "hl7", 0, timestamp_at(), None, b"text")]
    ) == ["Batch 2", "None: 'text'", "3: '�'", "3: '�'", "4: ''"]
    assert collect_sorted_rows(
        JOBS["consumer_group_lag"](
            spark, str(tmp_path), make_resumable_settings(tmp_path)
        )
    ) == [
        ("monitor", "hl7", 0, 3, 3, 0, None),
        ("monitor", "hl7", 1, 1, 1, 0, None),
        ("monitor", None, None, 1, 4, 0, None),
    ]


def test_summary_message_limit_applies_across_partitions(spark):
    records_df = frame(
        spark,
        "hl7_messages",
        [(n, "hl7", n, timestamp_at(), None, b"text") for n in range(300)],
    )
    summary = topic.summarize_consumption(records_df, 3).collect()
    assert len(summary) == 301
    assert [
        message.message_id for row in summary for message in row.first_messages
    ] == [0, 1, 2]
