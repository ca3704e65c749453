"""Tests for reading and writing through Spark's Kafka connector. No broker is required."""

import pytest

from claimsieve.catalog import JOBS
from claimsieve.schemas import PUBLISHED_RECORDS, TABLES
from claimsieve.settings import Settings, TopicSettings
from claimsieve.sources import kafka
from claimsieve.sources.stores import Outbox
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, append_rows, frame, make_message, make_message_row

TOPIC = TopicSettings(
    servers="kafka.example.org:9092", options={"kafka.security.protocol": "SSL"}
)


@pytest.fixture
def records(spark):
    return spark.createDataFrame([(5, "hl7", b"0000007", b"text")], PUBLISHED_RECORDS)


def test_consumer_starts_from_earliest_offset():
    options = kafka.consumer_options(TOPIC, records_per_batch=500)
    assert options.items() >= {
        ("kafka.bootstrap.servers", TOPIC.servers),
        ("kafka.security.protocol", "SSL"),
        ("subscribe", "hl7"),
        ("startingOffsets", "earliest"),
        ("maxOffsetsPerTrigger", "500"),
    }


def test_explicit_consumer_group_overrides_generated_group_id():
    options = kafka.consumer_options(
        TopicSettings(servers=TOPIC.servers, group="audit")
    )
    assert options["kafka.group.id"] == "audit" and "groupIdPrefix" not in options


def test_producer_options_set_retries_linger_and_compression():
    assert kafka.producer_options(TOPIC) == {
        "kafka.bootstrap.servers": TOPIC.servers,
        "kafka.security.protocol": "SSL",
        "kafka.retries": "3",
        "kafka.linger.ms": "3",
        "kafka.compression.type": "snappy",
    }


def test_same_offset_in_different_partitions_yields_distinct_message_ids(spark):
    rows = [
        (7, "hl7", partition, *make_message_row(7, timestamp_at(), "text")[3:])
        for partition in (0, 1)
    ]
    kafka_df = frame(spark, "hl7_messages", rows).toDF(
        "offset", "topic", "partition", "timestamp", "key", "value"
    )
    messages_df = kafka.from_kafka(kafka_df)
    assert messages_df.schema.simpleString() == TABLES["hl7_messages"].simpleString()
    assert collect_sorted_rows(messages_df) == [
        (700_000, *rows[0][1:]),
        (700_001, *rows[1][1:]),
    ]


def test_published_record_has_order_id_header(records):
    headers = [{"key": "order_id", "value": b"5"}]
    assert kafka.to_kafka(records).toArrow().to_pylist() == [
        {"topic": "hl7", "key": b"0000007", "value": b"text", "headers": headers}
    ]


def test_outbox_marks_record_published_only_after_successful_write(
    records, tmp_path, monkeypatch
):
    attempts = []

    def fail_first_write(pending_df, topic):
        attempts.append(collect_sorted_rows(pending_df, "order_id"))
        if len(attempts) == 1:
            raise ConnectionError("the broker is down")

    monkeypatch.setattr(kafka, "write_messages_kafka", fail_first_write)
    outbox = Outbox(records.sparkSession, str(tmp_path), TOPIC)
    with pytest.raises(ConnectionError):
        outbox.publish(records)
    outbox.publish(records)
    outbox.publish(records)
    assert attempts == [[(5,)], [(5,)], []]


def test_kafka_source_tracks_lateness_per_partition(spark, tmp_path, monkeypatch):
    # Partition 0 is five hours ahead of partition 1 in event time and has the only late message.
    partitions = [
        [(300, "Adol"), (301, "Adol"), (7, "Hycet")],
        [(4, "Adol"), (5, "Adol"), (6, "Norco")],
    ]
    records = [
        (
            offset * kafka.MAX_PARTITIONS + n,
            "hl7",
            n,
            timestamp_at(minute),
            None,
            make_message("1", drug),
        )
        for n, events in enumerate(partitions)
        for offset, (minute, drug) in enumerate(events)
    ]
    append_rows(tmp_path, "hl7_messages", records)
    path = str(tmp_path / "hl7_messages.parquet")
    schema = TABLES["hl7_messages"]
    for name, reader in (("read", spark.read), ("stream", spark.readStream)):
        df = reader.schema(schema).parquet(path)
        monkeypatch.setattr(kafka, f"{name}_messages_kafka", lambda *_, df=df: df)

    settings = Settings(topic=TOPIC, starter_dictionary=True)
    assert collect_sorted_rows(JOBS["late_messages"](spark, None, settings), "ts") == [
        (timestamp_at(7),)
    ]
    result_df = JOBS["duplicate_rx_late_cutoff_stream"](spark, None, settings)
    assert collect_sorted_rows(result_df, "row_kind", "window_start", "rx_count") == [
        ("alert", timestamp_at(), 3),
        ("dropped", timestamp_at(), 1),
    ]
