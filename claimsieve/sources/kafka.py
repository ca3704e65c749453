"""Kafka source and sink. Requires the `spark-sql-kafka-0-10` package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.settings import TopicSettings

# Offsets are only unique within a partition, so message_id = offset * MAX_PARTITIONS + partition.
MAX_PARTITIONS = 100_000


def consumer_options(
    topic: TopicSettings, records_per_batch: int | None = None
) -> dict[str, str]:
    """Return the Kafka source options for reading the topic from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": topic.servers,
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        # Split partitions skewed by a constant or hot key across multiple tasks.
        "maxRecordsPerPartition": "500000",
    }
    options |= (
        {"kafka.group.id": topic.group}
        if topic.group
        else {"groupIdPrefix": "claimsieve"}
    )
    if records_per_batch:
        options["maxOffsetsPerTrigger"] = str(records_per_batch)
    return options | dict(topic.options)


def producer_options(topic: TopicSettings) -> dict[str, str]:
    """Return the Kafka sink options."""
    return {
        "kafka.bootstrap.servers": topic.servers,
        "kafka.retries": str(topic.retries),
        "kafka.linger.ms": str(topic.linger_ms),
        "kafka.compression.type": topic.compression,
    } | dict(topic.options)


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message table schema."""
    return kafka_df.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("message_id"),
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert order records to the Kafka sink schema.

    Delivery is at-least-once; consumers can deduplicate on the `order_id` header.
    """
    order_id = F.col("order_id").cast("string").cast("binary")
    header = F.struct(F.lit("order_id").alias("key"), order_id.alias("value"))
    return records.select(
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def read_messages_kafka(spark: SparkSession, topic: TopicSettings) -> DataFrame:
    """Read all records currently in the topic as a batch."""
    return from_kafka(
        spark.read.format("kafka").options(**consumer_options(topic)).load()
    )


def stream_messages_kafka(
    spark: SparkSession, topic: TopicSettings, records_per_batch: int | None = None
) -> DataFrame:
    """Read the topic as a stream, starting from the earliest offsets."""
    options = consumer_options(topic, records_per_batch)
    return from_kafka(spark.readStream.format("kafka").options(**options).load())


def write_messages_kafka(records: DataFrame, topic: TopicSettings) -> None:
    """Publish order records to Kafka."""
    to_kafka(records).write.format("kafka").options(**producer_options(topic)).save()
