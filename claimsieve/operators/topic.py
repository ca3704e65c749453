"""Message topic operators: data quality, late arrivals, retries, volume and archiving."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from claimsieve.functions import hl7, times
from claimsieve.operators.messages import (
    validate_messages,
    explode_segments,
    parse_messages,
    drop_tombstones,
)
from claimsieve.operators.ordered import OrderedGroups, max_aggregate
from claimsieve.operators.skew import lookup_join
from claimsieve.operators.synonyms import resolve_synonyms

RETRY_WINDOW = timedelta(seconds=1)
ARCHIVE_HEADER_COLUMNS = (
    "sender",
    "message_type",
    "control_id",
    "hl7_version",
    "patient_id",
    "doctor_id",
)


def summarize_quality_by_sender(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count badly encoded messages, unusable messages and unlisted drugs per sender and month."""
    messages = validate_messages(drop_tombstones(records), "sender").withColumn(
        "is_garbled", ~F.is_valid_utf8(F.col("msg_value").cast("string"))
    )
    exploded = explode_segments(messages, "rxe_no", rxe_drug=F.col("drugs")).select(
        F.coalesce("sender", F.lit("")).alias("sender"),
        times.utc_month("ts").alias("message_month"),
        "message_id",
        "is_garbled",
        "reason",
        (F.coalesce("rxe_no", F.lit(1)) == 1).alias("stands_for_message"),
        "rxe_drug",
    )
    is_first_row = F.col("stands_for_message")
    reason = F.col("reason")
    return (
        resolve_synonyms(exploded, dictionary)
        .groupBy("sender", "message_month")
        .agg(
            F.count_if(is_first_row).alias("message_count"),
            F.count_if(is_first_row & F.col("is_garbled")).alias("bad_encoding"),
            F.count_if(reason.isin("no_segments", "no_pid", "no_patient")).alias(
                "without_patient"
            ),
            F.count_if(reason.isin("no_rxe", "no_drug")).alias("without_rx"),
            F.count("rxe_drug").alias("rx_count"),
            F.count_if(F.isnotnull("rxe_drug") & ~F.col("is_listed")).alias(
                "unlisted_rx"
            ),
        )
    )


def late_messages(
    records: DataFrame,
    allowed_lateness: timedelta = timedelta(minutes=10),
    by_partition: bool = False,
) -> DataFrame:
    """Return records whose event time is more than `allowed_lateness` behind an earlier arrival's.

    Arrival order is defined by `message_id`, either globally or within each partition.
    """
    event_times = records.select("message_id", "partition_no", "ts")
    arrivals = OrderedGroups.balanced(
        event_times, ["partition_no"] if by_partition else [], ["message_id"]
    )
    return (
        arrivals.earlier(newest_before=max_aggregate(F.col("ts")))
        .rows.withColumn("late_micros", times.micros_between("ts", "newest_before"))
        .filter(F.col("late_micros") > times.micros(allowed_lateness))
    )


def deduplicate_retries(records: DataFrame) -> DataFrame:
    """Deduplicate messages by timestamp and payload, keeping the lowest id and a copy count.

    Supports streaming, where a watermark on `ts` bounds the wait for duplicates. State is keyed
    by a payload hash, so lookup cost does not depend on message size.
    """
    time_keys = F.window("ts", times.interval(RETRY_WINDOW)), F.unix_micros("ts").alias(
        "micros"
    )
    return (
        records.groupBy(*time_keys, F.unhex(F.sha2("msg_value", 256)))
        .agg(
            F.min("message_id").alias("message_id"),
            F.count("*").alias("copy_count"),
            F.first("msg_value").alias("msg_value"),
        )
        .select(
            "message_id",
            F.timestamp_micros("micros").alias("ts"),
            "copy_count",
            "msg_value",
        )
    )


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Return each message with its date, searchable headers, sizes, timestamp and raw payload."""
    return parse_messages(drop_tombstones(records), *ARCHIVE_HEADER_COLUMNS).select(
        "message_id",
        times.utc_day("ts").alias("message_day"),
        *ARCHIVE_HEADER_COLUMNS,
        hl7.count_segments("text").alias("segment_count"),
        F.octet_length("msg_value").alias("byte_count"),
        "ts",
        "msg_value",
    )


def to_ledger_entries(records: DataFrame) -> DataFrame:
    """Map each record to a ledger entry for aggregation by `fold_ledger`."""
    return records.select(
        "topic",
        "partition_no",
        times.utc_day("ts").alias("record_day"),
        F.lit(1).cast("long").alias("record_count"),
        F.isnull("msg_value").cast("long").alias("tombstone_count"),
        F.zeroifnull(F.octet_length("msg_value")).cast("long").alias("byte_count"),
        F.col("message_id").alias("first_message_id"),
        F.col("message_id").alias("last_message_id"),
    )


def fold_ledger(entries: DataFrame) -> DataFrame:
    """Aggregate ledger entries by topic, partition and day."""
    return entries.groupBy("topic", "partition_no", "record_day").agg(
        *[
            F.sum(name).alias(name)
            for name in ("record_count", "tombstone_count", "byte_count")
        ],
        F.min("first_message_id").alias("first_message_id"),
        F.max("last_message_id").alias("last_message_id"),
    )


def to_position_entries(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Map each record to a single-record consumer position for aggregation by `fold_positions`."""
    read_count = F.lit(1).cast("long").alias("read_count")
    return records.select(
        "topic",
        "partition_no",
        read_count,
        F.col("message_id").alias("last_message_id"),
        *extra_cols,
    )


def fold_positions(entries: DataFrame) -> DataFrame:
    """Aggregate consumer positions by topic and partition."""
    return entries.groupBy("topic", "partition_no").agg(
        F.sum("read_count").alias("read_count"),
        F.max("last_message_id").alias("last_message_id"),
    )


def summarize_consumption(records: DataFrame, limit: int) -> DataFrame:
    """Compute per-partition consumer positions and a grand total row (`is_total`) in one pass.

    Only the total row has `first_messages`: the `limit` messages with the lowest ids, excluding
    tombstones. No task buffers more than `limit` messages.
    """
    partition_keys = ["topic", "partition_no"]
    message_cols = ["message_id", "ts", "msg_value"]
    is_total = F.grouping_id() > 0
    candidate = F.when(is_total & F.isnotnull("msg_value"), F.struct(*message_cols))
    # Spark 4.1 has no public API for its top-k aggregate.
    first_messages = InternalFunction.collect_top_k(candidate, limit, reverse=True)
    return (
        to_position_entries(records, *message_cols)
        .groupingSets([partition_keys, []], *partition_keys)
        .agg(
            F.sum("read_count").alias("read_count"),
            F.max("last_message_id").alias("last_message_id"),
            is_total.alias("is_total"),
            first_messages.alias("first_messages"),
        )
    )


def compute_consumer_lag(
    records: DataFrame, positions: DataFrame, consumer_groups: Sequence[str]
) -> DataFrame:
    """Compute the position and lag for each consumer group and partition.

    `positions` must have a `group_name` column. The records are scanned once for all groups.
    """
    join_keys = ["group_name", "topic", "partition_no"]
    group_name = F.explode(F.lit(list(consumer_groups)).cast("array<string>")).alias(
        "group_name"
    )
    is_unconsumed = F.isnull("last_message_id") | (
        F.col("message_id") > F.col("last_message_id")
    )
    return (
        lookup_join(
            records.select(group_name, "topic", "partition_no", "message_id", "ts"),
            positions,
            join_keys,
        )
        .groupBy(
            *join_keys,
            F.zeroifnull("read_count").alias("read_count"),
            "last_message_id",
        )
        .agg(
            F.count_if(is_unconsumed).alias("lag_count"),
            F.min(F.when(is_unconsumed, F.col("ts"))).alias("oldest_waiting_ts"),
        )
    )
