"""Streaming jobs that preview, parse, deduplicate and audit records from the message topic."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators import identities, messages, topic
from claimsieve.schemas import GROUP_POSITIONS
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders, kafka
from claimsieve.sources.tables import BatchTable, UpsertTable
from claimsieve.streaming.runtime import StreamJob
from claimsieve.streaming.windowed import WindowedJob
from claimsieve.workspace import Workspace

MAX_PREVIEW_MESSAGES = 10
DEFAULT_CONSUMER_GROUP = "monitor"

_SORT_FALLBACK_SETTING = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def message_monitor_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the text of every message, and print the first ten of each batch."""
    workspace = Workspace(spark, data_dir, settings)
    job = StreamJob(workspace, "monitor")
    decoded_df = messages.decode_messages(workspace.stream("hl7_messages"))
    table = BatchTable(spark, workspace.output("message_texts"), decoded_df.schema)

    def write_and_preview(batch_df: DataFrame, batch_id: int) -> None:
        written_df = table.write(batch_df, batch_id)
        # Finding the IDs first lets the second scan skip nearly all of the message text.
        preview_df = written_df.orderBy("message_id").limit(MAX_PREVIEW_MESSAGES)
        last_id = preview_df.agg(F.max("message_id")).first()[0]
        _print_message_preview(
            written_df.filter(F.col("message_id") <= last_id), batch_id
        )

    job.for_each_batch(decoded_df, write_and_preview)
    job.run()
    return table.read()


def message_print_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Print the first ten messages of each batch, storing only the positions of `topic.group`.

    Each consumer group resumes independently. Returns the group's position in every partition.
    """
    workspace = Workspace(spark, data_dir, settings)
    group = settings.topic.group or DEFAULT_CONSUMER_GROUP
    job = StreamJob(workspace, f"group_{group}")
    positions = _open_positions_table(workspace, group)

    def preview_and_update_positions(batch_df: DataFrame, batch_id: int) -> None:
        summary = _collect_batch_summary(batch_df)
        preview_df = summary.select(F.inline("first_messages"))
        _print_message_preview(messages.decode_messages(preview_df), batch_id)
        positions.upsert(summary.filter(~F.col("is_total")), batch_id)

    # Register the group up front so that its lag is reported even if it has consumed nothing.
    folders.make_folder(spark, f"{workspace.output('consumer_groups')}/{group}")
    job.for_each_batch(workspace.stream("hl7_messages"), preview_and_update_positions)
    job.run()
    return positions.read()


def consumer_group_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report progress and lag for each `message_print_stream` group without advancing it."""
    workspace = Workspace(spark, data_dir, settings)
    groups = folders.entries(spark, workspace.output("consumer_groups"))
    positions = folders.read_folders(spark, [], GROUP_POSITIONS).withColumn(
        "group_name", F.lit("")
    )
    for group in groups:
        group_positions = _open_positions_table(workspace, group).read()
        positions = positions.unionByName(
            group_positions.withColumn("group_name", F.lit(group))
        )
    return topic.compute_consumer_lag(workspace.record_times(), positions, groups)


def message_records_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse messages into a table of prescriptions, and quarantine those that have none.

    The two outputs are the `outcome=accepted` and `outcome=quarantined` partitions of one table,
    so each batch is committed to both atomically. Point `inputs.message_records` at that table to
    have the alert streams consume it instead of each reading and parsing the topic.
    """
    workspace = Workspace(spark, data_dir, settings)
    job = StreamJob(workspace, "records")
    path = workspace.output("message_records")
    classified_df = messages.classify_records(workspace.stream("hl7_messages"))
    job.append_to(path, classified_df, partition="outcome")
    job.run()
    return messages.filter_accepted(
        folders.read_table(spark, path, classified_df.schema)
    )


def message_dedup_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate producer retries so that each message is stored once.

    A message is written with its payload and copy count once no more duplicates can arrive.
    """
    workspace = Workspace(spark, data_dir, settings)
    job = WindowedJob(workspace, "dedup", topic.RETRY_WINDOW)
    records = messages.drop_tombstones(workspace.stream("hl7_messages"))
    ordered = job.in_time_order(
        messages=records.select("message_id", "ts", "msg_value")
    )
    deduped = job.run_into(
        workspace.output("distinct_messages"), topic.deduplicate_retries(ordered)
    )
    return deduped.drop("msg_value")


def patient_directory_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain a table of each patient's latest name, birth date, sex and town."""
    workspace = Workspace(spark, data_dir, settings)
    updates = identities.extract_demographic_updates(workspace.stream("hl7_messages"))
    latest_df = _upsert_stream(
        workspace, "patient_directory", updates, identities.newest_details
    )
    return identities.build_patient_directory(latest_df)


def consumer_progress_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep a ledger of the records and bytes consumed per partition and day, to audit restarts."""
    workspace = Workspace(spark, data_dir, settings)
    entries = topic.to_ledger_entries(workspace.stream("hl7_messages"))
    return _upsert_stream(workspace, "consumer_ledger", entries, topic.fold_ledger)


def _collect_batch_summary(batch_df: DataFrame) -> DataFrame:
    """Collect `summarize_consumption` into a local DataFrame of partition stats and a preview.

    Each further action on the batch itself would fetch all of its data from the topic again.
    """
    # By default, aggregation falls back to sorting at 128 partitions. The session is query-local.
    batch_df.sparkSession.conf.set(_SORT_FALLBACK_SETTING, kafka.MAX_PARTITIONS)
    summary = topic.summarize_consumption(batch_df, MAX_PREVIEW_MESSAGES)
    return batch_df.sparkSession.createDataFrame(
        summary.toArrow(), summary.schema
    ).coalesce(1)


def _print_message_preview(decoded_df: DataFrame, batch_id: int) -> None:
    rows = (
        decoded_df.orderBy("message_id")
        .select("message_id", "raw")
        .take(MAX_PREVIEW_MESSAGES)
    )
    print(
        f"Batch {batch_id}",
        *(f"{message_id}: {raw!r}" for message_id, raw in rows),
        sep="\n",
    )


def _open_positions_table(workspace: Workspace, group: str) -> UpsertTable:
    path = f"{workspace.output('consumer_groups')}/{group}"
    return UpsertTable(workspace.spark, path, GROUP_POSITIONS, topic.fold_positions)


def _upsert_stream(
    workspace: Workspace,
    name: str,
    changes: DataFrame,
    reduce_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Upsert a stream into output `name`. The table holds all state, so late rows are kept."""
    table = UpsertTable(
        workspace.spark, workspace.output(name), changes.schema, reduce_fn
    )
    job = StreamJob(workspace, name)
    job.for_each_batch(changes, table.upsert)
    job.run()
    return table.read()
