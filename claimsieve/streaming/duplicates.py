"""Streaming jobs that alert on duplicate prescriptions.

Each alert is written once, after the allowed lateness has passed and the result is final. The
records behind it are then evicted from the streaming state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.functions import times
from claimsieve.operators import cutoff, duplicates, messages
from claimsieve.operators.duplicates import CASE_KEY, RULE_COLUMNS
from claimsieve.operators.synonyms import resolve_synonyms
from claimsieve.schemas import PARTNER_ALERTS, WINDOW_CASES
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders, kafka
from claimsieve.sources.tables import BatchTable
from claimsieve.streaming.runtime import StreamJob
from claimsieve.streaming.windowed import WindowedJob, compute_buffer_period
from claimsieve.workspace import Workspace


def duplicate_rx_alert_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert when a patient gets one drug under two names in a tumbling `window` (default: 1 hour).

    Messages without a prescription are quarantined, unless `inputs.message_records` points to the
    output of `message_records_stream`, which has already quarantined them.
    """
    workspace = Workspace(spark, data_dir, settings)
    job = WindowedJob(workspace, "window_alerts", settings.window)
    if "message_records" in settings.inputs:
        resolved = job.in_time_order(messages=workspace.prescription_stream())
    else:
        resolved = job.in_time_order(
            "window_alerts_quarantine", messages=_read_classified_stream(workspace)
        )
    alerts = duplicates.duplicate_rx_windowed(resolved, settings.window)
    return job.run_into(workspace.output("window_alerts"), alerts)


def duplicate_rx_sessions_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert on session windows with multiple names for one drug; `window` is the session gap."""
    workspace = Workspace(spark, data_dir, settings)
    job = WindowedJob(workspace, "session_alerts", step=None)
    resolved = job.in_time_order(messages=workspace.prescription_stream())
    alerts = duplicates.duplicate_rx_sessions(resolved, settings.window)
    return job.run_into(workspace.output("session_alerts"), alerts)


def duplicate_rx_pairs_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert on each prescription that repeats a drug under another name, citing the earlier one.

    A stream self-join would produce every pair of a high-volume patient's prescriptions. Instead,
    each prescription is buffered in state under its own key until its period closes. It is then
    emitted with a lookback of one `window`, and the batch rule finds the earlier matches.
    """
    workspace = Workspace(spark, data_dir, settings)
    window = settings.window
    period = compute_buffer_period(settings.window, settings.stream)
    job = WindowedJob(workspace, "partner_alerts", period)
    alerts = BatchTable(spark, workspace.output("partner_alerts"), PARTNER_ALERTS)
    sliding_window = F.window(
        "ts", times.interval(window + period), times.interval(period)
    )
    windowed_df = (
        job.in_time_order(messages=workspace.prescription_stream())
        .groupBy(sliding_window, F.struct(*RULE_COLUMNS).alias("prescription"))
        .count()
        .select(F.col("window.end").alias("period_end"), "prescription.*")
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        if not materialized_df.isEmpty():
            alerts.write(
                _build_partner_alerts(materialized_df, window, period), batch_id
            )

    job.for_each_batch(windowed_df, write_alerts)
    job.run()
    return alerts.read()


def duplicate_rx_late_cutoff_stream(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Alert per window after waiting only `stream.cutoff_lateness`, and count dropped late data.

    Spark's watermark advances only between batches and does not report which messages it drops.
    This job applies `operators.cutoff` instead, and stores the dropped prescriptions so that the
    affected days can be backfilled. The result has one row with `row_kind` "alert" per alert, and
    one "dropped" row, with `dropped_messages`, per window that dropped any. On Kafka, event time
    is tracked separately for each partition.
    """
    workspace = Workspace(spark, data_dir, settings)
    job = StreamJob(workspace, "cutoff_alerts")
    prescriptions = workspace.prescription_stream().select(*RULE_COLUMNS)
    alerts = BatchTable(spark, workspace.output("cutoff_alerts"), WINDOW_CASES)
    dropped = BatchTable(
        spark, workspace.output("cutoff_dropped"), prescriptions.schema
    )
    state = folders.VersionedTable(
        spark, workspace.output("cutoff_open_windows"), WINDOW_CASES
    )
    num_partitions = (
        kafka.MAX_PARTITIONS if workspace.is_on_kafka("hl7_messages") else 1
    )
    limits = settings.stream.cutoff_lateness, settings.stream.max_leap
    policy = cutoff.LatenessPolicy(settings.window, *limits, num_partitions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The open-window state is committed last, so its metadata identifies completed batches.
        metadata = state.notes()
        if batch_id < metadata.get("batches", 0):
            return
        if metadata.get("is_closed"):
            job.refuse_after_final_run(batch_df)
            return
        result = policy.advance(
            state.read(),
            cutoff.EventTimeState(*metadata.get("clocks", [])),
            materialize(batch_df),
        )
        alerts.write(result.alerts, batch_id)
        dropped.write(result.dropped, batch_id)
        state.commit(result.still_open, batches=batch_id + 1, clocks=result.clocks)

    job.for_each_batch(prescriptions, process_batch)
    job.run()
    if settings.input_is_final and not (metadata := state.notes()).get("is_closed"):
        alerts.write(
            state.read().filter(duplicates.has_multiple_names()),
            metadata.get("batches", 0),
        )
        state.commit(state.read().limit(0), **metadata, is_closed=True)
    return policy.account(alerts.read(), dropped.read())


def _read_classified_stream(workspace: Workspace) -> DataFrame:
    """Read the topic once, returning prescriptions and, in `aside`, the messages to quarantine."""
    is_accepted = F.col("outcome") == "accepted"
    df = messages.classify_records(workspace.stream("hl7_messages")).withColumns(
        {
            "ts": F.when(is_accepted, F.col("ts")),
            "aside": F.when(~is_accepted, F.struct(*messages.QUARANTINE_COLUMNS)),
        }
    )
    df = df.select(*messages.RECORD_COLUMNS, "aside")
    return resolve_synonyms(df, workspace.table("drug_synonyms"))


def _build_partner_alerts(
    df: DataFrame, window: timedelta, period: timedelta
) -> DataFrame:
    """Return the duplicates in each closed period; lookback rows serve only as earlier matches."""
    is_in_period = times.micros_between("ts", "period_end") <= times.micros(period)
    paired_df = duplicates.with_partner(df, window, by=("period_end", *CASE_KEY))
    return paired_df.filter(is_in_period & F.isnotnull("partner")).select(
        "message_id",
        "rxe_no",
        *CASE_KEY,
        "rxe_drug",
        F.col("partner.message_id").alias("partner_message_id"),
        F.col("partner.rxe_no").alias("partner_rxe_no"),
        F.col("partner.rxe_drug").alias("partner_drug"),
    )
