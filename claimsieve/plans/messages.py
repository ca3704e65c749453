"""Jobs that parse stored HL7 messages into tables and report on feed quality."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import messages, topic
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders
from claimsieve.workspace import Workspace


def hl7_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse messages into one row per prescription, with its patient and drug."""
    prescriptions = messages.parse_prescriptions(
        _read_messages(spark, data_dir, settings)
    )
    return prescriptions.select(
        "message_id",
        "rxe_no",
        "ts",
        "patient_id",
        "patient_id_internal",
        "rxe_drug",
        "rxe_brand",
    )


def hl7_quarantine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Quarantine records with no prescription, partitioned by reason, with payloads for repair."""
    workspace = Workspace(spark, data_dir, settings)
    quarantined = messages.hl7_quarantine(workspace.table("hl7_messages"))
    stored = folders.overwrite_table(
        quarantined, workspace.output("quarantine"), partition="reason"
    )
    return stored.drop("msg_value")


def hl7_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split messages into segments, stripping margins and rejoining wrapped lines."""
    return messages.parse_segments(_read_messages(spark, data_dir, settings))


def hl7_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flatten messages into one row per value, keyed by position, so any field can be queried."""
    return messages.parse_fields(_read_messages(spark, data_dir, settings))


def stripped_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Strip HL7 delimiters from messages to produce searchable plain text."""
    return messages.strip_message_delimiters(_read_messages(spark, data_dir, settings))


def pharmacy_order_details(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract prescription dose, quantity, timing, route and order control as typed columns."""
    return messages.parse_order_details(_read_messages(spark, data_dir, settings))


def hl7_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract observations from messages, with heights and weights converted to metric units."""
    return messages.parse_observations(_read_messages(spark, data_dir, settings))


def feed_quality_by_sender(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count badly encoded messages, unusable messages and unlisted drugs per sender and month."""
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.table("hl7_messages")
    return topic.summarize_quality_by_sender(records, workspace.table("drug_synonyms"))


def late_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List records that arrived more than ten minutes late, to help tune `stream.lateness`."""
    workspace = Workspace(spark, data_dir, settings)
    by_partition = workspace.is_on_kafka("hl7_messages")
    return topic.late_messages(workspace.record_times(), by_partition=by_partition)


def _read_messages(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return Workspace(spark, data_dir, settings).table("hl7_messages")
