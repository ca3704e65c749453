"""Patient identity resolution jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import billing, identities
from claimsieve.operators.messages import RECORD_COLUMNS
from claimsieve.operators.synonyms import resolve_synonyms
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders
from claimsieve.workspace import Workspace


def patient_key_crosswalk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map patient ids between claims and HL7 messages, flagging those found in only one feed."""
    workspace = Workspace(spark, data_dir, settings)
    return billing.build_patient_crosswalk(
        workspace.table("claims"), workspace.table("hl7_messages")
    )


def patient_identity_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ids with conflicting names or birth dates, whose alerts may conflate patients."""
    return identities.find_identity_conflicts(
        Workspace(spark, data_dir, settings).table("hl7_messages")
    )


def patient_identity_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster patient ids that belong to the same person using HL7 merge events."""
    return identities.build_identity_clusters(
        Workspace(spark, data_dir, settings).table("hl7_messages")
    )


def recovered_prescriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recover prescriptions quarantined for a missing patient id, using the internal id in PID-3.

    The batch rules include these records when `recover_prescriptions` is enabled. Point
    `inputs.recovered_prescriptions` at this job's output to avoid recomputing it for each rule.
    """
    workspace = Workspace(spark, data_dir, settings)
    recovered_df = identities.recovered_prescriptions(workspace.table("hl7_messages"))
    resolved_df = resolve_synonyms(recovered_df, workspace.table("drug_synonyms"))
    output_df = folders.overwrite_table(
        resolved_df, workspace.output("recovered_prescriptions")
    )
    return output_df.select(
        *RECORD_COLUMNS, "patient_id_internal", "support_count", "grp"
    )


def duplicate_rx_across_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate prescriptions across both linked patient ids and drug synonyms."""
    workspace = Workspace(spark, data_dir, settings)
    messages_df = workspace.table("hl7_messages")
    synonyms_df = workspace.table("drug_synonyms")
    return identities.find_duplicates_across_identities(messages_df, synonyms_df)
