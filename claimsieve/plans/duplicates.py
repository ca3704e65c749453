"""Jobs that detect duplicate prescriptions under different drug names, and the people involved."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.functions import times
from claimsieve.operators import duplicates, messages, prescribers, renaming, synonyms
from claimsieve.operators.duplicates import RULE_COLUMNS
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings, SettingsError
from claimsieve.sources import folders
from claimsieve.workspace import Workspace


def duplicate_rx_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the report of patients ever prescribed the same drug under multiple names.

    Messages are parsed once; those without a prescription are quarantined.
    """
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.table("hl7_messages")
    dictionary = workspace.table("drug_synonyms")
    classified = materialize(messages.classify_records(records))
    folders.overwrite_table(
        messages.filter_rejected(classified),
        workspace.output("duplicate_rx_quarantine"),
    )
    prescriptions = synonyms.resolve_synonyms(
        messages.filter_accepted(classified), dictionary
    )
    cases = duplicates.duplicate_rx(workspace.with_recovered(prescriptions))
    return folders.overwrite_table(cases, workspace.output("duplicate_rx"))


def duplicate_rx_any_case(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the duplicate rule case-insensitively, flagging duplicates that exact matching misses."""
    workspace = Workspace(spark, data_dir, settings)
    dictionary = workspace.table("drug_synonyms")
    return duplicates.find_duplicates_ignoring_case(
        workspace.prescriptions(), dictionary
    )


def dictionary_change_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Preview the duplicate cases that the pending dictionary edits would open, close or alter."""
    workspace = Workspace(spark, data_dir, settings)
    changes = workspace.table("synonym_changes")
    return duplicates.compute_dictionary_impact(workspace.prescriptions(), changes)


def duplicate_rx_hourly_backfill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill hourly alerts from stored messages for the selected `days`, or for all days."""
    if times.DAY % settings.window:
        raise SettingsError(
            "days can be rebuilt one by one only if the window divides a day"
        )
    workspace = Workspace(spark, data_dir, settings)
    filtered = workspace.prescriptions().filter(times.is_on_days("ts", settings.days))
    prescriptions = materialize(filtered.select(*RULE_COLUMNS))
    alerts = duplicates.collect_windowed_evidence(prescriptions, settings.window)
    daily_alerts = alerts.withColumn("alert_day", times.utc_day("window_start"))
    path = workspace.output("daily_duplicate_alerts")
    return folders.overwrite_day_partitions(
        daily_alerts, path, "alert_day", settings.days
    ).drop("alert_day")


def duplicate_rx_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report prescription sessions with multiple drug names, regardless of fixed window bounds."""
    prescriptions = Workspace(spark, data_dir, settings).prescriptions()
    return duplicates.duplicate_rx_sessions(prescriptions, settings.window)


def duplicate_rx_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List prescription pairs for one drug under different names within the window, as evidence."""
    prescriptions = Workspace(spark, data_dir, settings).stored_prescriptions(
        *RULE_COLUMNS
    )
    return duplicates.duplicate_rx_pairs(prescriptions, settings.window)


def duplicate_window_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the duplicate rule with windows from one minute to 30 days, to help tune `window`."""
    prescriptions = Workspace(spark, data_dir, settings).stored_prescriptions(
        *RULE_COLUMNS
    )
    return duplicates.sweep_windows(prescriptions)


def renamed_message_copies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find messages that duplicate an earlier one except for the drug name, suggesting intent."""
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.table("hl7_messages")
    dictionary = workspace.table("drug_synonyms")
    return renaming.find_renamed_copies(records, dictionary)


def name_switch_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count switches between names of the same drug, in total and within the window."""
    prescriptions = Workspace(spark, data_dir, settings).stored_prescriptions(
        *RULE_COLUMNS
    )
    return duplicates.count_name_switches(prescriptions, settings.window)


def doctor_duplicate_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare doctors by the share of their prescriptions that are duplicates."""
    prescriptions = Workspace(spark, data_dir, settings).stored_prescriptions(
        *RULE_COLUMNS, "doctor_id"
    )
    return prescribers.compute_doctor_duplicate_rates(prescriptions, settings.window)


def multi_doctor_patients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find patients prescribed one drug, under any name, by multiple doctors within 30 days."""
    return prescribers.find_multi_doctor_patients(
        Workspace(spark, data_dir, settings).prescriptions()
    )


def early_refills(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find refills of a drug, under any name, with over 25% of the previous supply remaining."""
    workspace = Workspace(spark, data_dir, settings)
    supplies = messages.compute_supply_days(workspace.table("hl7_messages"))
    orders = materialize(
        synonyms.resolve_synonyms(supplies, workspace.table("drug_synonyms"))
    )
    return duplicates.find_early_refills(orders, settings.window)


def duplicate_rx_rings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group patients and doctors linked by duplicate prescriptions for joint investigation."""
    prescriptions = Workspace(spark, data_dir, settings).stored_prescriptions(
        *RULE_COLUMNS, "doctor_id"
    )
    return prescribers.find_duplicate_rings(prescriptions, settings.window)


def allergy_alias_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find prescriptions that conflict with a patient's reported drug allergy, under any name."""
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.table("hl7_messages")
    dictionary = workspace.table("drug_synonyms")
    return prescribers.find_allergy_conflicts(records, dictionary)
