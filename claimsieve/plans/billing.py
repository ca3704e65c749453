"""Jobs that reconcile claims with the prescriptions they bill."""

from pyspark.sql import DataFrame, SparkSession

from claimsieve.operators import billing
from claimsieve.operators.duplicates import CASE_KEY, PRESCRIPTION_ORDER, RULE_COLUMNS
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders
from claimsieve.workspace import Workspace


def claim_prescription_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each claim to the patient's latest prescription in the lookback window, if any."""
    workspace = Workspace(spark, data_dir, settings)
    prescriptions = workspace.stored_prescriptions(*RULE_COLUMNS)
    matched = billing.with_matched_prescription(
        workspace.table("claims"), prescriptions, settings.window
    )
    match_cols = [
        f"match.{name}" for name in ("message_id", "rxe_no", "rxe_drug", "grp")
    ]
    return matched.select("id", "patient_id", "amount", *match_cols)


def unbilled_prescriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List prescriptions with no subsequent claim within the window, a sign of missing claims."""
    workspace = Workspace(spark, data_dir, settings)
    prescriptions = workspace.stored_prescriptions(*RULE_COLUMNS)
    return billing.find_unbilled_prescriptions(
        workspace.table("claims"), prescriptions, settings.window
    )


def doctor_flag_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare doctors by how often their prescriptions are billed above the outlier threshold."""
    workspace = Workspace(spark, data_dir, settings)
    prescriptions = workspace.stored_prescriptions(
        *PRESCRIPTION_ORDER, "patient_id", "doctor_id"
    )
    claims = workspace.table("claims")
    return billing.compute_doctor_flag_rates(
        claims, prescriptions, settings.k, settings.window
    )


def feed_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the patients and days for which claims and pharmacy messages do not reconcile."""
    workspace = Workspace(spark, data_dir, settings)
    return billing.reconcile_feeds(
        workspace.table("claims"), workspace.table("hl7_messages")
    )


def drug_group_claim_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find outlier claims within each drug group, to detect overbilling of low-cost drugs."""
    workspace = Workspace(spark, data_dir, settings)
    claims = workspace.table("claims")
    prescriptions = workspace.stored_prescriptions(*PRESCRIPTION_ORDER, *CASE_KEY)
    return billing.find_drug_group_outliers(
        claims, prescriptions, settings.k, settings.window
    )


def duplicate_rx_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the amount billed for duplicate prescriptions per drug group."""
    workspace = Workspace(spark, data_dir, settings)
    prescriptions = workspace.stored_prescriptions(*RULE_COLUMNS)
    return billing.compute_duplicate_cost(
        workspace.table("claims"), prescriptions, settings.window
    )


def patient_case_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the investigators' ranked list of patients flagged by either fraud rule."""
    workspace = Workspace(spark, data_dir, settings)
    cases = billing.build_case_list(
        workspace.table("claims"), workspace.prescriptions(), settings.k
    )
    return folders.overwrite_table(
        cases.orderBy("place"), workspace.output("case_list")
    )
