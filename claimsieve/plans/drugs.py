"""Jobs that use and maintain the drug name dictionary."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.operators import drug_names, renaming, synonyms
from claimsieve.operators.messages import parse_prescriptions
from claimsieve.schemas import PRESCRIPTIONS, TABLES
from claimsieve.session import materialize
from claimsieve.settings import DEFAULTS, Settings
from claimsieve.sources import folders
from claimsieve.sources.tables import BucketedTable
from claimsieve.workspace import Workspace

# Number of buckets in the prescriptions table, which is hash-bucketed by drug name.
_NAME_BUCKETS = 64


def resolved_prescriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the prescriptions table, resolving each drug to its synonym group.

    Set `inputs.prescriptions` to this table to let downstream jobs skip message parsing. The table
    also stores the doctor, drug code and quantity for those jobs.
    """
    workspace = Workspace(spark, data_dir, settings)
    table = BucketedTable(spark, workspace.output("prescriptions"), PRESCRIPTIONS)
    table.replace(materialize(workspace.parsed_prescriptions()), _name_bucket())
    return table.read().drop("doctor_id", "drug_code", "quantity")


def all_drug_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List dictionary names with their synonym sets and usage, showing ambiguous and unused ones."""
    workspace = Workspace(spark, data_dir, settings)
    return drug_names.count_name_usage(
        workspace.prescriptions(), workspace.table("drug_synonyms")
    )


def synonym_lookup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each order with its drug's synonyms, both including and excluding the ordered name."""
    workspace = Workspace(spark, data_dir, settings)
    orders = (
        workspace.table("rx_orders").select("order_id", "drug_name").dropna().distinct()
    )
    return synonyms.with_synonyms(orders, workspace.table("drug_synonyms"))


def synonym_closure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge synonym sets that share a name into families by transitive closure."""
    return synonyms.compute_drug_families(
        Workspace(spark, data_dir, settings).table("drug_synonyms")
    )


def substituted_messages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rewrite messages with a synonym for their drug; store those with no synonym separately."""
    workspace = Workspace(spark, data_dir, settings)
    records = workspace.table("hl7_messages")
    dictionary = workspace.table("drug_synonyms")
    stored = folders.overwrite_table(
        renaming.substitute_drug(records, dictionary),
        workspace.output("substitutions"),
        partition="outcome",
    )
    return stored.filter(F.col("outcome") == "rewritten").drop("outcome")


def unlisted_drug_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List prescribed names missing from the dictionary, with the closest listed spelling."""
    workspace = Workspace(spark, data_dir, settings)
    return drug_names.find_unlisted_names(
        workspace.prescriptions(), workspace.table("drug_synonyms")
    )


def synonym_candidates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest groups for unlisted names by drug code, which is unaffected by renaming."""
    return drug_names.find_synonym_candidates(
        Workspace(spark, data_dir, settings).prescriptions()
    )


def synonym_dictionary_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply pending edits to the dictionary, and regroup the stored prescriptions accordingly.

    Both tables are initialized from the inputs and accumulate edits across runs. Returns the
    prescriptions whose group changed in this run. Only buckets with a changed name are rewritten.
    """
    workspace = Workspace(spark, data_dir, settings)
    changes = workspace.table("synonym_changes")
    invalid_edits = synonyms.validate_edits(changes).dropna(subset="reason")
    folders.overwrite_table(invalid_edits, workspace.output("invalid_edits"))

    schema = TABLES["drug_synonyms"]
    dictionary = folders.VersionedTable(
        spark, workspace.output("drug_synonyms"), schema
    )
    base_dictionary = (
        dictionary.read() if dictionary.version() else workspace.table("drug_synonyms")
    )
    dictionary.commit(synonyms.apply_edits(base_dictionary, changes))

    table = BucketedTable(spark, workspace.output("prescriptions"), PRESCRIPTIONS)
    if table.exists:
        stale_buckets = _find_stale_buckets(table.read(), dictionary.read())
        prescriptions = table.read(stale_buckets)
    else:
        stale_buckets = None
        prescriptions = materialize(workspace.regular_prescriptions())
    regrouped = synonyms.resolve_synonyms(
        prescriptions.withColumnRenamed("grp", "old_grp"), dictionary.read()
    )
    if stale_buckets or not table.exists:
        table.replace(regrouped, _name_bucket(), stale_buckets, filled=stale_buckets)
    return regrouped.filter(F.col("grp") != F.col("old_grp")).select(
        "message_id", "rxe_no", "rxe_drug", "old_grp", F.col("grp").alias("new_grp")
    )


def drug_usage_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each drug group's monthly prescription and patient counts by drug name."""
    return drug_names.count_monthly_usage(
        Workspace(spark, data_dir, settings).prescriptions()
    )


def distinct_patients_estimate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the distinct patient count per drug group from stored monthly sketches.

    `drug_names.estimate_distinct_patients` can reuse the same table for any other set of months.
    """
    workspace = Workspace(spark, data_dir, settings)
    sketches = drug_names.build_patient_sketches(workspace.prescriptions())
    stored = folders.overwrite_table(sketches, workspace.output("patient_sketches"))
    return drug_names.estimate_distinct_patients(stored)


def heavy_prescription_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the patients, doctors and drug names with an outsized share of all prescriptions."""
    records = Workspace(spark, data_dir, settings).table("hl7_messages")
    return drug_names.find_heavy_hitters(parse_prescriptions(records))


def _name_bucket() -> Column:
    return F.pmod(F.xxhash64("rxe_drug"), _NAME_BUCKETS)


def _find_stale_buckets(prescriptions: DataFrame, dictionary: DataFrame) -> set[int]:
    """Return the buckets containing a name whose stored resolution differs from `dictionary`."""
    resolution = F.struct("grp", "is_listed")
    names = prescriptions.select("rxe_drug", resolution.alias("stored_as")).distinct()
    changed = synonyms.resolve_synonyms(names, dictionary).filter(
        resolution != F.col("stored_as")
    )
    return {row[0] for row in changed.select(_name_bucket()).distinct().collect()}
