"""Patient identity resolution: linked ids, ids shared by several people, and latest demographics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import hl7
from claimsieve.functions.text import collect_sorted_set
from claimsieve.operators.components import connected_components
from claimsieve.operators.messages import (
    explode_segments,
    parse_messages,
    parse_patient_messages,
    extract_prescriptions,
    drop_tombstones,
)
from claimsieve.operators.skew import salted_join
from claimsieve.operators.synonyms import resolve_synonyms
from claimsieve.session import materialize, shuffle_partitions

IDENTITY_COLUMNS = ("family_name", "given_name", "birth_text")
DEMOGRAPHIC_COLUMNS = (*IDENTITY_COLUMNS, "sex", "town")


def resolve_master_ids(messages: DataFrame) -> DataFrame:
    """Map each `patient_id` linked by a merge to its `master_id`, the person's smallest id."""
    edges = messages.select("patient_id", "earlier_patient_id")
    return connected_components(edges).toDF("patient_id", "master_id")


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each patient id with its `master_id` and the number of ids in its cluster."""
    messages = parse_patient_messages(records, "earlier_patient_id")
    id_pairs = materialize(
        messages.select("patient_id", "earlier_patient_id").distinct()
    )
    master_ids = resolve_master_ids(id_pairs)
    cluster_sizes = master_ids.groupBy("master_id").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        id_pairs.select("patient_id")
        .distinct()
        .join(
            salted_join(master_ids, cluster_sizes, ["master_id"]), "patient_id", "full"
        )
        .withColumn("master_id", F.coalesce("master_id", "patient_id"))
        .fillna(1, "cluster_size")
    )


def find_duplicates_across_identities(
    records: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Find people prescribed one drug group under multiple drug names and multiple patient ids."""
    messages = parse_patient_messages(records, "earlier_patient_id")
    drug_counts = materialize(
        explode_segments(messages, "rxe_no", rxe_drug=hl7.extract_drugs("text"))
        .groupBy("patient_id", "earlier_patient_id", "rxe_drug")
        .count()
    )
    resolved = resolve_synonyms(
        drug_counts.filter(F.col("rxe_drug").isNotNull()), dictionary
    )
    with_master_id = materialize(
        salted_join(resolved, resolve_master_ids(drug_counts), ["patient_id"])
    )
    case_keys = ["master_id", "grp"]
    # Identify cases first, so patient ids are collected only for rows that are in the output.
    cases = (
        with_master_id.groupBy(*case_keys)
        .agg(
            collect_sorted_set("rxe_drug").alias("drugs"),
            F.sum("count").alias("rx_count"),
            (F.min("patient_id") != F.max("patient_id")).alias("has_several_ids"),
        )
        .filter(F.col("has_several_ids") & (F.size("drugs") > 1))
    )
    return (
        salted_join(with_master_id, cases, case_keys)
        .groupBy(*case_keys, "drugs", "rx_count")
        .agg(collect_sorted_set("patient_id").alias("patient_ids"))
        .select(*case_keys, "patient_ids", "drugs", "rx_count")
    )


def find_identity_conflicts(records: DataFrame) -> DataFrame:
    """Return patient ids with multiple names or birth dates, and the time of the first conflict."""
    identities = (
        parse_patient_messages(records, *IDENTITY_COLUMNS)
        .dropna(subset=IDENTITY_COLUMNS)
        .groupBy("patient_id", *IDENTITY_COLUMNS)
        .agg(F.count("*").alias("messages"), F.min("ts").alias("since"))
    )
    # A shared account can have any number of identities, so use a salted two-stage aggregation.
    # Each partial aggregate keeps its two earliest first-seen timestamps.
    salt = F.pmod(
        F.hash(*IDENTITY_COLUMNS), F.lit(shuffle_partitions(records.sparkSession))
    )
    row_number = F.row_number().over(
        Window.partitionBy("patient_id", "salt").orderBy("since")
    )
    partials = (
        identities.withColumn("salt", salt)
        .withColumn("place", row_number)
        .groupBy("patient_id", "salt")
        .agg(
            F.count("*").alias("identity_count"),
            F.sum("messages").alias("message_count"),
            F.max("messages").alias("main_count"),
            F.collect_list(F.when(F.col("place") <= 2, F.col("since"))).alias(
                "earliest"
            ),
        )
    )
    first_conflict_ts = F.get(F.sort_array(F.flatten(F.collect_list("earliest"))), 1)
    patients = partials.groupBy("patient_id").agg(
        F.sum("identity_count").alias("identity_count"),
        F.sum("message_count").alias("message_count"),
        F.max("main_count").alias("main_count"),
        first_conflict_ts.alias("first_conflict_ts"),
    )
    return patients.filter(F.col("identity_count") > 1)


def recovered_prescriptions(records: DataFrame) -> DataFrame:
    """Recover prescriptions from messages with no patient id by looking up their internal id.

    An internal id (PID-3.1) maps to a patient only if all messages with both ids agree on the
    patient. `support_count` is the number of those messages.
    """
    internal_id_col = "patient_id_internal"
    patient_id = F.col("patient_id")
    text = F.when(patient_id.isNull(), F.col("text")).alias("text")
    messages = materialize(
        parse_messages(drop_tombstones(records), "patient_id", internal_id_col)
        .filter(F.isnotnull(internal_id_col))
        .select("message_id", "ts", patient_id, internal_id_col, text)
    )
    id_mapping = (
        messages.groupBy(internal_id_col)
        .agg(F.min(patient_id), F.max(patient_id), F.count(patient_id))
        .toDF(internal_id_col, "patient_id", "last_patient_id", "support_count")
        .filter(patient_id == F.col("last_patient_id"))
    )
    unidentified_rx = extract_prescriptions(
        messages.filter(patient_id.isNull()).drop(internal_id_col)
    )
    return salted_join(
        unidentified_rx.drop("patient_id"),
        id_mapping.drop("last_patient_id"),
        [internal_id_col],
    )


def extract_demographic_updates(records: DataFrame) -> DataFrame:
    """Extract each message's demographics, versioning non-null values by `ts` and `message_id`."""

    def with_version(name: str) -> Column:
        versioned_value = F.struct("ts", "message_id", F.col(name).alias("value"))
        return F.when(F.col(name).isNotNull(), versioned_value).alias(name)

    messages = parse_patient_messages(records, *DEMOGRAPHIC_COLUMNS)
    return messages.select(
        "patient_id",
        F.col("ts").alias("last_ts"),
        *map(with_version, DEMOGRAPHIC_COLUMNS),
    )


def newest_details(updates: DataFrame) -> DataFrame:
    """Reduce `extract_demographic_updates` rows to the latest value of each field per patient.

    Row order and duplicates do not affect the result.
    """
    latest_aggs = [
        F.max(name).alias(name) for name in ("last_ts", *DEMOGRAPHIC_COLUMNS)
    ]
    return updates.groupBy("patient_id").agg(*latest_aggs)


def build_patient_directory(latest_demographics: DataFrame) -> DataFrame:
    """Strip the per-field version metadata from the output of `newest_details`."""
    values = [F.col(f"{name}.value").alias(name) for name in DEMOGRAPHIC_COLUMNS]
    return latest_demographics.select("patient_id", "last_ts", *values)
