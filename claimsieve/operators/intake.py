"""Ingestion: validate submissions for the claim store, and convert orders to messages and claims."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import hl7, money
from claimsieve.functions.text import pad_patient_id
from claimsieve.operators.messages import HEADER_FIELDS, pushdown_barrier
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.schemas import MONEY


def validate_submissions(submissions: DataFrame) -> DataFrame:
    """Set `reason` to `missing_value` if claim id, patient id or amount is null. Supports streaming."""
    has_missing_value = (
        F.isnull("claim_id") | F.isnull("patient_id") | F.isnull("amount")
    )
    return submissions.withColumn("reason", F.when(has_missing_value, "missing_value"))


def convert_amounts(claims: DataFrame) -> DataFrame:
    """Convert a floating-point `amount` to a decimal `exact_amount`, setting `reason` on failure."""
    amount = F.col("amount")
    is_money_type = claims.schema["amount"].dataType == MONEY
    reason = (
        F.when(amount.isNull(), "missing_amount")
        .when(F.isnan(amount), "not_a_number")
        .when(F.abs(amount) == float("inf"), "infinite")
        .when(F.col("exact_amount").isNull(), "too_large")
    )
    converted = claims.withColumn(
        "exact_amount", amount if is_money_type else money.from_float(amount)
    )
    return converted.withColumn("reason", reason)


def validate_for_append(
    validated: DataFrame, stored: DataFrame, lineage: DataFrame
) -> DataFrame:
    """Fill in the rejection `reason` for id conflicts; it stays null for accepted submissions.

    `validated` is a materialized table of distinct, validated submissions. The first complete one
    for a new claim id is accepted. `lineage` maps each previously loaded `id` to its source
    `submission_id`; that submission still counts as accepted, so reruns are idempotent.
    """
    existing = stored.select("id", F.struct("patient_id", "amount", "created_at"))
    submitted_values = F.struct(
        "patient_id", "amount", F.col("sent_at").alias("created_at")
    )
    is_replay = F.col("origin").eqNullSafe(F.col("winner")) & (
        F.col("held") == F.col("offered")
    )
    first_submissions = (
        validated.filter(F.col("reason").isNull())
        .groupBy("claim_id")
        .agg(
            F.min("submission_id").alias("winner"),
            F.min_by(submitted_values, "submission_id").alias("offered"),
        )
        .join(existing.toDF("claim_id", "held"), "claim_id", "left")
        .join(lineage.toDF("claim_id", "origin"), "claim_id", "left")
        .select(
            "claim_id", "winner", (F.isnotnull("held") & ~is_replay).alias("is_taken")
        )
    )
    conflict = F.when(F.col("is_taken"), "id_exists").when(
        F.col("submission_id") != F.col("winner"), "id_repeated"
    )
    joined = salted_join(validated, first_submissions, ["claim_id"], "left")
    return joined.withColumn("reason", F.coalesce("reason", conflict)).select(
        *validated.columns
    )


def to_claims(submissions: DataFrame) -> DataFrame:
    """Map submissions to the claims schema, using `sent_at` as `created_at`."""
    return submissions.select(
        F.col("claim_id").alias("id"),
        "patient_id",
        "amount",
        F.col("sent_at").alias("created_at"),
    )


def get_latest_versions(submissions: DataFrame) -> DataFrame:
    """Return the latest valid version of each claim, with its earliest `sent_at` as `created_at`."""

    def get_latest(name: str) -> Column:
        return F.max_by(name, F.struct("sent_at", "submission_id")).alias(name)

    valid = validate_submissions(submissions).filter(F.col("reason").isNull())
    return to_claims(
        valid.groupBy("claim_id").agg(
            get_latest("patient_id"),
            get_latest("amount"),
            F.min("sent_at").alias("sent_at"),
        )
    )


def detect_claim_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the claims `versions` would insert or update, with any `old` patient id and amount.

    An updated claim keeps its `created_at`.
    """
    values = F.struct("patient_id", "amount")
    existing = (
        _filter_by_ids(stored, versions)
        .select("id", values, "created_at")
        .toDF("id", "old", "since")
    )
    is_new = F.col("old").isNull()
    return (
        versions.join(existing, "id", "left")
        .filter(~values.eqNullSafe(F.col("old")))
        .select(
            "id",
            "patient_id",
            "amount",
            F.when(is_new, F.col("created_at"))
            .otherwise(F.col("since"))
            .alias("created_at"),
            "old",
        )
    )


def with_upsert_outcome(claims: DataFrame, originals: DataFrame) -> DataFrame:
    """Add an `outcome` column: `inserted`, `updated` or `unchanged`.

    `originals` holds the pre-upsert values of changed claims, and nulls for new claims.
    """
    values = F.struct("patient_id", "amount")
    outcome = (
        F.when(F.isnull("original") | (F.col("original") == values), "unchanged")
        .when(F.isnull("original.amount"), "inserted")
        .otherwise("updated")
    )
    joined = claims.join(originals.select("id", values.alias("original")), "id", "left")
    return joined.select(*claims.columns, outcome.alias("outcome"))


def render_messages(orders: DataFrame, templates: DataFrame) -> DataFrame:
    """Add each order's `patient_key` and rendered message `raw`, setting `reason` on failure."""
    reason = (
        F.when(F.col("patient_id").isNull(), "no_patient")
        .when(F.col("drug_name").isNull() | (F.col("drug_name") == ""), "no_drug")
        .when(F.col("template_text").isNull(), "unknown_template")
    )
    patient_key = pad_patient_id("patient_id")
    raw = F.when(
        reason.isNull(), hl7.fill_template("template_text", patient_key, "drug_name")
    )
    return lookup_join(orders, templates, ["template_id"]).select(
        *orders.columns,
        patient_key.alias("patient_key"),
        raw.alias("raw"),
        reason.alias("reason")
    )


def find_round_trip_failures(rendered: DataFrame) -> DataFrame:
    """Return rendered orders whose parsed message has a missing or mismatched patient or drug."""
    parsed_fields = pushdown_barrier(
        hl7.value("raw", HEADER_FIELDS["patient_id"]).alias("read_patient"),
        hl7.extract_first_drug("raw").alias("read_drug"),
    )
    failure_reason = (
        F.when(~F.col("read_patient").eqNullSafe(F.col("patient_key")), "other_patient")
        .when(F.col("read_drug").isNull(), "no_drug")
        .when(F.col("read_drug") != F.col("drug_name"), "other_drug")
    )
    return (
        rendered.filter(F.col("reason").isNull())
        .select("order_id", "template_id", "patient_key", "drug_name", parsed_fields)
        .withColumn("problem", failure_reason)
        .filter(F.col("problem").isNotNull())
    )


def to_topic_records(rendered: DataFrame, topic: str) -> DataFrame:
    """Convert rendered messages to topic records, keyed by patient to preserve per-patient order."""
    return rendered.filter(F.col("reason").isNull()).select(
        "order_id",
        F.lit(topic).alias("topic"),
        F.col("patient_key").cast("binary").alias("msg_key"),
        F.col("raw").cast("binary").alias("msg_value"),
    )


def orders_to_claims(orders: DataFrame) -> DataFrame:
    """Convert each order that has a patient id and an amount to a claim."""
    return orders.dropna(subset=["patient_id", "amount"]).select(
        F.col("order_id").alias("id"),
        "patient_id",
        "amount",
        F.col("ordered_at").alias("created_at"),
    )


def _filter_by_ids(stored: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the stored claims whose id is in `ids`.

    A semi join lets Spark broadcast a small id set; an outer join would always shuffle the whole store.
    """
    return stored.join(ids, "id", "left_semi")
