"""Generate and detect messages that differ only in their drug names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import hl7
from claimsieve.operators.messages import (
    pushdown_barrier,
    explode_drugs,
    parse_patient_messages,
)
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.operators.synonyms import get_alternative_names, resolve_synonyms
from claimsieve.session import materialize


def substitute_drug(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace each message's first drug with its lexicographically smallest synonym.

    `outcome` is `rewritten`, or `unlisted_drug` or `no_alternative` if there is no `new_text`.
    """
    outcome = F.when(F.size("alternatives") > 0, "rewritten").otherwise(
        "no_alternative"
    )
    substitutions = get_alternative_names(dictionary).select(
        F.col("drug_name").alias("old_drug"),
        F.get("alternatives", 0).alias("new_drug"),
        outcome.alias("outcome"),
    )
    old_drug = pushdown_barrier(hl7.extract_first_drug("text").alias("old_drug"))
    messages = parse_patient_messages(records).select("message_id", "text", old_drug)
    new_text = F.replace(
        hl7.to_wire_format(hl7.extract_body("text")), "old_drug", "new_drug"
    )
    return lookup_join(
        messages.filter(F.isnotnull("old_drug")), substitutions, ["old_drug"]
    ).select(
        "message_id",
        "old_drug",
        "new_drug",
        new_text.alias("new_text"),
        F.coalesce("outcome", F.lit("unlisted_drug")).alias("outcome"),
    )


def find_renamed_copies(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find messages that duplicate an earlier one except for their drug names.

    Each message is reduced to a SHA-256 fingerprint (`likeness`) of its drug groups and its text
    without the drugs, so only digests are shuffled and a message is compared only with its original.
    """
    digest = F.sha2(hl7.remove_drugs(hl7.extract_body("text")), 256)
    # Hash before exploding so that the digest is computed once per message.
    drugs = explode_drugs(parse_patient_messages(records).withColumn("digest", digest))
    orders = F.sort_array(F.collect_list(F.struct("rxe_no", "grp", "rxe_drug")))
    fingerprint_json = F.to_json(F.struct("digest", "orders.rxe_no", "orders.grp"))
    messages = materialize(
        resolve_synonyms(drugs, dictionary)
        .groupBy("message_id", "ts", "patient_id", "digest")
        .agg(orders.alias("orders"))
        .select(
            "message_id",
            "ts",
            "patient_id",
            F.col("orders.rxe_drug").alias("copy_drugs"),
            F.unhex(F.sha2(fingerprint_json, 256)).alias("likeness"),
        )
    )
    originals = (
        messages.groupBy("likeness")
        .agg(
            F.min(F.struct("ts", "message_id", "copy_drugs")).alias("first"),
            (F.min("copy_drugs") != F.max("copy_drugs")).alias("was_renamed"),
        )
        .filter("was_renamed")
        .select(
            "likeness",
            F.col("first.message_id").alias("original_message_id"),
            F.col("first.copy_drugs").alias("original_drugs"),
        )
    )
    return (
        salted_join(messages, originals, ["likeness"])
        .filter(F.col("copy_drugs") != F.col("original_drugs"))
        .select(
            "message_id",
            "original_message_id",
            "patient_id",
            "original_drugs",
            "copy_drugs",
        )
    )
