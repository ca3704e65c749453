"""Prescriber analysis: duplicate rates, doctor shopping, fraud rings and allergy conflicts."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.functions import hl7, times
from claimsieve.functions.times import HOUR
from claimsieve.operators.components import connected_components
from claimsieve.operators.duplicates import (
    CASE_KEY,
    find_involved_prescriptions,
    with_partner,
)
from claimsieve.operators.messages import explode_segments, parse_patient_messages
from claimsieve.operators.ordered import OrderedGroups, total
from claimsieve.operators.skew import salted_join
from claimsieve.operators.synonyms import resolve_synonyms
from claimsieve.session import materialize


def compute_doctor_duplicate_rates(
    prescriptions: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Compute how often each doctor repeats a drug prescribed under another name within `window`."""
    is_duplicate = F.isnotnull("partner")
    return (
        with_partner(prescriptions, window)
        .filter(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("rx_count"),
            F.count_if(is_duplicate).alias("duplicate_count"),
            F.count_distinct(F.when(is_duplicate, F.col("patient_id"))).alias(
                "duplicate_patients"
            ),
        )
        .withColumn("duplicate_rate", F.col("duplicate_count") / F.col("rx_count"))
    )


def find_multi_doctor_patients(
    prescriptions: DataFrame, span: timedelta = timedelta(days=30)
) -> DataFrame:
    """Find patients who get one drug group from several doctors within `span`, with the peak count.

    A doctor is active from each prescription until `span` later. Those intervals are merged per
    doctor, and a running sum over their starts and ends gives the number of doctors at any time.
    """
    doctor_key = [*CASE_KEY, "doctor_id"]
    doctor_window = Window.partitionBy(*doctor_key).orderBy("period")
    overlaps_previous = F.col("start") < F.lag("end").over(doctor_window)
    overlaps_next = F.lead("start").over(doctor_window) < F.col("end")
    delta = F.when(F.col("event") == "start", 1).otherwise(-1)
    events = materialize(
        prescriptions.filter(F.col("doctor_id").isNotNull())
        .groupBy(*doctor_key, times.time_bucket("ts", span).alias("period"))
        .agg(
            F.min("ts").alias("start"),
            times.add_interval(F.max("ts"), span).alias("end"),
        )
        .select(
            *doctor_key,
            F.when(overlaps_previous, F.lit(None))
            .otherwise(F.col("start"))
            .alias("start"),
            F.when(overlaps_next, F.lit(None)).otherwise(F.col("end")).alias("end"),
        )
        .unpivot(doctor_key, ["start", "end"], "event", "ts")
        .filter(F.col("ts").isNotNull())
        .select(*doctor_key, "ts", delta.alias("change"))
    )
    # At equal timestamps, end events sort before start events.
    timeline = OrderedGroups.balanced(events, CASE_KEY, ["ts", "change", "doctor_id"])
    doctor_count = F.zeroifnull("before") + F.col("change")
    return (
        timeline.earlier(before=total(F.col("change")))
        .rows.filter(doctor_count > 1)
        .groupBy(*CASE_KEY)
        .agg(
            F.max(doctor_count).alias("peak_doctors"),
            F.min_by("ts", F.struct(-doctor_count, "ts")).alias("peak_ts"),
        )
    )


def find_duplicate_rings(
    prescriptions: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Find rings of patients and doctors linked by duplicate prescriptions, one row per member."""
    # The prefixes prevent id collisions and ensure that the smallest node of a ring is a doctor.
    edges = find_involved_prescriptions(prescriptions, window).select(
        F.concat(F.lit("doctor:"), "doctor_id").alias("doctor"),
        F.concat(F.lit("patient:"), "patient_id").alias("patient"),
    )
    member_kind = F.col("member_kind")
    members = connected_components(edges).select(
        F.split("node", ":", 2)[0].alias("member_kind"),
        F.split("node", ":", 2)[1].alias("member_id"),
        F.split("component", ":", 2)[1].alias("ring_id"),
    )
    ring_sizes = members.groupBy("ring_id").agg(
        F.count_if(member_kind == "doctor").alias("doctor_count"),
        F.count_if(member_kind == "patient").alias("patient_count"),
    )
    return salted_join(members, ring_sizes, ["ring_id"])


def find_allergy_conflicts(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find prescriptions of a drug already reported as the patient's allergen, under any synonym."""
    messages = parse_patient_messages(records).withColumn(
        "drugs", hl7.extract_drugs("text")
    )
    # Extract drugs and allergens in one pass. Drugs come first to preserve their `rxe_no`.
    names = F.concat("drugs", hl7.values("text", "AL1-3.2"))
    exploded = explode_segments(messages, "rxe_no", name=names).select(
        "message_id",
        "rxe_no",
        "ts",
        "patient_id",
        (F.col("rxe_no") > F.size("drugs")).alias("is_allergen"),
        "name",
    )
    mentions = materialize(
        resolve_synonyms(exploded.filter(F.isnotnull("name")), dictionary, "name")
    )
    allergies = (
        mentions.filter("is_allergen")
        .groupBy(*CASE_KEY)
        .agg(
            F.min_by("name", F.struct("ts", "name")).alias("allergen"),
            F.min("ts").alias("reported_ts"),
        )
    )
    prescriptions = mentions.filter(~F.col("is_allergen")).withColumnRenamed(
        "name", "rxe_drug"
    )
    return (
        salted_join(prescriptions, allergies, CASE_KEY)
        .filter(F.col("reported_ts") <= F.col("ts"))
        .select(
            "message_id", "rxe_no", "patient_id", "rxe_drug", "allergen", "reported_ts"
        )
    )
