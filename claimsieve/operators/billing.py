"""Match claims to prescriptions and reconcile the claim and message feeds.

Claims identify a patient by an integer and messages by its zero-padded string, the *patient key*.
The feeds are unioned and then aggregated or scanned, to avoid join skew on high-volume patients.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import money, times
from claimsieve.functions.text import pad_patient_id
from claimsieve.functions.times import DAY, HOUR
from claimsieve.operators.baselines import outliers_within
from claimsieve.operators.duplicates import duplicate_rx, with_partner
from claimsieve.operators.messages import validate_messages, parse_patient_messages
from claimsieve.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    with_global_row_number,
)
from claimsieve.operators.outliers import compute_claim_threshold, mark_suspicious
from claimsieve.session import materialize


def with_previous_bill(claims: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Add `previous_id` and `gap_micros` to claims repeating a positive amount within `window`."""
    timeline = OrderedGroups.balanced(
        claims, ["patient_id", "amount"], ["created_at", "id"]
    )
    gap = times.micros_between("previous.created_at", "created_at")
    is_double_billed = (F.col("amount") > 0) & (gap < times.micros(window))
    return timeline.earlier(
        previous=max_aggregate(F.struct("created_at", "id"))
    ).rows.select(
        *claims.columns,
        F.when(is_double_billed, F.col("previous.id")).alias("previous_id"),
        F.when(is_double_billed, gap).alias("gap_micros"),
    )


def find_double_billed_claims(claims: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Return claims that bill a patient the same positive amount again in less than `window`."""
    eligible = claims.filter((F.col("amount") > 0) & F.col("created_at").isNotNull())
    double_billed = with_previous_bill(eligible, window).filter(
        F.col("previous_id").isNotNull()
    )
    return double_billed.select(
        "id", "previous_id", "patient_id", "amount", "gap_micros"
    )


def with_matched_prescription(
    claims: DataFrame, prescriptions: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Add `match`: the patient's latest prescription in the `window` up to the claim, or null.

    `match` is a struct of the prescription columns. Timestamp ties resolve to the first
    prescription in the last message. This is an as-of join, implemented by unioning both tables
    into one timeline per patient and forward-filling the latest prescription.
    """
    rx_cols = [name for name in prescriptions.columns if name != "patient_id"]
    candidate = F.struct(
        "ts", "message_id", -F.col("rxe_no"), F.struct(*rx_cols).alias("rx")
    )
    timeline = _build_patient_timeline(claims, prescriptions, candidate)
    in_window = times.micros_between("_latest.ts", "created_at") < times.micros(window)
    return (
        timeline.earlier(_latest=max_aggregate(F.col("_prescription")))
        .rows.filter("_is_claim")
        .select(*claims.columns, F.when(in_window, F.col("_latest.rx")).alias("match"))
    )


def find_unbilled_prescriptions(
    claims: DataFrame, prescriptions: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Return prescriptions with no subsequent claim for the same patient within `window`."""
    dated_claims = claims.select("id", "patient_id", "created_at").dropna(
        subset="created_at"
    )
    timeline = _build_patient_timeline(
        dated_claims, prescriptions, F.struct(*prescriptions.columns)
    )
    is_billed = times.micros_between("created_at", "_next_claim") < times.micros(window)
    return (
        timeline.later(
            _next_claim=min_aggregate(F.when(F.col("_is_claim"), F.col("created_at")))
        )
        .rows.filter(~F.col("_is_claim") & ~F.coalesce(is_billed, F.lit(False)))
        .select("_prescription.*")
    )


def compute_doctor_flag_rates(
    claims: DataFrame,
    prescriptions: DataFrame,
    k: float = 1.0,
    window: timedelta = HOUR,
) -> DataFrame:
    """Count the total and flagged claims matched to each doctor's prescriptions.

    `expected_flagged` is the count predicted by the flag rate across all doctors. `z_score` is the
    excess over it in binomial standard deviations, which keeps small practices from ranking
    highest by chance.
    """
    matched = with_matched_prescription(claims, prescriptions, window).filter(
        F.isnotnull("match.doctor_id")
    )
    is_flagged = F.col("amount") > compute_claim_threshold(claims, k).scalar()
    doctor_stats = materialize(
        matched.select(
            "match.doctor_id", F.when(is_flagged, F.col("amount")).alias("flagged")
        )
        .groupBy("doctor_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count("flagged").alias("flagged_count"),
            money.sum_amounts("flagged").alias("flagged_amount"),
        )
    )
    base_rate = doctor_stats.agg(F.sum("flagged_count") / F.sum("claim_count")).scalar()
    expected = F.col("claim_count") * base_rate
    z_score = F.try_divide(
        F.col("flagged_count") - expected, F.sqrt(expected * (1 - base_rate))
    )
    return doctor_stats.withColumns({"expected_flagged": expected, "z_score": z_score})


def find_drug_group_outliers(
    claims: DataFrame, resolved: DataFrame, k: float = 1.0, window: timedelta = HOUR
) -> DataFrame:
    """Return claims above the outlier threshold for their drug group."""
    matched = with_matched_prescription(claims, resolved, window).filter(
        F.col("match").isNotNull()
    )
    claim_amounts = materialize(
        matched.select("id", "patient_id", "match.grp", "amount")
    )
    return outliers_within(claim_amounts, "grp", k).withColumnRenamed(
        "claim_count", "group_claims"
    )


def mark_duplicates(resolved: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Add `is_duplicate` to prescriptions and materialize them for matching to claims."""
    marked = with_partner(resolved, window).withColumn(
        "is_duplicate", F.isnotnull("partner")
    )
    return materialize(marked.drop("partner"))


def compute_duplicate_cost(
    claims: DataFrame, resolved: DataFrame, window: timedelta = HOUR
) -> DataFrame:
    """Aggregate duplicate prescriptions, their claims and the billed amount per drug group."""
    marked = mark_duplicates(resolved, window).drop("rxe_drug")
    duplicates = marked.filter("is_duplicate").select("grp", "is_duplicate")
    matched = with_matched_prescription(claims, marked, window).filter(
        "match.is_duplicate"
    )
    return (
        duplicates.unionByName(
            matched.select("match.grp", "amount"), allowMissingColumns=True
        )
        .groupBy("grp")
        .agg(
            F.count("is_duplicate").alias("duplicate_count"),
            F.count("amount").alias("billed_claims"),
            money.sum_amounts("amount").alias("billed_amount"),
        )
    )


def build_patient_crosswalk(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Return each patient key with its claim and message counts and the feeds it appears in."""
    claim_counts = claims.groupBy("patient_id").agg(F.count("*").alias("claim_count"))
    message_counts = parse_patient_messages(records).groupBy("patient_id").count()
    seen_in = (
        F.when(F.col("claim_count") == 0, "messages")
        .when(F.col("message_count") == 0, "claims")
        .otherwise("both")
    )
    return (
        claim_counts.withColumn("patient_key", pad_patient_id("patient_id"))
        .join(
            message_counts.toDF("patient_key", "message_count"), "patient_key", "full"
        )
        .fillna(0, ["claim_count", "message_count"])
        .withColumn("seen_in", seen_in)
    )


def reconcile_feeds(claims: DataFrame, records: DataFrame) -> DataFrame:
    """Return the patients and days for which claim and pharmacy message counts differ.

    Byte-identical messages are deduplicated and counted on the day they were first sent.
    """
    claim_events = claims.filter(F.col("created_at").isNotNull()).select(
        pad_patient_id("patient_id").alias("patient_key"),
        times.utc_day("created_at").alias("feed_day"),
        "amount",
    )
    message_events = (
        validate_messages(records)
        .filter(F.col("reason").isNull())
        .groupBy(
            F.col("patient_id").alias("patient_key"), F.unhex(F.sha2("msg_value", 256))
        )
        .agg(times.utc_day(F.min("ts")).alias("feed_day"))
        .select("patient_key", "feed_day", F.lit(True).alias("is_message"))
    )
    return (
        claim_events.unionByName(message_events, allowMissingColumns=True)
        .groupBy("patient_key", "feed_day")
        .agg(
            F.count("amount").alias("claim_count"),
            F.count("is_message").alias("message_count"),
            money.sum_amounts("amount").alias("claim_amount"),
        )
        .filter(F.col("claim_count") != F.col("message_count"))
    )


def build_case_list(
    claims: DataFrame, resolved: DataFrame, k: float = 1.0
) -> DataFrame:
    """Return patients flagged by either fraud rule, ranked by investigation priority (`place`)."""
    flagged = mark_suspicious(claims, k).filter("above_bound")
    findings = flagged.select(
        pad_patient_id("patient_id").alias("patient_id"), "amount"
    )
    rules_hit = F.signum("flagged_claims") + F.signum("duplicate_groups")
    cases = materialize(
        findings.unionByName(duplicate_rx(resolved), allowMissingColumns=True)
        .groupBy(F.col("patient_id").alias("patient_key"))
        .agg(
            F.count("amount").alias("flagged_claims"),
            money.sum_amounts("amount").alias("flagged_amount"),
            F.count("grp").alias("duplicate_groups"),
        )
        .withColumn("rules_hit", rules_hit.cast("int"))
    )
    priority_order = [
        -F.col(name) for name in ("rules_hit", "flagged_amount", "duplicate_groups")
    ]
    return with_global_row_number(cases, [*priority_order, F.col("patient_key")])


def _build_patient_timeline(
    claims: DataFrame, prescriptions: DataFrame, payload: Column
) -> OrderedGroups:
    """Union both feeds, grouped by patient and ordered by `created_at`, prescriptions first on ties.

    Prescription rows hold `payload` in `_prescription`; claim rows have `_is_claim` set to true.
    """
    rx_events = prescriptions.select(
        F.col("patient_id").alias("_patient"),
        F.col("ts").alias("created_at"),
        F.col("message_id").alias("id"),
        F.lit(False).alias("_is_claim"),
        payload.alias("_prescription"),
    )
    claim_events = claims.withColumns(
        {"_patient": pad_patient_id("patient_id"), "_is_claim": F.lit(True)}
    )
    events = claim_events.unionByName(rx_events, allowMissingColumns=True)
    return OrderedGroups.balanced(
        events, ["_patient"], ["created_at", "_is_claim", "id"]
    )
