"""Outlier detection on claim amounts, and the audit reports built on it.

A claim is suspicious if its amount is strictly above the bound: the mean of all amounts plus
`k` population standard deviations. The bound enters each plan as a scalar subquery, so applying
the rule takes two scans and shuffles no claims.
"""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import money
from claimsieve.functions.times import utc_day_start, utc_month
from claimsieve.operators.ordered import total, with_global_row_number
from claimsieve.operators.skew import top_k

SWEEP_FACTORS = tuple(map(Decimal, ("0.5", "1.0", "1.5", "2.0", "3.0", "4.0", "6.0")))


def claim_stats(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """Return a single row with `claim_count`, `mean_amount`, `sd_amount` and `bound`."""
    stats = claims.agg(*money.moment_aggregates())
    return stats.select(
        "claim_count", "mean_amount", "sd_amount", money.bound(k).alias("bound")
    )


def compute_claim_threshold(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """Return a single row with the outlier `threshold`, which is null if there are no claims."""
    return claims.agg(*money.moment_aggregates()).select(
        money.outlier_threshold(k).alias("threshold")
    )


def mark_suspicious(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """Add the `above_bound` flag to every claim."""
    return claims.withColumn(
        "above_bound", F.col("amount") > compute_claim_threshold(claims, k).scalar()
    )


def report_columns() -> list[Column]:
    """Return `amt` and `flagged`, the string columns that display a suspicious amount in reports."""
    return [money.format_amount("amount").alias("amt"), F.lit("true").alias("flagged")]


def suspicious_claims(
    claims: DataFrame, k: float = 1.0, single_file: bool = False
) -> DataFrame:
    """Return suspicious claims by descending amount: `id`, `patient_id`, `amt`, `flagged`.

    With `single_file` the claims are still scanned in parallel, but one task sorts all output rows.
    Use it only for reports intended for manual review.
    """
    flagged = mark_suspicious(claims, k).filter("above_bound")
    order = F.desc("amount"), "id"
    if single_file:
        sorted_claims = flagged.repartition(1).sortWithinPartitions(*order)
    else:
        # A global sort samples its input first. This small shuffle avoids a third scan for that.
        sorted_claims = flagged.repartition("id").orderBy(*order)
    return sorted_claims.select("id", "patient_id", *report_columns())


def summarize_suspicious_patients(claims: DataFrame, k: float = 1.0) -> DataFrame:
    """Return a claim summary for each patient with at least one suspicious claim."""
    is_flagged = F.col("above_bound")
    sort_key = F.when(is_flagged, F.struct(-F.col("amount"), "id"))
    patients = (
        mark_suspicious(claims, k)
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.count_if(is_flagged).alias("flagged_count"),
            F.sum(F.when(is_flagged, F.col("amount"))).alias("flagged_amount"),
            (F.count_if(is_flagged) / F.count("*")).alias("flagged_share"),
            F.min_by("id", sort_key).alias("largest_claim_id"),
        )
    )
    return patients.filter(F.col("flagged_count") > 0)


def sweep_levels(claims: DataFrame, factors: Sequence[Decimal]) -> Column:
    """Build the scalar subquery `levels`: an array with `k`, `bound` and `cutoff` per factor."""

    def build_level(k: Column) -> Column:
        thresholds = money.bound(k).alias("bound"), money.outlier_threshold(k).alias(
            "cutoff"
        )
        return F.struct(k.alias("k"), *thresholds)

    stats = claims.agg(*money.moment_aggregates())
    return (
        stats.select(F.transform(F.lit(list(factors)), build_level))
        .scalar()
        .alias("levels")
    )


def sweep_thresholds(
    claims: DataFrame, factors: Sequence[Decimal] = SWEEP_FACTORS
) -> DataFrame:
    """For each factor `k`, return the bound and the flagged claim count, patient count and amount."""
    levels = sweep_levels(claims, factors)
    all_levels = (
        claims.sparkSession.range(1).select(levels).select(F.inline_outer("levels"))
    )
    flagged = (
        claims.select("patient_id", "amount", levels)
        .select("patient_id", "amount", F.inline_outer("levels"))
        .filter(F.col("amount") > F.col("cutoff"))
    )
    return (
        flagged.unionByName(all_levels, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            F.max("bound").alias("bound"),
            F.count("amount").alias("flagged_claims"),
            F.count_distinct("patient_id").alias("flagged_patients"),
            money.sum_amounts("amount").alias("flagged_amount"),
        )
    )


def find_report_changes(
    claims: DataFrame, previous_day: date, k: float = 1.0
) -> DataFrame:
    """Return claims flagged either as of the start of `previous_day` or now, but not both."""

    def compute_thresholds(report_claims: DataFrame) -> Column:
        thresholds = F.struct(
            money.bound(k).alias("bound"), money.outlier_threshold(k).alias("cutoff")
        )
        return report_claims.agg(*money.moment_aggregates()).select(thresholds).scalar()

    existed_before = F.col("created_at").isNull() | (
        F.col("created_at") < utc_day_start(previous_day)
    )
    flagged_before = existed_before & (F.col("amount") > F.col("old.cutoff"))
    flagged_now = F.col("amount") > F.col("new.cutoff")
    change_kind = (
        F.when(~existed_before, "new_claim")
        .when(flagged_now, "now_flagged")
        .otherwise("withdrawn")
    )
    return (
        claims.withColumns(
            {
                "old": compute_thresholds(claims.filter(existed_before)),
                "new": compute_thresholds(claims),
            }
        )
        .filter(flagged_before != flagged_now)
        .select(
            "id",
            "patient_id",
            "amount",
            F.col("old.bound").alias("old_bound"),
            F.col("new.bound").alias("new_bound"),
            change_kind.alias("change_kind"),
        )
    )


def rank_claims_by_amount(claims: DataFrame) -> DataFrame:
    """Rank claims by descending amount, adding `place` and the cumulative `running_amount`."""
    amount = F.col("amount")
    ranked = with_global_row_number(
        claims.select("id", "patient_id", "amount"),
        [-amount, F.col("id")],
        above=total(amount, money.exact_add),
    )
    running_amount = F.coalesce(money.exact_add(F.col("above"), amount), amount)
    return ranked.withColumn("running_amount", running_amount).drop("above")


def get_top_claims_by_month(
    claims: DataFrame, k: float = 1.0, top_n: int = 20
) -> DataFrame:
    """Return the `top_n` largest claims per month. Undated claims form their own group."""
    monthly = mark_suspicious(claims, k).withColumn(
        "claim_month", utc_month("created_at")
    )
    top_claims = top_k(monthly, ["claim_month"], [F.desc("amount"), "id"], top_n)
    return top_claims.select(
        "id", "claim_month", "place", "patient_id", "amount", "above_bound"
    )
