"""Audit sampling and accuracy evaluation for the expensive-claim rule."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.times import utc_month
from claimsieve.operators.outliers import SWEEP_FACTORS, mark_suspicious, sweep_levels
from claimsieve.operators.skew import top_k


def sample_for_audit(
    claims: DataFrame, k: float = 1.0, size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample up to `size` flagged and `size` unflagged claims per month, with a sampling `weight`.

    Sampling uses a hash of the id and `seed`, so it is deterministic regardless of row order.
    """
    stratum = F.struct(utc_month("created_at").alias("claim_month"), "above_bound")
    strata = mark_suspicious(claims, k).select("id", "amount", stratum.alias("stratum"))
    sampled = top_k(strata, ["stratum"], [F.xxhash64("id", F.lit(seed)), "id"], size)
    weight = F.col("count") / F.least("count", F.lit(size))
    with_counts = sampled.join(strata.groupBy("stratum").count(), "stratum")
    return with_counts.select("id", "amount", "stratum.*", weight.alias("weight"))


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null `is_fraud` verdict and its `reviewed_at` for each claim `id`."""
    decided = reviews.filter(F.col("is_fraud").isNotNull())
    latest_cols = [
        F.max_by(name, "review_id").alias(name) for name in ("is_fraud", "reviewed_at")
    ]
    return decided.groupBy(F.col("claim_id").alias("id")).agg(*latest_cols)


def evaluate_rule_accuracy(
    claims: DataFrame, reviews: DataFrame, factors: Sequence[Decimal] = SWEEP_FACTORS
) -> DataFrame:
    """Compute the rule's precision and recall against audit verdicts for each factor `k`.

    The metrics cover audited claims only. Audits are biased towards large claims, so recall over
    all claims is likely to be lower.
    """
    is_flagged = F.col("amount") > F.col("cutoff")
    is_fraud = F.col("is_fraud")
    true_positives = F.col("frauds_caught")
    metrics = {
        "flag_precision": F.try_divide(
            true_positives, true_positives + F.col("false_alarms")
        ),
        "flag_recall": F.try_divide(
            true_positives, true_positives + F.col("frauds_missed")
        ),
    }
    return (
        claims.join(get_latest_verdicts(reviews), "id")
        .select("amount", "is_fraud", sweep_levels(claims, factors))
        .select("amount", "is_fraud", F.inline_outer("levels"))
        .groupBy("k", "bound")
        .agg(
            F.count_if(is_flagged & is_fraud).alias("frauds_caught"),
            F.count_if(~is_flagged & is_fraud).alias("frauds_missed"),
            F.count_if(is_flagged & ~is_fraud).alias("false_alarms"),
        )
        .withColumns(metrics)
    )
