"""Distribution of claim amounts: quantiles and robust outlier thresholds."""

import math
from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions import money
from claimsieve.functions.times import format_month, utc_month
from claimsieve.operators.skew import merge_bucket
from claimsieve.session import materialize

QUANTILES = (0.5, 0.9, 0.99, 0.999)

# The largest KLL sketch that Spark supports; its rank error is about 0.00005.
_SKETCH_SIZE = 65_535
_HISTOGRAM_BINS = 4096
_CLIPPING_STEPS = pa.schema(
    {
        "round_no": pa.int32(),
        "claim_count": pa.int64(),
        "mean_amount": pa.float64(),
        "bound": pa.float64(),
        "removed_count": pa.int64(),
    }
)


def estimate_amount_quantiles(
    claims: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles per month and overall (`all`) in one scan, using mergeable sketches."""
    sketch = F.kll_sketch_agg_double(F.col("amount").cast("double"), _SKETCH_SIZE)
    periods = F.array_compact(F.array(format_month("month"), F.lit("all")))
    ranks = F.lit(list(quantiles))
    estimates = F.kll_sketch_get_quantile_double("sketch", ranks)
    pairs = F.arrays_zip(
        ranks.cast("array<decimal(4,3)>").alias("p"), estimates.alias("estimate")
    )
    return (
        claims.select(
            "amount",
            utc_month("created_at").alias("month"),
            merge_bucket().alias("lane"),
        )
        .groupBy("month", "lane")
        .agg(F.count("amount").alias("claim_count"), sketch.alias("sketch"))
        .withColumn("claim_period", F.explode(periods))
        .groupBy("claim_period")
        .agg(
            F.sum("claim_count").alias("claim_count"),
            F.kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
        )
        .select("claim_period", "claim_count", F.inline(pairs))
        .select("claim_period", "p", "claim_count", "estimate")
    )


def compute_exact_median(frequencies: DataFrame, value: Column) -> Decimal | None:
    """Return the lower median of an amount, weighting each row by its `count` of claims.

    To avoid a global sort, each pass builds a histogram with a fixed number of bins and narrows
    the search to the bin containing the median, until that bin holds a single distinct amount.
    """
    values = frequencies.select(value.alias("value"), "count")
    value = F.col("value")
    range_aggs = [F.min(value), F.max(value), F.sum("count")]
    low, high, count = values.agg(*range_aggs).first()
    rank = ((count or 0) + 1) // 2
    while low != high:
        offset = money.exact_subtract(value, money.amount_literal(low)).cast("double")
        in_range = values.filter(
            value.between(money.amount_literal(low), money.amount_literal(high))
        )
        bins = in_range.groupBy(
            F.floor(offset / float(high - low) * _HISTOGRAM_BINS)
        ).agg(*range_aggs)
        for _, low, high, count in sorted(bins.collect()):
            if rank <= count:
                break
            rank -= count
    return low


def find_mad_outliers(claims: DataFrame, k: int = 5) -> DataFrame:
    """Return claims strictly above the median plus `k` median absolute deviations, computed exactly."""
    amount = F.col("amount")
    frequencies = materialize(
        claims.groupBy("amount").agg(F.count(amount).alias("count"))
    )
    median = compute_exact_median(frequencies, amount)
    abs_deviation = F.abs(money.exact_subtract(amount, money.amount_literal(median)))
    mad = compute_exact_median(frequencies, abs_deviation)
    threshold = None if median is None else money.EXACT_CONTEXT.fma(mad, k, median)
    return claims.filter(amount > money.amount_literal(threshold)).select(
        "id",
        "patient_id",
        "amount",
        money.amount_literal(median).alias("median_amount"),
        money.amount_literal(mad).alias("deviation"),
    )


def compute_clipped_bounds(claims: DataFrame, k: float = 3.0) -> DataFrame:
    """Sigma-clip the upper tail until no claim is removed, returning one row per iteration.

    The claims are scanned once into a frequency table of amounts, which each iteration aggregates.
    """
    amount, count = F.col("amount"), F.col("count")
    frequencies = materialize(
        claims.groupBy("amount").agg(
            F.count(amount).alias("count"), F.sum(amount).alias("sum")
        )
    )
    # For numerical stability, subtract the minimum amount, which is never clipped, before squaring.
    min_amount = money.amount_literal(frequencies.agg(F.min(amount)).first()[0])
    shifted = money.exact_subtract(amount, min_amount).cast("double")
    sum_aggs = [
        F.sum(count),
        F.sum("sum"),
        F.sum(count * shifted),
        F.sum(count * shifted * shifted),
    ]

    steps = []
    totals = frequencies.agg(*sum_aggs).first()
    while totals[0] and (not steps or steps[-1]["removed_count"]):
        claim_count, amount_sum, shifted_sum, sum_squares = totals
        mean = float(amount_sum / claim_count)
        margin = k * math.sqrt(
            max(sum_squares / claim_count - (shifted_sum / claim_count) ** 2, 0.0)
        )
        cutoff = Decimal(mean + margin + (abs(mean) + margin) * money.FLOAT_TOLERANCE)
        totals = (
            frequencies.filter(amount <= money.amount_literal(cutoff))
            .agg(*sum_aggs)
            .first()
        )
        step = len(steps) + 1, claim_count, mean, mean + margin, claim_count - totals[0]
        steps.append(dict(zip(_CLIPPING_STEPS.names, step)))
    return claims.sparkSession.createDataFrame(
        pa.Table.from_pylist(steps, _CLIPPING_STEPS)
    )
