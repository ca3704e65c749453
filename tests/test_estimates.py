"""Validate sketch estimates and samples against exact counts."""

import bisect
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsieve.catalog import JOBS
from claimsieve.operators import audits, distribution, drug_names
from claimsieve.statements import load_statement
from tests.comparison import collect_sorted_rows, run_sql
from tests.rows import timestamp_at, frame


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark, any_dir):
    amounts_by_period = defaultdict(list)
    for amount, ts in collect_sorted_rows(
        run_sql("SELECT amount, created_at FROM claims", any_dir)
    ):
        for period in ["all", f"{ts:%Y-%m}"] if ts else ["all"]:
            amounts_by_period[period].append(float(amount))
    estimates = collect_sorted_rows(JOBS["claim_amount_quantiles"](spark, any_dir))
    assert Counter(row[0] for row in estimates) == dict.fromkeys(amounts_by_period, 4)
    for period, p, count, estimate in estimates:
        amounts = amounts_by_period[period]
        tolerance = 0.0002 * count + 1
        min_rank = bisect.bisect_left(amounts, estimate) + 1
        max_rank = bisect.bisect(amounts, estimate)
        assert count == len(amounts)
        assert min_rank <= max_rank
        assert min_rank - tolerance <= p * count <= max_rank + tolerance


def test_quantiles_stay_accurate_when_input_exceeds_sketch_capacity(spark):
    num_rows = 2_000_000
    permuted_amount = F.pmod(F.col("id") * 1_234_567, F.lit(num_rows)).alias("amount")
    claims_df = spark.range(num_rows).select(
        permuted_amount, F.lit(timestamp_at()).alias("created_at")
    )
    for _, p, _, estimate in collect_sorted_rows(
        distribution.estimate_amount_quantiles(claims_df)
    ):
        assert abs(estimate - float(p) * num_rows) <= 0.0002 * num_rows


def test_distinct_patient_estimates_are_close_to_exact_counts(spark, any_dir):
    exact_counts = run_sql(
        f"""SELECT grp, rx_period, count(*), count(DISTINCT patient_id)
        FROM ({load_statement("resolved_prescriptions")}),
            unnest([strftime(make_timestamp(epoch_us(ts)), '%Y-%m'), 'all']) AS t(rx_period)
        GROUP BY ALL""",
        any_dir,
    )
    estimates = collect_sorted_rows(JOBS["distinct_patients_estimate"](spark, any_dir))
    for (*key, estimate), (*exact_key, exact_count) in zip(
        estimates, collect_sorted_rows(exact_counts), strict=True
    ):
        assert key == exact_key
        assert abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def test_high_cardinality_estimates_ignore_duplicates_and_row_order(spark):
    def estimate_patient_count(df):
        ts = F.timestamp_seconds(F.col("id") % 5 * 40 * 86_400).alias("ts")
        patient_id = F.col("id").cast("string").alias("patient_id")
        sketches_df = drug_names.build_patient_sketches(
            df.select(F.lit("g").alias("grp"), ts, patient_id)
        )
        return (
            drug_names.estimate_distinct_patients(sketches_df)
            .filter("rx_period = 'all'")
            .first()[-1]
        )

    patients_df = spark.range(200_000)
    assert estimate_patient_count(patients_df) == pytest.approx(200_000, rel=0.03)
    assert estimate_patient_count(patients_df) == estimate_patient_count(
        patients_df.union(patients_df).repartition(3)
    )


def test_audit_sample_is_stratified_and_weighted(spark, any_dir):
    flagged_rows = collect_sorted_rows(
        run_sql(load_statement("suspicious_claims_report"), any_dir), "id"
    )
    stratum_by_id = {
        claim_id: (ts and ts.date().replace(day=1), (claim_id,) in flagged_rows)
        for claim_id, ts in collect_sorted_rows(
            run_sql("SELECT id, created_at FROM claims", any_dir)
        )
    }
    stratum_sizes = Counter(stratum_by_id.values())
    sampled_rows = collect_sorted_rows(JOBS["claim_audit_sample"](spark, any_dir))
    sample_sizes = {stratum: min(size, 50) for stratum, size in stratum_sizes.items()}
    assert (
        Counter(
            stratum_by_id[claim_id] for claim_id in {row[0] for row in sampled_rows}
        )
        == sample_sizes
    )
    for claim_id, _, month, above_bound, weight in sampled_rows:
        assert stratum_by_id[claim_id] == (month, above_bound)
        assert (
            weight
            == stratum_sizes[month, above_bound] / sample_sizes[month, above_bound]
        )


def test_audit_sample_is_uniform_and_independent_of_row_order(spark):
    rows = [(n, 1, Decimal(42), timestamp_at()) for n in range(5000)]
    sample_size = 400
    forward_sample, reverse_sample = (
        collect_sorted_rows(
            audits.sample_for_audit(frame(spark, "claims", claims), size=sample_size),
            "id",
        )
        for claims in (rows, rows[::-1])
    )
    assert forward_sample == reverse_sample
    mean_position = (
        sum(claim_id + 0.5 for (claim_id,) in forward_sample) / sample_size / len(rows)
    )
    assert abs(mean_position - 0.5) <= 1.5 / math.sqrt(sample_size)
