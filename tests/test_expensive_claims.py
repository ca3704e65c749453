"""Tests for claim amount outlier detection, its reports and their rerun behavior."""

import itertools
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from claimsieve.operators import distribution, outliers
from claimsieve.plans import claims as jobs
from claimsieve.settings import Settings
from tests.comparison import (
    assert_matches_statement,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.rows import timestamp_at, make_claim_rows, frame, write_tables


def read_report_lines(output_dir):
    part_files = sorted((Path(output_dir) / "suspicious_claims").glob("part-*"))
    return [part_file.read_text().splitlines() for part_file in part_files]


@pytest.mark.parametrize(
    ("amounts", "flagged"),
    [
        ([42] * 511 + [1344], ["1,344.00"]),
        ([42] * 504 + [1344] * 8 + [None], ["1,344.00"] * 8),
        ([], []),
        ([42], []),
        (["0.1"] * 10, []),
        ([0, 2] * 5, []),
        (["0.1", "0.7"], []),
        ([-100, -100, -100, -1], ["-1.00"]),
    ],
    ids=[
        "rare",
        "with null",
        "none",
        "one",
        "equal",
        "on the bound",
        "two",
        "negative",
    ],
)
def test_flags_only_claims_strictly_above_threshold(spark, amounts, flagged):
    flagged_df = outliers.suspicious_claims(
        frame(spark, "claims", make_claim_rows(amounts))
    )
    assert collect_sorted_rows(flagged_df, "amt", "flagged") == [
        (text, "true") for text in flagged
    ]


def test_stats_use_shift_invariant_population_stddev(spark):
    for shift in (0, 10**12):
        claims_df = frame(
            spark, "claims", make_claim_rows([shift + 42] * 511 + [shift + 1344])
        )
        stats = outliers.claim_stats(claims_df, k=2).first()
        assert stats.mean_amount == pytest.approx(shift + 44.54296875, rel=1e-14)
        assert stats.sd_amount == pytest.approx(57.484595, abs=1e-4)
        assert stats.bound == pytest.approx(
            stats.mean_amount + 2 * stats.sd_amount, rel=1e-14
        )


@pytest.mark.parametrize(
    "shift", [0, 2**20, 2**13 + 10**12, 10**15, -(2**38), 2**60, 10**20 - 1]
)
def test_stddev_and_outliers_keep_cent_precision_under_large_shifts(spark, shift):
    amounts = [shift + Decimal(cents) / 100 for cents in (-2, -1, 0, 2)]
    claims_df = frame(spark, "claims", make_claim_rows(amounts)).repartition(3)
    stats = outliers.claim_stats(claims_df).first()
    assert stats.sd_amount == pytest.approx(2.1875**0.5 / 100, rel=1e-8)
    assert stats.mean_amount == pytest.approx(shift - 0.0025, rel=1e-15)
    assert collect_sorted_rows(outliers.suspicious_claims(claims_df), "id") == [(4,)]


def test_outlier_detection_accepts_double_amounts(spark):
    claims_df = frame(spark, "claims", make_claim_rows([42] * 9 + ["1344.5"]))
    flagged_df = outliers.suspicious_claims(
        claims_df.withColumn("amount", claims_df.amount.cast("double"))
    )
    assert collect_sorted_rows(flagged_df, "id", "amt") == [(10, "1,344.50")]


def test_outlier_detection_prunes_columns_and_avoids_joins(spark, sample_dir):
    plan = get_physical_plan(
        outliers.suspicious_claims(spark.read.parquet(f"{sample_dir}/claims.*"))
    )
    assert "ReadSchema: struct<amount:decimal(38,18)>" in plan
    assert (
        "ReadSchema: struct<id:bigint,patient_id:bigint,amount:decimal(38,18)>" in plan
    )
    assert "Join" not in plan
    assert (
        plan.index("rangepartitioning")
        < plan.index("hashpartitioning")
        < plan.index("Filter")
    )


def test_report_is_sorted_numerically_and_overwrites_previous_report(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path / "in", claims=make_claim_rows([1] * 50 + [999, 2517.5, 999, 1000])
    )
    settings = Settings(output_dir=str(tmp_path / "out"), single_file=True)
    header = "id,patient_id,amt,flagged"
    lines = ['52,1,"2,517.50",true', '54,1,"1,000.00",true']
    jobs.suspicious_claims_report(spark, data_dir, settings)
    assert read_report_lines(settings.output_dir) == [
        [header, *lines, "51,1,999.00,true", "53,1,999.00,true"]
    ]
    assert "Replacing" not in caplog.text

    jobs.suspicious_claims_report(
        spark, data_dir, Settings(k=4, output_dir=settings.output_dir)
    )
    assert read_report_lines(settings.output_dir) == [[header, lines[0]]]
    assert "Replacing the earlier report" in caplog.text


def test_report_is_globally_sorted_across_part_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data_dir = write_tables(tmp_path / "in", claims=make_claim_rows(range(1, 1001)))
    jobs.suspicious_claims_report(spark, data_dir, Settings(output_dir=str(tmp_path)))
    parts = read_report_lines(tmp_path)
    ids = [int(line.split(",")[0]) for part in parts for line in part[1:]]
    assert len(parts) > 1
    assert ids == list(range(1000, 789, -1))


def test_report_does_not_overwrite_unrelated_files(spark, odd_dir, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    settings = Settings(outputs={"suspicious_claims": str(tmp_path)})
    with pytest.raises(FileExistsError, match="notes.txt"):
        jobs.suspicious_claims_report(spark, odd_dir, settings)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_rerun_overwrites_or_clears_only_selected_days(spark, tmp_path):
    def make_daily_claims(max_amounts):
        days = [timestamp_at(days=0), timestamp_at(days=1), timestamp_at(days=2), None]
        rows = [
            (amount, day)
            for day, max_amount in zip(days, max_amounts)
            for amount in (1, 1, 1, max_amount)
        ]
        return [(n, 1, Decimal(amount), day) for n, (amount, day) in enumerate(rows)]

    output_dir = str(tmp_path / "out")
    initial_dir = write_tables(
        tmp_path / "before", claims=make_daily_claims([10, 20, 30, 40])
    )
    updated_dir = write_tables(
        tmp_path / "after", claims=make_daily_claims([11, 1, 31, 41])
    )
    jobs.suspicious_claims_by_day(spark, initial_dir, Settings(output_dir=output_dir))
    days = date(2024, 3, 1), date(2024, 3, 2), None
    stored_df = jobs.suspicious_claims_by_day(
        spark, updated_dir, Settings(output_dir=output_dir, days=days)
    )
    assert collect_sorted_rows(stored_df, "amount") == [(11,), (30,), (41,)]


def test_incremental_stats_over_overlapping_loads_match_full_recompute(spark, tmp_path):
    timestamps = [
        None,
        timestamp_at(days=-1),
        timestamp_at(),
        timestamp_at(days=3),
        timestamp_at(days=70),
        timestamp_at(days=71),
    ]
    claims = [(n, 1, Decimal(n * n - 3), ts) for n, ts in enumerate(timestamps)]
    settings = Settings(output_dir=str(tmp_path / "out"))
    for load_index, load_rows in enumerate(
        [claims[:1], claims[:4], claims[2:4], claims[4:]]
    ):
        data_dir = write_tables(tmp_path / f"load{load_index}", claims=load_rows)
        stats_df = jobs.claim_stats_incremental(spark, data_dir, settings)
    full_data_dir = write_tables(tmp_path / "all", claims=claims)
    assert_matches_statement(stats_df, "claim_stats_incremental", full_data_dir)


def test_median_is_exact_beyond_float_precision(spark):
    amounts = [f"42.{digit:018}" for digit in (1, 2, 3, 4, 5)] + [
        "42.000000000000000019",
        10**15,
    ]
    flagged_df = distribution.find_mad_outliers(
        frame(spark, "claims", make_claim_rows(amounts))
    )
    median_and_mad = Decimal("42.000000000000000004"), Decimal("2e-18")
    assert collect_sorted_rows(flagged_df, "id", "median_amount", "deviation") == [
        (6, *median_and_mad),
        (7, *median_and_mad),
    ]
