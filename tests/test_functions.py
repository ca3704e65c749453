"""Tests for money, time and text column expressions."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from claimsieve.functions import money, times
from claimsieve.functions.text import ascii_lower, pad_patient_id
from tests.comparison import collect_sorted_rows
from tests.rows import timestamp_at, make_claim_rows, frame


def collect_in_id_order(claims_df, column):
    return [
        value
        for _, value in collect_sorted_rows(
            claims_df.select("id", column.alias("value"))
        )
    ]


def test_format_amount_rounds_half_to_even_and_adds_thousands_separators(spark):
    expected_by_amount = {
        "2.665": "2.66",
        "2.675": "2.68",
        "2.665000000000000001": "2.67",
        "1344": "1,344.00",
        "-2517.5": "-2,517.50",
        "-0.001": "0.00",
        "12345678901234567890.125": "12,345,678,901,234,567,890.12",
    }
    claims_df = frame(spark, "claims", make_claim_rows(expected_by_amount))
    assert collect_in_id_order(claims_df, money.format_amount("amount")) == list(
        expected_by_amount.values()
    )


def test_exact_add_preserves_decimal_scale(spark):
    claims_df = frame(spark, "claims", make_claim_rows(["1.000000000000000001"]))
    doubled = money.exact_add(F.col("amount"), F.col("amount"))
    assert collect_in_id_order(claims_df, doubled) == [Decimal("2.000000000000000002")]


def test_patient_ids_are_zero_padded_to_seven_chars_without_truncation(spark):
    ids = [0, 7, 999_999, 1_000_000, 2**63 - 1, -1, -99_999, -100_000, -(2**63)]
    claims_df = frame(spark, "claims", list(enumerate([*ids, None])))
    padded_ids = collect_in_id_order(claims_df, pad_patient_id("patient_id"))
    assert padded_ids == [f"{patient_id:07d}" for patient_id in ids] + [None]


def test_only_ascii_letters_are_lowercased(spark):
    assert spark.range(1).select(ascii_lower(F.lit("AÄİz"))).first()[0] == "aÄİz"


def test_dates_use_utc_including_pre_epoch_timestamps(spark):
    timestamps = [
        timestamp_at(),
        timestamp_at(microseconds=-1),
        datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        None,
    ]
    claims_df = frame(
        spark, "claims", [(n, 1, None, ts) for n, ts in enumerate(timestamps)]
    )
    expected_dates = [date(2024, 3, 1), date(2024, 2, 29), date(1969, 12, 31), None]
    assert collect_in_id_order(claims_df, times.utc_day("created_at")) == expected_dates
    filtered_df = claims_df.filter(
        times.is_on_days("created_at", (date(2024, 2, 29), None))
    )
    assert collect_sorted_rows(filtered_df, "id") == [(1,), (3,)]
