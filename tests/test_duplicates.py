"""Tests for duplicate prescription detection and the synonym dictionary, on synthetic messages."""

import itertools
import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsieve.operators import duplicates, intake, messages, renaming, synonyms
from claimsieve.plans import drugs as drug_jobs
from claimsieve.plans import duplicates as jobs
from claimsieve.settings import Settings, SettingsError
from tests.comparison import assert_matches_statement, collect_sorted_rows
from tests.rows import timestamp_at, frame, make_message, make_message_row, write_tables

# Each patient's prescriptions as (minute offset, drug name) pairs.
HISTORIES = {
    "at once": [(0, "Lortab"), (0, "Norco")],
    "same name": [(0, "Lortab"), (1, "Lortab")],
    "other drug": [(0, "Lortab"), (1, "Inderal")],
    "unlisted": [(0, "Aspirin"), (1, "Ibuprofen")],
    "other case": [(0, "Lortab"), (1, "NORCO")],
    "across the hour": [(59, "Lortab"), (61, "Norco")],
    "an hour apart": [(30, "Lortab"), (90, "Norco")],
    "chained": [(50, "Lortab"), (100, "Lortab"), (150, "Lortab"), (200, "Norco")],
}
DUPLICATE_CASES = {"at once", "across the hour", "chained"}
DICTIONARY = [(0, "Lortab", "hydrocodone"), (1, "Norco", "hydrocodone")]


@pytest.fixture(scope="module")
def resolved(spark):
    prescriptions = [
        (patient_id, *rx) for patient_id, history in HISTORIES.items() for rx in history
    ]
    records = [
        make_message_row(n, timestamp_at(minute), make_message(patient_id, drug))
        for n, (patient_id, minute, drug) in enumerate(prescriptions)
    ]
    parsed_df = messages.parse_prescriptions(frame(spark, "hl7_messages", records))
    resolved_df = synonyms.resolve_synonyms(
        parsed_df, synonyms.build_synonym_dim(spark)
    )
    return spark.createDataFrame(resolved_df.toArrow())


def collect_patient_ids(df):
    return {patient_id for (patient_id,) in collect_sorted_rows(df, "patient_id")}


@pytest.mark.parametrize(
    ("rule", "caught"),
    [
        (duplicates.duplicate_rx, DUPLICATE_CASES | {"an hour apart"}),
        (duplicates.duplicate_rx_windowed, {"at once"}),
        (duplicates.duplicate_rx_sessions, DUPLICATE_CASES),
        (duplicates.duplicate_rx_pairs, DUPLICATE_CASES),
    ],
)
def test_each_rule_variant_flags_expected_patients(resolved, rule, caught):
    assert collect_patient_ids(rule(resolved)) == caught


def test_case_insensitive_match_finds_duplicates_missed_by_exact_match(spark, resolved):
    duplicates_df = duplicates.find_duplicates_ignoring_case(
        resolved, synonyms.build_synonym_dim(spark)
    )
    assert collect_sorted_rows(
        duplicates_df.filter("missed_by_exact"), "patient_id"
    ) == [("other case",)]


def test_tiling_finds_all_pairs_for_high_volume_patient(spark):
    rng = random.Random(0)
    window = timedelta(minutes=10)
    rows = [
        (
            n,
            1,
            timestamp_at(rng.choice([0, 0, 9.99, 10, rng.uniform(0, 40)])),
            "busy",
            drug,
            "group",
        )
        for n, drug in enumerate(rng.choices("AAABC", k=200))
    ]
    expected = [
        (first[0], second[0])
        for first, second in itertools.combinations(
            sorted(rows, key=lambda row: row[2]), 2
        )
        if first[4] != second[4] and second[2] - first[2] < window
    ]
    pairs_df = duplicates.duplicate_rx_pairs(
        frame(spark, "prescriptions", rows), window, tile_rows=7
    )
    assert collect_sorted_rows(
        pairs_df, "first_message_id", "second_message_id"
    ) == sorted(expected)


def test_synonym_lookup_returns_full_set_or_falls_back_to_input_name(spark):
    dictionary_df = synonyms.build_synonym_dim(spark)
    orders_df = frame(
        spark, "rx_orders", [(1, None, None, "Adol"), (2, None, None, "INDERAL")]
    )
    alternatives = ["Hycet", "Lorcet", "Lortab", "Norco", "Vicodin"]
    result_df = synonyms.with_synonyms(orders_df, dictionary_df)
    assert collect_sorted_rows(result_df, "order_id", "synonyms", "alternatives") == [
        (1, ["Adol", *alternatives], alternatives),
        (2, ["INDERAL"], []),
    ]
    assert synonyms.list_drug_names(dictionary_df).count() == 18


def test_detects_exactly_the_injected_renamed_copies(spark):
    drug_names = list(itertools.chain(*synonyms.DEFAULT_SYNONYM_SETS.values()))
    orders = [
        (n, None, 10**n % 999_999_937, drug_names[n % 18], 1, Decimal(42))
        for n in range(1, 73)
    ]
    template = "|PID||{patient}|{patient}\n  |RXE||100^{drug} 40MG\n  |(BRAND)|40"
    rendered_df = intake.render_messages(
        frame(spark, "rx_orders", orders),
        frame(spark, "message_templates", [(1, template)]),
    )
    records_df = intake.to_topic_records(rendered_df, "hl7").select(
        F.col("order_id").alias("message_id"),
        F.lit(timestamp_at()).alias("ts"),
        "msg_value",
    )
    parsed_rows = collect_sorted_rows(
        messages.parse_prescriptions(records_df), "message_id", "patient_id", "rxe_drug"
    )
    assert parsed_rows == [
        (n, f"{patient_id:07d}", drug) for n, _, patient_id, drug, _, _ in orders
    ]

    dictionary_df = synonyms.build_synonym_dim(spark)
    copied_ids = [5, 17, 36]
    copies_df = renaming.substitute_drug(
        records_df.filter(records_df.message_id.isin(copied_ids)), dictionary_df
    )
    feed_df = records_df.union(
        copies_df.select(
            F.col("message_id") + 100,
            F.lit(timestamp_at()),
            F.col("new_text").cast("binary"),
        )
    )
    result_df = renaming.find_renamed_copies(feed_df, dictionary_df)
    assert collect_sorted_rows(result_df, "original_message_id", "message_id") == [
        (n, n + 100) for n in copied_ids
    ]


def test_backfill_overwrites_selected_days_and_clears_those_without_alerts(
    spark, tmp_path
):
    def write_inputs(dir_name, *drugs_by_day):
        records = [
            make_message_row(n, timestamp_at(days=n), make_message("1", *drugs))
            for n, drugs in enumerate(drugs_by_day)
        ]
        return write_tables(
            tmp_path / dir_name, hl7_messages=records, drug_synonyms=DICTIONARY
        )

    output_dir = str(tmp_path / "out")
    two_drugs = ["Lortab", "Norco"]
    three_drugs = ["Lortab", "Norco", "Norco"]
    jobs.duplicate_rx_hourly_backfill(
        spark,
        write_inputs("old", two_drugs, two_drugs, two_drugs),
        Settings(output_dir=output_dir),
    )
    settings = Settings(
        output_dir=output_dir, days=(date(2024, 3, 1), date(2024, 3, 2))
    )
    stored_df = jobs.duplicate_rx_hourly_backfill(
        spark, write_inputs("new", three_drugs, [], three_drugs), settings
    )
    assert collect_sorted_rows(stored_df, "window_start", "rx_count") == [
        (timestamp_at(), 3),
        (timestamp_at(days=2), 2),
    ]


def test_backfill_rejects_windows_that_cross_midnight(spark, empty_dir):
    with pytest.raises(SettingsError, match="divides a day"):
        jobs.duplicate_rx_hourly_backfill(
            spark, empty_dir, Settings(window=timedelta(hours=7))
        )


def test_report_flags_duplicates_and_quarantines_invalid_messages(spark, tmp_path):
    texts = [make_message("1", "Lortab", "Norco"), make_message("2"), "junk", None]
    records = [
        make_message_row(message_id, timestamp_at(), text)
        for message_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", hl7_messages=records)
    settings = Settings(output_dir=str(tmp_path), starter_dictionary=True)
    assert collect_patient_ids(jobs.duplicate_rx_report(spark, data_dir, settings)) == {
        "1"
    }
    quarantine_df = spark.read.parquet(str(tmp_path / "duplicate_rx_quarantine"))
    assert collect_sorted_rows(quarantine_df, "message_id", "reason") == [
        (1, "no_rxe"),
        (2, "no_segments"),
    ]


def test_stored_prescriptions_can_replace_raw_messages_as_input(
    spark, odd_dir, tmp_path
):
    drug_jobs.resolved_prescriptions(spark, odd_dir, Settings(output_dir=str(tmp_path)))
    settings = Settings(inputs={"prescriptions": str(tmp_path / "prescriptions")})
    sessions_df = jobs.duplicate_rx_sessions(spark, None, settings)
    assert_matches_statement(sessions_df, "duplicate_rx_sessions", odd_dir)


def test_merge_updates_dictionary_and_prescriptions_idempotently(spark, tmp_path):
    edits = [
        (1, timestamp_at(2), "put", "Adol", "hydrocodone"),
        (2, timestamp_at(1), "drop", "Adol"),
        (3, timestamp_at(1), "drop", "Norco"),
        (4, timestamp_at(1), "put", "Lortab", None),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        hl7_messages=[
            make_message_row(
                1, timestamp_at(), make_message("1", "Adol", "Lortab", "Norco")
            )
        ],
        drug_synonyms=DICTIONARY,
        synonym_changes=edits,
    )
    settings = Settings(output_dir=str(tmp_path))
    changed_df = drug_jobs.synonym_dictionary_merge(spark, data_dir, settings)
    assert collect_sorted_rows(changed_df, "rxe_drug", "new_grp") == [
        ("Adol", "hydrocodone"),
        ("Norco", "Norco"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "invalid_edits")), "change_id"
    ) == [(4,)]
    assert drug_jobs.synonym_dictionary_merge(spark, data_dir, settings).isEmpty()

    merged_dictionary_settings = Settings(
        inputs={"drug_synonyms": str(tmp_path / "drug_synonyms")}
    )
    assert collect_sorted_rows(
        drug_jobs.all_drug_names(spark, data_dir, merged_dictionary_settings),
        "drug_name",
        "grp",
    ) == [
        ("Adol", "hydrocodone"),
        ("Lortab", "hydrocodone"),
    ]
