"""Tests for HL7 parsing. All messages, including the malformed ones, are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from claimsieve.functions import hl7
from claimsieve.operators import messages
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.rows import timestamp_at, frame, make_message, make_message_row

WRAPPED_MESSAGE = (
    "|MSH|^~\\&|APP|Test Clinic|||20240101000007||RDE|1|P|2.3||\n"
    "       |PID||00012\n"
    "       |34^^^2|777||DOE^JANE\n"
    "       |RXE|1^BID&1000,2200|100^Lor\n"
    "       |tab 40MG TAB\n"
    "       |(BRAND)|40||MG\n"
    "       |NTE|||"
)
FIELD_PATHS = [
    "MSH-2",
    "MSH-3.1",
    "PID-1",
    "PID-2.1",
    "PID-3.2",
    "RXE-1.2.2",
    "RXE-2.2",
]


def make_messages_df(spark, *texts):
    return frame(
        spark,
        "hl7_messages",
        [make_message_row(n, timestamp_at(), text) for n, text in enumerate(texts)],
    )


def parse_segments_reference(text):
    segment_pattern = f"({'|'.join(hl7.SEGMENT_IDS)})\\|"
    lines = re.split("\r\n|\r|\n", text)
    if re.match(f"[ \t]*\\|{segment_pattern}", text):
        lines = [re.sub("^[ \t]*\\|", "", line) for line in lines]
    segments = []
    for line in lines:
        if re.match(segment_pattern, line):
            segments.append(line)
        elif segments:
            segments[-1] += line
    return segments


def extract_values_reference(segments, field_path):
    def split_part(text, delimiter, position):
        return (text.split(delimiter) + [""] * position)[position - 1]

    field_position, *component_positions = map(int, field_path[4:].split("."))
    values = []
    for segment in (
        segment for segment in segments if segment.startswith(field_path[:3])
    ):
        content = split_part(segment, "|", field_position + (field_path[:3] != "MSH"))
        for delimiter, position in zip("^&", component_positions):
            content = split_part(split_part(content, "~", 1), delimiter, position)
        values.append(content or None)
    return values


def test_expressions_match_reference_parser(spark):
    rng = random.Random(0)
    tokens = [
        "\rMSH|",
        "\nPID|",
        "\r\nRXE|",
        "\n |RXE|",
        "\r|PID|",
        "RXE|",
        "PID|",
        "|^Ab",
        "||",
    ]
    tokens += [*"||||^^^~&& \t\r\n", "\n\t|", "Ab", "c", "7", "é", " ", "\x85"]
    texts = [
        rng.choice(["", "|PID|", " \t|MSH|", "RXE|"])
        + "".join(rng.choices(tokens, k=num_tokens))
        for num_tokens in range(60)
        for _ in range(50)
    ]
    parsed_df = messages.parse_messages(make_messages_df(spark, *texts)).select(
        "text",
        hl7.extract_body("text"),
        hl7.count_segments("text"),
        F.transform(hl7.extract_drugs("text"), hl7.joined),
        F.array(*[hl7.value("text", field_path) for field_path in FIELD_PATHS]),
        F.array(
            *[
                F.transform(hl7.values("text", field_path), hl7.joined)
                for field_path in FIELD_PATHS
            ]
        ),
    )
    for (
        text,
        body,
        segment_count,
        drugs,
        first_values,
        all_values,
    ) in parsed_df.collect():
        segments = parse_segments_reference(text)
        expected = [
            extract_values_reference(segments, field_path) for field_path in FIELD_PATHS
        ]
        assert body == "".join(f"\r{segment}" for segment in segments)
        assert segment_count == len(segments)
        assert all_values == expected
        assert first_values == [values[0] if values else None for values in expected]
        assert drugs == [
            re.match("[A-Za-z]*", name or "")[0] or None for name in expected[-1]
        ]


def test_parsing_ignores_line_endings_margins_and_wrapping(spark):
    layouts = [
        WRAPPED_MESSAGE,
        WRAPPED_MESSAGE.replace("\n", "\r\n"),
        WRAPPED_MESSAGE[1:].replace("\n       |", "\r"),
    ]
    parsed_df = messages.parse_prescriptions(make_messages_df(spark, *layouts))
    columns = "patient_id", "patient_id_internal", "rxe_drug", "rxe_brand"
    assert (
        collect_sorted_rows(parsed_df, *columns)
        == [("0001234", "777", "Lortab", "BRAND")] * 3
    )


def test_invalid_records_are_quarantined_with_first_matching_reason(spark):
    reason_by_text = {
        None: "tombstone",
        "": "no_segments",
        "RXE||1^Adol": "no_pid",
        "PID||\rPID||0000001\rRXE||1^Adol": "no_patient",
        make_message("0000001"): "no_rxe",
        make_message("0000001", "5HT"): "no_drug",
    }
    records_df = make_messages_df(
        spark, *reason_by_text, make_message("0000001", "5HT", "Adol")
    )
    quarantined_rows = collect_sorted_rows(
        messages.hl7_quarantine(records_df), "message_id", "raw", "reason"
    )
    assert [row[1:] for row in quarantined_rows] == list(reason_by_text.items())
    assert collect_sorted_rows(
        messages.parse_prescriptions(records_df), "message_id", "rxe_no"
    ) == [(6, 2)]


def test_invalid_utf8_decoding_matches_python(spark):
    rng = random.Random(0)
    alphabet = b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe9\xed\xf0\xf4\xf5"
    payloads = [bytes(rng.choices(alphabet, k=6)) for _ in range(2000)]
    decoded_rows = collect_sorted_rows(
        messages.decode_messages(make_messages_df(spark, *payloads)),
        "message_id",
        "raw",
    )
    assert [raw for _, raw in decoded_rows] == [
        payload.decode(errors="replace") for payload in payloads
    ]


def test_parses_long_heavily_wrapped_message_without_truncation(spark):
    text = "PID||0000001\rRXE||1^" + "a\r\n" * 50_000 + "\rRXE||1^Last" * 3000
    drugs = collect_sorted_rows(
        messages.parse_prescriptions(make_messages_df(spark, text)),
        "rxe_no",
        "rxe_drug",
    )
    assert drugs == [(1, "a" * 50_000)] + [
        (rxe_no, "Last") for rxe_no in range(2, 3002)
    ]


def test_escape_sequences_are_decoded_once_from_left_to_right(spark):
    fields_df = messages.parse_fields(
        make_messages_df(spark, "NTE|\\E\\F\\\\T\\ \\X\\")
    )
    assert collect_sorted_rows(fields_df, "content") == [("\\F\\& \\X\\",)]


@pytest.mark.parametrize("address", ["PID", "PID-0", "ZZZ-1", "MSH-1", "PID-1.2.3.4"])
def test_rejects_invalid_field_path(spark, address):
    with pytest.raises(ValueError, match="not the address"):
        hl7.value("text", address)


def test_parsing_avoids_shuffle_and_prunes_unselected_columns(spark, sample_dir):
    records_df = spark.read.parquet(f"{sample_dir}/hl7_messages.parquet")
    plan = get_physical_plan(
        messages.parse_prescriptions(records_df).select("patient_id", "rxe_drug")
    )
    assert "Exchange" not in plan
    assert "PV1\\|(?<=" not in plan
    assert "ReadSchema: struct<msg_value:binary>" in plan
