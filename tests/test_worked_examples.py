"""Test job boundary conditions against hand-computed results. All data is synthetic."""

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import ANY

import pytest

from claimsieve.catalog import JOBS
from claimsieve.settings import Settings
from tests.comparison import collect_sorted_rows
from tests.rows import (
    timestamp_at,
    make_claim_rows,
    make_message,
    make_message_row,
    write_tables,
)

ONE, TWO = "0000001", "0000002"
DICTIONARY = [
    (1, "Adol", "pain"),
    (2, "Norco", "pain"),
    (3, "Inderal", "heart"),
    (4, "Adal", "x"),
]
EXAMPLES: dict[str, Callable[[], tuple[dict, list[tuple]]]] = {}


def example(build):
    """Register a builder of input tables and expected rows. Its name must match a JOBS key."""
    EXAMPLES[build.__name__] = build


def make_message_rows(*messages):
    return [
        make_message_row(message_id, ts, text)
        for message_id, (ts, text) in enumerate(messages, 1)
    ]


def make_timed_claim_rows(*claims):
    return [
        (claim_id, patient, Decimal(amount), ts)
        for claim_id, (patient, amount, ts) in enumerate(claims, 1)
    ]


def just_before(**offset):
    return timestamp_at(**offset, microseconds=-1)


@example
def outlier_rule_accuracy():
    # The mean is 20 and the standard deviation is 40, so only factors below 2 flag the claim of 100.
    reviews = [
        (1, 5, timestamp_at(), False),
        (2, 5, timestamp_at(1), True),
        (3, 5, timestamp_at(2), None),
    ]
    reviews += [(4, 1, timestamp_at(), True), (5, 2, timestamp_at(), False)]
    tables = {"claims": make_claim_rows([0, 0, 0, 0, 100]), "claim_reviews": reviews}
    flagged_metrics = (1, 1, 0, 1.0, 0.5)
    unflagged_metrics = (0, 2, 0, None, 0.0)
    factors = 0.5, 1, 1.5, 2, 3, 4, 6
    return tables, [
        (
            k,
            pytest.approx(20 + 40 * k),
            *(flagged_metrics if k < 2 else unflagged_metrics),
        )
        for k in factors
    ]


@example
def early_refills():
    # 30 units at 2 per day is a 15-day supply, so the 75% refill threshold is 270 hours.
    first_message = make_message(ONE, "Adol")
    records = make_message_rows(
        (timestamp_at(), first_message),
        (timestamp_at(days=2), first_message),
        (just_before(hours=270), make_message(ONE, "Norco")),
        (timestamp_at(), make_message(TWO, "Adol")),
        (timestamp_at(hours=270), make_message(TWO, "Norco")),
        (timestamp_at(hours=271), make_message(TWO, "Adol", doctor="A")),
        (just_before(hours=272), make_message(TWO, "Adol", doctor="B")),
    )
    return {"hl7_messages": records}, [
        (3, 1, ONE, "pain", "Norco", 1, "Adol", 15, pytest.approx(11.25)),
        (6, 1, TWO, "pain", "Adol", 5, "Norco", 15, pytest.approx(1 / 24)),
    ]


@example
def unbilled_prescriptions():
    records = make_message_rows(
        *[(timestamp_at(days=day), make_message(ONE, "Adol")) for day in range(4)]
    )
    timestamps = [
        timestamp_at(),
        just_before(days=1, hours=1),
        timestamp_at(days=2, hours=1),
        just_before(days=3),
        None,
    ]
    claims = make_timed_claim_rows(
        *[(1, 5, ts) for ts in timestamps], (2, 5, timestamp_at(days=3))
    )
    unbilled = [
        (timestamp_at(days=day), day + 1, 1, ONE, "pain", "Adol") for day in (2, 3)
    ]
    return {"hl7_messages": records, "claims": claims}, unbilled


@example
def doctor_flag_rates():
    records = make_message_rows(
        (timestamp_at(), make_message(ONE, "Adol", doctor="A")),
        (timestamp_at(), make_message(TWO, "Adol", doctor="B")),
    )
    claims = make_timed_claim_rows(
        (1, 100, timestamp_at()),
        *[(2, 0, timestamp_at(1))] * 3,
        (1, 0, timestamp_at(hours=1)),
    )
    return {"hl7_messages": records, "claims": claims}, [
        ("A", 1, 1, 100, 0.25, pytest.approx(3**0.5)),
        ("B", 3, 0, 0, 0.75, pytest.approx(-1)),
    ]


@example
def duplicate_window_sweep():
    records = make_message_rows(
        (timestamp_at(), make_message(ONE, "Adol")),
        (timestamp_at(10), make_message(ONE, "Norco")),
        (timestamp_at(days=7), make_message(ONE, "Norco")),
        (timestamp_at(), make_message(TWO, "Adol", "Norco")),
    )
    counts_by_window = {60: 1, 600: 1, 3600: 2, 86400: 2, 7 * 86400: 2, 30 * 86400: 3}
    return {"hl7_messages": records}, [
        (window_seconds, n, min(n, 2)) for window_seconds, n in counts_by_window.items()
    ]


@example
def recovered_prescriptions():
    texts = ["PID||A|7", "PID||A|7", "PID||A|8", "PID||B|8"]
    texts += [
        f"PID|||{internal_id}\rRXE|\rRXE||1^Norco" for internal_id in (7, 8, 9, "")
    ]
    records = make_message_rows(*[(timestamp_at(), text) for text in texts])
    return {"hl7_messages": records}, [
        (5, 2, timestamp_at(), "A", "Norco", "7", 2, "pain")
    ]


@example
def order_screening():
    patient_drugs = [
        (1, "Norco"),
        (1, "Adol"),
        (2, "Adol"),
        (2, "Norco"),
        (2, "norco"),
        (2, ""),
        (None, "Adol"),
    ]
    amounts = [None, 20, 1, 1, "20.01", 99, 99]
    orders = [
        (
            order_id,
            timestamp_at(-order_id),
            patient,
            drug,
            1,
            amount and Decimal(amount),
        )
        for order_id, ((patient, drug), amount) in enumerate(
            zip(patient_drugs, amounts), 1
        )
    ]
    records = make_message_rows((timestamp_at(days=900), make_message(ONE, "Adol")))
    return {
        "rx_orders": orders * 2,
        "hl7_messages": records,
        "claims": make_claim_rows([10, 20]),
    }, [
        (1, "pain", ["Adol"], False, "hold"),
        (2, "pain", ["Norco"], False, "hold"),
        (3, "pain", [], False, "release"),
        (4, "pain", ["Adol"], False, "hold"),
        (5, "norco", [], True, "hold"),
    ]


@example
def patient_key_crosswalk():
    records = make_message_rows(
        *[(timestamp_at(), make_message(key)) for key in (ONE, ONE, "00000001", "")]
    )
    claims = make_timed_claim_rows((1, 5, None), (-5, 5, None), (12345678, 5, None))
    return {"hl7_messages": records, "claims": claims}, [
        ("-000005", -5, 1, 0, "claims"),
        ("00000001", None, 0, 1, "messages"),
        (ONE, 1, 1, 2, "both"),
        ("12345678", 12345678, 1, 0, "claims"),
    ]


@example
def patient_identity_conflicts():
    names = [
        (9, "A", "DOE^JO"),
        (1, "A", "Doe^JO"),
        (5, "A", "DOE^JO"),
        (0, "A", "ROE"),
    ]
    names += [(0, "B", "DOE^JO"), (1, "B", "^AL")]
    records = make_message_rows(
        *[
            (timestamp_at(minute), f"PID||{key}|||{name}||1975")
            for minute, key, name in names
        ]
    )
    return {"hl7_messages": records}, [("A", 2, 3, 2, timestamp_at(5))]


@example
def patient_identity_clusters():
    edges = [("b", "c"), ("c", "D"), ("D", "b"), ("x", "x"), ("", "y")]
    records = make_message_rows(
        *[
            (timestamp_at(), make_message(key, more=[f"MRG|{prior_key}"]))
            for key, prior_key in edges
        ]
    )
    return {"hl7_messages": records}, [
        ("D", "D", 3),
        ("b", "D", 3),
        ("c", "D", 3),
        ("x", "x", 1),
    ]


@example
def duplicate_rx_across_identities():
    records = make_message_rows(
        (timestamp_at(), make_message("B", "Adol", "Inderal", more=["MRG|A"])),
        (timestamp_at(days=400), make_message("C", "Norco", "Inderal", more=["MRG|A"])),
        (timestamp_at(), make_message("Y", "Adol", "Norco", more=["MRG|X"])),
    )
    return {"hl7_messages": records}, [("A", "pain", ["B", "C"], ["Adol", "Norco"], 2)]


@example
def claim_prescription_match():
    records = make_message_rows(
        (timestamp_at(), make_message(ONE, "Adol")),
        (timestamp_at(), make_message(ONE, "Inderal", "Norco")),
    )
    timestamps = [
        timestamp_at(),
        just_before(hours=1),
        timestamp_at(hours=1),
        just_before(),
        None,
    ]
    matches = [(2, 1, "Inderal", "heart")] * 2 + [(None,) * 4] * 3
    tables = {
        "hl7_messages": records,
        "claims": make_timed_claim_rows(*[(1, 5, ts) for ts in timestamps]),
    }
    return tables, [
        (claim_id, 1, 5, *match) for claim_id, match in enumerate(matches, 1)
    ]


@example
def feed_reconciliation():
    text = make_message(ONE, "Adol")
    records = make_message_rows(
        (timestamp_at(days=1), text),
        (timestamp_at(), text),
        (timestamp_at(), make_message(ONE)),
        (timestamp_at(), make_message(TWO, "A")),
    )
    claims = make_timed_claim_rows(
        (1, 5, just_before(days=1)), (1, -7, timestamp_at(days=1)), (1, 5, None)
    )
    return {"hl7_messages": records, "claims": claims}, [
        (ONE, date(2024, 3, 2), 1, 0, -7),
        (TWO, date(2024, 3, 1), 0, 1, 0),
    ]


@example
def drug_group_claim_outliers():
    records = make_message_rows(
        (timestamp_at(), make_message(ONE, "Adol")),
        (timestamp_at(), make_message(TWO, "Inderal")),
    )
    claims = make_timed_claim_rows(
        *[(1, 0, timestamp_at())] * 4,
        (1, 10, timestamp_at()),
        (2, 50, timestamp_at()),
        (2, 90, timestamp_at()),
        (1, 999, None),
    )
    return {"hl7_messages": records, "claims": claims}, [
        (5, 1, "pain", 10, 5, pytest.approx(6))
    ]


@example
def duplicate_rx_cost():
    drugs = [(0, "Adol"), (10, "Norco"), (30, "Inderal"), (70, "Adol")]
    records = make_message_rows(
        *[(timestamp_at(minute), make_message(ONE, drug)) for minute, drug in drugs]
    )
    claims = make_timed_claim_rows(
        (1, 1, timestamp_at(9)),
        (1, 20, timestamp_at(10)),
        (1, -4, timestamp_at(29)),
        (1, 8, timestamp_at(30)),
        (1, 9, timestamp_at(70)),
    )
    return {"hl7_messages": records, "claims": claims}, [("pain", 1, 2, 16)]


@example
def patient_case_list():
    records = make_message_rows(
        *[
            (timestamp_at(), make_message(key, "Adol", "Norco"))
            for key in (TWO, "b", "a")
        ]
    )
    claims = make_timed_claim_rows(*[(9, 0, None)] * 20, (1, 100, None), (2, 60, None))
    return {"hl7_messages": records, "claims": claims}, [
        (ONE, 1, 100, 0, 1, 2),
        (TWO, 1, 60, 1, 2, 1),
        ("a", 0, 0, 1, 1, 3),
        ("b", 0, 0, 1, 1, 4),
    ]


@example
def pharmacy_order_details():
    segments = [
        "PID||A",
        "ORC|XO",
        "ORC|NW",
        "RXE|1^BID&0800,,2000^^202402291230|7^Adol|2.5||MG|||||030",
    ]
    segments += ["RXR|^PO", "RXR|^IV", "RXE|1^PRN^^202302291230|^Norco|1-2"]
    return {"hl7_messages": make_message_rows((timestamp_at(), "\r".join(segments)))}, [
        (
            1,
            1,
            "7",
            2.5,
            "MG",
            30,
            "BID",
            ["0800", "2000"],
            datetime(2024, 2, 29, 12, 30),
            "NW",
            "PO",
        ),
        (1, 2, None, None, None, None, "PRN", [], None, None, None),
    ]


@example
def hl7_observations():
    text = "PID||A\rOBX|||HT||010|in\rOBX|||WT||2|lb^pound\rOBX|||WT||-2|kg\rOBX|||WT||2|KG"
    return {
        "hl7_messages": make_message_rows(
            (timestamp_at(), text), (timestamp_at(), "OBX|||HT||1|cm")
        )
    }, [
        (1, 1, "A", timestamp_at(), "HT", "010", "in", 25.4, "cm"),
        (1, 2, "A", timestamp_at(), "WT", "2", "lb", 0.90718474, "kg"),
        (1, 3, "A", timestamp_at(), "WT", "-2", "kg", None, None),
        (1, 4, "A", timestamp_at(), "WT", "2", "KG", None, None),
    ]


@example
def stripped_messages():
    # The third value is deliberately invalid UTF-8.
    records = make_message_rows(
        *[(timestamp_at(), text) for text in (" |a^é~\r\\b&", "", b"\xff|", None)]
    )
    return {"hl7_messages": records}, [(1, " aé\rb", 5), (2, "", 0), (3, "�", 1)]


@example
def trailing_bound_claims():
    claims = make_timed_claim_rows(
        (1, 1000, just_before()),
        (1, 10, timestamp_at()),
        (1, 20, timestamp_at()),
        (1, "20.0001", timestamp_at(days=30)),
        (1, "20.0002", just_before(days=31)),
        (1, 9999, None),
    )
    return {"claims": claims}, [(5, 1, date(2024, 3, 31), Decimal("20.0002"), 2, 20)]


@example
def patient_history_outliers():
    claims = make_timed_claim_rows(
        *[(1, 10, timestamp_at())] * 4,
        (1, 60, timestamp_at(1)),
        (1, 41, timestamp_at(2)),
        (1, 40, timestamp_at(2)),
        (2, 99, timestamp_at(3)),
    )
    return {"claims": claims}, [(6, 1, 41, 5, pytest.approx(40))]


@example
def clipped_claim_bound():
    # One of the ten remaining claims is exactly 3 standard deviations above the mean and is not clipped.
    return {"claims": make_claim_rows([0] * 9 + [10, 10**6])}, [
        (1, 11, ANY, ANY, 1),
        (2, 10, 1, 10, 0),
    ]


@example
def double_billed_claims():
    timestamps = [
        timestamp_at(),
        timestamp_at(),
        just_before(days=1),
        just_before(days=2),
        None,
    ]
    claims = make_timed_claim_rows(
        *[(1, 5, ts) for ts in timestamps],
        (1, "5.001", timestamp_at()),
        *[(1, 0, timestamp_at())] * 2,
    )
    return {"claims": claims}, [(2, 1, 1, 5, 0), (3, 2, 1, 5, 86_399_999_999)]


@example
def multi_doctor_patients():
    visits = [
        (ONE, 0, "A"),
        (ONE, 720, "B"),
        (ONE, 720, ""),
        (TWO, 0, "A"),
        (TWO, 719, "a"),
    ]
    visits += [(TWO, 720, "C")]
    records = make_message_rows(
        *[
            (timestamp_at(hours=hour), make_message(key, "Adol", doctor=doctor))
            for key, hour, doctor in visits
        ]
    )
    return {"hl7_messages": records}, [(TWO, "pain", 2, timestamp_at(hours=719))]


@example
def allergy_alias_conflicts():
    records = make_message_rows(
        (just_before(), make_message(ONE, "Adol")),
        (
            timestamp_at(),
            make_message(
                ONE, "Norco", more=["AL1|||^Norco", "AL1|||^Adol", "AL1|||^inderal"]
            ),
        ),
        (timestamp_at(days=999), make_message(ONE, "Inderal", "Adol")),
    )
    return {"hl7_messages": records}, [
        (2, 1, ONE, "Norco", "Adol", timestamp_at()),
        (3, 2, ONE, "Adol", "Adol", timestamp_at()),
    ]


@example
def unlisted_drug_names():
    records = make_message_rows(
        (
            timestamp_at(),
            make_message(ONE, "Adil", "Adil", "NORCO", "Nroco", "Other", "Adol"),
        )
    )
    return {"hl7_messages": records}, [
        ("Adil", 2, 1, "Adol", 1),
        ("NORCO", 1, 1, "Norco", 0),
        ("Nroco", 1, 1, "Norco", 2),
        ("Other", 1, 1, None, None),
    ]


@pytest.fixture(scope="module")
def outcomes(start_cases, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(session, name):
        data_dir = write_tables(
            base_dir / name, drug_synonyms=DICTIONARY, **EXAMPLES[name]()[0]
        )
        return JOBS[name](session, data_dir).toArrow()

    return start_cases(test_a_job_gives_the_rows_worked_out_by_hand, run_job)


@pytest.mark.parametrize("name", EXAMPLES)
def test_a_job_gives_the_rows_worked_out_by_hand(outcomes, request, name):
    assert (
        collect_sorted_rows(outcomes[request.node.name].result()) == EXAMPLES[name]()[1]
    )


def test_duplicate_detection_includes_recovered_prescriptions(spark, tmp_path):
    records = make_message_rows(
        (timestamp_at(), make_message(ONE, "Adol")),
        (timestamp_at(5), make_message("", "Norco")),
    )
    data_dir = write_tables(tmp_path, drug_synonyms=DICTIONARY, hl7_messages=records)
    JOBS["recovered_prescriptions"](spark, data_dir, Settings(output_dir=str(tmp_path)))
    materialized_inputs = {
        "recovered_prescriptions": str(tmp_path / "recovered_prescriptions")
    }
    for name, inputs in (
        ("duplicate_rx_sessions", materialized_inputs),
        ("duplicate_rx_report", {}),
    ):
        assert JOBS[name](spark, data_dir).isEmpty()
        duplicates_df = JOBS[name](
            spark, data_dir, Settings(recover_prescriptions=True, inputs=inputs)
        )
        assert collect_sorted_rows(duplicates_df, "patient_id", "drugs") == [
            (ONE, ["Adol", "Norco"])
        ]
