"""Generate small edge-case tables for tests. All data, including malformed records, is synthetic.

The data is skewed: a third of the rows belong to one patient. Timestamps fall at coarse intervals
around a month boundary, so ties and gaps of exactly an hour, a day or thirty days are common.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

DRUG_SETS = {
    "alpha": ["Alfa", "ALFA", "Alfex", "alfin", "Shared"],
    "beta": ["Shared", "Betol", "Betal", "Al"],
    "gamma": ["Al", "Gammon", "Gam mon", "Gämmon"],
    "Orphan": ["Lonely"],
    "delta": ["Delta", "DeltaForte", "", "\U0001f48a", "Ｄ"],
}
DRUGS = (
    ["Alfa"] * 6
    + ["Alfex"] * 4
    + (
        "ALFA alfa alfin ALFIN Shared Betol Betal Betl Btoel Al A Gammon Gmamon Lonely Orphan alpha "
        "Delta DeltaForte Unheard"
    ).split()
)
PATIENT_IDS = [99] * 6 + [
    -5,
    0,
    7,
    12,
    4711,
    999999,
    1234567,
    -1234567,
    2147483647,
    2**40,
    31,
    32,
]
IRREGULAR_PATIENT_KEYS = ["00000099", " 0000007", "A&1", "é:1", "0000040", "0000041"]
DOCTORS = ["", "01", "1", "0000099", "d:2", "D3", "D4", "D5"]

_BOUNDARY_TIME = datetime(2024, 3, 31, 21, tzinfo=UTC)
_NUMERIC_FIELD_VALUES = [
    "30",
    "30",
    "007",
    "2.5",
    "",
    "1-2",
    ".5",
    "5.",
    "1e3",
    " 5",
    "٣",
    "0",
    "4~5",
]
_MALFORMED_PAYLOADS = [
    b"",
    b"junk",
    b"\xff\xfe\x00\xed\xa0\x80\xf0\x9f\x92",
    b"\r\n\r\n",
    b"pid||1\rRXE||1^Alfa",
    b" PID||1\rRXE||1^Alfa",
    b"PID\rRXE||1^Alfa",
    b"PID|\rPID||0000007\rRXE||1^Alfa",
    b"PID||~0000007\rRXE||1^Alfa",
    b"PID||0000007\rRXE||1~2^Alfa\rRXE|\rRXE||^9",
    b"\n|PID||0000007\n|RXE||1^Alfa",
    b"MSH|",
]


def generate_edge_case_tables(seed: int = 0, size: int = 600) -> dict[str, list[tuple]]:
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    claim_ids = rng.sample(range(-size, 3 * size), size - 2) + [-(2**63), 2**63 - 1]
    claims = [
        (
            claim_id,
            rng.choice(PATIENT_IDS),
            _random_amount(rng),
            _or_null(rng, _random_timestamp(rng)),
        )
        for claim_id in claim_ids
    ]
    synonyms = [
        (name, label) for label, members in DRUG_SETS.items() for name in members
    ]
    return {
        "claims": claims,
        "hl7_messages": _random_message_rows(rng, size),
        "drug_synonyms": [
            (idx, *row) for idx, row in zip(rng.sample(range(99), 99), synonyms)
        ],
        "synonym_changes": _with_duplicates(
            rng, [_random_dictionary_edit(rng, change_id) for change_id in range(25)]
        ),
        "claim_submissions": _with_duplicates(
            rng,
            [
                _random_submission(rng, submission_id, claims)
                for submission_id in range(size // 3)
            ],
        ),
        "rx_orders": _with_duplicates(
            rng, [_random_order(rng, order_id) for order_id in range(size // 3)]
        ),
        "message_templates": [
            (1, "|PID||{patient}|{patient}\n  |RXE||1^{drug} 5MG\n  |(X)|$1 \\ {drug}"),
            (2, "PID||{patient}\rRXE||1^{drug}\rNTE|25°C\r"),
        ],
        "claim_reviews": [
            (
                review_id,
                rng.choice([*claim_ids, 10**9]),
                _BOUNDARY_TIME + timedelta(hours=12 * review_id),
                rng.choice([True, False, False, None]),
            )
            for review_id in range(size // 3)
        ],
    }


def format_segments_randomly(rng: random.Random, segments: list[str]) -> str:
    """Join HL7 segments with a random line ending, optional wrapping and an optional margin."""
    width = rng.choice([7, 23, 1000, 1000])
    lines = [
        text[i : i + width] for text in segments for i in range(0, len(text), width)
    ]
    margin = rng.choice(["", "", "|", "   |", "\t|"])
    line_ending = rng.choice(["\r", "\n", "\r\n"])
    return line_ending.join(margin + line for line in lines) + rng.choice(
        ["", line_ending]
    )


def _or_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng: random.Random) -> datetime:
    return _BOUNDARY_TIME + timedelta(
        days=rng.choice([-31, -30, -1, 0, 0, 0, 1, 30, 62]),
        minutes=20 * rng.randrange(15),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_amount(rng: random.Random) -> Decimal:
    common_amounts = ["42", "42", "42", "19.99", "0", "-8.5", "42.000000000000000001"]
    rare_amounts = [
        "1344",
        "2517.505",
        "2517.515",
        "0.000000000000000001",
        f"{rng.randrange(90000)}e-2",
    ]
    return Decimal(rng.choice(rare_amounts if rng.random() < 0.15 else common_amounts))


def _random_patient_key(rng: random.Random) -> str:
    return (
        rng.choice(IRREGULAR_PATIENT_KEYS)
        if rng.random() < 0.1
        else f"{rng.choice(PATIENT_IDS):07d}"
    )


def _random_segments(rng: random.Random) -> list[str]:
    def choose(*choices: str) -> str:
        return rng.choice(choices)

    def random_numeric_field() -> str:
        return rng.choice(_NUMERIC_FIELD_VALUES)

    def random_order_segments() -> list[str]:
        start_time = choose(
            "202402291230", "202302291230", "000001010000", "202401012400", "2024", ""
        )
        timing = choose("BID&0800,2000,", "PRN", "&,0900&x", "")
        drug = choose(*DRUGS, "5HT", "", "Éa")
        drug_suffix = choose(
            " 5MG(BRAND)", " (5MG)(x y)((Two))", "", "é()", "&sub^(Later)"
        )
        return [
            *[f"ORC|{choose('NW', 'XO^1~2', '')}|1" for _ in range(rng.randrange(3))],
            f"RXE|1^{timing}^^{start_time}|{choose('1', '2', '02', '')}^{drug}{drug_suffix}|{random_numeric_field()}||MG^m"
            f"|TAB||||{random_numeric_field()}",
            *[f"RXR|{choose('^PO', '^IV~^IM', 'PO')}" for _ in range(rng.randrange(3))],
        ]

    name = f"{choose('DOE', 'DOE', 'Doë', '')}^{choose('JO', 'JO', 'JO ', '')}~ALIAS^AL"
    address = choose("1 Way^^Skel", "1 Way^^Molè^ZZ", "")
    unit = choose("cm", "in", "kg", "lb^pound", "KG", "")
    segment_probabilities = {
        f"MSH|^~\\&|APP|{choose('North', 'Süd^1', '')}|||1||{choose('RDE', 'ADT^A01')}"
        "|7^1|P|2.3": 0.9,
        f"PID||{_random_patient_key(rng)}^^^7|{choose('8', '')}||{name}||{choose('1975', '1976', '')}"
        f"|{choose('F', 'M', '')}|||{address}": 0.95,
        "PID||0000001": 0.05,
        f"PV1|||||||{rng.choice(DOCTORS)}^DOC": 0.9,
        f"MRG|{choose('', _random_patient_key(rng), 'GONE')}^x": 0.02,
        f"OBX|1|NM|HT^Stature||{random_numeric_field()}|{unit}": 0.4,
        "OBX|2": 0.1,
        f"AL1|1||1^{choose(*DRUGS, 'Gam mon', 'none reported', '')}": 0.05,
        "NTE|\\F\\\\E\\S\\\\T\\ \\R\\\\X\\|\\E\\\\E\\| |a&&b^^c~~Alfalfa|x y\u0085": 0.2,
        "ZZZ|no segment": 0.05,
        "MSH|\\F\\^~|\\F\\": 0.03,
    }
    header_segments = [
        segment
        for segment, probability in segment_probabilities.items()
        if rng.random() < probability
    ]
    return header_segments + [
        segment
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
        for segment in random_order_segments()
    ]


def _random_message_rows(rng: random.Random, size: int) -> list[tuple]:
    messages = [
        (_random_timestamp(rng), payload)
        for payload in [*_MALFORMED_PAYLOADS, None, None]
    ]
    while len(messages) < size:
        segments, ts = _random_segments(rng), _random_timestamp(rng)
        text = rng.choice([""] * 9 + ["preamble\n"]) + format_segments_randomly(
            rng, segments
        )
        messages.append(
            (ts, text.encode(rng.choice(["utf-8"] * 9 + ["latin-1"]), "replace"))
        )
        if rng.random() < 0.15:
            synonym_segments = [
                segment.replace("^Alfa", "^Alfex") for segment in segments
            ]
            messages.append(
                (
                    rng.choice([ts, _random_timestamp(rng)]),
                    format_segments_randomly(rng, synonym_segments).encode(),
                )
            )
        if rng.random() < 0.15:
            ts, payload = rng.choice(messages)
            messages += [
                (rng.choice([ts, _random_timestamp(rng)]), payload)
            ] * rng.choice([1, 1, 5])
    message_ids = rng.sample(range(-10, 10 * size), len(messages))
    return [
        (
            message_id,
            rng.choice(["hl7", "other"]),
            rng.randrange(3),
            ts,
            b"key",
            payload,
        )
        for message_id, (ts, payload) in zip(message_ids, messages)
    ]


def _random_dictionary_edit(rng: random.Random, change_id: int) -> tuple:
    return (
        change_id,
        _BOUNDARY_TIME + timedelta(days=rng.randrange(3)),
        rng.choice(["put", "put", "put", "drop", "PUT", None]),
        _or_null(rng, rng.choice(DRUGS)),
        _or_null(rng, rng.choice([*DRUG_SETS, "fresh", "Alfa"])),
    )


def _random_submission(
    rng: random.Random, submission_id: int, claims: list[tuple]
) -> tuple:
    existing_claim = rng.choice(claims)
    claim_id = rng.choice([existing_claim[0], 10**6, 10**6 + rng.randrange(40)])
    values = rng.choice(
        [existing_claim[1:3], (rng.choice(PATIENT_IDS), _random_amount(rng))]
    )
    return (
        submission_id,
        _random_timestamp(rng),
        *[_or_null(rng, value) for value in (claim_id, *values)],
    )


def _random_order(rng: random.Random, order_id: int) -> tuple:
    drug = rng.choice([*DRUGS, "", " Alfa", "$1\\", "{patient}", "Gämmon", "A&B|C"])
    values = (
        _random_timestamp(rng),
        rng.choice(PATIENT_IDS),
        drug,
        rng.choice([1, 1, 2, 3]),
        _random_amount(rng),
    )
    return order_id, *[_or_null(rng, value) for value in values]
