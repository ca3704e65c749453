import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import licenses
from claimsieve.llm.license_templates import CATEGORIES, TEMPLATES
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(
        TEMPLATES, licenses.MIN_CONTAINMENT, licenses.FALSE_NEGATIVE_RATE
    )


def test_each_template_matches_only_its_own_license_at_any_offset(index):
    for license_id, template in TEMPLATES:
        assert license_id in CATEGORIES
        texts = [
            f"{generate_text(prefix_words, prefix_words)} {template} {generate_text(prefix_words % 3)}"
            for prefix_words in range(20)
        ]
        for text, notices in zip(texts, index.notices(pa.array(texts)).to_pylist()):
            start = text.index(template)
            assert [tuple(notice.values()) for notice in notices] == [
                (license_id, start, start + len(template), 1.0)
            ]


def test_lsh_lookup_matches_exact_containment():
    rng = random.Random(0)
    templates = [
        [f"w{n}x{position}" for position in range(rng.randint(3, 90))]
        for n in range(300)
    ]
    index = licenses.TemplateIndex(
        [(str(n), " ".join(template)) for n, template in enumerate(templates)],
        0.8,
        1e-3,
    )
    texts, expected = [], []
    for template_id, words in enumerate(templates):
        edited = [
            rng.choices([word, "other", f"{word} more"], [90, 6, 4])[0]
            for word in words
        ]
        edited = " ".join(edited).split()
        shingles = set(zip(words, words[1:]))
        containment = len(shingles & set(zip(edited, edited[1:]))) / len(shingles)
        texts.append(
            " ".join(
                [
                    generate_text(rng.randrange(200), template_id),
                    *edited,
                    generate_text(100),
                ]
            )
        )
        expected.append(
            [(str(template_id), pytest.approx(containment))] * (containment >= 0.8)
        )
    actual = index.notices(pa.array(texts)).to_pylist()
    assert 100 < sum(map(len, expected)) < 280
    assert [
        [(notice["license"], notice["containment"]) for notice in row] for row in actual
    ] == expected


def test_scan_handles_edge_case_and_long_documents(spark):
    long_text = f"{generate_text(100_000)} Released under the MIT License."
    multi_notice_text = (
        "ALL RIGHTS\nRESERVED!! é Licensed under CC BY-NC 4.0. All rights reserved"
    )
    rows = [
        (0, long_text),
        (1, multi_notice_text),
        (1, multi_notice_text),
        *enumerate(["all rights", "reserved", *EDGE_CASE_TEXTS], 2),
    ]
    scanned_df = licenses.scan_licenses(
        make_documents_df(spark, rows).withColumn("notices", F.lit(1))
    )
    multi_notice_row = (
        1,
        ["All-Rights-Reserved", "CC-BY-NC-4.0", "All-Rights-Reserved"],
    )
    expected = [
        (0, ["MIT"]),
        multi_notice_row,
        multi_notice_row,
        *[(doc_id, []) for doc_id, _ in rows[3:]],
    ]
    assert collect_sorted_rows(scanned_df, "doc_id", "notices.license") == expected


def test_rejects_template_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="words or more"):
        licenses.TemplateIndex([("X", "free")], 0.8, 1e-3)
