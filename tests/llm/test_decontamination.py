import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import decontamination
from claimsieve.llm.decontamination import LeakRule, PassageIndex
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

BENCHMARK_ITEMS = [
    (1, generate_text(40, "one")),
    (2, generate_text(8, "two", "de")),
    (3, "too short"),
    (4, None),
    (5, ""),
]


def substring_edit_distance(pattern, text):
    """Return the minimum edit distance to any substring of `text`, using the full DP table."""
    positions = np.arange(len(text) + 1)
    row = np.zeros_like(positions)
    chars = np.array(list(text), "U1")
    for pattern_char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != pattern_char))
        )
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice(
            [("", 1), (rng.choice("abc"), 0), (rng.choice("abc"), 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


@pytest.mark.parametrize("hits_at_once", [2_000_000, 500])
@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(40, 12, 0.2, 4), LeakRule(30, 10, 0, 5)]
)
def test_passage_index_matches_brute_force(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)

    def generate_string(min_length, max_length):
        return "".join(rng.choices("abc", k=rng.randint(min_length, max_length)))

    items = [generate_string(rule.min_chars, rule.passage_chars) for _ in range(7)] + [
        "ab" * 15
    ]
    budgets = rule.budget(np.array(list(map(len, items))))
    texts = ["ab" * 200, ""]
    for item, budget in list(zip(items, budgets)) * 8:
        edited_item = apply_random_edits(
            item, rng.randint(budget // 2, 2 * budget + 1), rng
        )
        texts.append(generate_string(0, 9) + edited_item + generate_string(0, 9))
    for item, budget in zip(items, budgets):
        mid = len(item) // 2
        texts += [item[:mid], item[mid:], item[:mid] + "z" * budget + item[mid:]]
        texts += [
            item[:mid] + item[mid + budget :],
            item[budget:],
            item[: len(item) - budget],
        ]

    index = PassageIndex(pa.array(range(len(items))), pa.array(items), rule)
    for text, leaks in zip(texts, index.leaks(pa.array(texts)).to_pylist()):
        distances = enumerate(substring_edit_distance(item, text) for item in items)
        expected = {
            item_id: edits for item_id, edits in distances if edits <= budgets[item_id]
        }
        assert {leak["item_id"]: leak["edits"] for leak in leaks} == expected
        for leak in leaks:
            span = text[leak["start"] : leak["end"]]
            assert (
                substring_edit_distance(items[leak["item_id"]], span) == leak["edits"]
            )


@pytest.mark.parametrize("at_once", [2_000_000, 50])
@pytest.mark.parametrize(
    "rule", [LeakRule(), LeakRule(40, 12, 0.2, 4), LeakRule(30, 10, 0, 5)]
)
def test_passage_index_matches_brute_force_for_long_items(monkeypatch, rule, at_once):
    monkeypatch.setattr(decontamination, "_HITS_AT_ONCE", at_once)
    monkeypatch.setattr(decontamination, "_BANDS_AT_ONCE", at_once)
    rng = random.Random(at_once)
    size = rule.passage_chars
    budget = int(rule.budget(np.array(size)))
    items = ["".join(rng.choices("abcd", k=size + 45)), "ab" * (size // 2 + 2)]
    # The excerpts are synthetic and deliberately corrupted.
    texts = [items[0][: size // 2], items[0][size // 2 :], "", "ab" * size]
    for pos in range(46):
        excerpt = apply_random_edits(
            items[0][pos : pos + size], rng.randint(0, 2 * budget + 1), rng
        )
        texts.append("z" * rng.randint(0, 9) + excerpt + "z" * rng.randint(0, 9))

    index = PassageIndex(pa.array(range(len(items))), pa.array(items), rule)
    for text, leaks in zip(texts, index.leaks(pa.array(texts)).to_pylist()):
        expected = []
        for item_id, item in enumerate(items):
            edits = [
                substring_edit_distance(item[pos : pos + size], text)
                for pos in range(len(item) - size + 1)
            ]
            if min(edits) <= budget:
                expected.append(
                    (item_id, min(edits), np.mean(np.array(edits) <= budget))
                )
        assert [
            (leak["item_id"], leak["edits"], leak["item_share"]) for leak in leaks
        ] == expected


def test_detects_excerpt_from_any_offset_of_long_item(spark):
    item = BENCHMARK_ITEMS[0][1]
    filler = generate_text(20, "around", "fr")
    excerpts = [
        item[pos : pos + size]
        for size in (80, 90, 102)
        for pos in range(len(item) - size + 1)
    ]
    docs = make_documents_df(
        spark, enumerate(f"{filler} {excerpt} {filler}" for excerpt in excerpts)
    )
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id int, text string")
    leaks = collect_sorted_rows(
        decontamination.find_leaks(docs, benchmark_df), "doc_id", "item_id", "edits"
    )
    assert leaks == [(doc_id, 1, 0) for doc_id in range(len(excerpts))]
    assert (
        collect_sorted_rows(decontamination.drop_contaminated(docs, benchmark_df)) == []
    )


@pytest.mark.parametrize("max_index_chars", [decontamination.MAX_INDEX_CHARS, 150])
def test_detects_leaks_and_keeps_clean_documents(spark, max_index_chars):
    long_item = BENCHMARK_ITEMS[0][1]
    short_item = BENCHMARK_ITEMS[1][1]
    filler = generate_text(120_000, "filler", "fr")
    # The benchmark items are deliberately reformatted, misspelt and truncated.
    contaminated_texts = [
        f"🙂 é {long_item}.",
        long_item.upper().replace(" ", "!!\n"),
        short_item[:20] + "x" + short_item[21:],
        f"{generate_text(30, 0, 'fr')} {long_item[70:200]}",
        f"{filler} {short_item}",
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "too short",
        long_item[:50],
        generate_text(500, "other"),
    ]
    rows = [*enumerate(contaminated_texts + clean_texts), (0, contaminated_texts[0])]
    docs = make_documents_df(spark, rows).withColumn("leaks", F.lit(1))
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS * 2, "item_id int, text string"
    )

    leaks = collect_sorted_rows(
        decontamination.find_leaks(docs, benchmark_df, max_index_chars=max_index_chars)
    )
    assert [(row[0], row[1], row[4]) for row in leaks] == [
        (0, 1, 0),
        (0, 1, 0),
        (1, 1, 0),
        (2, 2, 1),
        (3, 1, 0),
        (4, 2, 0),
    ]
    assert leaks[0][2:] == (4, 4 + len(long_item), 0, 1.0)
    assert leaks[-1][2:4] == (len(filler) + 1, len(contaminated_texts[-1]))
    assert 0 < leaks[-2][5] < 0.5
    clean_df = decontamination.drop_contaminated(
        docs, benchmark_df, max_index_chars=max_index_chars
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs.filter(F.col("doc_id") >= len(contaminated_texts))
    )


def test_empty_benchmark_yields_no_leaks_and_no_shuffle(spark):
    docs = spark.createDataFrame([(1, generate_text(50))], "doc_id long, text string")
    leaks_df = decontamination.find_leaks(
        docs, spark.createDataFrame([], "item_id long, text string")
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
    assert collect_sorted_rows(leaks_df) == []
