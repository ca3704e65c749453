"""Test that processing long texts in chunks limits memory use without changing the results."""

import re
import tracemalloc
from functools import partial
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimsieve.llm import language, licenses, parts, pii, simhash
from claimsieve.llm.crf import ChainCrf
from claimsieve.llm.decontamination import LeakRule, PassageIndex
from claimsieve.llm.license_templates import TEMPLATES
from claimsieve.llm.word_shapes import FEATURE_COUNT
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_simhash import plain_fingerprint

TEXT_FRAGMENTS = ["a", "É", "漢", "🙂", "_", ".", " ", "\n", " ", " " * 20, "b" * 20]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80).map("".join), max_size=4
)
BENCHMARK_ITEMS = [
    generate_text(12, "item"),
    " ".join(generate_text(9, "letters").replace(" ", "")),
]


def leak_finder():
    return PassageIndex(
        pa.array(range(len(BENCHMARK_ITEMS))), pa.array(BENCHMARK_ITEMS), LeakRule()
    ).leaks


def notice_finder():
    return licenses.TemplateIndex(
        TEMPLATES, licenses.MIN_CONTAINMENT, licenses.FALSE_NEGATIVE_RATE
    ).notices


def fingerprinter():
    return partial(simhash._compute_fingerprints, shingle_words=4)


def language_guesser():
    weights = np.ones((1, 1 << language.NGRAM_BITS), np.float32)
    return partial(
        language._predict_language, model=language.LanguageModel(["en"], weights)
    )


def span_finder():
    crf = ChainCrf(
        np.zeros((FEATURE_COUNT, 1), np.float32), np.zeros((1, 1), np.float32)
    )
    return partial(pii._find_all_spans, tagger=pii.PiiTagger([], crf))


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(TEXTS_STRATEGY, st.integers(0, 3), st.integers(1, 30))
def test_each_ngram_and_character_is_assigned_to_exactly_one_chunk(
    texts, overlap, chunk_size
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text)
        return [words[n : n + overlap + 1] for n in range(len(words) - overlap)]

    ngrams = [[] for _ in texts]
    reassembled = ["" for _ in texts]
    with patch.object(parts, "PART_CHARS", chunk_size):
        for chunk in parts.split_texts(pa.array(texts, pa.string()), overlap):
            for text_idx, text in zip(
                chunk.numbers, chunk.texts.to_pylist(), strict=True
            ):
                ngrams[text_idx] += extract_ngrams(text)
                reassembled[text_idx] += text[
                    chunk.own_start - chunk.offset : chunk.own_end - chunk.offset
                ]
    assert (ngrams, reassembled) == (list(map(extract_ngrams, texts)), texts)


@settings(deadline=None, database=None, derandomize=True)
@given(TEXTS_STRATEGY, st.integers(1, 30))
def test_fingerprints_are_independent_of_chunk_size(texts, chunk_size):
    texts = [*texts, generate_text(20, chunk_size)]
    with patch.object(parts, "PART_CHARS", chunk_size):
        assert fingerprinter()(pa.array(texts)).to_pylist() == list(
            map(plain_fingerprint, texts)
        )


@pytest.mark.parametrize("gap", [" ", " -- " * 40])
def test_leak_spanning_chunk_boundary_is_detected(monkeypatch, gap):
    monkeypatch.setattr(parts, "PART_CHARS", 100)
    find_leaks = leak_finder()
    suffix = generate_text(200, "after", "fr")
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        leak = item.replace(" ", gap)
        for prefix in (
            generate_text(n_words, n_words, "fr") for n_words in range(1, 120, 7)
        ):
            ((actual,),) = find_leaks(
                pa.array([f"{prefix} {leak} {suffix}"])
            ).to_pylist()
            start = len(prefix) + 1
            assert tuple(actual.values()) == (item_id, start, start + len(leak), 0, 1.0)


def test_notice_spanning_chunk_boundary_is_detected_once(monkeypatch):
    notices = " ".join(
        f"{generate_text(40, n)} {template}"
        for n, (_, template) in enumerate(TEMPLATES)
    )
    find_notices = notice_finder()
    texts = pa.array([notices, *EDGE_CASE_TEXTS[1:], "All rights reserved"])
    expected = find_notices(texts).to_pylist()
    assert [notice["license"] for notice in expected[0]] == [
        license_id for license_id, _ in TEMPLATES
    ]
    monkeypatch.setattr(parts, "PART_CHARS", 100)
    assert find_notices(texts).to_pylist() == expected


@pytest.mark.parametrize(
    "make", [leak_finder, notice_finder, fingerprinter, language_guesser, span_finder]
)
def test_peak_memory_grows_by_at_most_a_small_multiple_of_text_size(monkeypatch, make):
    monkeypatch.setattr(parts, "PART_CHARS", 20_000)
    process_texts = make()
    page = "".join(f"{generate_text(15, n)}\n" for n in range(1000))

    def measure_peak_bytes(n_pages):
        texts = pa.array([page * n_pages])
        tracemalloc.start()
        try:
            process_texts(texts)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(1) + 4 * 4 * len(page) > measure_peak_bytes(5)
