import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import lm_scoring
from claimsieve.llm.maxent import MaxentModel
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

SMALL_MODEL_PARAMS = {"frequent_words": 50, "classes": 4, "hash_bits": 8, "steps": 3}
TRAINING_TEXTS = [
    *[f"{generate_text(9, n)} one two Three four" for n in range(300)],
    *EDGE_CASE_TEXTS,
    "z" * 3000,
]


def reference_tokenize(text):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), None]


@pytest.fixture(scope="module")
def model(spark):
    return lm_scoring.train_corpus_model(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), **SMALL_MODEL_PARAMS
    )


@pytest.fixture
def random_model():
    frequencies = 1 / np.arange(1.0, 31)
    maxent = MaxentModel.unigram(frequencies, classes=4, hash_bits=5)
    maxent.weights += np.random.default_rng(0).normal(0, 0.3, maxent.weights.shape)
    return maxent, frequencies / frequencies.sum()


def test_next_token_probabilities_sum_to_one(random_model):
    maxent, unigram = random_model
    for history in ([], [3], [29, 0, 12, 7]):
        texts = np.array([[*history, token] for token in range(30)])
        gains = maxent.log_gains(texts.ravel(), np.arange(31) * texts.shape[1])
        assert (unigram * 10 ** gains.reshape(30, -1)[:, -1]).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_sampled_gradient_matches_finite_difference(random_model):
    (maxent, _), text, copies = random_model, np.array([0, 9, 2, 29]), 20_000
    counts = np.zeros((maxent.weights.size, 2), np.int64)
    maxent.tally(
        np.tile(text, copies), 4 * np.arange(copies + 1), np.arange(copies), counts
    )
    baseline = maxent.log_gains(text, np.array([0, 4])).sum()
    for weight_idx in np.flatnonzero(counts.any(axis=1)):
        maxent.weights.ravel()[weight_idx] += 0.01
        slope = (
            (maxent.log_gains(text, np.array([0, 4])).sum() - baseline)
            * math.log(10)
            / 0.01
        )
        maxent.weights.ravel()[weight_idx] -= 0.01
        assert (
            counts[weight_idx, 0] - counts[weight_idx, 1]
        ) / copies == pytest.approx(slope, abs=0.025)


def test_base_scores_use_exact_counts_for_frequent_and_rare_words(spark, model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    assert (model.tokens, model.words) == (counts.total(), len(counts))
    assert 0 < len(model.frequent) <= 50
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "ONE unseen", generate_text(100_000)]),
        (20, "a"),
        (20, "two two"),
    ]
    rows += [(None, generate_text(30))] * 2
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        base_score = sum(
            math.log10((n + 0.1) / (model.tokens + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        expected.append(
            (
                doc_id,
                len(token_counts),
                np.count_nonzero(token_counts),
                pytest.approx(base_score, rel=1e-10),
            )
        )
    scored_df = lm_scoring.score_texts(
        make_documents_df(spark, rows).withColumn("row", F.lit(1)), model
    )
    actual = collect_sorted_rows(scored_df)
    assert [row[:4] for row in actual] == expected
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_held_out_text_scores_higher_in_training_word_order(spark, model):
    prefix = generate_text(9, "held out")
    docs_df = make_documents_df(
        spark,
        [(0, f"{prefix} one two three four"), (1, f"{prefix} four three two one")],
    )
    forward_row, reversed_row = collect_sorted_rows(
        lm_scoring.score_texts(docs_df, model), "doc_id", "base_score", "score"
    )
    assert forward_row[1] == pytest.approx(reversed_row[1])
    assert forward_row[2] > forward_row[1] + 2 and forward_row[2] > reversed_row[2] + 4


def test_training_is_independent_of_partitioning(spark, model):
    single_partition_model = lm_scoring.train_corpus_model(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)).coalesce(1),
        **SMALL_MODEL_PARAMS,
    )
    assert np.array_equal(single_partition_model.maxent.weights, model.maxent.weights)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = lm_scoring.train_corpus_model(
        make_documents_df(spark, []), **SMALL_MODEL_PARAMS
    )
    scored_df = lm_scoring.score_texts(
        make_documents_df(spark, [(1, "a b")]), empty_model
    )
    assert collect_sorted_rows(scored_df) == [(1, 3, 0, 0, 0)]
