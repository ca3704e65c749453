import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import language
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)


def make_labelled_rows(seeds, num_words):
    return [
        (seed, generate_text(num_words, seed, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def training(spark):
    invalid_rows = [(0, None, "xx"), (0, "123", "xx"), (0, generate_text(30), None)]
    return make_documents_df(
        spark,
        [
            *make_labelled_rows(range(60), 40),
            *invalid_rows,
            *make_labelled_rows([0], 40)[:1] * 100,
        ],
    )


@pytest.fixture(scope="module")
def model(training):
    return language.train_language_model(training, landmarks=30)


def test_kernel_equals_normalised_shared_ngram_count():
    def extract_ngrams(text):
        padded = f"   {text} "
        return {
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in range(1, 5)
        }

    texts = ["banana bread", "bandana", "über"]
    ((_, features, scale),) = language._iter_window_batches(pa.array(texts))
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets]
        for b in ngram_sets
    ]
    assert features @ features.T * np.outer(scale, scale) == pytest.approx(
        np.array(expected)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    docs = make_documents_df(spark, make_labelled_rows(range(100, 200), 6)).withColumn(
        "score", F.lit("old")
    )
    predictions_df = language.identify_language(docs, model)
    assert model.languages == ["de", "en", "fr"]
    assert predictions_df.columns == [*docs.columns, "lang_pred"]
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.5 AND 1").count()
        >= 297
    )


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    texts = [
        f"{generate_text(5000)} {generate_text(120_000, 0, 'de')}",
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = language.identify_language(
        make_documents_df(spark, enumerate(texts)), model
    )
    rows = collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert rows[0][1] == "de"
    for text, (_, lang, score) in zip(texts, rows, strict=True):
        assert (lang != "und") == (0 < score <= 1) == any(map(str.isalpha, text or ""))


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        generate_text(30, "a"),
        generate_text(30, "b", "fr"),
        "привет как дела у вас сегодня",
        "42",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts)).withColumn("guess", F.lit(1))
    assert collect_sorted_rows(
        language.filter_by_language(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id < 2"))
    assert collect_sorted_rows(
        language.filter_by_language(docs, model, languages=["fr"]), "doc_id"
    ) == [(1,)]


def test_model_is_independent_of_ids_and_partitioning(training, model):
    repartitioned_df = training.withColumn("doc_id", F.lit(None)).repartition(5)
    retrained_model = language.train_language_model(repartitioned_df, landmarks=30)
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-4)


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = make_documents_df(spark, [(1, "words"), (2, "12")])
    model = language.train_language_model(docs)
    predictions_df = language.identify_language(docs, model)
    assert collect_sorted_rows(predictions_df, "lang_pred", "score") == [("und", 0)] * 2
    assert collect_sorted_rows(language.filter_by_language(docs, model), "doc_id") == [
        (1,)
    ]
