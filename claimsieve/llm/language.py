"""Language identification with a string kernel and kernel ridge regression.

The kernel is a blended spectrum kernel: it counts the distinct character n-grams of length up to
`MAX_NGRAM` that two strings share, normalized so that self-similarity is one. Each text is compared
with only a few hundred landmarks (the Nystroem approximation), and a one-vs-rest ridge regression
maps these kernel values to a decision score per language.

Binary presence features saturate on very long texts, which contain nearly every n-gram. Texts are
therefore split into windows and the kernel is averaged over them. No text is truncated.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import lengths_to_run_ids, ranges, to_struct_array
from claimsieve.llm.parts import split_texts
from claimsieve.llm.tasks import (
    CHUNK_BYTES,
    broadcast,
    map_texts,
    iter_text_chunks,
    sanitize_text,
)
from claimsieve.llm.text import SPACE, normalize_texts
from claimsieve.operators.skew import top_k
from claimsieve.session import materialize

UNDETERMINED = "und"
MAX_NGRAM = 4
WINDOW_CHARS = 2048
NGRAM_BITS = 15
SAMPLE_TEXTS = 6000
LANDMARKS = 256
RIDGE = 0.01
MIN_SCORE = 0.4

_SOFTMAX_SCALE = 10
_WINDOWS_PER_BATCH = 32
_TRAINING_TASKS = 8
_RADIX = np.uint32(0x9E3779B1)


class LanguageModel(NamedTuple):
    """A language classifier with one row of `weights` per language.

    Each row sums the landmark n-gram vectors, weighted by their regression coefficients, so a
    single dot product replaces evaluating the kernel against every landmark.
    """

    languages: list[str]
    weights: np.ndarray


def train_language_model(
    labelled: DataFrame,
    sample_size: int = SAMPLE_TEXTS,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Train on the `text` and `lang` columns, ignoring rows with no label or no letters.

    Samples about `sample_size` distinct, untruncated texts by hash, balanced across languages.
    Requires at least one landmark per language. Returns a model with no languages if there are no
    usable rows.
    """
    spark = labelled.sparkSession
    sample = materialize(_sample_balanced(labelled, sample_size, landmarks))
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], np.zeros((0, 1 << NGRAM_BITS), np.float32))

    from_first_letter = F.substring(
        "text", F.regexp_instr("text", F.lit(r"\p{L}")), WINDOW_CHARS - 1
    )
    excerpts = sample.withColumn("text", from_first_letter)
    landmark_df = top_k(
        excerpts, ["lang"], ["draw", "text"], landmarks // len(languages)
    )
    texts = pa.array(sorted(row.text for row in landmark_df.select("text").collect()))
    basis = np.vstack(
        [
            presence * scale[:, None]
            for _, presence, scale in _iter_window_batches(texts)
        ]
    )
    # Most n-grams occur in no landmark and do not contribute to the kernel, so drop them.
    active_ngrams = np.flatnonzero(basis.any(axis=0))
    basis = basis[:, active_ngrams]

    landmarks_bc = broadcast(spark, (active_ngrams, basis))
    sums_df = sample.repartition(_TRAINING_TASKS).mapInArrow(
        partial(
            _accumulate_normal_equations, landmarks=landmarks_bc, languages=languages
        ),
        "sums binary",
    )
    moments = sum(np.frombuffer(row.sums) for row in sums_df.collect()).reshape(
        len(basis), -1
    )
    landmarks_bc.destroy()
    gram, targets = np.hsplit(moments, [len(basis)])
    penalty = ridge * (basis @ basis.T + 1e-4 * np.eye(len(basis)))
    weights = np.zeros((len(languages), 1 << NGRAM_BITS), np.float32)
    weights[:, active_ngrams] = np.linalg.solve(gram + penalty, targets).T @ basis
    return LanguageModel(languages, weights)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the columns `lang_pred` and `score` (0 to 1), predicted from `text` alone.

    The score is the softmax of the decision scores: about 0.5 for an even mix of two languages, and
    lower when no language matches. Ties are broken by language name. Texts that are null or have no
    letters get `und` and 0, as do all texts if the model has no languages.
    """
    predictions = _with_prediction(docs, model)
    row = (
        F.col("row")
        .withField("lang_pred", predictions.guess.lang)
        .withField("score", predictions.guess.score)
    )
    return predictions.select(row.alias("row")).select("row.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Iterable[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. A model with no languages cannot classify
    anything, so it only drops texts without letters.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    is_allowed = F.col("guess.lang").isin(
        list(model.languages if languages is None else languages)
    )
    predictions = _with_prediction(docs, model)
    return predictions.filter(is_allowed & (F.col("guess.score") >= min_score)).select(
        "row.*"
    )


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    model_bc = broadcast(docs.sparkSession, model)
    prediction = map_texts(
        lambda texts: _predict_language(texts, model_bc.value),
        "text",
        "lang string, score double",
    )
    return docs.select(F.struct("*").alias("row"), prediction.alias("guess"))


def _predict_language(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    if model.languages:
        logits, has_letter = _mean_window_products(texts, model.weights)
        odds = np.exp(_SOFTMAX_SCALE * (logits - logits.max(axis=1, keepdims=True)))
        labels[has_letter] = np.array(model.languages, object)[logits.argmax(axis=1)][
            has_letter
        ]
        scores[has_letter] = 1 / odds.sum(axis=1)[has_letter]
    return to_struct_array(lang=pa.array(labels, pa.string()), score=scores)


def _sample_balanced(
    labelled: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample distinct `lang` and `text` rows evenly by language. `draw` is a uniform text hash."""
    uniform_hash = F.shiftrightunsigned(F.xxhash64("text"), 11) / (1 << 53)
    valid_df = (
        labelled.select("lang", sanitize_text("text").alias("text"))
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", uniform_hash)
    )
    counts = (
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"there are more languages than the {max_languages} landmarks")
    fractions = [
        F.when(F.col("lang") == lang, sample_size / len(counts) / count)
        for lang, count in counts
    ]
    return valid_df.filter(
        F.col("draw") < F.coalesce(*fractions, F.lit(0.0))
    ).distinct()


def _accumulate_normal_equations(
    batches: Iterable[pa.RecordBatch], landmarks: Broadcast, languages: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the partition's `K.T @ K` and `K.T @ Y`, for kernels K and labels Y."""
    active_ngrams, basis = landmarks.value
    sums = np.zeros((len(basis), len(basis) + len(languages)))
    for chunk in iter_text_chunks(batches, CHUNK_BYTES):
        kernels, _ = _mean_window_products(chunk["text"], basis, active_ngrams)
        labels = np.array(chunk["lang"].to_pylist(), object)[:, None] == np.array(
            languages, object
        )
        sums += kernels.T @ np.hstack([kernels, labels])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _mean_window_products(
    texts: pa.Array, vectors: np.ndarray, ngrams: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's mean window dot products with `vectors`, and whether it has any window."""
    sums = np.zeros((len(texts), len(vectors)))
    window_counts = np.zeros(len(texts))
    for part in split_texts(texts, shared_words=0):
        for local_ids, presence, scale in _iter_window_batches(part.texts):
            np.add.at(
                sums,
                part.numbers[local_ids],
                (vectors @ presence[:, ngrams].T * scale).T,
            )
            np.add.at(window_counts, part.numbers[local_ids], 1)
    return sums / np.maximum(window_counts, 1)[:, None], window_counts > 0


def _iter_window_batches(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (text indices, hashed n-gram presence matrix, inverse L2 norms) per window batch."""
    (codes, bounds), _ = normalize_texts(texts, keep_digits=False)
    lengths = np.diff(bounds)
    window_counts = -(-lengths // WINDOW_CHARS)
    text_ids = lengths_to_run_ids(window_counts)
    window_offsets = (
        ranges(0, window_counts) * lengths[text_ids] // window_counts[text_ids]
    )
    window_bounds = np.append(bounds[text_ids] + window_offsets, len(codes))

    ngrams = []
    hashes = np.zeros(len(codes), np.uint32)
    text_starts = bounds[:-1][lengths > 0]
    for _ in range(MAX_NGRAM):
        hashes = (hashes + codes) * _RADIX
        ngrams.append(hashes >> (32 - NGRAM_BITS))
        # Extend the n-grams to the left, padding the start of each text with spaces.
        codes = np.roll(codes, 1)
        codes[text_starts] = SPACE

    for start in range(0, len(text_ids), _WINDOWS_PER_BATCH):
        batch_bounds = window_bounds[start : start + _WINDOWS_PER_BATCH + 1]
        presence = np.zeros((len(batch_bounds) - 1, 1 << NGRAM_BITS), np.float32)
        row_starts = lengths_to_run_ids(np.diff(batch_bounds)) << NGRAM_BITS
        for buckets in ngrams:
            presence.ravel()[
                row_starts + buckets[batch_bounds[0] : batch_bounds[-1]]
            ] = 1
        scale = np.vecdot(presence, presence) ** -0.5
        yield text_ids[start : start + len(presence)], presence, scale
