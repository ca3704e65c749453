"""Train a maximum-entropy language model on a corpus and score texts with it.

Texts are tokenized with `split_ascii_words`, and an end token is appended. Token counts are exact,
and the vocabulary stays distributed: the most frequent words are broadcast and the rest are joined.

Training runs one epoch of synchronous mini-batch gradient ascent. Texts are hashed into a few
mini-batches. For each one, tasks compute gradient counts under the current weights, Spark sums
them, and the weights are updated. The counts are integers, so the model does not depend on the
partitioning.

Tokens that share a slot split its probability in proportion to their smoothed counts, so the model
is a distribution over the full vocabulary plus one unknown token.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import to_list_array, to_struct_array
from claimsieve.llm.maxent import MaxentModel
from claimsieve.llm.tasks import (
    broadcast,
    limit_arrow_batch_size,
    map_texts,
    iter_text_chunks,
    sanitize_text,
)
from claimsieve.llm.text import split_ascii_words
from claimsieve.operators.skew import salted_join
from claimsieve.session import materialize, shuffle_partitions

SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 18
CLASSES = 32
HASH_BITS = 13
STEPS = 6

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = ""
_MAX_FREQUENT_WORD_BYTES = 64
_CHUNK_BYTES = 2_200_000
_MAX_BUFFERED_WORDS = 1_000_000
_COUNTS_PER_BLOCK = 1 << 14
_PARTIAL_SCORES_SCHEMA = (
    "tokens long, known long, log_counts double, gain double, rare array<string>"
)


class CorpusModel(NamedTuple):
    """A trained maximum-entropy model and its vocabulary.

    `frequent` holds `word` and `count` ordered by token ID, and the materialized DataFrame `rare`
    holds them for all other words. `tokens` and `words` are the total and distinct token counts.
    """

    maxent: MaxentModel
    frequent: pa.Table
    rare: DataFrame
    tokens: int
    words: int


def train_corpus_model(
    docs: DataFrame,
    frequent_words: int = FREQUENT_WORDS,
    classes: int = CLASSES,
    hash_bits: int = HASH_BITS,
    steps: int = STEPS,
) -> CorpusModel:
    """Train on `doc_id` and `text`, treating null texts as empty and keeping duplicate rows.

    Each feature has 2 ** `hash_bits` weight rows per softmax (class and slot). `docs` is scanned
    once to count tokens and once per step. With empty input, the model assigns every text
    probability one.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        sanitize_text("text").alias("text"), F.xxhash64("doc_id", "text").alias("seed")
    )
    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word string, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    is_frequent = (
        F.col("count") > _find_rare_threshold(vocabulary, frequent_words)
    ) & (F.octet_length("word") <= _MAX_FREQUENT_WORD_BYTES)
    frequent = vocabulary.filter(is_frequent).toArrow()
    frequent = frequent.sort_by(
        [("count", "descending"), ("word", "ascending")]
    ).combine_chunks()

    smoothed_counts = frequent["count"].to_numpy() + SMOOTHING
    rare_mass = (
        num_tokens
        - frequent["count"].to_numpy().sum()
        + SMOOTHING * (vocab_size + 1 - len(smoothed_counts))
    )
    maxent = MaxentModel.unigram(
        np.append(smoothed_counts, rare_mass), classes, hash_bits
    )
    curvature = np.zeros_like(maxent.weights)
    for step in range(steps if num_tokens else 0):
        batch = docs.filter(F.pmod("seed", steps) == step)
        maxent.step(_compute_gradient_counts(batch, maxent, frequent, steps), curvature)
    return CorpusModel(
        maxent, frequent, vocabulary.filter(~is_frequent), num_tokens, vocab_size
    )


def score_texts(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score` per row.

    `base_score` is the text's log10 probability under the smoothed unigram model, and `score` is
    the same under the maximum-entropy model. Null or empty texts consist of the end token only.
    Rows with duplicate or null IDs are scored independently.
    """
    model_bc = broadcast(docs.sparkSession, (model.maxent, model.frequent))
    partial_scores = map_texts(
        lambda texts: _compute_partial_scores(texts, *model_bc.value),
        "text",
        _PARTIAL_SCORES_SCHEMA,
        _CHUNK_BYTES,
    )
    scored = docs.select("doc_id", partial_scores.alias("sums")).select(
        "doc_id", "sums.*"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Salt the join to handle skew: a word that is rare in training may be common in these texts.
    rare_words = scored.select("row", F.posexplode("rare").alias("place", "word"))
    rare_sums = (
        salted_join(rare_words, model.rare, ["word"])
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("rare_log_counts"),
        )
    )
    oov_log_prob = float(
        np.log10(SMOOTHING / (model.tokens + SMOOTHING * (model.words + 1)))
    )
    base_score = (
        oov_log_prob * F.col("tokens")
        + F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
    )
    return scored.join(rare_sums, "row", "left").select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain")).alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens with a map-side combiner, flushing when the buffer grows too large."""
    buffer: list[pa.Table] = []

    def merge_counts() -> pa.Table:
        sums = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns(["word", "count"])

    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        word_counts = split_ascii_words(chunk["text"])[0].value_counts()
        buffer.append(pa.table(word_counts.flatten(), ["word", "count"]))
        buffer.append(pa.table([[_END_TOKEN], [len(chunk)]], schema=buffer[0].schema))
        if sum(map(len, buffer)) > _MAX_BUFFERED_WORDS:
            buffer = [merge_counts()]
            if len(buffer[0]) > _MAX_BUFFERED_WORDS // 2:
                yield from buffer.pop().to_batches()
    if buffer:
        yield from merge_counts().to_batches()


def _find_rare_threshold(vocabulary: DataFrame, frequent_words: int) -> int:
    """Return the smallest count exceeded by at most `frequent_words` words."""
    histogram = vocabulary.groupBy(F.col("count").alias("times")).count()
    top_bins = histogram.orderBy(F.desc("times")).limit(frequent_words + 1).toArrow()
    exceeds_limit = np.cumsum(top_bins["count"].to_numpy()) > frequent_words
    return int(top_bins["times"].to_numpy()[exceeds_limit].max(initial=0))


def _encode_tokens(
    texts: pa.Array, frequent: pa.Table
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts` and return the tokens, their token IDs and the per-text bounds."""
    words, bounds = split_ascii_words(texts)
    take_indices = np.insert(np.arange(len(words)), bounds[1:], len(words))
    tokens = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)]).take(
        take_indices
    )
    token_ids = (
        pc.index_in(tokens, frequent["word"]).fill_null(len(frequent)).to_numpy()
    )
    return tokens, token_ids, bounds + np.arange(len(bounds))


def _compute_gradient_counts(
    batch: DataFrame, maxent: MaxentModel, frequent: pa.Table, steps: int
) -> np.ndarray:
    """Return the observed and expected counts for each weight, summed over `batch`."""
    spark = batch.sparkSession
    model_bc = broadcast(spark, (maxent, frequent))
    # Each task shuffles counts for a large part of the model, so keep the number of tasks low.
    num_tasks = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // steps
    )
    blocks = (
        batch.coalesce(num_tasks)
        .mapInArrow(
            partial(_accumulate_block_counts, model=model_bc),
            "block long, counts binary",
        )
        .repartition("block")
        .mapInArrow(_sum_blocks, "block long, counts binary")
        .toArrow()
    )
    model_bc.destroy()
    counts = np.zeros(
        (-(-2 * maxent.weights.size // _COUNTS_PER_BLOCK), _COUNTS_PER_BLOCK),
        np.float32,
    )
    for block_id, sums in zip(*blocks.columns):
        counts[block_id.as_py()] = np.frombuffer(sums.as_buffer(), np.float32)
    return counts.reshape(-1, 2)[: maxent.weights.size]


def _accumulate_block_counts(
    batches: Iterable[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's compressed gradient counts, one row per block of weights."""
    maxent, frequent = model.value
    counts = np.zeros(2 * maxent.weights.size, np.uint32)
    for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
        _, token_ids, bounds = _encode_tokens(chunk["text"], frequent)
        maxent.tally(token_ids, bounds, chunk["seed"].to_numpy(), counts)
    blocks = np.pad(counts, (0, -len(counts) % _COUNTS_PER_BLOCK)).reshape(
        -1, _COUNTS_PER_BLOCK
    )
    # Nearly all counts are small, so they compress well once split into byte planes.
    compressed = [
        pa.compress(block[:, None].view(np.uint8).T.tobytes(), "zstd", True)
        for block in blocks
    ]
    yield pa.record_batch({"block": np.arange(len(blocks)), "counts": compressed})


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(partial(np.zeros, _COUNTS_PER_BLOCK, np.int64))
    for batch in batches:
        for block_id, compressed in zip(*batch.to_pydict().values()):
            planes = np.frombuffer(
                pa.decompress(compressed, 4 * _COUNTS_PER_BLOCK, "zstd"), np.uint8
            )
            sums[block_id] += planes.reshape(4, -1).T.ravel().view(np.uint32)
    for block_id, total in sums.items():
        yield pa.record_batch(
            {"block": [block_id], "counts": [total.astype(np.float32).tobytes()]}
        )


def _compute_partial_scores(
    texts: pa.Array, maxent: MaxentModel, frequent: pa.Table
) -> pa.StructArray:
    """Return each text's frequent-token sums, gain over the unigram model, and remaining tokens."""
    tokens, token_ids, bounds = _encode_tokens(texts, frequent)
    log_counts = np.append(np.log10(frequent["count"].to_numpy() / SMOOTHING + 1), 0)
    rare_indices = np.flatnonzero(token_ids == len(frequent))
    rare_bounds = np.searchsorted(rare_indices, bounds)
    return to_struct_array(
        tokens=np.diff(bounds),
        known=np.diff(bounds) - np.diff(rare_bounds),
        log_counts=np.add.reduceat(log_counts[token_ids], bounds[:-1]),
        gain=np.add.reduceat(maxent.log_gains(token_ids, bounds), bounds[:-1]),
        rare=to_list_array(rare_bounds, tokens.take(rare_indices)),
    )
