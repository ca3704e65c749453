import itertools
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from claimsieve.llm import packing, tokens
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's <|endoftext|>ΟΔΟΣ ΟΔΟΣ.",
    *[generate_text(n * n, n, "fr") for n in range(1, 20)],
]


def get_vocabulary_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_across_cache_evictions(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_MEMO_BYTES", 2000)
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(name)))
    texts = TEXTS[1:]
    encoder = tokens.TextEncoder(tokenizer.to_str())
    for batch in (texts[:12], texts, texts[::-1], [""], ["a `quoted` ` word"]):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert (
            list(map(unpacked, encoder.encode(pa.array(batch)).to_pylist())) == expected
        )


def assert_encoding_matches(tokenizer, texts):
    encoded = tokens.TextEncoder(tokenizer.to_str()).encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(unpacked, encoded.to_pylist())) == expected


def test_encoder_matches_tokenizer_on_words_with_adjacent_symbols():
    symbols = [*map(chr, range(384)), "\u030c", "'s", "<|endoftext|>", "<|ENDOFTEXT|>"]
    templates = ["{}", "J{}", "{}ab", "Word{}.", "word.{}", "wo{}rd?!", "{0}{0},"]
    texts = [template.format(symbol) for symbol in symbols for template in templates]
    assert_encoding_matches(Tokenizer.from_file(str(get_vocabulary_path())), texts)


def test_plain_words_bypass_pre_tokenization(monkeypatch):
    monkeypatch.setattr(tokens.TextEncoder, "_tokenize_line", None)
    texts = [f"{generate_text(200, lang=lang).title()}." for lang in ("en", "de", "fr")]
    assert_encoding_matches(Tokenizer.from_file(str(get_vocabulary_path())), texts)


def test_encoder_matches_tokenizers_that_split_plain_words():
    extended_tokenizer, splitting_tokenizer = (
        Tokenizer.from_file(str(get_vocabulary_path())) for _ in range(2)
    )
    extended_tokenizer.add_tokens(["ingand"])
    splitting_tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"\S{1,3}"), "removed", invert=True
    )
    for tokenizer in (extended_tokenizer, splitting_tokenizer):
        assert_encoding_matches(
            tokenizer, ["singanddance, theingand", generate_text(200)]
        )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_sequence_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in packing.minimum_slack_patterns(remaining.copy(), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subsets = itertools.product(*[(0, length) for length in others])
            best_fill = max(
                total for total in map(sum, subsets) if total <= 30 - longest
            )
            assert (
                pattern <= remaining and sum(pattern.elements()) == longest + best_fill
            )
            remaining -= pattern
    assert not remaining


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*TEXTS, generate_text(30_000)]
    docs_df = make_documents_df(spark, enumerate(texts)).withColumn("ids", F.lit(0))
    packed_df = packing.pack_pieces(
        packing.tokenize_into_pieces(docs_df, str(get_vocabulary_path()), 2, 96), 96
    )
    rows = collect_sorted_rows(
        packing.build_sequences(packed_df, 0, 96), "sequence_id", "tokens", "ids"
    )
    assert [row[0] for row in rows] == list(range(len(rows)))
    assert all(
        len(ids) == 4 * (n_tokens if n_tokens.bit_count() == 1 else 96)
        for _, n_tokens, ids in rows
    )
    assert sum(row[1] for row in rows) > 0.995 * 96 * len(rows)

    restored = defaultdict(list)
    columns = "doc_id", "start", "sequence_id", "offset", "length"
    for doc_id, start, sequence_id, offset, length in collect_sorted_rows(
        packed_df, *columns
    ):
        assert start == len(restored[doc_id])
        restored[doc_id] += unpacked(rows[sequence_id][2])[offset : offset + length]
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert list(restored.values()) == expected


@pytest.mark.parametrize(("short_docs", "longest_piece"), [(40, 33), (0, 32)])
def test_documents_are_split_further_only_when_slack_cannot_be_filled(
    spark, short_docs, longest_piece
):
    docs_df = make_documents_df(
        spark, enumerate(["a " * 32] * 40 + ["b " * 30] * short_docs)
    )
    packed_df = packing.pack_documents(
        docs_df, str(get_vocabulary_path()), 2, capacity=64
    )
    total_tokens = 33 * 40 + 31 * short_docs
    summary = packed_df.agg(
        F.max("length"), F.sum(F.length("ids")) / 4, F.max("sequence_id")
    ).first()
    assert summary == (longest_piece, total_tokens, (total_tokens - 1) // 64)


def test_duplicate_pieces_with_skewed_lengths_get_distinct_positions(spark, set_conf):
    rows = (
        [(n, 3, "old") for n in range(300)] + [(None, 7, None)] * 40 + [(1, 1, "")] * 80
    )
    pieces_df = spark.createDataFrame(rows, "rank long, length int, offset string")
    placements = collect_sorted_rows(
        packing.pack_pieces(pieces_df, 10), "sequence_id", "offset", "length", "rank"
    )
    assert len(placements) == len(rows)
    sequence_lengths = Counter()
    for sequence_id, offset, length, _ in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (len(sequence_lengths), max(sequence_lengths.values())) == (127, 10)
    set_conf("spark.sql.shuffle.partitions", "7")
    repacked_df = packing.pack_pieces(pieces_df.repartition(5), 10)
    assert (
        collect_sorted_rows(repacked_df, "sequence_id", "offset", "length", "rank")
        == placements
    )


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)
