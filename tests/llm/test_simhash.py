import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from claimsieve.llm import simhash
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def connected_component_labels(adjacency):
    labels = np.arange(len(adjacency))
    while (
        labels
        != (next_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = next_labels
    return labels.tolist()


def build_adjacency_matrix(fingerprints, max_distance=4):
    bits = np.array(fingerprints).view(np.uint64)
    return np.bitwise_count(bits[:, None] ^ bits) <= max_distance


@pytest.fixture(scope="module")
def texts():
    originals = [generate_text(400, seed) for seed in range(12)]
    edited = [
        f"{text} {generate_text(extra_words, 'tail')}"
        for text in originals
        for extra_words in (1, 4, 12, 40)
    ]
    return [
        *originals,
        *edited,
        *EDGE_CASE_TEXTS,
        "A b\tC",
        "a  B c ",
        "É",
        "é",
        generate_text(150_000),
    ]


def test_near_duplicate_groups_match_brute_force(spark, texts):
    fingerprints = list(map(plain_fingerprint, texts))
    expected = list(
        zip(
            range(len(texts)),
            fingerprints,
            connected_component_labels(build_adjacency_matrix(fingerprints)),
        )
    )
    assert 20 < len({row[2] for row in expected}) < len(texts) - 20
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0])]).withColumn(
        "fingerprint", F.lit("")
    )
    assert collect_sorted_rows(simhash.find_near_duplicate_groups(docs_df)) == [
        expected[0],
        *expected,
    ]


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "tile_rows"),
    [(4, 2, 1024), (4, 2, 16), (3, 8, 64), (6, 4, 64)],
)
def test_edges_preserve_connected_components_without_emitting_all_pairs(
    spark, max_distance, segment_bits, tile_rows
):
    rng, fingerprints = random.Random(0), set(range(256))
    for _ in range(300):
        bits = rng.getrandbits(64)
        for distance in (0, max_distance, max_distance, max_distance + 1):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), distance))
            fingerprints.add(to_signed_int64(bits))
    fingerprints = sorted(fingerprints)
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in fingerprints], "fingerprint long"
    )
    edges = collect_sorted_rows(
        simhash.find_fingerprint_edges(
            fingerprints_df, max_distance, segment_bits, tile_rows
        )
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[*np.searchsorted(fingerprints, edges).T] = True
    expected_adjacency = build_adjacency_matrix(fingerprints, max_distance)
    assert connected_component_labels(
        adjacency | adjacency.T
    ) == connected_component_labels(expected_adjacency)
    assert len(edges) < expected_adjacency.sum() / 2


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (generate_text(300, seed) for seed in range(3))
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (7, text_c),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, None), (9, "")]).withColumn(
        "first", F.lit(1)
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (3, text_a.upper()),
        *sorted([(7, text_b), (7, text_c)]),
        (8, None),
        (None, "x"),
    ]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == expected
