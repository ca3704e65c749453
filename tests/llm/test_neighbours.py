import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimsieve.llm import neighbours
from tests.comparison import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=5):
    """Return exact (query, rank, neighbour, cosine similarity) rows, using row indices as IDs."""
    norms, rows = np.linalg.norm(vectors, axis=1), []
    for query_id in query_ids:
        cosines = (vectors * vectors[query_id]).sum(axis=1) / (norms * norms[query_id])
        top_k = [n for n in np.argsort(-cosines, kind="stable") if n != query_id][:k]
        rows += [
            (query_id, rank, n, pytest.approx(cosines[n], abs=1e-14))
            for rank, n in enumerate(top_k, 1)
        ]
    return rows


def recall(actual, expected):
    return len({row[:3:2] for row in actual} & {row[:3:2] for row in expected}) / len(
        expected
    )


def test_cells_are_ordered_by_combined_centroid_distance():
    rng = np.random.default_rng(0)
    first_codebook = rng.normal(size=(5, 3))
    second_codebook = rng.normal(size=(4, 2))
    sizes = rng.integers(3, size=20)
    query = np.array([0.6, 0, 0, 0, 0.8])
    distances = [
        np.linalg.norm(np.append(a, b) - query)
        for a in first_codebook
        for b in second_codebook
    ]
    order = [cell for cell in np.argsort(distances) if sizes[cell]]
    expected = list(zip(order, np.cumsum(sizes[order]) - sizes[order]))
    assert (
        list(
            neighbours.Cells([first_codebook, second_codebook], sizes).nearest_first(
                query
            )
        )
        == expected
    )


def test_small_search_budget_gives_high_recall_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + rng.normal(
        0, 0.3, (4000, 16)
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    index = neighbours.build_index(vectors_df, sample_rows=1000)
    budget = neighbours.calibrate_search_budget(
        index, vectors_df.filter("vec_id % 20 = 1"), 5
    )
    result_df = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, budget, block_rows=500
    )
    assert index.cells.sizes.sum() == 4000 and budget < 400
    assert (
        recall(
            collect_sorted_rows(result_df), brute_force_knn(vectors, range(0, 4000, 20))
        )
        >= 0.95
    )


@pytest.mark.parametrize("block_rows", [100, neighbours.BLOCK_ROWS])
def test_full_budget_search_is_exact_with_skew_and_invalid_rows(spark, block_rows):
    vectors = np.random.default_rng(1).normal(size=(2400, 7))
    vectors[::2] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    invalid_vectors = [
        None,
        [],
        [0.0] * 7,
        [1.0] * 3,
        *[[1.0] * 6 + [x] for x in (None, math.nan, -math.inf)],
    ]
    rows += [*enumerate(invalid_vectors, 3000), (None, rows[1][1]), *rows[:9]]
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumn("cell", F.lit("old"))
    queries_df = vectors_df.filter("vec_id < 30 OR vec_id >= 3000")
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), queries_df, 5, 2400, block_rows, 8
    )
    assert collect_sorted_rows(result_df) == brute_force_knn(vectors, range(30))


def test_search_handles_fewer_than_k_candidates_and_extreme_norms(spark):
    vectors_df = spark.createDataFrame([(0, [1e200, 0.0]), (1, [-1e-200, 0.0])], SCHEMA)
    result_df = neighbours.search(neighbours.build_index(vectors_df), vectors_df, 5)
    assert collect_sorted_rows(result_df) == [(0, 1, 1, -1.0), (1, 1, 0, -1.0)]
