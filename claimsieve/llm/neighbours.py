"""Approximate nearest-neighbour search by cosine similarity, using an inverted multi-index.

Each unit vector is split into two subvectors that are quantised separately, so K centroids per
subvector give K² cells. A query uses a heap to probe cells in order of the summed distances from
its subvectors to the two centroids, until it has enough candidates. These are reranked by exact
cosine similarity. See Babenko and Lempitsky, "The inverted multi-index" (2012).

The number of candidates needed depends on how clustered the data is, so it is calibrated: a sample
of queries is run by brute force over all rows, and the budget is set to reach the target recall.
"""

import heapq
import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    lengths_to_run_ids,
    ranges,
    find_run_bounds,
)
from claimsieve.llm.tasks import broadcast
from claimsieve.operators.skew import top_k
from claimsieve.session import materialize

log = logging.getLogger(__name__)

SAMPLE_ROWS = 32_768
MAX_CENTROIDS = 1024
CELL_ROWS = 16
BLOCK_ROWS = 16_384
QUERY_BLOCK_ROWS = 8192
CALIBRATION_QUERIES = 256
RECALL = 0.98

_LLOYD_STEPS = 12
_TILE_ROWS = 1024
_CELL_SKEW_FACTOR = 16
_PROBES_PER_BATCH = 8192
_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


class Cells(NamedTuple):
    """The subvector codebooks and the size of each cell. Cell i * K + j has centroids i and j."""

    codebooks: list[np.ndarray]
    sizes: np.ndarray

    def nearest_first(self, vector: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield each non-empty cell, nearest first, with the number of entries in earlier cells.

        Implements the multi-sequence algorithm.
        """
        distances = [
            dists[0] for dists in _subvector_distances(vector[None], self.codebooks)
        ]
        rows, columns = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        row_dists, col_dists = (np.sort(dists).tolist() for dists in distances)
        heap = [(row_dists[0] + col_dists[0], 0, 0)]
        entries_seen = 0
        while heap:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * len(columns) + columns[j]
            if size := self.sizes.item(cell):
                yield cell, entries_seen
                entries_seen += size
            if j + 1 < len(columns):
                heapq.heappush(heap, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(heap, (row_dists[i + 1] + col_dists[0], i + 1, 0))


class MultiIndex(NamedTuple):
    """An inverted multi-index. `entries` is materialized, with `vec_id`, `embedding` and `cell`."""

    cells: Cells
    entries: DataFrame


def build_index(embeddings: DataFrame, sample_rows: int = SAMPLE_ROWS) -> MultiIndex:
    """Index all (`vec_id`, `embedding`) rows, fitting the centroids on about `sample_rows` rows.

    Rows are dropped if their id is null, or their vector is null, zero, not of the most common
    dimension, or has a null or non-finite component. Duplicate ids keep the smallest vector.
    """
    valid_df = materialize(_prepare_embeddings(embeddings))
    dim_counts = valid_df.groupBy(F.size("embedding").alias("width")).count()
    dim, row_count = dim_counts.orderBy(F.desc("count"), "width").first() or (2, 0)
    valid_df = valid_df.filter(F.size("embedding") == dim)
    sample = _sample(valid_df, row_count, sample_rows)
    training_vectors = (
        _to_scaled_matrix(sample["embedding"]) if len(sample) else np.ones((1, dim))
    )
    num_centroids = min(math.isqrt(row_count // CELL_ROWS) + 1, MAX_CENTROIDS)
    codebooks = [
        _fit_kmeans(subvectors, num_centroids)
        for subvectors in _split_subvectors(training_vectors)
    ]
    codebooks_bc = broadcast(embeddings.sparkSession, codebooks)

    @F.arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        row_dists, col_dists = _subvector_distances(
            _to_scaled_matrix(vectors), codebooks_bc.value
        )
        return pa.array(
            row_dists.argmin(axis=1) * col_dists.shape[1] + col_dists.argmin(axis=1)
        )

    return _materialize_index(
        valid_df.withColumn("cell", assign_cell("embedding")), codebooks
    )


def calibrate_search_budget(
    index: MultiIndex, queries: DataFrame, k: int, recall: float = RECALL
) -> int:
    """Estimate how many entries a query must scan to reach the target `recall` at `k`.

    Recall is measured on a sample of about `CALIBRATION_QUERIES` queries.
    """
    queries = _prepare_queries(index, queries)
    sample = _sample(queries, queries.count(), CALIBRATION_QUERIES)
    if not len(sample):
        return 0
    ids = sample["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(sample["embedding"])
    scan = partial(
        _brute_force, queries=broadcast(queries.sparkSession, (ids, vectors)), k=k
    )
    ground_truth = _rank_top_k(index.entries.mapInArrow(scan, _NEIGHBOURS_SCHEMA), k)
    # The ground truth has only k rows per sampled query, so it is safe to broadcast.
    neighbour_cells = index.entries.join(F.broadcast(ground_truth), "vec_id").groupBy(
        "query_id"
    )
    neighbour_cells = dict(neighbour_cells.agg(F.collect_list("cell")).collect())

    depths = []
    for query_id, vector in zip(ids.tolist(), vectors):
        target_cells, probes, depth_by_cell = (
            neighbour_cells.get(query_id, []),
            index.cells.nearest_first(vector),
            {},
        )
        for cell in target_cells:
            while cell not in depth_by_cell:
                depth_by_cell.update([next(probes)])
        depths += [depth_by_cell[cell] for cell in target_cells]
    budget = int(np.quantile(depths or [0], recall, method="higher")) + 1
    log.info(
        "Visiting %d of %d entries gives a recall of %.2f",
        budget,
        index.cells.sizes.sum(),
        recall,
    )
    return budget


def search(
    index: MultiIndex,
    queries: DataFrame,
    k: int,
    budget: int | None = None,
    block_rows: int = BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate top `k` neighbours as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Queries follow the same input rules as `build_index` and never match their own id. The score is
    the cosine similarity in double precision, and ties go to the smaller id. Whole cells are probed
    until they cover `budget` entries (by default from `calibrate_search_budget`) and more than `k`.

    Entries are ordered by cell and split into blocks of `block_rows`, so a skewed cell spans many
    blocks. Each query block is cogrouped only with the blocks in which it probes a cell.
    """
    queries = materialize(_prepare_queries(index, queries))
    index = _drop_excess_duplicates(index, k + 1)
    budget = max(
        calibrate_search_budget(index, queries, k) if budget is None else budget, k + 1
    )
    layout = broadcast(
        queries.sparkSession, (index.cells, lengths_to_bounds(index.cells.sizes))
    )

    @F.arrow_udf("long")
    def assign_block(cells: pa.Array, hashes: pa.Array) -> pa.Array:
        (_, sizes), starts = layout.value
        cells = cells.to_numpy()
        return pa.array(
            (starts[cells] + hashes.to_numpy() % sizes[cells]) // block_rows
        )

    route = partial(_route_queries, layout=layout, budget=budget, block_rows=block_rows)
    probes = materialize(
        queries.repartition("vec_id")
        .mapInArrow(
            route, "vec_id long, embedding array<double>, block long, cells array<int>"
        )
        .withColumn(
            "query_block",
            F.pmod(F.xxhash64("vec_id"), 1 + queries.count() // query_block_rows),
        )
    )
    block_pairs = probes.select("block", "query_block").distinct()
    entries = index.entries.withColumn(
        "block", assign_block("cell", F.xxhash64("vec_id"))
    )
    grouped_entries = entries.join(
        block_pairs.toDF("block", "wanted_by"), "block"
    ).groupBy("block", "wanted_by")
    cogrouped = probes.groupBy("block", "query_block").cogroup(grouped_entries)
    return _rank_top_k(
        cogrouped.applyInArrow(
            lambda left, right: _rerank(left, right, k), _NEIGHBOURS_SCHEMA
        ),
        k,
    )


class _TopKAccumulator:
    """Tracks the running top `k` entries for each query in a batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids = ids
        self.vectors = vectors
        self.norms = _norms(vectors)
        self.k = k
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.zeros((len(ids), k), np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score candidates against the queries at the given indices and update their top `k`."""
        for query_start in range(0, len(queries), _TILE_ROWS):
            for entry_start in range(0, len(ids), _TILE_ROWS):
                tile = slice(entry_start, entry_start + _TILE_ROWS)
                self._offer_tile(
                    queries[query_start : query_start + _TILE_ROWS],
                    ids[tile],
                    vectors[tile],
                )

    def found(self) -> pa.Table:
        """Return the current top `k`, with one row per (query, neighbour) pair."""
        filled_indices = np.nonzero(np.isfinite(self.best_scores))
        return pa.table(
            {
                "query_id": self.ids[filled_indices[0]],
                "vec_id": self.best_ids[filled_indices],
                "score": self.best_scores[filled_indices],
            }
        )

    def _offer_tile(
        self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        norm_products = np.outer(self.norms[queries], _norms(vectors))
        is_not_self = self.ids[queries, None] != ids
        scores = np.where(
            is_not_self, self.vectors[queries] @ vectors.T / norm_products, -np.inf
        )
        thresholds = np.partition(
            np.hstack([scores, self.best_scores[queries]]), -self.k
        )[:, -self.k]
        rows, columns = np.nonzero(
            is_not_self & (scores >= thresholds[:, None] - _ROUNDING_TOLERANCE)
        )
        # Recompute the dot products pair by pair: rounding in a matrix product varies by position,
        # which would break ties arbitrarily.
        dot_products = np.zeros(len(rows))
        for start in range(0, len(rows), _TILE_ROWS):
            chunk = slice(start, start + _TILE_ROWS)
            terms = self.vectors[queries[rows[chunk]]] * vectors[columns[chunk]]
            dot_products[chunk] = terms.sum(axis=1)

        updated_queries = np.unique(queries[rows])
        query_indices = np.concatenate(
            [np.repeat(updated_queries, self.k), queries[rows]]
        )
        scores = np.concatenate(
            [
                self.best_scores[updated_queries].ravel(),
                dot_products / norm_products[rows, columns],
            ]
        )
        ids = np.concatenate([self.best_ids[updated_queries].ravel(), ids[columns]])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(self.k)
        ]
        self.best_scores[updated_queries], self.best_ids[updated_queries] = (
            scores[top_indices],
            ids[top_indices],
        )


def _materialize_index(entries: DataFrame, codebooks: list[np.ndarray]) -> MultiIndex:
    entries = materialize(entries)
    cell_counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(math.prod(map(len, codebooks)), np.int64)
    sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
    return MultiIndex(Cells(codebooks, sizes), entries)


def _drop_excess_duplicates(index: MultiIndex, max_copies: int) -> MultiIndex:
    """Keep only the `max_copies` smallest ids of each distinct vector if cell sizes are skewed.

    Identical vectors tie for every query, so the dropped ids could never be returned as neighbours.
    The shuffle is only worthwhile when a cell is oversized.
    """
    codebooks, sizes = index.cells
    if sizes.max() <= max(_CELL_SKEW_FACTOR * sizes.mean(), _TILE_ROWS):
        return index
    capped_entries = top_k(index.entries, ["embedding"], ["vec_id"], max_copies).drop(
        "place"
    )
    return _materialize_index(capped_entries, codebooks)


def _route_queries(
    batches: Iterable[pa.RecordBatch], layout: Broadcast, budget: int, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per (query, block) pair where the block overlaps a cell the query probes."""
    cells, starts = layout.value
    for queries in batches:
        for query_idx, vector in enumerate(_to_scaled_matrix(queries["embedding"])):
            probed_cells = np.sort(
                np.fromiter(
                    _iter_cells_within_budget(cells.nearest_first(vector), budget),
                    np.int32,
                )
            )
            first_blocks = starts[probed_cells] // block_rows
            blocks_per_cell = (
                (starts[probed_cells + 1] - 1) // block_rows - first_blocks + 1
            )
            blocks, counts = np.unique(
                ranges(first_blocks, blocks_per_cell), return_counts=True
            )
            cells_by_block = to_list_array(
                lengths_to_bounds(counts), np.repeat(probed_cells, blocks_per_cell)
            )
            for start in range(0, len(blocks), _PROBES_PER_BATCH):
                chunk = slice(start, start + _PROBES_PER_BATCH)
                probes = queries.take(np.full(len(blocks[chunk]), query_idx))
                probes = probes.append_column("block", blocks[chunk])
                yield probes.append_column("cells", cells_by_block[chunk])


def _iter_cells_within_budget(
    probes: Iterator[tuple[int, int]], budget: int
) -> Iterator[int]:
    for cell, entries_seen in probes:
        if entries_seen >= budget:
            return
        yield cell


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Score each inverted list in a block against the queries that probe its cell."""
    accumulator = _TopKAccumulator(
        probes["vec_id"].to_numpy(), _to_scaled_matrix(probes["embedding"]), k
    )
    cells_by_query = probes["cells"].combine_chunks()
    cells = cells_by_query.flatten().to_numpy()
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    query_indices = lengths_to_run_ids(cells_by_query.value_lengths().to_numpy())[order]

    entries = entries.sort_by("cell")
    ids = entries["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(entries["embedding"])
    entry_cells = entries["cell"].to_numpy()
    bounds = find_run_bounds(entry_cells)
    for start, end in zip(bounds, bounds[1:]):
        cell_queries = query_indices[
            slice(
                *np.searchsorted(
                    cells, np.int32([entry_cells[start], entry_cells[start] + 1])
                )
            )
        ]
        accumulator.offer(cell_queries, ids[start:end], vectors[start:end])
    return accumulator.found()


def _brute_force(
    batches: Iterable[pa.RecordBatch], queries: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    accumulator = _TopKAccumulator(*queries.value, k)
    for batch in batches:
        accumulator.offer(
            np.arange(len(accumulator.ids)),
            batch["vec_id"].to_numpy(),
            _to_scaled_matrix(batch["embedding"]),
        )
    yield from accumulator.found().to_batches()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = top_k(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return (
        embeddings.filter(
            F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("embedding"))
    )


def _prepare_queries(index: MultiIndex, queries: DataFrame) -> DataFrame:
    dim = sum(codebook.shape[1] for codebook in index.cells.codebooks)
    valid_df = _prepare_embeddings(queries).filter(F.size("embedding") == dim)
    return valid_df.withColumn("embedding", F.col("embedding").cast("array<double>"))


def _sample(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample about `sample_size` rows by id hash, regardless of partitioning. Ids must be unique."""
    bucket = F.pmod(F.xxhash64("vec_id", F.lit("sample")), max(row_count, 1))
    return df.filter(bucket < sample_size).toArrow().sort_by("vec_id")


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the vectors as rows, scaling each by a power of two so squaring cannot overflow."""
    values = np.asarray(pc.list_flatten(vectors), np.float64)
    matrix = values.reshape(len(vectors), len(values) // max(len(vectors), 1))
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))[1]
    )


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        (vectors / _norms(vectors)[:, None]).astype(np.float32), 2, axis=1
    )


def _subvector_distances(
    vectors: np.ndarray, codebooks: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(_centroid_distances, _split_subvectors(vectors), codebooks))


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, minus each point's squared norm."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so duplicates do not waste centroids."""
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:num_centroids].copy()
    for _ in range(_LLOYD_STEPS):
        tiles = np.array_split(points, 1 + len(points) // _TILE_ROWS)
        labels = np.concatenate(
            [_centroid_distances(tile, centroids).argmin(axis=1) for tile in tiles]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
