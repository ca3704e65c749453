"""SimHash near-duplicate detection using a range join on a segment-popcount embedding.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The range join uses grids of unit cells. The coordinates are partitioned into g groups, and each
grid covers all but r groups. Points within distance r differ in at most r groups, so they share a
cell in some grid and no match is missed. Within a cell, candidate pairs that pass the Manhattan
bound are verified by Hamming distance. Tasks emit only a spanning forest of their edges, never all
pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    lengths_to_run_ids,
    ranges,
    find_run_bounds,
)
from claimsieve.llm.parts import ASCII_WHITESPACE, split_texts
from claimsieve.llm.tasks import map_texts
from claimsieve.llm.text import split_ascii_words
from claimsieve.operators.components import connected_components
from claimsieve.operators.skew import lookup_join, salted_join
from claimsieve.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEGMENT_BITS = 2
TILE_ROWS = 1024

_SEED = 42
_MAX_GRIDS = 256
# Comparing a point with this many others costs about as much as shuffling it to one more grid.
_CELL_ROWS = 128
_MAX_PENDING_EDGES = 100_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs`.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Texts that are null or have no words get fingerprint
    zero, which is matched like any other. Duplicate rows and ids are preserved. Null ids are
    ignored when choosing the component id.
    """
    fingerprints = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    representatives = _find_component_representatives(
        fingerprints, F.col("doc_id"), max_distance
    )
    return salted_join(
        fingerprints, representatives, ["fingerprint"]
    ).withColumnRenamed("first", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`.

    Null ids sort last, and only one copy of a duplicate row is kept. `docs` is scanned twice.
    """
    # The text hash lets rows with duplicate or null ids be joined back too.
    row_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("first")
    fingerprints = docs.select(
        row_key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    representatives = (
        _find_component_representatives(fingerprints, F.col("first"), max_distance)
        .select("first")
        .distinct()
    )
    return (
        docs.select(row_key, F.struct("*").alias("row"))
        .join(representatives, "first", "left_semi")
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("first").orderBy("first"))
        )
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    A text with fewer than `shingle_words` words is a single shingle. One with no words hashes to 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), text, "long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segment_bits: int = SEGMENT_BITS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (`node`, `parent`) edges that span each component of near-duplicate fingerprints.

    The input should be materialized and have distinct `fingerprint` values. Cells with more than
    `tile_rows` points are split into slices, and each pair of slices is compared in one tile.
    """
    if (
        64 % segment_bits
        or not 0 <= max_distance < 64 // segment_bits
        or segment_bits > 32
    ):
        raise ValueError(
            "the 64 bits must divide into more segments than max_distance, two at least"
        )
    grid = F.explode(
        F.lit(
            np.array(
                _build_grid_masks(fingerprints.count(), max_distance, segment_bits)
            )
        )
    )
    cell = F.xxhash64("grid", F.col("point").bitwiseAND(F.col("grid")))
    cells = (
        fingerprints.select(
            "fingerprint",
            _unary_embedding(F.col("fingerprint"), segment_bits).alias("point"),
        )
        .withColumn("grid", grid)
        .select("fingerprint", "point", cell.alias("cell"))
    )
    skewed_cells = (
        cells.groupBy("cell")
        .agg(F.ceil(F.count("*") / tile_rows).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    num_slices = F.coalesce("slices", F.lit(1))
    slice_id = F.pmod(F.xxhash64("fingerprint"), num_slices)
    tile = F.xxhash64("cell", F.least(slice_id, "other"), F.greatest(slice_id, "other"))
    return (
        lookup_join(cells, materialize(skewed_cells), ["cell"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .select(tile.alias("tile"), "point", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_find_tile_edges, max_distance=max_distance),
            "node long, parent long",
        )
    )


def _find_component_representatives(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct `fingerprint` with `first`, the minimum `sort_key` in its component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(find_fingerprint_edges(distinct, max_distance))
    members = materialize(
        components.toDF("fingerprint", "component").join(distinct, "fingerprint")
    )
    min_keys = members.groupBy("component").agg(F.min("first").alias("smallest"))
    representatives = salted_join(members, min_keys, ["component"]).select(
        "fingerprint", "smallest"
    )
    return distinct.join(representatives, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("first")
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bit_votes = np.zeros((len(texts), 64))
    for part in split_texts(texts, shingle_words - 1, ASCII_WHITESPACE):
        bit_votes[part.numbers] += _count_bit_votes(part.texts, shingle_words)
    return pa.array(np.packbits(bit_votes > 0).view(">i8").astype(np.int64))


def _count_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Sum votes per text and bit: +1 for each shingle hash with the bit set, otherwise -1."""
    words, bounds = split_ascii_words(texts)
    buffer = pc.binary_join(
        to_list_array([0, len(words)], words.cast(pa.binary())), b" "
    )[0].as_py()
    offsets = lengths_to_bounds(pc.binary_length(words).to_numpy() + 1)

    word_counts = np.diff(bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    text_ids = lengths_to_run_ids(shingle_counts)
    first_words = ranges(bounds[:-1], shingle_counts)
    ends = offsets[np.minimum(first_words + shingle_words, bounds[1:][text_ids])] - 1
    spans = zip(offsets[first_words].tolist(), ends.tolist())
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(buffer[start:end], _SEED) for start, end in spans])

    # Deriving bit counts from per-byte histograms takes 8 passes over the hashes instead of 64.
    byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        float
    )
    set_bit_counts = [
        np.bincount(256 * text_ids + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_bits
        for byte in np.frombuffer(hashes, np.uint8).reshape(-1, 8).T
    ]
    return 2 * np.hstack(set_bit_counts) - shingle_counts[:, None]


def _unary_embedding(fingerprints: Column, segment_bits: int) -> Column:
    """Replace each segment with its unary-encoded popcount, packed into a single long.

    In this encoding a bitmask selects coordinates, and Manhattan distance equals Hamming distance.
    """
    one = F.lit(1).cast("long")
    segment_mask = (1 << segment_bits) - 1
    coordinates = []
    for shift in range(0, 64, segment_bits):
        popcount = F.bit_count(
            F.shiftright(fingerprints, shift).bitwiseAND(segment_mask)
        )
        coordinates.append(
            F.shiftleft(F.call_function("shiftleft", one, popcount) - 1, shift)
        )
    return reduce(Column.bitwiseOR, coordinates)


def _build_grid_masks(
    num_points: int, max_distance: int, segment_bits: int
) -> np.ndarray:
    """Build each grid's coordinate mask. More points get more, finer grids to keep cells small."""
    segments = [
        ((1 << segment_bits) - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    collision_prob = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
    num_groups = min(max_distance + 2, len(segments))
    while (
        num_points * collision_prob ** (len(segments) * (1 - max_distance / num_groups))
        > _CELL_ROWS
        and num_groups < len(segments)
        and math.comb(num_groups + 1, max_distance) <= _MAX_GRIDS
    ):
        num_groups += 1
    group_masks = [sum(segments[group::num_groups]) for group in range(num_groups)]
    masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from rows sorted by tile.

    The last tile of each batch is buffered because it may continue in the next batch.
    """
    buffered = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield _build_spanning_forest(*complete.view(np.uint64), max_distance)
    yield _build_spanning_forest(*buffered.view(np.uint64), max_distance)


def _build_spanning_forest(
    tiles: np.ndarray, points: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matches by comparing each tile's rows at increasing offsets."""
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    bounds = find_run_bounds(tiles)
    rows = np.arange(len(tiles))
    max_offsets = np.repeat(bounds[1:], np.diff(bounds)) - rows - 1
    pending = np.empty((2, 0), np.int64)
    for offset in range(1, max_offsets.max(initial=0) + 1):
        rows = rows[max_offsets[rows] >= offset]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        edges = roots[node_indices[np.stack([matches, matches + offset])]]
        pending = np.hstack([pending, edges[:, edges[0] != edges[1]]])
        if pending.shape[1] >= _MAX_PENDING_EDGES:
            roots = _union_components(roots, pending)
            pending = pending[:, :0]
    roots = _union_components(roots, pending)
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )


def _union_components(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the components connected by `edges` using union-find and return each node's root."""
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
