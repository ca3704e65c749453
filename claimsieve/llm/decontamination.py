"""Detect benchmark contamination in documents using q-gram filtering and banded alignment.

Passages are sliding character windows over a benchmark item. A document leaks a passage if it has a
substring within the passage's maximum edit distance, ignoring case, punctuation and layout.

By the q-gram lemma, k edits to a string of length m leave at least m - q + 1 - kq q-grams intact,
and these lie on k + 1 adjacent diagonals. Shared q-grams are counted in a sliding window along
overlapping diagonal bands, and only passages that reach this threshold are aligned. The filter has
no false negatives; see Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all
epsilon-matches" (2006).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import (
    lengths_to_bounds,
    to_list_array,
    lengths_to_run_ids,
    ranges,
    find_run_ids,
    find_run_bounds,
    to_struct_array,
)
from claimsieve.llm.parts import split_texts
from claimsieve.llm.tasks import broadcast, map_texts, sanitize_text
from claimsieve.llm.text import Chars, normalize_texts
from claimsieve.operators.skew import lookup_join
from claimsieve.session import materialize

MAX_INDEX_CHARS = 2_000_000

_LEAKS_TYPE = (
    "array<struct<item_id:long, start:long, end:long, edits:long, item_share:double>>"
)
_RADIX = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 2_000_000
_BANDS_AT_ONCE = 4096
# Reducers for the start, end and edit distance when merging matches.
_MATCH_REDUCERS = (np.minimum, np.maximum, np.minimum)


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds for leak detection.

    Each window of `passage_chars` characters in an item is a passage; a shorter item is a single
    passage. Items shorter than `min_chars` are ignored because they can match by chance. A
    passage's maximum edit distance is `edit_share` times its length, capped so that at least one
    q-gram stays intact.
    """

    passage_chars: int = 80
    min_chars: int = 30
    edit_share: float = 0.1
    q: int = 8

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars and self.edit_share >= 0
        ):
            raise ValueError(
                "need 1 <= q <= min_chars <= passage_chars and edit_share >= 0"
            )

    def budget(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        return np.minimum(
            (lengths * self.edit_share).astype(int), lengths // self.q - 1
        )


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Return one row per `docs_df` row and `benchmark_df` item (`item_id`, `text`) that it leaks.

    The output has `doc_id`, `item_id`, the code point range [`start`, `end`) spanning the leaked
    passages, their minimum edit distance (`edits`), and the fraction of the item's passages that
    leaked (`item_share`). Null and empty texts never match.

    Documents are never shuffled because the benchmark is broadcast. A benchmark larger than
    `max_index_chars` is split into partitions of about that size, each requiring a document scan.
    """
    leak_dfs = []
    num_partitions = _count_index_partitions(benchmark_df, max_index_chars)
    for index in _broadcast_indexes(benchmark_df, rule, num_partitions):
        nested_df = docs_df.select("doc_id", _leaks_column(index).alias("leaks"))
        leaks_df = nested_df.select("doc_id", F.inline("leaks"))
        leak_dfs.append(leaks_df if num_partitions == 1 else materialize(leaks_df))
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: LeakRule = LeakRule(),
    max_index_chars: int = MAX_INDEX_CHARS,
) -> DataFrame:
    """Drop the rows of `docs_df` that `find_leaks` flags, preserving all columns."""
    if _count_index_partitions(benchmark_df, max_index_chars) == 1:
        (index,) = _broadcast_indexes(benchmark_df, rule, 1)
        return docs_df.filter(F.size(_leaks_column(index)) == 0)
    # With multiple index partitions, each scan records only hashes so documents are written once.
    hashed_df = docs_df.select(
        F.struct("*").alias("row"), F.sha2(sanitize_text("text"), 256).alias("doc_id")
    )
    leaks_df = find_leaks(
        hashed_df.select("doc_id", "row.text"), benchmark_df, rule, max_index_chars
    )
    leak_counts_df = materialize(leaks_df.groupBy("doc_id").count())
    return (
        lookup_join(hashed_df, leak_counts_df, ["doc_id"])
        .filter(F.isnull("count"))
        .select("row.*")
    )


class PassageIndex:
    """Inverted index from hashed q-grams to their positions in a set of benchmark items.

    A passage is identified by its start offset in `codes`, and a run of consecutive passages by
    the half-open interval [`first`, `stop`). A diagonal is a position in the searched texts minus
    a position in `codes`.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: LeakRule):
        (self.codes, bounds), _ = normalize_texts(texts)
        self.item_ids, self.rule = item_ids, rule
        self.items = lengths_to_run_ids(np.diff(bounds)).astype(np.int32)
        self.starts = bounds[:-1]
        sizes = np.diff(bounds) - 1
        is_indexed = sizes >= rule.min_chars
        self.lengths = np.clip(sizes, rule.min_chars, rule.passage_chars)
        self.passages_per_item = np.where(is_indexed, sizes - self.lengths + 1, 0)
        self.budgets = rule.budget(self.lengths)
        self.needed_hits = self.lengths + 1 - rule.q * (self.budgets + 1)
        self.fewest_hits = self.needed_hits[is_indexed].min(initial=rule.passage_chars)
        # Bins span 2 ** bin_bits diagonals, so any k + 1 adjacent diagonals fit in two bins.
        self.bin_bits = int(self.budgets.max(initial=1) - 1).bit_length()

        gram_positions = ranges(
            self.starts, np.where(is_indexed, sizes - rule.q + 1, 0)
        )
        self.hash_bits = min(len(gram_positions).bit_length() + 4, 23)
        buckets = self._buckets(self.codes)[gram_positions]
        self.gram_places = gram_positions[np.argsort(buckets, kind="stable")].astype(
            np.int32
        )
        sizes = np.bincount(buckets, minlength=1 << self.hash_bits)
        self.is_occupied = sizes > 0
        self.bucket_bounds = lengths_to_bounds(sizes).astype(np.int32)

    def leaks(self, texts: pa.Array) -> pa.ListArray:
        """Return the list of leaked benchmark items for each text."""
        matches = np.hstack([np.empty((6, 0), np.int64), *self._matches(texts)])
        text_idx, first, stop, start, end, edits = _merge_intervals(
            matches, *_MATCH_REDUCERS
        )

        item_idx = self.items[first]
        group_starts = find_run_bounds(text_idx * len(self.item_ids) + item_idx)[:-1]
        leaks = to_struct_array(
            item_id=self.item_ids.take(item_idx[group_starts]),
            start=np.minimum.reduceat(start, group_starts),
            end=np.maximum.reduceat(end, group_starts),
            edits=np.minimum.reduceat(edits, group_starts),
            item_share=np.add.reduceat(stop - first, group_starts)
            / self.passages_per_item[item_idx[group_starts]],
        )
        return to_list_array(
            np.searchsorted(text_idx[group_starts], np.arange(len(texts) + 1)), leaks
        )

    def _matches(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield runs of leaked passages as (text index, first, stop, start, end, edits) columns.

        Start and end are offsets into the original texts.
        """
        # A match is under twice the passage length, and each word takes at least two characters.
        for chunk in split_texts(texts, self.rule.passage_chars):
            chars, source_offsets = normalize_texts(chunk.texts)
            source_offsets += chunk.offset
            for candidates in self._candidates(chars):
                lengths = self.lengths[self.items[candidates[1]]]
                matched_idx, start, end, edits = self._aligned(
                    chars, *candidates, lengths
                )
                text_idx, passage, _ = candidates[:, matched_idx]
                span = source_offsets[start], source_offsets[end - 1] + 1
                matches = np.stack(
                    [chunk.numbers[text_idx], passage, passage + 1, *span, edits]
                )
                yield _merge_intervals(matches, *_MATCH_REDUCERS)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a bucket. Collisions only add false-positive hits."""
        hashes = np.zeros(max(len(codes) - self.rule.q + 1, 0), np.uint32)
        for offset in range(self.rule.q):
            hashes += codes[offset : offset + len(hashes)]
            hashes *= _RADIX
        return hashes >> (32 - self.hash_bits)

    def _candidates(self, chars: Chars) -> Iterator[np.ndarray]:
        """Yield batches of candidate passages as (text index, passage, lowest diagonal) columns.

        One common phrase can let dozens of adjacent passages through the count filter. The edit
        distance of their shared substring is a lower bound for all of them, so it is aligned first.
        """
        max_group_size = max(self.rule.passage_chars // 2, 1)
        for text_positions, gram_positions in self._hits(chars):
            keys, firsts, stops = _merge_intervals(
                self._passing_runs(chars, text_positions, gram_positions)
            )
            groups_per_run = -((firsts - stops) // max_group_size)
            run_ids = lengths_to_run_ids(groups_per_run)
            firsts = firsts[run_ids] + max_group_size * ranges(0, groups_per_run)
            counts = np.minimum(stops[run_ids] - firsts, max_group_size)
            bins, text_indices = np.divmod(keys[run_ids], len(chars.bounds))
            # An alignment may extend into the bin on either side of its first hit's bin.
            diagonals = (bins - 1) << self.bin_bits
            for text_idx, first, count, diagonal in _iter_batches(
                text_indices, firsts, counts, diagonals
            ):
                shared_lengths = self.lengths[self.items[first]] - count + 1
                matched_idx = self._aligned(
                    chars, text_idx, first + count - 1, diagonal, shared_lengths
                )[0]
                group_idx = np.repeat(matched_idx, count[matched_idx])
                yield from _iter_batches(
                    text_idx[group_idx],
                    ranges(first[matched_idx], count[matched_idx]),
                    diagonal[group_idx],
                )

    def _hits(self, chars: Chars) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions of shared q-grams in the texts and in `codes`, in batches."""
        buckets = self._buckets(chars.codes)
        text_positions = np.flatnonzero(self.is_occupied.take(buckets))
        buckets = buckets.take(text_positions)
        bucket_starts = self.bucket_bounds.take(buckets)
        counts = self.bucket_bounds[1:].take(buckets) - bucket_starts
        # Each hit is counted in two bands.
        for batch in _overlapping_slices(
            2 * counts, overlap=2 * self.rule.passage_chars
        ):
            gram_positions = self.gram_places.take(
                ranges(bucket_starts[batch], counts[batch])
            )
            yield np.repeat(text_positions[batch], counts[batch]), gram_positions

    def _passing_runs(
        self, chars: Chars, text_positions: np.ndarray, gram_positions: np.ndarray
    ) -> np.ndarray:
        """Return runs of passages that meet a band's hit threshold as (key, first, stop) columns.

        The key encodes the diagonal bin and text index of the first hit.
        """
        # Sort hits by band, position in `codes` and lane (the diagonal's offset within the band).
        # Bands are separated by one passage length of padding.
        band_size = len(self.codes) + self.rule.passage_chars
        lane_bits = self.bin_bits + 1
        diagonals = text_positions - gram_positions
        bin_size = 1 << self.bin_bits
        hits = ((diagonals >> self.bin_bits) * band_size + gram_positions) << lane_bits
        hits += diagonals & (bin_size - 1)
        hits = np.concatenate([hits, hits + (bin_size - (band_size << lane_bits))])
        hits.sort()
        hit_positions = hits >> lane_bits

        # A passage has at least n hits if it contains both hit i and hit i + n - 1.
        nth_positions = hit_positions[self.fewest_hits - 1 :]
        first_hit_idx = np.flatnonzero(
            nth_positions - hit_positions[: len(nth_positions)]
            <= self.rule.passage_chars - self.rule.q
        )
        bands, gram_positions = np.divmod(hit_positions[first_hit_idx], band_size)
        item_idx = self.items[gram_positions]
        last_hit_idx = first_hit_idx + self.needed_hits[item_idx] - 1
        ends = (
            hit_positions.take(last_hit_idx, mode="clip")
            - bands * band_size
            + self.rule.q
        )
        firsts = np.maximum(ends - self.lengths[item_idx], self.starts[item_idx])
        stops = np.minimum(
            gram_positions + 1, self.starts[item_idx] + self.passages_per_item[item_idx]
        )

        valid_idx = np.flatnonzero((last_hit_idx < len(hits)) & (firsts < stops))
        diagonals = bands[valid_idx] * bin_size + hits[first_hit_idx[valid_idx]] % (
            2 * bin_size
        )
        text_indices = find_run_ids(chars.bounds, diagonals + gram_positions[valid_idx])
        keys = (diagonals >> self.bin_bits) * len(chars.bounds) + text_indices
        return np.stack([keys, firsts[valid_idx], stops[valid_idx]])

    def _aligned(
        self,
        chars: Chars,
        text_indices: np.ndarray,
        pattern_starts: np.ndarray,
        diagonals: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Align substrings of `codes`; return matches as (input index, start, end, edits) columns.

        The banded alignment is vectorized across substrings, one character per step. Each dynamic
        programming cell stores `edits * band_width + start_lane`, where a lane is a diagonal's
        offset within the band.
        """
        band_width = 3 << self.bin_bits
        num_rows = int(lengths.max())
        text_positions = (
            diagonals + pattern_starts + np.arange(num_rows + band_width)[:, None]
        )
        text_starts = chars.bounds[text_indices]
        text_ends = chars.bounds[text_indices + 1]
        text_codes = np.where(
            (text_starts <= text_positions) & (text_positions < text_ends),
            chars.codes.take(text_positions, mode="clip"),
            0,
        )

        edit_cost = np.min_scalar_type(band_width * (num_rows + 2 * band_width)).type(
            band_width
        )
        cells = np.repeat(
            np.arange(band_width, dtype=edit_cost.dtype)[:, None],
            len(text_indices),
            axis=1,
        )
        final_cells = np.empty_like(cells)
        for row in range(num_rows):
            pattern_codes = self.codes.take(pattern_starts + row, mode="clip")
            next_cells = cells + edit_cost * (
                text_codes[row : row + band_width] != pattern_codes
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            # Any insertion length within the edit limit is a sum of these power-of-two shifts.
            for shift in (1 << bit for bit in range(self.bin_bits + 1)):
                np.minimum(
                    next_cells[shift:],
                    next_cells[:-shift] + shift * edit_cost,
                    out=next_cells[shift:],
                )
            cells = next_cells
            finished_idx = np.flatnonzero(lengths == row + 1)
            final_cells[:, finished_idx] = cells[:, finished_idx]
        edits, start_lanes = np.divmod(
            final_cells.min(axis=0).astype(np.int64), band_width
        )
        starts = np.maximum(text_positions[0] + start_lanes, text_starts)
        ends = np.minimum(
            text_positions[0] + final_cells.argmin(axis=0) + lengths, text_ends - 1
        )
        matched_idx = np.flatnonzero(edits <= self.budgets[self.items[pattern_starts]])
        return np.stack(
            [matched_idx, starts[matched_idx], ends[matched_idx], edits[matched_idx]]
        )


def _merge_intervals(intervals: np.ndarray, *reducers: np.ufunc) -> np.ndarray:
    """Merge overlapping or adjacent intervals per key, given as (key, first, stop) columns.

    Any additional rows are aggregated with the corresponding `reducers`.
    """
    intervals = intervals[:, np.lexsort(intervals[1::-1])]
    keys, firsts, stops = intervals[:3]
    key_offsets = lengths_to_run_ids(np.diff(find_run_bounds(keys))) * (
        stops.max(initial=0) + 1
    )
    running_max_stop = np.maximum.accumulate(np.append(-1, stops + key_offsets))
    group_starts = np.flatnonzero(firsts + key_offsets > running_max_stop[:-1])
    reducers = (np.minimum, np.minimum, np.maximum, *reducers)
    return np.stack(
        [
            reducer.reduceat(row, group_starts)
            for reducer, row in zip(reducers, intervals, strict=True)
        ]
    )


def _iter_batches(*rows: np.ndarray) -> Iterator[np.ndarray]:
    """Stack `rows` and yield batches of up to `_BANDS_AT_ONCE` columns."""
    for start in range(0, len(rows[0]), _BANDS_AT_ONCE):
        yield np.stack([row[start : start + _BANDS_AT_ONCE] for row in rows])


def _overlapping_slices(counts: np.ndarray, overlap: int) -> Iterator[slice]:
    """Yield overlapping slices of about `_HITS_AT_ONCE` hits to limit memory on repetitive text."""
    bounds = find_run_bounds(np.cumsum(counts, dtype=np.int64) // _HITS_AT_ONCE)
    for start, end in zip(bounds, bounds[1:]):
        yield slice(start, end + overlap)


def _leaks_column(index: Broadcast) -> Column:
    return map_texts(lambda texts: index.value.leaks(texts), "text", _LEAKS_TYPE)


def _count_index_partitions(benchmark_df: DataFrame, max_index_chars: int) -> int:
    total_chars = (
        _prepare_benchmark_items(benchmark_df)
        .agg(F.sum(F.length("text") + 1))
        .first()[0]
    )
    return 1 + (total_chars or 0) // max_index_chars


def _prepare_benchmark_items(benchmark_df: DataFrame) -> DataFrame:
    return benchmark_df.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()


def _broadcast_indexes(
    benchmark_df: DataFrame, rule: LeakRule, num_partitions: int
) -> Iterator[Broadcast]:
    """Yield a broadcast `PassageIndex` for each hash partition of the benchmark.

    With multiple partitions, each broadcast is destroyed as soon as the iterator advances.
    """
    for partition_id in range(num_partitions):
        is_in_partition = (
            F.pmod(F.xxhash64("item_id", "text"), num_partitions) == partition_id
        )
        columns = (
            _prepare_benchmark_items(benchmark_df)
            .filter(is_in_partition)
            .toArrow()
            .columns
        )
        index = PassageIndex(*(column.combine_chunks() for column in columns), rule)
        yield (broadcast_index := broadcast(benchmark_df.sparkSession, index))
        if num_partitions > 1:
            broadcast_index.destroy()
