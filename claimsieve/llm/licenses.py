"""License notice detection using MinHash LSH over sliding windows and an exact containment check.

A notice is a tiny part of its document, so templates are compared with windows of a similar size.
At level L, word shingles are grouped into blocks of 2 ** L, and every four adjacent blocks form a
window. Each template is assigned the lowest level at which it fits in a window at any offset, even
with 20% more words. A block's MinHash signature is the element-wise minimum of those of its two
halves, so computing all levels costs little more than computing the first.

The containment threshold gives a lower bound on the Jaccard similarity of a matching window and
template. The number of bands is derived from that bound, so that the probability of the pair
sharing no band is at most `false_negative_rate`.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimsieve.llm.arrays import lengths_to_bounds, mix64, lengths_to_run_ids, ranges
from claimsieve.llm.license_templates import TEMPLATES
from claimsieve.llm.parts import TextPart, split_texts
from claimsieve.llm.tasks import broadcast, map_texts
from claimsieve.llm.text import SPACE, normalize_texts, hash_spans

# Notices have as few as three words, so shingles must be short.
SHINGLE_WORDS = 2
MIN_CONTAINMENT = 0.8
ROWS_PER_BAND = 2
FALSE_NEGATIVE_RATE = 1e-3

_WINDOW_BLOCKS = 4
_STRETCH_FACTOR = 1.2
_BANDS_AT_ONCE = 16
_FILTER_BITS = 20
_CHUNK_BYTES = 1 << 16
_NOTICES_TYPE = (
    "array<struct<license:string, start:long, end:long, containment:double>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Add or replace a `notices` column listing license notices by position, without a shuffle.

    Each notice has a `license`, a code point span [`start`, `end`), and a `containment`: the
    fraction of the template's shingles found in the span. Overlapping matches are resolved by
    highest containment, then most shingles, then license name. Matching ignores case, punctuation
    and layout. Null or empty texts have no notices.
    """
    index_bc = broadcast(
        docs.sparkSession,
        TemplateIndex(templates, min_containment, false_negative_rate),
    )
    notices = map_texts(
        lambda texts: index_bc.value.notices(texts), "text", _NOTICES_TYPE, _CHUNK_BYTES
    )
    return docs.withColumn("notices", notices)


class _Shingles(NamedTuple):
    """Shingle hashes for a batch of texts, with per-text bounds and spans in the original texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class _Level(NamedTuple):
    """The block layout at one level. Neighbour indices are clamped to each text's last block."""

    halves: tuple[np.ndarray, np.ndarray]
    next_block: np.ndarray
    texts: np.ndarray
    into_text: np.ndarray


class _Match(NamedTuple):
    """A verified template match and its span. Fields are ordered so the best match sorts first."""

    missing_share: float
    minus_shingles: int
    license: str
    start: int
    last_start: int
    end: int
    text: int


class TemplateIndex:
    """An LSH index of license templates, storing their band keys and shingle hashes."""

    def __init__(
        self,
        templates: Sequence[tuple[str, str]],
        min_containment: float,
        false_negative_rate: float,
    ):
        self.licenses = [license_id for license_id, _ in templates]
        shingles = _build_shingles(
            pa.array([template for _, template in templates], pa.string())
        )
        lengths = np.diff(shingles.bounds)
        if not (
            len(lengths)
            and lengths.all()
            and 0 < min_containment <= 1
            and 0 < false_negative_rate < 1
        ):
            raise ValueError(
                f"need templates of {SHINGLE_WORDS} words or more, and shares in (0, 1]"
            )
        template_ids = lengths_to_run_ids(lengths)
        self.members, first_indices = np.unique(
            shingles.hashes ^ mix64(template_ids), return_index=True
        )
        self.sizes = np.bincount(template_ids[first_indices])
        self.needed = np.ceil(min_containment * self.sizes - 1e-9)
        min_block_sizes = (np.floor(_STRETCH_FACTOR * lengths) - 1) / (
            _WINDOW_BLOCKS - 1
        )
        self.levels = np.ceil(np.log2(np.maximum(min_block_sizes, 2))).astype(int)

        min_jaccard = self.needed / (
            (_WINDOW_BLOCKS << self.levels) + self.sizes - self.needed
        )
        num_bands = math.log(false_negative_rate) / math.log1p(
            -(min_jaccard.min() ** ROWS_PER_BAND)
        )
        shape = (math.ceil(num_bands / _BANDS_AT_ONCE), ROWS_PER_BAND, _BANDS_AT_ONCE)
        # Multiplying by an odd number permutes the 32-bit hashes.
        self.multipliers = (
            mix64(np.arange(math.prod(shape))).astype(np.uint32).reshape(shape) | 1
        )

        keys = np.hstack(
            [
                _compute_band_keys(
                    np.minimum.reduceat(hashes, shingles.bounds[:-1], axis=1)
                )
                for hashes in self._permuted(shingles)
            ]
        )
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys = keys.ravel()[order]
        self.key_templates = order // keys.shape[1]
        self.may_be_key = np.zeros(1 << _FILTER_BITS, bool)
        self.may_be_key[self.keys >> (32 - _FILTER_BITS)] = True

    def notices(self, texts: pa.Array) -> pa.Array:
        """Return the list of license notices found in each text."""
        parts = split_texts(
            texts, (_WINDOW_BLOCKS << self.levels.max()) + SHINGLE_WORDS
        )
        results: list[list[tuple]] = [[] for _ in range(len(texts))]
        is_covered = [
            np.zeros(size, bool) for size in pc.binary_length(texts).to_pylist()
        ]
        for match in sorted(
            {match for part in parts for match in self._verified(part)}
        ):
            span_mask = is_covered[match.text][match.start : match.last_start + 1]
            if not span_mask.any():
                span_mask[:] = True
                containment = 1 - match.missing_share
                results[match.text].append(
                    (match.license, match.start, match.end, containment)
                )
        fields = {"license": pa.string(), "start": pa.int64(), "end": pa.int64()}
        notice_type = pa.struct(fields | {"containment": pa.float64()})
        return pa.array(
            [sorted(rows, key=lambda row: row[1]) for rows in results],
            pa.list_(notice_type),
        )

    def _permuted(self, shingles: _Shingles) -> Iterator[np.ndarray]:
        """Yield permuted hashes for each batch of bands, indexed by (band row, shingle, band)."""
        hashes = shingles.hashes.astype(np.uint32)[:, None]
        return (hashes * multipliers[:, None, :] for multipliers in self.multipliers)

    def _candidates(self, shingles: _Shingles) -> np.ndarray:
        """Return a (template, text, first shingle) column per window with a matching band key."""
        levels = list(_iter_levels(np.diff(shingles.bounds), self.levels.max()))
        candidates = []
        for minhashes in self._permuted(shingles):
            for level_num, level in enumerate(levels, 1):
                minhashes = np.minimum(
                    *(minhashes.take(half, axis=1) for half in level.halves)
                )
                pairs = np.minimum(minhashes, minhashes.take(level.next_block, axis=1))
                windows = np.minimum(
                    pairs, pairs.take(level.next_block[level.next_block], axis=1)
                )
                keys = _compute_band_keys(windows).ravel()
                filter_hits = np.flatnonzero(
                    self.may_be_key.take(keys >> (32 - _FILTER_BITS))
                )
                first_indices = np.searchsorted(self.keys, keys[filter_hits])
                counts = (
                    np.searchsorted(self.keys, keys[filter_hits], "right")
                    - first_indices
                )
                template_ids = self.key_templates[ranges(first_indices, counts)]
                block_ids = np.repeat(filter_hits // _BANDS_AT_ONCE, counts)
                text_ids = level.texts[block_ids]
                starts = shingles.bounds[text_ids] + (
                    level.into_text[block_ids] << level_num
                )
                candidates.append(
                    np.stack([template_ids, text_ids, starts])[
                        :, self.levels[template_ids] == level_num
                    ]
                )
        return np.unique(np.hstack(candidates), axis=1)

    def _verified(self, part: TextPart) -> Iterator[_Match]:
        """Yield a match for each candidate window that meets the containment threshold."""
        shingles = _build_shingles(part.texts)
        template_ids, text_ids, starts = self._candidates(shingles)
        widths = np.minimum(
            _WINDOW_BLOCKS << self.levels[template_ids],
            shingles.bounds[text_ids + 1] - starts,
        )
        windows = lengths_to_run_ids(widths)
        positions = ranges(starts, widths)
        lookup_keys = shingles.hashes[positions] ^ mix64(template_ids)[windows]
        members = np.searchsorted(self.members, lookup_keys)
        is_member = self.members.take(members, mode="clip") == lookup_keys
        windows = windows[is_member]
        positions = positions[is_member]
        members = members[is_member]
        hit_windows = np.unique(windows * len(self.members) + members) // len(
            self.members
        )
        hit_counts = np.bincount(hit_windows, minlength=len(template_ids))
        bounds = np.searchsorted(windows, np.arange(len(template_ids) + 1))
        for window in np.flatnonzero(hit_counts >= self.needed[template_ids]):
            template_id = template_ids[window]
            hits = positions[bounds[window] : bounds[window + 1]]
            yield _Match(
                missing_share=1 - hit_counts[window] / self.sizes[template_id],
                minus_shingles=-hit_counts[window],
                license=self.licenses[template_id],
                start=part.offset + shingles.starts[hits[0]],
                last_start=part.offset + shingles.starts[hits[-1]],
                end=part.offset + shingles.ends[hits[-1]],
                text=part.numbers[text_ids[window]],
            )


def _build_shingles(texts: pa.Array) -> _Shingles:
    (codes, bounds), source_offsets = normalize_texts(texts)
    word_ends = np.flatnonzero(codes == SPACE)
    word_bounds = np.searchsorted(word_ends, bounds)
    counts = np.maximum(np.diff(word_bounds) - SHINGLE_WORDS + 1, 0)
    first_words = ranges(word_bounds[:-1], counts)
    starts = np.append(0, word_ends + 1)[first_words]
    ends = word_ends[first_words + SHINGLE_WORDS - 1]
    hashes = hash_spans(codes, starts, ends)
    return _Shingles(
        hashes, lengths_to_bounds(counts), source_offsets[starts], source_offsets[ends]
    )


def _iter_levels(counts: np.ndarray, max_level: int) -> Iterator[_Level]:
    """Yield the block layouts for levels 1 to `max_level`, given each text's shingle count."""
    for _ in range(max_level):
        child_bounds = lengths_to_bounds(counts)
        counts = (counts + 1) // 2
        text_ids = lengths_to_run_ids(counts)
        block_offsets = ranges(0, counts)
        left = child_bounds[text_ids] + 2 * block_offsets
        right = np.minimum(left + 1, child_bounds[text_ids + 1] - 1)
        next_block = np.arange(len(text_ids)) + (block_offsets + 1 < counts[text_ids])
        yield _Level((left, right), next_block, text_ids, block_offsets)


def _compute_band_keys(minhashes: np.ndarray) -> np.ndarray:
    """Combine the MinHash rows of each band into one 32-bit key."""
    keys = np.zeros(minhashes.shape[1:], np.uint32)
    for row in minhashes:
        keys += row
        keys *= np.uint32(0x9E3779B1)
    return keys
