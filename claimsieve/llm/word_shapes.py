"""Tokenization and word-shape features for PII tagging.

A token is an alphanumeric run or any other single non-blank character. Each line is one sequence.
Apart from a short list of cue words, the features only describe the shape of a token and its
neighbours, so a tagger generalises to languages it was not trained on.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimsieve.llm.arrays import lengths_to_bounds, mix64, ranges, find_run_bounds
from claimsieve.llm.text import build_alphabet, to_code_points

# Context words that indicate PII or common false positives, grouped by category.
CUES = {
    "secret": (
        "password",
        "passwd",
        "pwd",
        "passphrase",
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
    ),
    "telephone": ("tel", "phone", "telephone", "telefon", "mobile", "fax", "call"),
    "account": ("iban", "ssn", "account", "card", "visa", "passport"),
    "person": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sr", "sra"),
    "harmless": (
        "version",
        "release",
        "commit",
        "sha",
        "checksum",
        "isbn",
        "order",
        "page",
    ),
    "at": ("at",),
    "dot": ("dot",),
}

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _MARK, _AT, _DOT, _JOINER = (
    1 << bit for bit in range(8)
)
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_LENGTH_CLASSES = np.searchsorted(
    [2, 3, 4, 5, 7, 9, 12, 15, 17, 20, 21, 32, 33, 41], range(42), "right"
)
_MAX_CUE_DISTANCE = 5
_PREFIX_BITS = 12
_WORD_FORMS = 32
_FORMS = _WORD_FORMS + 128
_SHAPES = _FORMS * 16 * 2
_NEIGHBOUR_OFFSETS = (-2, -1, 1, 2)
# Cardinality of each feature, in the order used by `tokenize`.
_FEATURE_SIZES = (
    _FORMS,
    2 * _SHAPES,
    *[_SHAPES for _ in _NEIGHBOUR_OFFSETS],
    256 * 16,
    32 * 16,
    1 << _PREFIX_BITS,
    (len(CUES) + 1) * (_MAX_CUE_DISTANCE + 1) * _FORMS,
    (len(CUES) + 1) * 2 * _FORMS,
)
FEATURE_COUNT = sum(_FEATURE_SIZES)


class Tokens(NamedTuple):
    """Tokens for a batch of texts. Character offsets refer to the concatenated texts."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    line_bounds: np.ndarray
    text_starts: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize and extract features. Newline padding stops features leaking across texts."""
    codes, bounds = to_code_points(texts, "\n" * _MAX_CUE_DISTANCE)
    flags = _char_class_flags(build_alphabet(codes)).take(codes)
    in_word = (flags & _ALPHANUMERIC) > 0
    is_token = flags > 0
    continues_word = in_word & np.roll(in_word, 1)
    starts = np.flatnonzero(is_token & ~continues_word)
    ends = np.flatnonzero(is_token & ~np.roll(continues_word, -1)) + 1

    first_codes = codes.take(starts)
    first_flags = flags.take(starts)
    flags = np.bitwise_or.reduceat(flags, starts).astype(np.int32)
    is_newline = first_codes == ord("\n")
    has_digit = (flags & _DIGIT) > 0
    is_adjacent = (starts == np.roll(ends, 1)) & ~is_newline & ~np.roll(is_newline, 1)
    word_forms = 2 * (flags & 15) + ((first_flags & _UPPER) > 0)
    symbol_forms = _WORD_FORMS + np.minimum(first_codes, 127).astype(np.int32)
    forms = np.where(in_word.take(starts), word_forms, symbol_forms)
    length_bins = _LENGTH_CLASSES.astype(np.int32).take(ends - starts, mode="clip")
    # Ignore the length of tokens without digits, as it carries no signal about their neighbours.
    context_shapes = (16 * forms + length_bins * has_digit) * 2 + is_adjacent
    cues = _lookup_cue_groups(codes, starts, ends)

    features = [
        forms,
        ((16 * forms + length_bins) * 2 + is_adjacent) * 2 + np.roll(is_adjacent, -1),
        *[np.roll(context_shapes, -offset) for offset in _NEIGHBOUR_OFFSETS],
        _compound_features(flags, is_adjacent),
        _number_features(flags, ends - starts),
        _prefix_features(codes, starts, ends),
        _find_preceding_cues(cues) * _FORMS + forms,
        (np.roll(cues, -2) * 2 + np.roll(is_adjacent, -2)) * _FORMS
        + np.roll(forms, -1),
    ]
    feature_ids = np.array(features, np.int32) + lengths_to_bounds(_FEATURE_SIZES)[
        :-1, None
    ].astype(np.int32)
    return Tokens(
        starts, ends, feature_ids, np.append(0, np.flatnonzero(is_newline) + 1), bounds
    )


def _char_class_flags(characters: np.ndarray) -> np.ndarray:
    """Return a class bitmask per character. Only whitespace other than newline maps to 0."""
    flags = np.where(np.strings.isspace(characters), 0, _MARK).astype(np.uint8)
    flags[np.strings.isalpha(characters)] = _NOT_HEX | _LOWER
    flags[np.strings.isupper(characters)] = _NOT_HEX | _UPPER
    flags[np.strings.isdecimal(characters)] = _DIGIT
    overrides = {
        "abcdef": _LOWER,
        "ABCDEF": _UPPER,
        "@": _AT,
        ".": _DOT,
        "+-()": _JOINER,
        "\n": _MARK,
    }
    for charset, flag in overrides.items():
        flags[list(charset.encode())] = flag
    return flags


def _compound_features(flags: np.ndarray, is_adjacent: np.ndarray) -> np.ndarray:
    """Encode the character classes and token count of each token's whitespace-delimited span."""
    span_starts = np.flatnonzero(~is_adjacent)
    sizes = np.diff(span_starts, append=len(flags))
    return np.repeat(
        16 * np.bitwise_or.reduceat(flags, span_starts) + np.minimum(sizes, 15), sizes
    )


def _number_features(flags: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Encode the digit count and digit-group count of the number each token belongs to."""
    indices = np.flatnonzero((flags & ~(_DIGIT | _DOT | _JOINER)) == 0)
    bounds = find_run_bounds(indices - np.arange(len(indices)))
    is_digit_group = flags[indices] == _DIGIT
    digit_counts = np.minimum(
        np.add.reduceat(lengths[indices] * is_digit_group, bounds[:-1]), 31
    )
    group_counts = np.minimum(np.add.reduceat(is_digit_group, bounds[:-1]), 15)
    features = np.zeros(len(flags), np.int32)
    features[indices] = np.repeat(16 * digit_counts + group_counts, np.diff(bounds))
    return features


def _prefix_features(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Hash the first four characters of long tokens, as API key prefixes identify the issuer."""
    features = np.zeros(len(starts), np.int32)
    long_indices = np.flatnonzero(ends - starts >= 16)
    prefixes = codes[starts[long_indices, None] + np.arange(4)] @ (
        1 << 16 * np.arange(4)
    )
    features[long_indices] = mix64(prefixes) >> (64 - _PREFIX_BITS)
    return features


def _lookup_cue_groups(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the 1-based index of each token's `CUES` group, or 0 if it is not a cue."""
    group_by_word = {
        word: group for group, words in enumerate(CUES.values(), 1) for word in words
    }
    max_len = max(map(len, group_by_word))
    # Prefilter on length and first and last letter, so only a few candidates need decoding.
    prefilter = np.zeros((max_len + 2, 32, 32), bool)
    for word in group_by_word:
        prefilter[len(word), ord(word[0]) & 31, ord(word[-1]) & 31] = True
    lengths = np.minimum(ends - starts, max_len + 1)
    candidates = np.flatnonzero(
        prefilter[lengths, codes.take(starts) & 31, codes.take(ends - 1) & 31]
    )
    letters = np.zeros((len(candidates), max_len), np.uint32)
    letters[np.arange(max_len) < lengths[candidates, None]] = codes[
        ranges(starts[candidates], lengths[candidates])
    ]
    cues = np.zeros(len(starts), np.int32)
    cues[candidates] = [
        group_by_word.get(word.lower(), 0)
        for word in letters.view(f"U{max_len}").ravel().tolist()
    ]
    return cues


def _find_preceding_cues(cues: np.ndarray) -> np.ndarray:
    """Encode each token's nearest cue, 0 to `_MAX_CUE_DISTANCE` tokens back, and its distance."""
    features = np.zeros(len(cues), np.int32)
    cue_indices = np.flatnonzero(cues)
    for distance in range(_MAX_CUE_DISTANCE, -1, -1):
        features[cue_indices + distance] = (
            cues[cue_indices] * (_MAX_CUE_DISTANCE + 1) + distance
        )
    return features
