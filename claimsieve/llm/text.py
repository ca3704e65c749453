"""Helpers for converting chunks of texts to arrays of words or code points."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimsieve.llm.arrays import lengths_to_bounds, mix64

SPACE = ord(" ")
_RADIX = 0x100000001B3
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)


class Chars(NamedTuple):
    """The concatenated code points of several texts and the offsets that delimit each text."""

    codes: np.ndarray
    bounds: np.ndarray


def split_ascii_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and each text's bounds."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    bounds = word_lists.offsets.to_numpy()
    return words.filter(is_word), bounds - np.searchsorted(
        np.flatnonzero(~is_word), bounds
    )


def to_code_points(texts: pa.Array, terminator: str = "\n") -> Chars:
    """Convert texts to code points, appending `terminator` to each so no word spans two texts."""
    strings = [text + terminator for text in texts.to_pylist()]
    codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return Chars(codes, lengths_to_bounds([len(text) for text in strings]))


def build_alphabet(codes: np.ndarray) -> np.ndarray:
    """Return all characters up to the largest in `codes` (at least ASCII), for lookup tables."""
    return np.arange(codes.max(initial=127) + 1, dtype=np.uint32).view("U1")


def to_lowercase_codes(characters: np.ndarray) -> np.ndarray:
    """Return the lowercase code point of each character."""
    codes = characters.view(np.uint32).copy()
    is_upper = np.strings.isupper(characters)
    codes[is_upper] = [
        ord(character.lower()[0]) for character in characters[is_upper].tolist()
    ]
    return codes


def normalize_texts(
    texts: pa.Array, keep_digits: bool = True
) -> tuple[Chars, np.ndarray]:
    """Lowercase texts and collapse punctuation and whitespace.

    Keeps runs of letters (and digits, if `keep_digits`), each followed by one space. Returns the
    normalized texts and each character's offset in its original text.
    """
    codes, bounds = to_code_points(texts)
    alphabet = build_alphabet(codes)
    is_word_char = (
        np.strings.isalnum(alphabet) if keep_digits else np.strings.isalpha(alphabet)
    )
    codes = np.where(is_word_char, to_lowercase_codes(alphabet), SPACE).take(codes)
    in_word = codes != SPACE
    source_offsets = np.flatnonzero(in_word | np.roll(in_word, 1))
    result = Chars(codes.take(source_offsets), np.searchsorted(source_offsets, bounds))
    return result, source_offsets - np.repeat(bounds[:-1], np.diff(result.bounds))


def hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each `codes[start:end]` using prefix sums."""
    powers = np.cumprod(np.full(len(codes), _RADIX, np.uint64))
    prefix_sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(powers * codes, out=prefix_sums[1:])
    # Scale every span to the same power, then divide it out so hashes are position-independent.
    inverse_power = np.uint64(pow(_RADIX_INVERSE, len(codes), 1 << 64))
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(codes) - 1 - starts]
        * inverse_power
    )
