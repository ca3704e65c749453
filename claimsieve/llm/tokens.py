"""Token ids of texts, from a vocabulary file of the `tokenizers` library."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from claimsieve.llm.arrays import lengths_to_bounds, to_list_array

ID_TYPE = "<u4"
ID_BYTES = 4
MAX_MEMO_BYTES = 64 << 20

_WORDS_PER_CALL = 256
_SEPARATOR = " ` "
_PROBE = " Two  words,\tit's 12\r\n3 é . "
# A plain word is some letters of Latin-1, and then perhaps some stops.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,;:!?"
_PLAIN_PROBE = [_LETTERS, "a", "camelCase.", f"Éclair{_PUNCTUATION}"]


class TextEncoder:
    """Turns texts into their token ids, packed as little-endian unsigned 32-bit numbers.

    A tokenizer that drops white space encodes each word by itself. For such a one, which a probe
    reveals, the encoder remembers the ids of the words it has met, up to `MAX_MEMO_BYTES`, and
    asks the tokenizer only for new ones. Any other tokenizer gets whole texts.

    Two thirds of a tokenizer's time go into normalizing and splitting. If a second probe shows that
    this merely respells each letter of a plain word, such words go straight to its model.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.words = pa.array([], pa.string())
        self.word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """The packed ids of each text, without special tokens around them."""
        if not self._goes_by_word:
            return self._tokenize(texts)
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = pieces.flatten().dictionary_encode()
        ids = self._remembered(words.dictionary).take(words.indices)
        return pc.binary_join(to_list_array(pieces.offsets, ids), b"")

    def _remembered(self, words: pa.Array) -> pa.Array:
        if self.words.nbytes + self.word_ids.nbytes > MAX_MEMO_BYTES:
            # Frequent words tend to be met first.
            half = len(self.words) // 2
            self.words, self.word_ids = self.words[:half], self.word_ids[:half]
        # Searching the memo for the words would build a hash table of the whole memo each time.
        wanted = pc.index_in(self.words, words).fill_null(len(words)).to_numpy()
        places = np.full(len(words) + 1, -1)
        places[wanted] = np.arange(len(wanted))
        new = np.flatnonzero(places[:-1] < 0)
        places[new] = len(self.words) + np.arange(len(new))
        unknown = words.take(new)
        self.word_ids = pa.concat_arrays([self.word_ids, self._tokenize_words(unknown)])
        self.words = pa.concat_arrays([self.words, unknown])
        return self.word_ids.take(places[:-1])

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        matches = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
        is_plain = np.asarray(matches) & self._goes_by_letter
        others = words.filter(~is_plain)
        groups = [
            others[n : n + _WORDS_PER_CALL]
            for n in range(0, len(others), _WORDS_PER_CALL)
        ]
        ids = [
            *map(self._tokenize_line, groups),
            self._tokenize_plain(words.filter(is_plain)),
        ]
        places = (
            np.where(is_plain, len(others) + is_plain.cumsum(), (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(ids).take(places)

    def _tokenize_plain(self, words: pa.Array) -> pa.Array:
        """The model's ids for the respelt letters of each word, and then those of its stops."""
        tokenize = self._tokenizer.model.tokenize
        spellings = self._spellings
        ids = []
        bounds = [0]
        for letters in np.asarray(pc.ascii_rtrim(words, _PUNCTUATION)):
            ids += [token.id for token in tokenize(letters.translate(spellings))]
            bounds.append(len(ids))
        stops = pc.utf8_ltrim(words, _LETTERS).dictionary_encode()
        return pc.binary_join_element_wise(
            _pack_token_ids(np.array(ids, ID_TYPE), np.diff(bounds)),
            self._tokenize(stops.dictionary).take(stops.indices),
            b"",
        )

    def _tokenize_line(self, words: pa.Array) -> pa.Array:
        """Like `_tokenize`, but nearly twice as fast, as one line with a mark after each word."""
        ids = self._ids(_SEPARATOR.join([*words.to_pylist(), ""]))
        is_mark = np.isin(ids, self._separator_ids)
        if len(self._separator_ids) != 1 or is_mark.sum() != len(words):
            return self._tokenize(words)
        return _pack_token_ids(
            ids[~is_mark], np.diff(np.flatnonzero(is_mark), prepend=-1) - 1
        )

    def _tokenize(self, texts: pa.Array) -> pa.Array:
        ids = list(map(self._ids, texts.to_pylist()))
        return _pack_token_ids(
            np.concatenate([np.zeros(0, ID_TYPE), *ids]), list(map(len, ids))
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _separator_ids(self) -> np.ndarray:
        return self._ids(_SEPARATOR)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_word(self) -> bool:
        whole, *words = self._tokenize(pa.array([_PROBE, *_PROBE.split()])).to_pylist()
        return whole == b"".join(words)

    @cached_property
    def _goes_by_letter(self) -> bool:
        added = self._tokenizer.get_added_tokens_decoder().values()
        if any(set(token.content) <= set(_LETTERS + _PUNCTUATION) for token in added):
            return False
        words = pa.array(_PLAIN_PROBE)
        return self._tokenize_plain(words).equals(self._tokenize(words))

    @cached_property
    def _spellings(self) -> dict[int, str]:
        """What becomes of each letter on its way to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer

        def respelt(letter: str) -> str:
            normal = (
                normalizer.normalize_str(letter) if normalizer is not None else letter
            )
            if splitter is None:
                return normal
            return "".join(piece for piece, _ in splitter.pre_tokenize_str(normal))

        return {ord(letter): respelt(letter) for letter in _LETTERS}


def _pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Runs of ids as an Arrow array of their bytes."""
    offsets = (ID_BYTES * lengths_to_bounds(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
