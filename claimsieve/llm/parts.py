"""Split very long texts into overlapping parts to keep the arrays derived from them small.

Each operator specifies how many words its matches can span. Adjacent parts overlap by that many, so
every match is fully contained in some part. Words and the separators between them are never split.
"""

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_CHARS = 1 << 18
# Word separators, written as the contents of a regex character class.
NOT_ALPHANUMERIC = r"\W_"
ASCII_WHITESPACE = r"\x20\x09-\x0D"


class TextPart(NamedTuple):
    """A batch of whole `texts` or a chunk of one text, with their input indices in `numbers`.

    A chunk starts `offset` code points into its text. It owns the range [`own_start`, `own_end`),
    which extends to the midpoint of its overlap with each adjacent chunk.
    """

    numbers: np.ndarray
    texts: pa.Array
    offset: int = 0
    own_start: int = 0
    own_end: int = sys.maxsize


def split_texts(
    texts: pa.Array, shared_words: int, separators: str = NOT_ALPHANUMERIC
) -> Iterator[TextPart]:
    """Yield all short texts as one part, then each long text in chunks of about `PART_CHARS`.

    Every run of `shared_words` + 1 words is contained in exactly one part. No chunk has fewer words
    than that, unless it is a whole text.
    """
    is_long = pc.binary_length(texts).to_numpy() > PART_CHARS
    if not is_long.all():
        yield TextPart(np.flatnonzero(~is_long), texts.filter(~is_long))
    word_char = f"[^{separators}]"
    sep = f"[{separators}]++"
    overlap_pattern = re.compile(
        f"{word_char}{sep}((?:{word_char}++{sep}){{{shared_words}}})(?={word_char})"
    )
    for text_idx in np.flatnonzero(is_long):
        indices = np.array([text_idx])
        text = texts[text_idx].as_py()
        start = own_start = 0
        while overlap := overlap_pattern.search(text, start + PART_CHARS):
            own_end = sum(overlap.span(1)) // 2
            yield TextPart(
                indices,
                pa.array([text[start : overlap.end()]]),
                start,
                own_start,
                own_end,
            )
            start, own_start = overlap.start(1), own_end
        yield TextPart(indices, pa.array([text[start:]]), start, own_start)
