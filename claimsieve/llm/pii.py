"""Detect and mask PII using strict regex patterns and a conditional random field (CRF) tagger.

The patterns match well-formed `email`, `ip`, `card` and `phone` values. The tagger adds what the
patterns cannot express: obfuscated email addresses (`mailbox`), other network addresses (`host`),
bank and identity numbers (`account`), local phone numbers (`telephone`), passwords and keys
(`secret`), and names after a title (`person`). The kinds it predicts come from its training data.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.arrays import find_run_ids
from claimsieve.llm.crf import ChainCrf, fit_crf
from claimsieve.llm.parts import split_texts
from claimsieve.llm.tasks import broadcast, map_texts, sanitize_text
from claimsieve.llm.word_shapes import FEATURE_COUNT, tokenize

MAX_TRAINING_CHARS = 5_000_000

_CHUNK_BYTES = 1 << 18
# When a very long text is tagged in parts, each gets about half this many words of context beyond
# the range it owns.
_OVERLAP_WORDS = 256
_SPANS_TYPE = "array<struct<kind:string, start:long, end:long>>"
_Span = tuple[str, int, int]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


# Maps each PII kind to (prefix regex, suffix regex, validator for the full match).
PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+", r"\.[0-9]+\.[0-9]+\.[0-9]+", _is_ip),
    "card": (r"[0-9]", r"(?:[ -]?[0-9])+", _is_card),
    "phone": (r"\+[0-9]", r"[ ().0-9-]+[0-9]", _is_phone),
}


class PiiTagger(NamedTuple):
    """A BIO tagger: label 0 is outside, 2k + 1 begins a `kinds[k]` span, 2k + 2 continues it."""

    kinds: list[str]
    crf: ChainCrf


def train_pii_tagger(
    examples: DataFrame, max_chars: int = MAX_TRAINING_CHARS
) -> PiiTagger:
    """Train a tagger on `text` and `spans` (`kind`, `start`, `end`), up to `max_chars` in total.

    Null texts are treated as empty, null spans are ignored, and row order does not matter.
    """
    examples = examples.select(sanitize_text("text").alias("text"), "spans")
    if (examples.agg(F.sum(F.length("text") + 1)).first()[0] or 0) > max_chars:
        raise ValueError(f"the labelled table has over {max_chars:,} characters")
    rows = sorted(
        (text, [tuple(span) for span in spans or [] if span and None not in span])
        for text, spans in examples.collect()
    )
    kinds = sorted({kind for _, spans in rows for kind, _, _ in spans})
    tokens = tokenize(pa.array([text for text, _ in rows], pa.string()))
    labels = np.zeros(len(tokens.starts), np.int64)
    for text_start, (text, spans) in zip(tokens.text_starts, rows):
        for kind, *bounds in spans:
            start, end = np.searchsorted(
                tokens.starts, text_start + np.clip(bounds, 0, len(text))
            )
            labels[start:end] = (
                2 * kinds.index(kind) + 1 + (np.arange(start, end) > start)
            )
    crf = fit_crf(
        tokens.features, labels, tokens.line_bounds, FEATURE_COUNT, 2 * len(kinds) + 1
    )
    return PiiTagger(kinds, crf)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add a `spans` column of detected PII, replacing any existing one. Requires no shuffle.

    Each span has a `kind` and a code point range [`start`, `end`). Regex spans come first, ordered
    by kind and start; they are leftmost matches and do not overlap within a kind. Tagger spans
    follow, unless regex spans already cover them. A null or empty text has no spans.
    """
    tagger_bc = broadcast(docs.sparkSession, tagger)
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_find_all_spans(texts, tagger_bc.value), pa.list_(span_type))

    return docs.withColumn(
        "spans", map_texts(detect_spans, "text", _SPANS_TYPE, _CHUNK_BYTES)
    )


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, named after the first. Null texts stay null.
    """
    tagger_bc = broadcast(docs.sparkSession, tagger)

    def mask_texts(texts: pa.Array) -> pa.Array:
        """Mask each text, returning null if unchanged to avoid sending most texts back to the JVM."""
        texts_with_spans = zip(texts, _find_all_spans(texts, tagger_bc.value))
        return pa.array(
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ],
            pa.string(),
        )

    return docs.withColumn(
        "text",
        F.coalesce(map_texts(mask_texts, "text", "string", _CHUNK_BYTES), "text"),
    )


def _find_all_spans(texts: pa.Array, tagger: PiiTagger) -> list[list[_Span]]:
    spans_by_text: list[list[_Span]] = [[] for _ in range(len(texts))]
    for text_idx, span in _find_pattern_spans(texts):
        spans_by_text[text_idx].append(span)
    predicted_spans: dict[int, set[_Span]] = {}
    for part in split_texts(texts, _OVERLAP_WORDS):
        for local_idx, (kind, start, end) in _predict_spans(part.texts, tagger):
            start, end = part.offset + start, part.offset + end
            if start < part.own_end and end > part.own_start:
                predicted_spans.setdefault(part.numbers[local_idx], set()).add(
                    (kind, start, end)
                )
    for text_idx, spans in predicted_spans.items():
        is_covered = np.zeros(max(end for _, _, end in spans), bool)
        for _, start, end in spans_by_text[text_idx]:
            is_covered[start:end] = True
        spans_by_text[text_idx] += sorted(
            span for span in spans if not is_covered[span[1] : span[2]].all()
        )
    return spans_by_text


def _find_pattern_spans(texts: pa.Array) -> Iterator[tuple[int, _Span]]:
    for kind, (prefix, suffix, is_valid) in PATTERNS.items():
        # Consume the prefix even when no suffix follows, to keep the search linear on long runs of
        # prefix characters.
        pattern = re.compile(f"{prefix}({suffix})?")
        has_match = pc.match_substring_regex(texts, prefix + suffix)
        for text_idx in pc.indices_nonzero(has_match).to_pylist():
            for match in pattern.finditer(texts[text_idx].as_py()):
                if match[1] and is_valid(match[0]):
                    yield text_idx, (kind, *match.span())


def _predict_spans(texts: pa.Array, tagger: PiiTagger) -> Iterator[tuple[int, _Span]]:
    tokens = tokenize(texts)
    labels = tagger.crf.decode(tokens.features, tokens.line_bounds)
    labels[tokens.line_bounds[1:] - 1] = 0
    kind_ids = (labels - 1) >> 1
    is_continuation = (labels & 1 == 0) & (kind_ids == np.roll(kind_ids, 1))
    first_tokens = np.flatnonzero((labels > 0) & ~is_continuation)
    last_tokens = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
    text_indices = find_run_ids(tokens.text_starts, tokens.starts[first_tokens])
    starts, ends = (
        tokens.starts[first_tokens],
        tokens.ends[last_tokens],
    ) - tokens.text_starts[text_indices]
    for text_idx, kind_id, start, end in zip(
        text_indices, kind_ids[first_tokens], starts.tolist(), ends.tolist()
    ):
        yield text_idx, (tagger.kinds[kind_id], start, end)


def _mask_spans(text: str, spans: list[_Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
