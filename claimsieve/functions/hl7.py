r"""Parse HL7 v2 messages with built-in column expressions.

Formatting varies by sender: lines may use any line ending, be prefixed with a margin of whitespace
and `|`, and wrap anywhere, even mid-word. This module offers two ways to handle that.

`value`, `values` and `extract_drugs` seek to a segment and read a single field path, allowing for
line wraps. They scan few characters and are the fastest way to extract a handful of columns:

    value(decode_payload("msg_value"), "PID-2.1")

`extract_body` normalizes the whole text into a *body*, in which a carriage return precedes each
segment and occurs nowhere else. Use it in jobs that need the entire message.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimsieve.functions.text import extract

# Segment IDs in the pharmacy feed. A line that starts with anything else is a continuation line.
SEGMENT_IDS = "MSH EVN PID PV1 PV2 MRG OBX AL1 DG1 ORC RXE RXR NTE ADT".split()

# HL7 delimiters (field, component, repetition, escape, subcomponent), keyed by escape code.
DELIMITERS = {"F": "|", "S": "^", "R": "~", "E": "\\", "T": "&"}

_SEGMENT_START = rf"(?:{'|'.join(SEGMENT_IDS)})\|"
_MARGIN = r"[ \t]*\|"
_FIELD_PATH_PATTERN = re.compile(
    r"(\w{3})-([1-9]\d*)(?:\.([1-9]\d*))?(?:\.([1-9]\d*))?"
)
# (delimiter, allowed character class) for fields, components and subcomponents, in that order.
_DELIMITER_LEVELS = (
    (r"\|", r"[^|\r\n]"),
    (r"\^", r"[^|~^\r\n]"),
    ("&", r"[^|~^&\r\n]"),
)
_LETTER = "[A-Za-z]"
_DRUG_FIELD_PATH = "RXE-2.2"


class _Layout(NamedTuple):
    """Regex builder for a specific line layout."""

    margin: str
    margin_behind: str

    def opening(self, segment_id: str) -> str:
        """Return a regex for a segment start. The ID comes first so the search can skip ahead."""
        return rf"{segment_id}\|(?<=(?<![^\r\n]){self.margin_behind}{segment_id}\|)"

    def wrap(self) -> str:
        """Return a regex for a line break followed by a continuation line."""
        return rf"[\r\n]{self.margin}(?!{_SEGMENT_START})"

    def run(self, char_class: str) -> str:
        """Return a regex that greedily matches zero or more of `char_class` across line wraps."""
        return f"{char_class}*(?:{self.wrap()}{char_class}*)*+"

    def locate(self, field_path: str, value_pattern: str | None = None) -> str:
        """Return a regex that matches any segment with the ID in `field_path`.

        It captures the value at that path, or only the prefix that matches `value_pattern`.
        """
        match = _FIELD_PATH_PATTERN.fullmatch(field_path)
        if (
            not match
            or match[1] not in SEGMENT_IDS
            or field_path.split(".")[0] == "MSH-1"
        ):
            raise ValueError(
                f"{field_path!r} is not the address of an HL7 value, like PID-2.1"
            )
        segment_id, *positions = filter(None, match.groups())
        skip_counts = [int(position) - 1 for position in positions]
        # MSH-1 is the field separator itself, so MSH has one fewer field to skip.
        skip_counts[0] -= segment_id == "MSH"
        skip_pattern = "".join(
            f"(?:{self.run(char_class)}{delimiter}){{{count}}}"
            for count, (delimiter, char_class) in zip(skip_counts, _DELIMITER_LEVELS)
            if count
        )
        value_pattern = (
            value_pattern or f"({self.run(_DELIMITER_LEVELS[len(positions) - 1][1])})"
        )
        # The trailing group is optional so that segments without the value still match.
        return f"{self.opening(segment_id)}(?:{skip_pattern}{value_pattern})?"


_UNINDENTED_LAYOUT = _Layout(margin="", margin_behind="")
# Java requires a bounded lookbehind; this limit is far larger than any message.
_INDENTED_LAYOUT = _Layout(
    margin=f"(?:{_MARGIN})?+", margin_behind=r"(?:[ \t]{0,999999999}\|)?"
)


def decode_payload(payload_col: str) -> Column:
    """Decode a binary column as UTF-8, replacing invalid byte sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(payload_col).cast("string"))


def value(text: Column | str, field_path: str) -> Column:
    """Extract `field_path` from the first segment with that ID, or null if empty or missing.

    `PID-5` is a whole field, `PID-5.2` a component of the field's first repetition and
    `RXE-1.2.1` a subcomponent.
    """
    return joined(
        _apply_by_layout(
            text, lambda layout: F.regexp_extract(text, layout.locate(field_path), 1)
        )
    )


def values(text: Column | str, field_path: str) -> Column:
    """Extract `field_path` from every segment with that ID into an array.

    Entries may contain line wraps; use `joined` to remove them.
    """
    return _find_all(text, lambda layout: layout.locate(field_path))


def extract_drugs(text: Column | str) -> Column:
    """Extract each RXE segment's drug name (the leading ASCII letters of RXE-2.2) into an array.

    As with `values`, entries may contain line wraps. An entry is empty if and only if its segment
    has no drug name.
    """

    def build_pattern(layout: _Layout) -> str:
        return layout.locate(
            _DRUG_FIELD_PATH, f"(?:{layout.wrap()})*+({_LETTER}{layout.run(_LETTER)})"
        )

    return _find_all(text, build_pattern)


def extract_first_drug(text: Column | str) -> Column:
    """Extract the first drug name in a message, or null if there is none."""
    return joined(F.get(F.array_remove(extract_drugs(text), ""), 0))


def joined(entry: Column | str) -> Column:
    """Remove line wraps from an entry of `values` or `extract_drugs`; return null if empty."""
    return F.nullif(F.regexp_replace(entry, rf"[\r\n](?:{_MARGIN})?", ""), F.lit(""))


def count_segments(text: Column | str, segment_id: str | None = None) -> Column:
    """Count the segments in a message, optionally only those with `segment_id`."""
    start_pattern = rf"{segment_id}\|" if segment_id else _SEGMENT_START
    prefixed_text = F.concat(F.lit("\r"), text)
    return _apply_by_layout(
        text,
        lambda layout: F.regexp_count(
            prefixed_text, F.lit(rf"[\r\n]{layout.margin}{start_pattern}")
        ),
    )


def extract_body(text: Column | str) -> Column:
    """Return the normalized message body, or an empty string if there are no segments."""
    cr_text = F.concat(F.lit("\r"), F.replace(text, F.lit("\n"), F.lit("\r")))
    # Strip margins and line breaks in one pass. Group 1 preserves the break before each segment.
    margin = _INDENTED_LAYOUT.margin
    indented_pattern = rf"\r(?:(?={margin}{_SEGMENT_START})(?<=(\r)))?{margin}"
    unindented_body = F.regexp_replace(cr_text, rf"\r(?!{_SEGMENT_START})", "")
    return (
        F.when(_has_margin(text), F.regexp_replace(cr_text, indented_pattern, "$1"))
        .when(F.rlike(text, F.lit(rf"\A{_SEGMENT_START}")), unindented_body)
        .otherwise(F.regexp_replace(unindented_body, r"\A[^\r]+", ""))
    )


def extract_body_value(body: Column | str, field_path: str) -> Column:
    """Like `value`, but for a normalized body or a slice of its segments, with no line wraps."""
    return extract(body, _UNINDENTED_LAYOUT.locate(field_path))


def to_wire_format(body: Column | str) -> Column:
    """Convert a body to the HL7 wire format: segments separated by carriage returns."""
    return F.substr(body, F.lit(2))


def remove_drugs(body: Column | str) -> Column:
    """Remove the leading drug name from every RXE-2.2 in a body."""
    return F.regexp_replace(
        body, rf"\rRXE\|([^|\r]*\|[^|~^\r]*\^){_LETTER}+", "\rRXE|$1"
    )


def extract_brand(drug_text: Column | str) -> Column:
    """Extract the first parenthesized word of RXE-2.2, which may not change on a drug rename."""
    return extract(drug_text, rf"\(({_LETTER}+)\)")


def parse_number(text: Column | str) -> Column:
    """Parse digits with an optional fractional part as a double; return null for other text."""
    return extract(text, r"\A([0-9]+(?:\.[0-9]+)?)\z").cast("double")


def split_comma_list(text: Column | str) -> Column:
    """Split on commas, preserving order and dropping empty items. Null yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ","), "")


def parse_local_timestamp(text: Column | str) -> Column:
    """Parse a `yyyyMMddHHmm` string as `timestamp_ntz`; return null if invalid."""
    digits = extract(text, r"\A(?!0000)([0-9]{12})\z")
    formatted = F.regexp_replace(digits, "(....)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:00")
    return formatted.try_cast("timestamp_ntz")


def unescape(text: Column) -> Column:
    r"""Replace delimiter escape sequences such as `\F\` with their literal characters."""
    # Mark all escapes first with a sentinel that no value contains, to avoid double unescaping.
    marked = F.regexp_replace(text, rf"\\([{''.join(DELIMITERS)}])\\", "\r$1")
    for escape_code, delimiter in DELIMITERS.items():
        marked = F.replace(marked, F.lit(f"\r{escape_code}"), F.lit(delimiter))
    return F.when(text.contains("\\"), marked).otherwise(text)


def strip_delimiters(text: Column | str) -> Column:
    """Remove the five HL7 delimiters. Byte-level `replace` is much faster than `translate`."""
    for delimiter in DELIMITERS.values():
        text = F.replace(text, F.lit(delimiter))
    return text


def fill_template(
    template: Column | str, patient_key: Column | str, drug: Column | str
) -> Column:
    """Replace the literal placeholders `{patient}` and then `{drug}` in a message template."""
    return F.replace(
        F.replace(template, F.lit("{patient}"), patient_key), F.lit("{drug}"), drug
    )


def _has_margin(text: Column | str) -> Column:
    return F.rlike(text, F.lit(rf"\A{_MARGIN}{_SEGMENT_START}"))


def _apply_by_layout(
    text: Column | str, build_expr: Callable[[_Layout], Column]
) -> Column:
    return F.when(_has_margin(text), build_expr(_INDENTED_LAYOUT)).otherwise(
        build_expr(_UNINDENTED_LAYOUT)
    )


def _find_all(text: Column | str, build_pattern: Callable[[_Layout], str]) -> Column:
    return _apply_by_layout(
        text, lambda layout: F.regexp_extract_all(text, F.lit(build_pattern(layout)), 1)
    )
