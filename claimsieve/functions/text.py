"""Text helpers for patient keys and drug names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def pad_patient_id(patient_id: Column | str) -> Column:
    """Build the patient key used in messages: the ID zero-padded to width 7, never truncated."""
    id_col = F.col(patient_id) if isinstance(patient_id, str) else patient_id
    # Equivalent to %07d, implemented manually because `format_string` is slow.
    return (
        F.when(id_col.between(0, 999_999), F.lpad(id_col.cast("string"), 7, "0"))
        .when(
            id_col.between(-99_999, -1), F.lpad((-id_col).cast("string"), 7, "-00000")
        )
        .otherwise(id_col.cast("string"))
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract(text: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first match of `pattern`, or null if it is empty or missing."""
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def collect_sorted_set(value: Column | str) -> Column:
    """Aggregate the distinct non-null values into an array sorted in ascending order."""
    return F.sort_array(F.collect_set(value))
