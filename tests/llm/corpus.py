"""Small test corpora. All text is synthetic, built from the syllables of invented languages."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "en": ["the", "ing", "and", "sh", "wh", "er", "ly", "ou", "ed"],
    "de": ["sch", "ung", "ein", "ch", "ü", "keit", "ge", "ß", "ie"],
    "fr": ["eau", "que", "é", "ment", "oi", "le", "ç", "eux", "ai"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34 !!",
    "Σ İ ǅ ß 漢字 🙂 e\u0301 \u0301",
    "a\x00b\x1cc\u00a0d\u2028e\x0bf\x0cg",
    "z" * 3000,
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(num_words: int, seed: object = 0, lang: str = "en") -> str:
    """Generate `num_words` random words, deterministically for a given seed and language."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_document_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the document schema. Omitted trailing values are null."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Return `make_document_table(rows)` as a DataFrame with three partitions."""
    return spark.createDataFrame(make_document_table(rows)).repartition(3)
