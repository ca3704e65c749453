"""Queries that run the LLM operators on the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsieve.llm import (
    decontamination,
    language,
    licenses,
    lm_scoring,
    neighbours,
    packing,
    pii,
    sharding,
    simhash,
    urls,
)
from claimsieve.llm.license_templates import CATEGORIES
from claimsieve.llm.pii_examples import generate_synthetic_examples
from claimsieve.llm.tasks import sanitize_text
from claimsieve.session import hadoop_path, materialize

SHARDS = 24
QUERY_EVERY = 50
NEIGHBOURS = 5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
# DuckDB reference query for `url_verdicts`. It checks every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(site, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
  SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
  SELECT site || prefix AS rule, verdict FROM rules
  WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
  ORDER BY length(rule) DESC, length(site) DESC, verdict DESC LIMIT 1) ON true
"""

_ROW_GROUP_BYTES = 128 << 20
_TASK_BYTES = 1 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file that Spark cannot split itself."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    file_system, path = hadoop_path(spark, f"{data_dir}/documents.parquet")
    status = file_system.getFileStatus(path)
    num_tasks = min(
        status.getLen() // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    is_small_file = status.isFile() and status.getLen() <= _ROW_GROUP_BYTES
    return (
        docs.repartition(num_tasks, "doc_id")
        if is_small_file and num_tasks > 1
        else docs
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    tagger = pii.train_pii_tagger(generate_synthetic_examples(spark))
    return pii.find_pii(
        read_documents(spark, data_dir).select("doc_id", "text"), tagger
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.PATTERNS
        ],
        F.sha2(serialize_spans(filter_spans(*pii.PATTERNS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot by Hilbert order over language, source and size."""
    text = sanitize_text("text").cast("binary")
    manifest = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        "lang",
        "source",
    )
    sharded = sharding.assign_hilbert_shards(
        materialize(manifest), ["lang", "source", "size"], SHARDS
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every 50th id, excluding self-matches."""
    index = neighbours.build_index(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    query_vectors = index.entries.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.search(index, query_vectors, NEIGHBOURS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per contaminated document and leaked benchmark item."""
    docs = read_documents(spark, data_dir)
    return decontamination.find_leaks(docs, read_benchmark(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third from training to measure accuracy."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", _is_in_fold(3, 1)
    )
    model = language.train_language_model(docs.filter(~F.col("held_out")))
    predictions = language.identify_language(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack `docs` into sequences and return each piece with a checksum instead of its token ids.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_documents(docs, tokenizer_file, END_ID, payload=checksum)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    verdicts = urls.apply_url_rules(
        pages, spark.createDataFrame(URL_RULES, urls.RULE_SCHEMA)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their categories and the locations of the notices."""
    categories = F.create_map(
        *[F.lit(name) for pair in CATEGORIES.items() for name in pair]
    )
    license_ids = F.col("notices.license")

    def join_distinct(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return licenses.scan_licenses(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        join_distinct(license_ids).alias("licenses"),
        join_distinct(F.transform(license_ids, lambda x: categories[x])).alias(
            "categories"
        ),
        "notices",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a corpus language model, holding out a tenth from training."""
    docs = read_documents(spark, data_dir)
    model = lm_scoring.train_corpus_model(docs.filter(~_is_in_fold(10, 0)))
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        _is_in_fold(10, 0),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` by CRC32. Null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold).alias("held_out")
