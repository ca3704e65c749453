"""Joins, writes and top-k selections that stay balanced under data skew.

Sampling only determines how work is distributed across tasks. It never affects the results.
"""

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimsieve.session import materialize, shuffle_partitions

MIN_SPLIT_ROWS_SETTING = "spark.claimsieve.broadcastLimitBytes"
MIN_SHARE_SETTING = "spark.claimsieve.minShareRows"
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_BROADCAST_LIMIT = 32 * 1024 * 1024
_MIN_SPLIT_ROWS = 10_000
_SPLITS_PER_TASK = 4
_MAX_SPLITS = 16_384
_SAMPLES_PER_SPLIT = 16
_MERGE_BUCKETS = 256


def sample_split_points(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    size: int | None = None,
) -> list[Row]:
    """Sample the points that divide `df`, sorted by key hash and `order`, into equal splits.

    A split is a quarter of an evenly sized shuffle partition, so a key with two split points is
    worth splitting. Keys of a few thousand rows never are, which sets a minimum split size. The
    number of points is capped at about `_MAX_SPLITS`, regardless of table size. Each has the
    `key_hash` and the full sort key as JSON, in `position`. `df` is counted unless its row count
    is passed as `size`.
    """
    spark = df.sparkSession
    size = df.count() if size is None else size
    min_rows = (
        int(spark.conf.get(MIN_SHARE_SETTING, str(_MIN_SPLIT_ROWS))) if keys else 1
    )
    num_splits = min(
        _SPLITS_PER_TASK * shuffle_partitions(spark), _MAX_SPLITS, size // min_rows
    )
    if num_splits < 2:
        return []
    sample_size = num_splits * _SAMPLES_PER_SPLIT
    sample = (
        df.sample(min(1.0, sample_size / size), seed=0)
        .select(key_hash(keys).alias("key_hash"), *order)
        .orderBy("key_hash", *order)
        .limit(2 * sample_size)
        .select(
            "key_hash",
            F.to_json(F.struct("key_hash", *order), LOSSLESS_JSON_OPTIONS).alias(
                "position"
            ),
        )
        .collect()
    )
    return sample[:: max(len(sample) // num_splits, 1)]


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. `keys` may be empty."""
    return F.xxhash64(*keys, F.lit(0))


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    conditions: Sequence[Column] = (),
    size: int | None = None,
) -> DataFrame:
    """Inner, left or anti join `facts` to `dimension`, which must have few rows per key.

    Rows match if their join keys are null-safe equal and they meet all additional `conditions`.

    Hot keys in `facts` are salted in proportion to their row count, and only the dimension rows
    for those keys are replicated. `facts` is scanned more than once, so materialize it first, and
    pass its row count as `size` if known.
    """
    salt_factor = (
        F.lit(_SPLITS_PER_TASK**2)
        if facts.isStreaming
        else _compute_salt_factor(facts, on, size)
    )
    if salt_factor is None:
        return _join(facts, dimension, on, how, conditions)
    salted = facts.withColumn("_salt", _salt(facts, salt_factor))
    type_aligned = dimension.withColumns(
        {key: F.col(key).cast(facts.schema[key].dataType) for key in on}
    )
    replicated = type_aligned.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    return _join(salted, replicated, [*on, "_salt"], how, conditions).drop("_salt")


def lookup_join(
    facts: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Use a broadcast join if `dimension` is small enough, otherwise fall back to `salted_join`.

    For a stream, `dimension` is snapshotted so that its measured size holds for the whole run.
    """
    if facts.isStreaming:
        dimension = materialize(dimension)
    broadcast_limit = int(
        dimension.sparkSession.conf.get(MIN_SPLIT_ROWS_SETTING, str(_BROADCAST_LIMIT))
    )
    size_bytes = dimension.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[
        0
    ]
    if (size_bytes or 0) <= broadcast_limit:
        return _join(facts, F.broadcast(dimension), on, how)
    return salted_join(facts, dimension, on, how)


def salted_repartition(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, salting hot keys across multiple partitions.

    Unlike Spark's rebalancing, this uses row counts rather than bytes, since duplicate rows
    compress to almost nothing. The key column is scanned more than once.
    """
    salt_factor = _compute_salt_factor(df, [key])
    salt = [] if salt_factor is None else [_salt(df, salt_factor)]
    return df.repartition(shuffle_partitions(df.sparkSession), key, *salt)


def merge_bucket() -> Column:
    """Return a grouping key for merging the partial results of many tasks in two stages."""
    return F.spark_partition_id() % _MERGE_BUCKETS


def top_k(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group by a total `order`, ranked from 1 in `place`."""

    def limit_per_group(candidates: DataFrame, *keys: str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn("place", row_number).filter(F.col("place") <= k)

    partial_top_k = limit_per_group(
        df.withColumn("_lane", merge_bucket()), *by, "_lane"
    )
    return limit_per_group(partial_top_k.drop("_lane"), *by)


def _compute_salt_factor(
    facts: DataFrame, on: Sequence[str], size: int | None = None
) -> Column | None:
    """Return the salt bucket count for each row's key, a power of two; None if no key is hot."""
    hot_keys_by_factor = defaultdict(list)
    split_points = sample_split_points(facts, on, size=size)
    for key, num_splits in Counter(point.key_hash for point in split_points).items():
        if num_splits > 1:
            hot_keys_by_factor[1 << num_splits.bit_length()].append(key)
    if not hot_keys_by_factor:
        return None
    factor_exprs = [
        F.when(key_hash(on).isin(keys), factor)
        for factor, keys in hot_keys_by_factor.items()
    ]
    return F.coalesce(*factor_exprs, F.lit(1))


def _salt(df: DataFrame, salt_factor: Column) -> Column:
    """Derive the salt from a hash of the row, so that it is deterministic across task retries."""
    return F.pmod(F.hash(*df.columns), salt_factor)


def _join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    conditions: Sequence[Column] = (),
) -> DataFrame:
    key_aliases = {key: f"_other_{key}" for key in on}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = facts.join(
        dimension.withColumnsRenamed(key_aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*key_aliases.values())
