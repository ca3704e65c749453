"""Long-lived tables with storage layouts that keep incremental writes cheap.

Each table consists of plain Parquet directories and supports one writer at a time. An instance
only deletes files and directories that it wrote itself.
"""

import json
import re
from collections import deque
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.sources import folders

ROWS_PER_RANGE_SETTING = "spark.claimsieve.rowsPerKeyRange"

_ROWS_PER_RANGE = 1 << 20
_MAX_RANGES = 16_384


class AtomicMetadata:
    """A small JSON key-value store whose `values` are updated atomically."""

    # Retain recent versions for concurrent readers that have just listed them.
    _STATES_KEPT = 3

    def __init__(self, spark: SparkSession, path: str, **defaults: Any):
        self._spark = spark
        self._path = path
        self._written = deque()
        names = folders.entries(spark, path)
        self.updates = max((int(name) for name in names if name.isdigit()), default=0)
        stored = (
            folders.read_marker(spark, f"{path}/{self.updates}")
            if self.updates
            else "{}"
        )
        self.values = defaults | json.loads(stored)

    def __getitem__(self, name: str) -> Any:
        return self.values[name]

    def update(self, **values: Any) -> None:
        """Merge `values` into the metadata and commit a new version."""
        version_path = f"{self._path}/{self.updates + 1}"
        folders.write_marker(
            self._spark, version_path, json.dumps(self.values | values)
        )
        self.updates, self.values = self.updates + 1, self.values | values
        self._written.append(version_path)
        if len(self._written) > self._STATES_KEPT:
            folders.delete_owned_path(self._spark, self._written.popleft())


class BucketedTable:
    """A table partitioned into numbered buckets, any subset of which can be replaced atomically.

    Each bucket rotates through three directories, and the `notes` metadata tracks the active ones.
    Writers can commit their own metadata there as part of a write.
    """

    _COPIES = 3

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.notes = AtomicMetadata(spark, f"{path}/_buckets", buckets=[], copies={})

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit, even an empty one."""
        return self.notes.updates > 0

    def folders(self, buckets: Iterable[int] | None = None) -> list[str]:
        """Return the active directories of the given buckets (default: all)."""
        existing = set(self.notes["buckets"])
        selected = existing if buckets is None else existing.intersection(buckets)
        return [
            self._folder(bucket, self.notes["copies"]) for bucket in sorted(selected)
        ]

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets (default: all) without listing any other directory."""
        return folders.read_folders(self.spark, self.folders(buckets), self.schema)

    def append(
        self, df: DataFrame, bucket: Column, filled: set[int], **metadata: Any
    ) -> None:
        """Commit `metadata`, then append `df`. Every `bucket` value must be in `filled`."""
        if not self.exists:
            folders.validate_folder_contents(
                self.spark, self.path, re.compile("_buckets")
            )
        self._publish(
            filled.union(self.notes["buckets"]), self.notes["copies"], metadata
        )
        bucketed_df = self._laid_out(df, bucket, filled, self.notes["copies"])
        bucketed_df.write.mode("append").partitionBy("bucket", "copy").parquet(
            self.path
        )

    def replace(
        self,
        df: DataFrame,
        bucket: Column,
        outdated: Iterable[int] | None = None,
        filled: set[int] | None = None,
        **metadata: Any,
    ) -> None:
        """Overwrite the buckets in `df` and drop any other `outdated` buckets (default: all).

        If `filled` does not supply the target buckets, finding them takes an extra scan of `df`.
        """
        if filled is None:
            filled = {row[0] for row in df.select(bucket).distinct().collect()}
        copies = dict(self.notes["copies"])
        copies |= {
            key: (copies.get(key, 0) + 1) % self._COPIES for key in map(str, filled)
        }
        writer = folders.create_overwrite_writer(
            self._laid_out(df, bucket, filled, copies), self.path, "bucket"
        )
        writer.partitionBy("bucket", "copy").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path)
        retained = (
            set()
            if outdated is None
            else set(self.notes["buckets"]).difference(outdated)
        )
        self._publish(retained | filled, copies, metadata)

    def _publish(
        self, buckets: set[int], copies: dict[str, int], metadata: dict[str, Any]
    ) -> None:
        for bucket in buckets.difference(self.notes["buckets"]):
            folders.make_folder(self.spark, self._folder(bucket, copies))
        self.notes.update(buckets=sorted(buckets), copies=copies, **metadata)

    def _laid_out(
        self, df: DataFrame, bucket: Column, filled: set[int], copies: dict[str, int]
    ) -> DataFrame:
        copy_exprs = [
            F.when(bucket.isin([b for b in filled if copies.get(str(b)) == copy]), copy)
            for copy in range(1, self._COPIES)
        ]
        partition_columns = {
            "bucket": bucket,
            "copy": F.coalesce(*copy_exprs, F.lit(0)),
        }
        df = df.select(*self.schema.names).withColumns(partition_columns)
        return df.hint("rebalance", "bucket") if len(filled) > 2 else df

    def _folder(self, bucket: int, copies: dict[str, int]) -> str:
        return f"{self.path}/bucket={bucket}/copy={copies.get(str(bucket), 0)}"


class KeyedTable:
    """A table range-partitioned into buckets by a unique integer `key`.

    A write reads and modifies only the ranges containing its keys, and keys above the stored
    maximum need no lookup. The range width is derived from the key density of the first input.
    Input DataFrames must have unique keys and are evaluated more than once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.ranges = BucketedTable(spark, path, schema)
        self._key = key
        self._bits = self.ranges.notes.values.get("range_bits")

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.ranges.read()

    def holding(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `keys`."""
        if not self.ranges.folders():
            return self.read()
        return self.ranges.read(self._overlap(self._extents(keys))).join(
            keys, self._key, "semi"
        )

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return self._lacking(df, self._extents(df))

    def append(self, df: DataFrame) -> None:
        """Insert rows with new keys. Retrying after a partial write inserts the remaining rows."""
        if bounds := self._extents(df):
            new_df = self._lacking(df, bounds)
            self.ranges.append(
                new_df, self._range(), set(bounds), **self._notes(bounds)
            )

    def merge(self, df: DataFrame) -> None:
        """Atomically upsert `df` by key."""
        if not (bounds := self._extents(df)):
            self.ranges.notes.update()
            return
        if self.ranges.folders(bounds):
            df = (
                self.ranges.read(bounds)
                .join(df, self._key, "left_anti")
                .unionByName(df)
            )
        self.ranges.replace(df, self._range(), [], set(bounds), **self._notes(bounds))

    def _range(self) -> Column:
        """Return the bucket ID column. Ranges wrap around to cap the bucket count on sparse keys."""
        return F.pmod(F.shiftright(self._key, self._bits or 0), _MAX_RANGES)

    def _extents(self, df: DataFrame) -> dict[int, tuple[int, int]]:
        """Return lower and upper key bounds for each bucket that `df` spans."""
        min_max = F.min(self._key), F.max(self._key)
        if self._bits is not None:
            stats = (
                df.dropna(subset=self._key)
                .groupBy(self._range())
                .agg(*min_max)
                .collect()
            )
            return {bucket: (low, high) for bucket, low, high in stats}
        low, high, count = df.agg(*min_max, F.count(self._key)).first()
        if not count:
            return {}
        target_rows = int(
            df.sparkSession.conf.get(ROWS_PER_RANGE_SETTING, str(_ROWS_PER_RANGE))
        )
        self._bits = min(((high - low + 1) * target_rows // count - 1).bit_length(), 63)
        range_ids = range(low >> self._bits, (high >> self._bits) + 1)
        return {
            range_id % _MAX_RANGES: (low, high) for range_id in range_ids[:_MAX_RANGES]
        }

    def _overlap(self, bounds: dict[int, tuple[int, int]]) -> list[int]:
        """Return the buckets that may already contain keys within `bounds`."""
        max_key = self.ranges.notes.values.get("highest_key")
        return [
            b
            for b, (low, _) in bounds.items()
            if max_key is not None and low <= max_key
        ]

    def _lacking(self, df: DataFrame, bounds: dict[int, tuple[int, int]]) -> DataFrame:
        buckets = self._overlap(bounds)
        return (
            df.join(self.ranges.read(buckets), self._key, "left_anti")
            if buckets
            else df
        )

    def _notes(self, bounds: dict[int, tuple[int, int]]) -> dict[str, Any]:
        keys = [
            self.ranges.notes.values.get("highest_key"),
            *(high for _, high in bounds.values()),
        ]
        max_key = max((key for key in keys if key is not None), default=None)
        return {"range_bits": self._bits, "highest_key": max_key}


class UpsertTable:
    """A merge-on-read table that accepts streaming upserts without a full rewrite per batch.

    `reduce_fn` must reduce its input to one row per key and accept its own output as input. Each
    batch writes only its own reduced changes. Every `merge_every` batches, these are compacted into
    the smallest tier with enough capacity. Tier 0 is the base, and each further tier holds a
    quarter of the previous one, so the base is rewritten only once changes exceed 25% of its size.
    """

    _TIERS, _SHARE = 8, 0.25

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        reduce_fn: Callable[[DataFrame], DataFrame],
        merge_every: int = 32,
    ):
        self.tiers = BucketedTable(spark, f"{path}/base", schema)
        self._spark = spark
        self._changes_path = f"{path}/changes"
        self._fold = reduce_fn
        self._merge_every = merge_every

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Idempotent: a replayed batch is applied only once."""
        if batch_id < self._merged_batches():
            return
        slot = batch_id % self._merge_every
        batch_df = self._fold(changes).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        folders.overwrite_table(batch_df, f"{self._changes_path}/turn={slot}")
        if slot == self._merge_every - 1:
            tiers = range(self._tier_with_room(), self._TIERS)
            compacted_df = self._folded(tiers)
            self.tiers.replace(
                compacted_df, F.lit(tiers.start), tiers, merged_batches=batch_id + 1
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._folded(range(self._TIERS))

    def _folded(self, tiers: range) -> DataFrame:
        schema = StructType(list(self.tiers.schema)).add("batch_id", "long")
        changes = folders.read_table(self._spark, self._changes_path, schema)
        unmerged = changes.filter(F.col("batch_id") >= self._merged_batches()).drop(
            "batch_id"
        )
        return self._fold(self.tiers.read(tiers).unionByName(unmerged))

    def _tier_with_room(self) -> int:
        base_bytes = folders.size(self._spark, self.tiers.folders([0]))
        changed_bytes = folders.size(self._spark, [self._changes_path])
        for tier in range(self._TIERS - 1, 0, -1):
            changed_bytes += folders.size(self._spark, self.tiers.folders([tier]))
            if changed_bytes <= base_bytes * self._SHARE**tier:
                return tier
        return 0

    def _merged_batches(self) -> int:
        return self.tiers.notes.values.get("merged_batches", 0)


class BatchTable:
    """A streaming sink with one directory per micro-batch, overwritten if the batch is replayed.

    After every `roll_every` completed batches, the writer compacts their directories into one named
    after the batch ID range. `read` skips directories left behind by an interrupted compaction.
    """

    _FOLDER = re.compile(r"batch_id=(\d+)(?:-(\d+))?")

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, roll_every: int = 1000
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._roll_every = roll_every
        self._written = set()

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return a DataFrame over the written files."""
        if len(completed_ids := sorted(self._written - {batch_id})) >= self._roll_every:
            self._roll_up(completed_ids)
        self._written.add(batch_id)
        return folders.overwrite_table(df, f"{self._path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        matches = filter(
            None, map(self._FOLDER.fullmatch, folders.entries(self._spark, self._path))
        )
        batch_ranges = [
            (int(match[1]), int(match[2] or match[1]), match[0]) for match in matches
        ]
        paths, last_covered_id = [], -1
        for first_id, last_id, name in sorted(
            batch_ranges, key=lambda r: (r[0], -r[1])
        ):
            if first_id > last_covered_id:
                paths.append(f"{self._path}/{name}")
                last_covered_id = last_id
        return folders.read_folders(self._spark, paths, self._schema)

    def _roll_up(self, batch_ids: list[int]) -> None:
        paths = [f"{self._path}/batch_id={batch_id}" for batch_id in batch_ids]
        df = folders.read_folders(self._spark, paths, self._schema).hint("rebalance")
        folders.publish_folder(
            df, f"{self._path}/batch_id={batch_ids[0]}-{batch_ids[-1]}"
        )
        for path in paths:
            folders.delete_owned_path(self._spark, path)
        self._written.difference_update(batch_ids)


class AppendLog:
    """A flat directory of immutable files that can be used as a streaming source.

    Rows are first written to a hidden staging directory and committed by updating the `notes`
    metadata. Only then are the files moved into place. Opening the log resumes an interrupted move.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self.notes = AtomicMetadata(spark, f"{path}/_notes")
        self._reveal()

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append `df` and update `metadata` in one atomic commit."""
        folders.overwrite_table(
            df.select(*self._schema.names), self._draft(self.notes.updates + 1)
        )
        self.notes.update(**metadata)
        self._reveal()

    def read(self) -> DataFrame:
        """Read all rows."""
        return folders.read_table(self._spark, self._path, self._schema)

    def _draft(self, version: int) -> str:
        return f"{self._path}/_drafts/{version % 2}"

    def _reveal(self) -> None:
        staging_path = self._draft(self.notes.updates)
        for name in folders.entries(self._spark, staging_path):
            if name.startswith("part-"):
                folders.move(
                    self._spark, f"{staging_path}/{name}", f"{self._path}/{name}"
                )
