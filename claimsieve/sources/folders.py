"""File-based tables with idempotent writes, on any file system that Spark supports.

Existing output is replaced only through Spark's overwrite mode, and only after validating that the
directory contains nothing but Spark output.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterable, Sequence
from contextlib import closing
from datetime import date
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimsieve.operators.skew import salted_repartition
from claimsieve.session import hadoop_path, materialize

log = logging.getLogger(__name__)

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|\..*\.crc|_SUCCESS|_temporary|\.spark-staging-.*|_version_\d+|_draft_\w{32}|_buckets"
)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FILE_IDENTITY_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("length", "long")
    .add("modificationTime", "timestamp")
)


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(fs_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, fs_path = hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a marker file atomically by writing a temporary file and renaming it."""
    fs, fs_path = hadoop_path(spark, path)
    _, temp_path = hadoop_path(
        spark, f"{fs_path.getParent()}/_draft_{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text, "utf-8"))
    move(spark, temp_path.toString(), path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Read a marker file as text."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.open(fs_path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if `target` already exists."""
    fs, target_path = hadoop_path(spark, target)
    _, source_path = hadoop_path(spark, source)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not create {target}")


def delete_owned_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Use only on paths the caller just created in the current run."""
    fs, fs_path = hadoop_path(spark, path)
    fs.delete(fs_path, True)


def size(spark: SparkSession, paths: Iterable[str]) -> int:
    """Return the total size of the given directories in bytes."""
    hadoop_paths = (hadoop_path(spark, path) for path in paths)
    return sum(
        fs.getContentSummary(fs_path).getLength() for fs, fs_path in hadoop_paths
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if it does not exist."""
    return read_folders(spark, [path] if exists(spark, path) else [], schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read zero or more Parquet directories with `schema`."""
    if paths:
        return spark.read.schema(schema).parquet(*paths).select(*schema.names)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def stream_parquet_recursive(
    spark: SparkSession, path: str, subfolders: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files recursively from the directories matching the `subfolders` glob.

    Using a glob allows a subdirectory to be deleted while Spark is listing files.
    """
    make_folder(spark, path)
    return spark.readStream.schema(schema).parquet(
        f"{path}/{subfolders}", recursiveFileLookup=True
    )


def publish_folder(rows: DataFrame, path: str) -> None:
    """Atomically publish `rows` as a new Parquet directory by staging and renaming it."""
    staging_path = f"{path.rpartition('/')[0]}/_draft"
    create_overwrite_writer(rows, staging_path).parquet(staging_path)
    move(rows.sparkSession, staging_path, path)


def validate_folder_contents(spark: SparkSession, path: str, names: re.Pattern) -> None:
    """Raise `FileExistsError` if any directory entry does not match the `names` pattern."""
    for name in entries(spark, path):
        if not names.fullmatch(name):
            raise FileExistsError(f"{path} is not an earlier output: it holds {name}")


def create_overwrite_writer(
    rows: DataFrame, path: str, partition: str | None = None
) -> DataFrameWriter:
    """Return an overwrite-mode writer after validating that `path` contains only Spark output."""
    validate_folder_contents(
        rows.sparkSession,
        path,
        re.compile(f"{_SPARK_OUTPUT_PATTERN.pattern}|{partition}=.*"),
    )
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition) if partition else writer


def overwrite_table(
    rows: DataFrame, path: str, partition: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at `path` with `rows` and read it back."""
    create_overwrite_writer(rows, path, partition).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with the presorted `report_df` as CSV with a header, and read it back.

    Reading the part files in filename order preserves the sort order.
    """
    spark = report_df.sparkSession
    writer = create_overwrite_writer(report_df, path)
    if entries(spark, path):
        log.warning("Replacing the earlier report in %s", path)
    writer.csv(path, header=True)
    log.info("Wrote the report to %s", path)
    return spark.read.csv(path, schema=report_df.schema, header=True)


def overwrite_day_partitions(
    rows: DataFrame, path: str, day: str, days: Iterable[date | None] | None = None
) -> DataFrame:
    """Overwrite the daily partitions in `days` (all by default) and read back the full table.

    Selected partitions that no longer have rows are emptied. Other partitions are unchanged.
    """
    spark = rows.sparkSession

    def format_partition(value: date | None) -> str:
        return f"{day}={value or _NULL_PARTITION}"

    rows = materialize(rows)
    stale_partitions = {
        name for name in entries(spark, path) if name.startswith(f"{day}=")
    }
    if days is not None:
        stale_partitions &= set(map(format_partition, days))
    if stale_partitions:
        stale_partitions -= {
            format_partition(row[day]) for row in rows.select(day).distinct().collect()
        }
    writer = create_overwrite_writer(salted_repartition(rows, day), path, day)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    for name in stale_partitions:
        overwrite_table(rows.drop(day).limit(0), f"{path}/{name}")
    return read_table(spark, path, rows.schema)


def filter_new_rows(rows: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the `rows` whose `key` is not in `existing_df`, for idempotent appends.

    Only the key range spanned by `rows` is looked up. With monotonically increasing ids, that
    range usually has no existing rows, so the anti join and its shuffle are skipped.
    """
    if existing_df.isEmpty():
        return rows
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    existing_keys_df = existing_df.filter(F.col(key).between(min_key, max_key)).select(
        key
    )
    return (
        rows
        if existing_keys_df.isEmpty()
        else rows.join(existing_keys_df, key, "left_anti")
    )


def find_unprocessed_files(table: DataFrame, manifest_path: str) -> DataFrame:
    """Materialize the list of input files of `table` that are missing from the manifest.

    Files are identified by path, size and modification time.
    """
    spark = table.sparkSession
    key_columns = _FILE_IDENTITY_SCHEMA.names
    processed_df = read_table(spark, manifest_path, _FILE_IDENTITY_SCHEMA)
    if not (paths := list(map(unquote, table.inputFiles()))):
        return processed_df.limit(0)
    files_df = spark.read.format("binaryFile").load(paths).select(*key_columns)
    return materialize(files_df.join(processed_df, key_columns, "left_anti"))


class VersionedTable:
    """A table that is replaced atomically, so readers always see a consistent snapshot.

    Versions rotate through three directories. A version is committed by its marker file, which is
    written last; the previous version stays intact for in-flight readers.
    """

    _FOLDERS = 3

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def version(self) -> int:
        """Return the current version number (1-based), or 0 before the first commit."""
        fs, pattern = hadoop_path(self.spark, f"{self.path}/copy_*/_version_*")
        markers = [status.getPath().getName() for status in fs.globStatus(pattern)]
        return max((int(name.removeprefix("_version_")) for name in markers), default=0)

    def folder(self, version: int) -> str:
        """Return the data directory for `version`."""
        return f"{self.path}/copy_{version % self._FOLDERS}"

    def read(self) -> DataFrame:
        """Read the current version."""
        return read_table(self.spark, self.folder(self.version()), self.schema)

    def notes(self) -> dict[str, Any]:
        """Return the JSON metadata committed with the current version."""
        version = self.version()
        return json.loads(
            version and read_marker(self.spark, self._marker(version)) or "{}"
        )

    def commit(self, rows: DataFrame, **metadata: Any) -> None:
        """Commit `rows` as the next version. `rows` may be derived from `read()`."""
        version = self.version() + 1
        overwrite_table(rows.select(*self.schema.names), self.folder(version))
        write_marker(self.spark, self._marker(version), json.dumps(metadata))

    def _marker(self, version: int) -> str:
        return f"{self.folder(version)}/_version_{version}"
