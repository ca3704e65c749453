"""Spark session setup and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds artifacts, so a stream and its micro-batches can share generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Messages compress well and are expensive to parse, so even 1 MB justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
}

_scoped_tables: ContextVar[list[tuple]] = ContextVar("scoped_tables")


def build_session(
    app_name: str = "claimsieve",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Master, memory and partitions normally come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in (_SQL_DEFAULTS | machine_defaults(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def machine_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for local mode, where Spark's 200 shuffle partitions only add overhead."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": str(cores)} if _is_local(spark) else {}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under `spark.checkpoint.dir`, which all executors share.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimsieve-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/claimsieve-{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition: str | None = None) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it is computed only once.

    The result survives executor loss and truncates the lineage. Parquet enables column pruning
    and gives the planner accurate size statistics. The table is deleted when the application or
    the enclosing `scratch_scope` exits. Filters on the `partition` column benefit from partition
    pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path, partitionBy=partition)
    fs, fs_path = hadoop_path(spark, path)
    fs.deleteOnExit(fs_path)
    _scoped_tables.get([]).append((fs, fs_path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables materialized in the block. Required for long-running jobs."""
    tables: list[tuple] = []
    token = _scoped_tables.set(tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for fs, fs_path in tables:
            fs.cancelDeleteOnExit(fs_path)
            fs.delete(fs_path, True)


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
