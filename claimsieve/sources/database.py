"""Parallel JDBC reads and writes for the claims table."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import replace
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimsieve.schemas import CLAIMS, enforce_schema
from claimsieve.session import materialize
from claimsieve.settings import DatabaseSettings

_ROWS_PER_READ = 5_000_000
_MAX_READ_RANGES = 4096
_BINS_PER_RANGE = 16
_MIN_BINS = 256
_RUNS_PER_PROBE = 32
_TRUE_PREDICATE = "1 = 1"
_COLUMNS = ", ".join(CLAIMS.names)


class _IdRange(NamedTuple):
    low: int
    high: int
    rows: int


def connection_url(database: DatabaseSettings) -> str:
    """Return the JDBC URL of the database."""
    return (
        database.url
        or f"jdbc:postgresql://{database.host}:{database.port}/{database.name}"
    )


def connection_options(database: DatabaseSettings) -> dict[str, str]:
    """Return the Spark JDBC options for the database."""
    options = {
        "user": database.user,
        "password": database.password,
        "fetchsize": str(database.fetch_size),
        "batchsize": str(database.batch_size),
    }
    if connection_url(database).startswith("jdbc:postgresql:"):
        options["driver"] = "org.postgresql.Driver"
    return options | dict(database.options)


def read_table_schema(spark: SparkSession, database: DatabaseSettings) -> StructType:
    """Return the schema of the claims table as defined in the database."""
    return _read(spark, database, database.table).schema


def open_claims_jdbc(
    spark: SparkSession, database: DatabaseSettings, schema: StructType = CLAIMS
) -> DataFrame:
    """Read claims over one connection, enforcing `schema`. Use with selective pushdown filters."""
    return enforce_schema(
        _read(spark, database, database.table), schema, database.table
    )


def read_claims_jdbc(
    spark: SparkSession,
    database: DatabaseSettings,
    schema: StructType = CLAIMS,
    after: int | None = None,
) -> DataFrame:
    """Read all claims, or those with id > `after`, over `database.connections` parallel connections.

    The read is partitioned into id ranges with similar row counts, even if ids are sparse or
    skewed. Ids above the maximum at call time are left for a later read.
    """
    table_df = open_claims_jdbc(spark, database, schema)
    if not (boundaries := compute_id_boundaries(spark, database, after)):
        return table_df.limit(0)
    lower_predicates = [
        _TRUE_PREDICATE if after is None else f"id > {after}",
        *(f"id > {bound}" for bound in boundaries),
    ]
    predicates = [
        f"{lower} AND id <= {bound}"
        for lower, bound in zip(lower_predicates, boundaries)
    ]
    claims_df = _read(spark, database, database.table, predicates)
    return enforce_schema(claims_df, schema, database.table).coalesce(
        database.connections
    )


def find_claims_jdbc(ids: DataFrame, database: DatabaseSettings) -> DataFrame:
    """Materialize the claims matching `ids`, pushing the join on `id` down to the database."""
    with _staging_table(ids.select("id").dropna().distinct(), database) as staging:
        join_clause = f"{staging} sent JOIN {database.table} held ON held.id = sent.id"
        lookup_settings = replace(
            database, table=f"(SELECT held.* FROM {join_clause}) wanted"
        )
        return materialize(
            read_claims_jdbc(ids.sparkSession, lookup_settings).distinct()
        )


def compute_id_boundaries(
    spark: SparkSession, database: DatabaseSettings, after: int | None = None
) -> list[int]:
    """Return ascending, inclusive upper bounds for at most `_MAX_READ_RANGES` balanced id ranges.

    The database computes a histogram over its key index, with several bins per range. Uniformly
    distributed ids need two queries regardless of table size. Runs of adjacent oversized bins are
    recounted with narrower bins, batching many runs per query. The only ids fetched from the
    database are each bin's minimum and maximum.
    """

    def query_histogram(bin_specs: list[tuple[str, str]]) -> list[_IdRange]:
        query = " UNION ALL ".join(
            "SELECT MIN(id) AS low_id, MAX(id) AS high_id, COUNT(*) AS row_count FROM "
            f"(SELECT id, {bin_expr} AS stretch FROM {database.table} WHERE {predicate}) ids "
            "GROUP BY stretch"
            for predicate, bin_expr in bin_specs
        )
        return [
            _IdRange(*row)
            for row in _read(spark, database, f"({query}) stretches").collect()
        ]

    def is_oversized(id_bin: _IdRange) -> bool:
        return id_bin.rows > max(rows_per_range // 4, 1) and id_bin.low < id_bin.high

    def build_bin_spec(run: list[_IdRange]) -> tuple[str, str]:
        num_bins = max(
            _BINS_PER_RANGE * sum(id_bin.rows for id_bin in run) // rows_per_range,
            _MIN_BINS,
        )
        bin_width = sum(id_bin.high - id_bin.low for id_bin in run) // num_bins + 1
        return f"id BETWEEN {run[0].low} AND {run[-1].high}", f"id / {bin_width}"

    if not (
        bins := query_histogram(
            [(_TRUE_PREDICATE if after is None else f"id > {after}", "0")]
        )
    ):
        return []
    _, max_id, total_rows = bins[0]
    rows_per_range = max(
        min(-(-total_rows // database.connections), _ROWS_PER_READ),
        -(-total_rows // _MAX_READ_RANGES),
    )
    while bin_specs := [
        build_bin_spec(list(run))
        for needs_split, run in groupby(bins, is_oversized)
        if needs_split
    ]:
        bins = [id_bin for id_bin in bins if not is_oversized(id_bin)]
        for start in range(0, len(bin_specs), _RUNS_PER_PROBE):
            bins += query_histogram(bin_specs[start : start + _RUNS_PER_PROBE])
        bins.sort()

    boundaries, cumulative_rows = [], 0
    for id_bin in bins[:-1]:
        cumulative_rows += id_bin.rows
        if cumulative_rows >= rows_per_range * (len(boundaries) + 1):
            boundaries.append(id_bin.high)
    return [*boundaries, max_id]


def write_claims_jdbc(
    claims: DataFrame, database: DatabaseSettings, table: str | None = None
) -> None:
    """Append claims in batches of `database.batch_size`, with one transaction per task.

    Columns missing from `claims`, such as `created_at`, get the database default. A task retried
    after its commit writes duplicate rows; use `append_claims_jdbc` for idempotent writes.
    """
    claims.write.option("numPartitions", database.connections).jdbc(
        connection_url(database),
        table or database.table,
        "append",
        connection_options(database),
    )


def append_claims_jdbc(claims: DataFrame, database: DatabaseSettings) -> None:
    """Atomically insert the claims whose id is not already in the table."""
    with _staging_table(claims, database) as staging:
        _execute_transaction(
            claims.sparkSession,
            database,
            _build_insert_missing_sql(database.table, staging),
        )


def merge_claims_jdbc(changed: DataFrame, database: DatabaseSettings) -> None:
    """Atomically upsert claims by id. Updates preserve `created_at`."""
    table = database.table
    with _staging_table(changed, database) as staging:
        assignments = ", ".join(
            f"{column} = (SELECT MAX(sent.{column}) FROM {staging} sent WHERE sent.id = {table}.id)"
            for column in ("patient_id", "amount")
        )
        _execute_transaction(
            changed.sparkSession,
            database,
            f"CREATE INDEX {staging}_id ON {staging} (id)",
            f"UPDATE {table} SET {assignments} WHERE id IN (SELECT id FROM {staging})",
            _build_insert_missing_sql(table, staging),
        )


@contextmanager
def _staging_table(claims: DataFrame, database: DatabaseSettings) -> Iterator[str]:
    """Load a new staging table in parallel and yield its name. Task retries may duplicate rows."""
    spark = claims.sparkSession
    staging = f"claims_staging_{uuid.uuid4().hex}"
    # Validating the table schema also makes Spark load the JDBC driver.
    open_claims_jdbc(spark, database)
    columns = ", ".join(claims.columns)
    create_sql = (
        f"CREATE TABLE {staging} AS SELECT {columns} FROM {database.table} WITH NO DATA"
    )
    _execute_transaction(spark, database, create_sql)
    try:
        write_claims_jdbc(claims, database, staging)
        yield staging
    finally:
        _execute_transaction(spark, database, f"DROP TABLE {staging}")


def _build_insert_missing_sql(table: str, staging: str) -> str:
    return (
        f"INSERT INTO {table} ({_COLUMNS}) SELECT DISTINCT {_COLUMNS} FROM {staging} sent "
        f"WHERE NOT EXISTS (SELECT 1 FROM {table} held WHERE held.id = sent.id)"
    )


def _read(
    spark: SparkSession,
    database: DatabaseSettings,
    table: str,
    predicates: list[str] | None = None,
) -> DataFrame:
    url = connection_url(database)
    options = connection_options(database)
    return spark.read.jdbc(url, table, predicates=predicates, properties=options)


def _execute_transaction(
    spark: SparkSession, database: DatabaseSettings, *statements: str
) -> None:
    """Execute the statements in a single transaction."""
    properties = spark._jvm.java.util.Properties()
    properties.putAll(connection_options(database))
    driver_manager = spark._jvm.java.sql.DriverManager
    with closing(
        driver_manager.getConnection(connection_url(database), properties)
    ) as connection:
        connection.setAutoCommit(False)
        try:
            for statement in statements:
                connection.createStatement().execute(statement)
        except BaseException:
            connection.rollback()
            raise
        connection.commit()
