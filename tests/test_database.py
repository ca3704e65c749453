"""Tests for reading and writing claims over JDBC, using an embedded in-memory Derby database."""

import uuid
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsieve.catalog import JOBS
from claimsieve.settings import DatabaseSettings, Settings
from claimsieve.sources import database as jdbc
from tests.comparison import (
    assert_matches_statement,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tests.rows import timestamp_at, make_claim_rows, frame

# Dummy password for these tests.
PASSWORD = "made-up"
COLUMNS_DDL = (
    "id BIGINT PRIMARY KEY, patient_id BIGINT NOT NULL CHECK (patient_id <> 13), "
    "amount DECIMAL(31, 18) NOT NULL, created_at TIMESTAMP DEFAULT CURRENT_TIMESTAMP"
)


@pytest.fixture
def new_database(spark):
    """Return a factory that creates a database and seeds its claims table with the given rows."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )

    def create_database(rows=(), columns=COLUMNS_DDL):
        url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
        connection = java.sql.DriverManager.getConnection(f"{url};create=true")
        connection.createStatement().execute(f"CREATE TABLE claims ({columns})")
        connection.close()
        database = DatabaseSettings(
            url=url, user="app", password=PASSWORD, batch_size=7, connections=4
        )
        if rows:
            jdbc.write_claims_jdbc(frame(spark, "claims", rows), database)
        return database

    return create_database


def test_builds_postgres_url_from_host_port_and_name():
    database = DatabaseSettings(
        host="db.example.org", port=6543, name="billing", password=PASSWORD
    )
    assert (
        jdbc.connection_url(database) == "jdbc:postgresql://db.example.org:6543/billing"
    )
    assert jdbc.connection_options(database)["fetchsize"] == "1024"
    assert PASSWORD not in repr(Settings(database=database))


def test_read_partitions_are_balanced_for_skewed_ids(spark, new_database):
    ids = [-(10**15), *range(900), *range(10**12, 10**12 + 99)]
    database = new_database([(n, 1, Decimal(42), timestamp_at()) for n in ids])
    partition_ids_df = jdbc.read_claims_jdbc(spark, database).select(
        F.spark_partition_id()
    )
    partition_sizes = Counter(collect_sorted_rows(partition_ids_df))
    assert (len(partition_sizes), partition_sizes.total()) == (4, 1000)
    assert max(partition_sizes.values()) <= 320


def test_read_pushes_down_filters_and_prunes_columns(spark, new_database):
    filtered_df = (
        jdbc.open_claims_jdbc(spark, new_database())
        .filter("patient_id = 7")
        .select("id")
    )
    assert "EqualTo(PATIENT_ID,7)], ReadSchema: struct<ID:bigint>" in get_physical_plan(
        filtered_df
    )


def test_missing_created_at_uses_database_default(spark, new_database):
    database = new_database()
    start = datetime.now(UTC).replace(microsecond=0)
    claims_df = frame(spark, "claims", make_claim_rows([42] * 30))
    jdbc.write_claims_jdbc(claims_df.drop("created_at"), database)
    stored_rows = collect_sorted_rows(
        jdbc.read_claims_jdbc(spark, database), "created_at"
    )
    assert len(stored_rows) == 30
    assert min(stored_rows) >= (start,)


@pytest.mark.parametrize(
    ("write", "amount"), [(jdbc.append_claims_jdbc, 10), (jdbc.merge_claims_jdbc, 11)]
)
def test_write_deduplicates_rows_from_retried_tasks(spark, new_database, write, amount):
    database = new_database(make_claim_rows([10]))
    write(frame(spark, "claims", make_claim_rows([11, 20]) * 2), database)
    assert collect_sorted_rows(
        jdbc.open_claims_jdbc(spark, database)
    ) == make_claim_rows([amount, 20])


def test_failed_merge_leaves_table_unchanged(spark, new_database):
    claims = make_claim_rows([10, 20])
    database = new_database(claims)
    updates_df = frame(
        spark,
        "claims",
        [(1, 1, Decimal(11), timestamp_at()), (3, 13, Decimal(30), timestamp_at())],
    )
    with pytest.raises(Exception, match="check constraint"):
        jdbc.merge_claims_jdbc(updates_df, database)
    assert collect_sorted_rows(jdbc.read_claims_jdbc(spark, database)) == claims


@pytest.mark.parametrize("name", ["suspicious_claims_report", "order_feed_stream"])
def test_database_jobs_match_reference_sql_and_are_idempotent(
    spark, new_database, odd_dir, tmp_path, name
):
    database = new_database(
        [] if name == "order_feed_stream" else generate_edge_case_tables()["claims"]
    )
    settings = Settings(database=database, outputs={"upsert_originals": str(tmp_path)})
    assert_matches_statement(JOBS[name](spark, odd_dir, settings), name, odd_dir)
    stored_rows = collect_sorted_rows(jdbc.open_claims_jdbc(spark, database))
    assert_matches_statement(JOBS[name](spark, odd_dir, settings), name, odd_dir)
    assert collect_sorted_rows(jdbc.open_claims_jdbc(spark, database)) == stored_rows


def test_boundary_query_count_is_independent_of_table_size(
    spark, new_database, monkeypatch
):
    database = new_database(make_claim_rows([42] * 6000))
    original_read = jdbc._read
    queries = []
    monkeypatch.setattr(jdbc, "_ROWS_PER_READ", 10)
    monkeypatch.setattr(
        jdbc, "_read", lambda *args: queries.append(args) or original_read(*args)
    )
    assert jdbc.compute_id_boundaries(spark, database) == list(range(10, 6001, 10))
    assert len(queries) == 2


def test_lookup_returns_only_requested_ids(spark, new_database):
    claims = make_claim_rows(range(20))
    ids_df = spark.createDataFrame([(3,), (3,), (None,), (17,), (99,)], "id long")
    assert collect_sorted_rows(jdbc.find_claims_jdbc(ids_df, new_database(claims))) == [
        claims[2],
        claims[16],
    ]
