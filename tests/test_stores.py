"""Tests for file-based tables: idempotent writes, crash recovery and scratch storage."""

import math
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimsieve.operators import intake
from claimsieve.plans import drugs as drug_jobs
from claimsieve.schemas import CLAIMS
from claimsieve.session import materialize, new_scratch_path, scratch_scope
from claimsieve.settings import Settings
from claimsieve.sources import folders, tables
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.rows import (
    timestamp_at,
    make_claim_rows,
    append_rows,
    frame,
    make_message,
    make_message_row,
    write_tables,
)


def test_keyed_table_reads_and_rewrites_only_affected_key_ranges(
    spark, tmp_path, set_conf
):
    def make_df(*keys, value=1):
        return spark.createDataFrame(
            [(key, value) for key in keys], "id long, value int"
        )

    set_conf(tables.ROWS_PER_RANGE_SETTING, "128")
    table = tables.KeyedTable(spark, str(tmp_path), make_df().schema, "id")
    for start in range(-512, 512, 256):
        table.append(make_df(*range(start, start + 256), value=0))
    table = tables.KeyedTable(spark, str(tmp_path), make_df().schema, "id")
    assert table.lacking(make_df(512, 513)).inputFiles() == []
    scanned_files = table.lacking(make_df(5, 512)).inputFiles()
    assert scanned_files and all("/bucket=0/" in file for file in scanned_files)

    table.append(make_df(5, 512))
    files_before_merge = set(table.read().inputFiles())
    table.merge(make_df(130, 2**40 + 900))
    assert all(
        "/bucket=1/" in file
        for file in files_before_merge - set(table.read().inputFiles())
    )
    assert table.read().count() == 1026
    assert collect_sorted_rows(table.read().filter("value = 1"), "id") == [
        (130,),
        (512,),
        (2**40 + 900,),
    ]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.merge(
            make_df(0, 300).withColumn("value", F.expr("int(7 div (id - 300))"))
        )
    assert collect_sorted_rows(table.holding(make_df(0, 300, 999))) == [
        (0, 0),
        (300, 0),
    ]


def test_small_upserts_do_not_rewrite_large_base_tier(spark, tmp_path):
    def make_batch(start, end, value):
        return spark.range(start, end, numPartitions=1).select(
            F.xxhash64("id").alias("key"), F.lit(value).alias("value")
        )

    def max_by_key(df):
        return df.groupBy("key").agg(F.max("value").alias("value"))

    table = tables.UpsertTable(
        spark, str(tmp_path), make_batch(0, 0, 0).schema, max_by_key, merge_every=1
    )
    table.upsert(make_batch(0, 50_000, 0), 0)
    base_dirs = table.tiers.folders([0])
    for batch_id in range(1, 6):
        table.upsert(make_batch(batch_id * 100, batch_id * 100 + 100, 1), batch_id)
        assert table.tiers.folders([0]) == base_dirs
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (50_000, 500)
    table.upsert(make_batch(30_000, 60_000, 1), 6)
    assert table.tiers.folders() == table.tiers.folders([0]) != base_dirs
    assert table.read().agg(F.count("*"), F.sum("value")).first() == (60_000, 30_500)


def test_completed_batches_are_compacted_without_duplicates_after_crash(
    spark, tmp_path
):
    table = tables.BatchTable(spark, str(tmp_path), spark.range(0).schema, roll_every=3)
    for batch_id in (0, 1, 2, 2, 4, 5):
        table.write(spark.range(batch_id, batch_id + 1), batch_id)
    assert {path.name for path in tmp_path.iterdir()} == {
        "batch_id=0-2",
        "batch_id=4",
        "batch_id=5",
    }
    spark.range(1, 2).write.parquet(str(tmp_path / "batch_id=1"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,), (4,), (5,)]


def test_append_log_returns_only_committed_rows_after_crash(
    spark, tmp_path, monkeypatch
):
    def open_log():
        return tables.AppendLog(spark, str(tmp_path), spark.range(0).schema)

    def simulate_crash(*_, **__):
        raise ConnectionError

    for index, crash_point in enumerate(
        [(tables.AppendLog, "_reveal"), (tables.AtomicMetadata, "update")]
    ):
        log = open_log()
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(*crash_point, simulate_crash)
            log.append(spark.range(index, index + 1), last=index)
    assert (collect_sorted_rows(open_log().read()), open_log().notes["last"]) == (
        [(0,)],
        0,
    )


def test_synonym_change_rewrites_only_affected_prescription_partition(spark, tmp_path):
    records = [
        make_message_row(n, timestamp_at(), make_message("0000001", drug))
        for n, drug in enumerate(["Adol", "Norco", "Hycet"])
    ]
    data_dir = write_tables(tmp_path, hl7_messages=records)
    settings = Settings(output_dir=str(tmp_path / "out"), starter_dictionary=True)

    def run_merge():
        changed_rows = collect_sorted_rows(
            drug_jobs.synonym_dictionary_merge(spark, data_dir, settings)
        )
        return changed_rows, len(list(tmp_path.glob("out/prescriptions/*/*/part-*")))

    assert run_merge() == ([], 3)
    append_rows(
        tmp_path, "synonym_changes", [(1, timestamp_at(), "put", "Norco", "other")]
    )
    assert run_merge() == ([(1, 1, "Norco", "hydrocodone", "other")], 4)
    assert run_merge() == ([], 4)


def test_change_detection_broadcasts_small_batch_to_avoid_shuffling_store(spark):
    stored_df = spark.range(10**9).selectExpr(
        "id", "id patient_id", "42.0 amount", "now() created_at"
    )
    changes_df = intake.detect_claim_changes(
        stored_df.to(CLAIMS), frame(spark, "claims", make_claim_rows([43]))
    )
    assert re.search(
        "BroadcastHashJoin .*LeftSemi, BuildRight", get_physical_plan(changes_df)
    )


def test_large_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(200_000, numPartitions=4).withColumn(
        "day", F.lit(timestamp_at().date())
    )
    assert folders.overwrite_day_partitions(df, str(tmp_path), "day").count() == 200_000
    assert len(list(tmp_path.glob("day=2024-03-01/part-*"))) > 1


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    table = folders.VersionedTable(spark, str(tmp_path), CLAIMS)
    table.commit(frame(spark, "claims", make_claim_rows([1, 2])))
    for _ in range(3):
        table.commit(table.read().withColumn("id", F.col("id") * 2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.commit(table.read().withColumn("patient_id", F.expr("1 div (id - 16)")))
    assert (table.version(), collect_sorted_rows(table.read(), "id")) == (
        4,
        [(8,), (16,)],
    )
    table.commit(table.read().filter("id = 8"))
    assert (table.version(), collect_sorted_rows(table.read(), "id")) == (5, [(8,)])


def test_replayed_upserts_are_idempotent_before_and_after_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("id").alias("id"))

    batch_df = spark.range(1, 4).withColumn("key", F.col("id") % 2)
    table = tables.UpsertTable(
        spark, str(tmp_path), sum_by_key(batch_df).schema, sum_by_key, merge_every=2
    )
    for batch_id in (0, 0, 1, 1, 2, 2, 3, 4):
        table.upsert(batch_df, batch_id)
        assert collect_sorted_rows(table.read()) == [
            (0, 2 * (batch_id + 1)),
            (1, 4 * (batch_id + 1)),
        ]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def get_input_files(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped_files = get_input_files(materialize(spark.range(3)))
    with scratch_scope():
        scoped_files = get_input_files(materialize(spark.range(3)))
        assert all(file.exists() for file in scoped_files)
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for file in unscoped_files
    )
    assert all(file.exists() for file in unscoped_files)
    assert scoped_files and not any(file.exists() for file in scoped_files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "table")
