import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimsieve.llm import sharding
from claimsieve.session import materialize
from tests.comparison import get_physical_plan, collect_sorted_rows


def assert_runs_in_curve_order(sharded_df):
    rows = collect_sorted_rows(sharded_df, "shard", "slot", "curve_index")
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    sizes = Counter(row[0] for row in rows)
    assert [row[:2] for row in rows] == [
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    ]
    return sizes


@pytest.mark.parametrize(
    ("axes", "bits"), [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, axes, bits):
    cells = list(itertools.product(range(1 << bits), repeat=len(axes)))
    grid_df = spark.createDataFrame(cells, list(axes)).withColumn(
        "cell", F.array(*axes)
    )
    indices, path = zip(
        *collect_sorted_rows(
            sharding.with_curve_index(grid_df, axes, bits), "curve_index", "cell"
        )
    )
    assert indices == tuple(range(len(cells)))
    assert {
        sum(abs(a - b) for a, b in zip(*step)) for step in itertools.pairwise(path)
    } == {1}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid_df = spark.range(64 * 64).selectExpr(
        "id AS doc_id",
        "exp(id % 64) AS size",
        "printf('https://site/%02d', id div 64) AS source",
    )
    sharded_df = sharding.assign_hilbert_shards(grid_df, ["size", "source"], 16)
    assert not any(
        name in get_physical_plan(sharded_df)
        for name in ("Python", "Arrow", "SinglePartition")
    )
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(stored_df, *grid_df.columns) == collect_sorted_rows(
        grid_df
    )
    assert set(assert_runs_in_curve_order(stored_df).values()) == {256}
    ranges_df = sharding.compute_shard_ranges(stored_df, ["size", "source"])
    assert ranges_df.filter("exp(20) BETWEEN min_size AND max_size").count() == 4
    assert (
        ranges_df.filter("'https://site/40' BETWEEN min_source AND max_source").count()
        == 4
    )


@pytest.fixture(scope="module")
def odd_rows(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, "", "é", "b"]), rng.choice([None, 0, n]))
        for n in range(200)
    ]
    rows += [(n, "hot", 7) for n in range(200, 400)] + [(None, None, None), rows[0]] * 3
    df = spark.createDataFrame(rows, "doc_id long, key string, load long")
    return materialize(df.withColumns({"shard": F.lit("old"), "row": F.lit(1)}))


def test_shard_sizes_are_balanced_with_nulls_duplicates_and_skew(odd_rows):
    sharded_df = sharding.assign_hilbert_shards(odd_rows, ["key", "load"], 24)
    sizes = assert_runs_in_curve_order(sharded_df)
    assert (len(sizes), set(sizes.values())) == (24, {16, 17})
    preserved_columns = "doc_id", "key", "load", "row"
    assert collect_sorted_rows(sharded_df, *preserved_columns) == collect_sorted_rows(
        odd_rows, *preserved_columns
    )


def test_shard_loads_are_within_max_row_weight_of_mean(odd_rows):
    sharded_df = sharding.assign_hilbert_shards(odd_rows, ["key"], 5, weight="load")
    assert len(assert_runs_in_curve_order(sharded_df)) == 5
    loads = [
        row[1]
        for row in sharded_df.groupBy("shard")
        .agg(F.expr("sum(greatest(load, 1))"))
        .collect()
    ]
    assert all(abs(load - sum(loads) / 5) < 200 for load in loads)


@pytest.mark.parametrize("key", ["7", "null"])
def test_rows_with_same_cell_and_key_are_spread_across_partitions(spark, set_conf, key):
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).selectExpr(
        f"if(id < 1500, {key}, id) AS doc_id", "greatest(id, 1500) AS size"
    )
    sharded_df = sharding.assign_hilbert_shards(skewed_df, ["size"], 24)
    materialized_df = materialize(sharded_df.withColumn("task", F.spark_partition_id()))
    assert set(assert_runs_in_curve_order(materialized_df).values()) == {125}
    assert max(Counter(collect_sorted_rows(materialized_df, "task")).values()) < 750


@pytest.mark.parametrize("size", [0, 3])
def test_fewer_rows_than_shards(spark, size):
    sharded_df = sharding.assign_hilbert_shards(spark.range(size), ["id"], 24, key="id")
    assert list(assert_runs_in_curve_order(sharded_df).values()) == [1] * size


def test_all_null_dimensions_fall_back_to_key_order(spark):
    df = spark.range(6).withColumns(
        {name: F.lit(None).cast("string") for name in "abc"}
    )
    sharded_df = sharding.assign_hilbert_shards(df, list("abc"), 2, key="id")
    assert collect_sorted_rows(sharded_df, "id", "shard", "slot") == [
        (n, *divmod(n, 3)) for n in range(6)
    ]
