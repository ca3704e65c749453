"""Tests for skew-handling operators, using data where one hot key holds a third of the rows."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimsieve.operators import skew
from claimsieve.operators.components import connected_components
from claimsieve.operators.ordered import (
    OrderedGroups,
    max_aggregate,
    min_aggregate,
    total,
    with_global_row_number,
)
from claimsieve.session import materialize
from tests.comparison import get_physical_plan, collect_sorted_rows

SIZE, TASKS = 6000, 16


@pytest.fixture
def rows():
    """Return `(id, key, time)` rows: a third with the hot key, a tenth with a null key, many tied times."""
    rng = random.Random(0)
    keys = ["hot"] * (SIZE // 3) + [None] * (SIZE // 10)
    keys += [f"k{rng.randrange(500)}" for _ in range(SIZE - len(keys))]
    return [
        (n, key, rng.choice([5, 5, rng.randrange(100)])) for n, key in enumerate(keys)
    ]


@pytest.fixture
def table(spark, rows, set_conf):
    set_conf("spark.sql.shuffle.partitions", str(TASKS))
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    arrow_table = pa.table(list(zip(*rows)), ["id", "key", "time"])
    return materialize(spark.createDataFrame(arrow_table))


def max_task_share(df):
    partition_counts = Counter(
        collect_sorted_rows(df.withColumn("task", F.spark_partition_id()), "task")
    )
    return max(partition_counts.values()) / partition_counts.total()


def test_running_aggregates_over_sliced_groups_match_reference(table, rows):
    groups = OrderedGroups.balanced(table, ["key"], ["time", "id"])
    with_preceding = groups.earlier(
        sum=total(F.col("id")), top=max_aggregate(F.col("id"))
    )
    result_df = with_preceding.later(least=min_aggregate(F.col("id"))).rows
    expected = []
    for key in {key for _, key, _ in rows}:
        ids = [
            n
            for _, n in sorted((time, n) for n, row_key, time in rows if row_key == key)
        ]
        for index, n in enumerate(ids):
            preceding = ids[:index]
            following = ids[index + 1 :]
            running_aggs = (
                (sum(preceding), max(preceding)) if preceding else (None, None)
            )
            expected.append((n, *running_aggs, min(following, default=None)))
    assert collect_sorted_rows(result_df, "id", "sum", "top", "least") == sorted(
        expected
    )
    assert max_task_share(result_df.filter(F.coalesce("sum", "least") >= 0)) < 0.2


@pytest.mark.parametrize("look_back", [True, False])
def test_finds_nearest_different_label_across_slices_in_two_scans(
    table, rows, look_back
):
    labelled_df = table.withColumn("label", F.expr("if(id % 701 < 2, id % 701, 2)"))
    groups = OrderedGroups.balanced(labelled_df, ["key"], ["id"])
    result_df = groups.with_nearest_other("other", "label", look_back)
    expected, last_ids_by_key = [], {}
    for n, key, _ in rows if look_back else reversed(rows):
        last_id_by_label, label = last_ids_by_key.setdefault(key, {}), min(n % 701, 2)
        candidate_ids = [
            last_id
            for other_label, last_id in last_id_by_label.items()
            if other_label != label
        ]
        expected.append((n, (max if look_back else min)(candidate_ids, default=None)))
        last_id_by_label[label] = n
    assert get_physical_plan(result_df).count("FileScan") == 2
    assert collect_sorted_rows(result_df, "id", "other.id") == sorted(expected)


def test_global_row_number_avoids_single_partition(table, rows):
    ranked_df = with_global_row_number(table, [-F.col("time"), F.col("id")])
    sorted_rows = sorted(rows, key=lambda row: (-row[2], row[0]))
    assert collect_sorted_rows(ranked_df, "place", "id") == [
        (i, row[0]) for i, row in enumerate(sorted_rows, 1)
    ]
    assert max_task_share(ranked_df.filter("place > 0")) < 0.2


def test_slice_lookup_uses_codegen_with_thousands_of_slices(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "1000")
    ranked_df = with_global_row_number(spark.range(SIZE), [F.col("id")])
    set_conf("spark.sql.shuffle.partitions", str(TASKS))
    assert collect_sorted_rows(ranked_df, "place", "id") == [
        (n + 1, n) for n in range(SIZE)
    ]
    assert "lambdafunction" not in get_physical_plan(ranked_df)


def test_groups_below_skew_threshold_are_not_sliced(table, set_conf):
    def compute_running_sums():
        return (
            OrderedGroups.balanced(table, ["key"], ["id"])
            .earlier(sum=total(F.col("time")))
            .rows
        )

    sliced_df = compute_running_sums()
    set_conf(skew.MIN_SHARE_SETTING, str(SIZE))
    unsliced_df = compute_running_sums()
    assert "Join" in get_physical_plan(sliced_df)
    assert "Join" not in get_physical_plan(unsliced_df)
    assert collect_sorted_rows(unsliced_df) == collect_sorted_rows(sliced_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_changing_results(
    spark, table, rows, how
):
    labels = {"hot": "h", None: "n", **{f"k{n}": str(n) for n in range(450)}}
    lookup_df = spark.createDataFrame(
        pa.table(list(zip(*labels.items())), ["key", "label"])
    )
    joined_df = skew.salted_join(table, lookup_df, ["key"], how)
    expected = [
        (n, labels.get(key)) for n, key, _ in rows if how == "left" or key in labels
    ]
    assert collect_sorted_rows(joined_df, "id", "label") == expected
    assert max_task_share(joined_df) < 0.2


def test_lookup_join_broadcasts_only_below_size_threshold(spark, table, set_conf):
    lookup_df = spark.createDataFrame(pa.table({"key": ["hot"], "label": ["x" * 100]}))
    broadcast_join_df = skew.lookup_join(table, lookup_df, ["key"])
    set_conf(skew.MIN_SPLIT_ROWS_SETTING, "100")
    shuffle_join_df = skew.lookup_join(table, lookup_df, ["key"])
    assert "BroadcastHashJoin" in get_physical_plan(broadcast_join_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        broadcast_join_df
    )


def test_top_k_applies_partial_limit_before_shuffle(table, rows):
    top_df = skew.top_k(table, ["key"], [F.desc("time"), "id"], 3)
    hot_key_ids = [
        n for _, n in sorted((-time, n) for n, key, time in rows if key == "hot")
    ]
    assert collect_sorted_rows(top_df.filter("key = 'hot'"), "place", "id") == list(
        enumerate(hot_key_ids[:3], 1)
    )
    assert ", 3, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("links_per_chunk", [16, 1_000_000])
def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, set_conf, links_per_chunk
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    chain = [f"c{n:03}" for n in random.Random(0).sample(range(150), 150)]
    spokes = [f"s{n:03}" for n in range(100)]
    edges = [*zip(chain, chain[1:]), *[(spoke, "z hub") for spoke in spokes * 2]]
    edges += [("x", "y"), ("y", "é"), ("é", "x"), ("loop", "loop"), ("loose", None)]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    components = chain, [*spokes, "z hub"], ["x", "y", "é"]
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    assert collect_sorted_rows(
        connected_components(edges_df, links_per_chunk)
    ) == sorted(expected)
