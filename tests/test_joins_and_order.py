import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import ceil, col, expr, lit, struct

from camtally.functions.ordering import search_sorted
from camtally.operators import joins
from camtally.operators.components import component_roots
from camtally.operators.joins import (
    STRATEGIES,
    look_up,
    prefilter_by_ids,
    anti_join_history,
)
from camtally.operators.ordered import (
    order_statistics,
    range_partition_id,
    add_running_aggregate,
)
from tests.compare import collect_multiset, get_query_plan


@pytest.fixture
def names(spark):
    return spark.sql(
        "FROM VALUES (1, 'one'), (2, NULL), (NULL, 'nowhere') AS t(key, name)"
    )


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_lookup_applies_default_only_to_unmatched_keys(spark, names, strategy):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (0,), (None,)], "key long")
    assert collect_multiset(
        look_up(df, names, ["key"], {"name": "Unknown"}, strategy)
    ) == {
        (1, "one"): 2,
        (2, None): 1,
        (3, "Unknown"): 1,
        (0, "Unknown"): 1,
        (None, "nowhere"): 1,
    }


@pytest.mark.parametrize(
    "strategy, node",
    [
        ("auto", "BroadcastHashJoin"),
        ("sort_merge", "SortMergeJoin"),
        ("shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_lookup_strategy_selects_expected_join_operator(spark, names, strategy, node):
    assert node in get_query_plan(
        look_up(spark.range(9).toDF("key"), names, ["key"], strategy=strategy)
    )


def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, names, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    df = spark.range(0, 90_000, numPartitions=9).selectExpr(
        "IF(id % 3 = 0, 1, id + 10) AS key"
    )
    joined_df = look_up(df, names, ["key"], {"name": "Unknown"})
    assert "Broadcast" not in get_query_plan(joined_df) and "_salt" in get_query_plan(
        joined_df
    )
    assert set(collect_multiset(joined_df.groupBy("name").count())) == {
        ("one", 30_000),
        ("Unknown", 60_000),
    }


@pytest.mark.parametrize("limit", [0, 100])
def test_anti_join_history_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_IDS", limit)
    history_df = spark.createDataFrame([(n,) for n in (1, 3, 3, 4, None, 9)], "id long")
    incoming_df = spark.createDataFrame(
        [("a", 2), ("b", 3), ("c", 5)], "tag string, id long"
    )
    assert set(collect_multiset(anti_join_history(incoming_df, history_df, "id"))) == {
        ("a", 2),
        ("c", 5),
    }


def test_prefilter_stays_selective_with_outlier_id(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_IDS", 0)
    history_df = spark.range(0, 10**9, 10**5)
    target_ids_df = history_df.filter("id = 0 OR id >= 990000000")
    assert collect_multiset(
        prefilter_by_ids(history_df, target_ids_df, "id")
    ) == collect_multiset(target_ids_df)


@pytest.mark.parametrize("limit, blocks", [(0, 1_000), (0, 5), (1_000, 5)])
def test_prefilter_keeps_all_matches_for_sparse_and_null_ids(
    spark, monkeypatch, limit, blocks
):
    monkeypatch.setattr(joins, "BROADCAST_IDS", limit)
    monkeypatch.setattr(joins, "_MOST_ID_BLOCKS", blocks)
    rng = random.Random(4)
    ids = [
        (None,),
        (-(2**63),),
        (2**63 - 1,),
        *((rng.randrange(2**62),) for _ in range(200)),
    ]
    history_df, target_ids_df = (
        spark.createDataFrame(rows, "id long") for rows in (ids * 2, ids[:100])
    )
    filtered_rows = collect_multiset(prefilter_by_ids(history_df, target_ids_df, "id"))
    assert set(filtered_rows) >= set(ids[:100]) and set(filtered_rows.values()) == {2}
    assert prefilter_by_ids(history_df, target_ids_df.limit(0), "id").isEmpty()


@pytest.mark.parametrize("size", [0, 1, 2, 7, 8, 9, 16, 17, 31, 32, 33])
def test_search_sorted_counts_bounds_at_or_below_key(spark, size):
    bounds = list(range(0, 2 * size, 2))
    result_df = spark.range(-1, 70).select(
        "id", search_sorted(lit(bounds), size, col("id"))
    )
    assert all(
        n == sum(bound <= key for bound in bounds) for key, n in result_df.collect()
    )


def test_range_partitions_stay_ordered_and_balanced_with_tied_timestamps(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 15000, id) AS time", "id")
    partitioned_df = df.withColumn(
        "range", range_partition_id(df, struct("time", "id"), 30)
    )
    partition_ids = [
        row.range for row in partitioned_df.orderBy("time", "id").collect()
    ]
    assert partition_ids == sorted(partition_ids)
    assert max(collect_multiset(partitioned_df, "range").values()) < 2_500


@pytest.mark.parametrize(
    "how, step", [("sum", int.__add__), ("min", min), ("max", max)]
)
def test_running_aggregates_accumulate_across_blocks(spark, how, step):
    values = random.Random(1).choices(range(-500, 500), k=300)
    df = spark.createDataFrame(list(enumerate(values)), "position long, value long")
    result_df = add_running_aggregate(
        df, "so_far", how, col("value"), expr("position div 7"), ["position"]
    )
    assert [row.so_far for row in sorted(result_df.collect())] == list(
        accumulate(values, step)
    )


def test_order_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {None: rng.choices(range(-99, 99), k=501), 1: [7], 2: [5] * 40 + [6]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    positions = {"first": lambda size: lit(1), "third": lambda size: ceil(size / 3)}
    result_df = order_statistics(
        spark.createDataFrame(rows, "g int, v long"),
        ["g"],
        "v",
        expr("floor(v / 10)"),
        positions,
    )
    assert set(collect_multiset(result_df)) == {
        (group, min(values), sorted(values)[(len(values) - 1) // 3])
        for group, values in groups.items()
    }


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = {(node, 100) for node in range(101, 400)} | {
        (node, 50) for node in range(51, 100)
    }
    roots = collect_multiset(
        component_roots(spark.createDataFrame(edges, "a long, b long"))
    )
    assert sorted(roots.elements()) == sorted(expected | {(2, 1), (3, 1)})
