from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from camtally.config import DEFAULT_RANKING
from camtally.model import CAMERA, DETECTION, EVENT_ORDER, ITEM, LOCATION
from camtally.operators import ranking as ranking_module
from camtally.operators.dedup import flag_first, keep_first, keep_first_with_count
from camtally.operators.hot_keys import hot_key_test
from camtally.operators.ranking import RANK, RankingConfig, rank_all_items, top_items
from camtally.operators.repeats import build_conflict_report
from tests.compare import collect_multiset
from tests.made_up import create_df

TWO_LOCATION_DETECTIONS = [
    (1, 10, 1, "tram", 100),
    (1, 11, 2, "tram", 101),
    (1, 11, 3, "scooter", 102),
    (1, 12, 4, "van", 103),
    (2, 20, 5, "walker", 104),
    (2, 20, 6, "walker", 105),
    (2, 21, 7, "cat", 106),
]


def collect_rankings(spark, rows, config=DEFAULT_RANKING):
    return sorted(
        collect_multiset(
            top_items(create_df(spark, "detections", rows), config),
            LOCATION,
            RANK,
            ITEM,
        )
    )


def nulls_last_key(*values):
    return [(value is None, value) for value in values]


def test_top_items_are_limited_per_group(spark):
    assert collect_rankings(
        spark,
        TWO_LOCATION_DETECTIONS,
        RankingConfig([LOCATION], ITEM, [DETECTION], top_x=2),
    ) == [
        (1, 1, "tram"),
        (1, 2, "scooter"),
        (2, 1, "walker"),
        (2, 2, "cat"),
    ]


def test_breaks_ties_by_item_ascending_nulls_last(spark):
    rows = [
        (1, 1, n, item, 0)
        for n, item in enumerate([None, "b", "\U0001f6b2", "ａ", "B"])
    ]
    assert [item for _, _, item in collect_rankings(spark, rows)] == [
        "B",
        "b",
        "ａ",
        "\U0001f6b2",
        None,
    ]


def test_dedup_key_defaults_to_group_columns_and_can_be_disabled(spark):
    assert collect_rankings(
        spark,
        TWO_LOCATION_DETECTIONS,
        RankingConfig([LOCATION], ITEM, order_columns=EVENT_ORDER),
    ) == [
        (1, 1, "tram"),
        (2, 1, "walker"),
    ]
    rows_with_duplicates = [(1, 1, 1, "b", 0), (1, 1, 1, "b", 0), (1, 1, 2, "a", 0)]
    assert collect_rankings(spark, rows_with_duplicates) == [(1, 1, "a"), (1, 2, "b")]
    assert collect_rankings(
        spark, rows_with_duplicates, RankingConfig([LOCATION], ITEM, [])
    ) == [(1, 1, "b"), (1, 2, "a")]


def test_top_zero_and_empty_input_return_no_rows(spark):
    assert (
        collect_rankings(
            spark, TWO_LOCATION_DETECTIONS, RankingConfig([LOCATION], ITEM, top_x=0)
        )
        == []
    )
    assert collect_rankings(spark, []) == []
    assert (
        flag_first(create_df(spark, "detections", []), [DETECTION], EVENT_ORDER).count()
        == 0
    )


@pytest.mark.parametrize(
    "groups, item, top_x",
    [([], ITEM, 1), ([LOCATION], "", 1), ([ITEM], ITEM, 1), ([CAMERA], ITEM, -1)],
)
def test_rejects_invalid_ranking_config(groups, item, top_x):
    with pytest.raises(ValueError):
        RankingConfig(groups, item, top_x=top_x)


small_int_strategy = st.none() | st.integers(0, 2)
label_strategy = st.sampled_from([None, "", "a", "b"])


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            small_int_strategy,
            small_int_strategy,
            small_int_strategy,
            label_strategy,
            small_int_strategy,
        ),
        max_size=30,
    ),
    st.integers(1, 4),
)
def test_dedup_operators_match_brute_force(spark, rows, num_partitions):
    first_row_by_key = {}
    for row in sorted(
        rows, key=lambda row: nulls_last_key(row[4], row[0], row[1], row[3])
    ):
        first_row_by_key.setdefault(row[2], row)
    expected = Counter(first_row_by_key.values())
    key_counts = Counter(row[2] for row in rows)
    df = create_df(spark, "detections", rows).repartition(num_partitions)

    assert collect_multiset(keep_first(df, [DETECTION], EVENT_ORDER)) == expected
    assert set(
        collect_multiset(keep_first_with_count(df, [DETECTION], EVENT_ORDER))
    ) == {(*row, key_counts[row[2]]) for row in expected}
    flagged_rows = flag_first(df, [DETECTION], EVENT_ORDER).collect()
    assert Counter(row[:5] for row in flagged_rows) == Counter(rows)
    assert Counter(row[:5] for row in flagged_rows if row.is_unique) == expected


def test_empty_dedup_key_marks_every_row_unique(spark):
    flagged_df = flag_first(
        create_df(spark, "detections", TWO_LOCATION_DETECTIONS * 2), [], EVENT_ORDER
    )
    assert collect_multiset(flagged_df, "is_unique") == {(True,): 14}


@pytest.mark.parametrize(
    "hot_id, time", [("-7", "id % 1000"), ("-7", "0"), ("NULL", "id")]
)
def test_hot_key_is_flagged_correctly_and_spread_across_partitions(spark, hot_id, time):
    df = spark.range(0, 150_000, numPartitions=24).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS key", f"{time} AS time"
    )
    flagged_df = flag_first(df, ["key"], ["time"])
    hot_key_df = flagged_df.filter(f"key <=> {hot_id}")
    assert collect_multiset(flagged_df.groupBy("is_unique").count()) == {
        (True, 100_001): 1,
        (False, 49_999): 1,
    }
    assert collect_multiset(hot_key_df.filter("is_unique"), "time") == {(0,): 1}
    assert df.filter(hot_key_test(df, ["key"])).count() == 50_000

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        duplicates_df = flagged_df.withColumn("task", spark_partition_id()).filter(
            ~col("is_unique")
        )
        assert (
            duplicates_df.groupBy("task").count().agg(F.max("count")).first()[0]
            < 20_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_conflict_report_counts_null_as_distinct_value(spark):
    rows = [(1, 1, 1, None, 0)] * 2 + [
        (1, 1, 2, "a", 0),
        (1, None, 2, "A", 0),
        (1, 1, 3, "a", 0),
    ]
    assert set(
        collect_multiset(
            build_conflict_report(create_df(spark, "detections", rows), [DETECTION])
        )
    ) == {
        (1, 2, 1, 1, ""),
        (2, 2, 1, 2, f"{CAMERA},{ITEM}"),
    }


def test_conflict_report_handles_hot_key(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 3 THEN 1 ELSE id END AS key",
        "id % 2 AS value",
    )
    assert set(collect_multiset(build_conflict_report(df, ["key"]))) == {
        (None, 30_000, 29_999, 2, "value"),
        (1, 2, 1, 2, "value"),
    }


def test_range_partitioned_ranking_matches_single_window(spark, monkeypatch):
    counts_df = spark.range(6_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 5 > 0 THEN id % 40 END AS place",
        "IF(id < 2, NULL, concat('label \"', id)) AS label",
        "IF(id % 7 = 0, id % 11, 1) AS n_detections",
    )
    single_window_result = collect_multiset(
        rank_all_items(counts_df, ["place"], "label")
    )
    monkeypatch.setattr(ranking_module, "ONE_TASK_BYTES", 0)
    assert (
        collect_multiset(rank_all_items(counts_df, ["place"], "label"))
        == single_window_result
    )
