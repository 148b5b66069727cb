import math
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import count_distinct

from camtally.config import DEFAULT_RANKING, JobConfig
from camtally.model import DETECTION, DETECTION_FIELDS, ITEM, LOCATION
from camtally.operators.ranking import top_items
from camtally.operators.skew import SkewPolicy, count_with_salting, profile_skew
from camtally.plans.common import deduplicate_detections
from camtally.plans.skew import split_and_salt_skewed
from camtally.plans.top_items_job import run_top_items
from camtally.queries import skew, skew_sql
from camtally.sources.dataset import DataFolder
from tests.compare import collect_multiset, fetch_sql_rows


def is_about_a_tenth(count: int, total: int) -> bool:
    return abs(count - total / 10) <= 2 * math.sqrt(total) + 3


@pytest.mark.parametrize(
    "sizes, median, skewed",
    [
        ([5], 5, []),
        ([1, 1_000], 1_000, []),
        ([1, 1, 3], 1, []),
        ([1, 1, 4], 1, [2]),
        ([1, 2, 3, 10], 3, [3]),
    ],
)
def test_key_is_skewed_only_when_count_exceeds_multiple_of_upper_median(
    spark, sizes, median, skewed
):
    rows = [(key,) for key, size in enumerate(sizes) for _ in range(size)]
    profile = profile_skew(
        spark.createDataFrame(rows, "key int"), ["key"], 3.0
    ).collect()
    assert {row.median_count for row in profile} == {median}
    assert [row.key for row in profile if row.is_skewed] == skewed


@pytest.mark.parametrize("dedup, top_x", [([DETECTION], 10), ([], 3)])
@pytest.mark.parametrize(
    "policy",
    [
        SkewPolicy(1.0, 1.0, 1),
        SkewPolicy(1.0, 0.01, 2),
        SkewPolicy(),
        SkewPolicy(threshold=1e9),
    ],
)
def test_salting_does_not_change_output(
    spark, awkward_dir, folder, dedup, top_x, policy
):
    data = DataFolder(spark, awkward_dir)
    inputs = {"detection_data": "detections", "location_data": "locations"}
    output_schema = {
        LOCATION: "LongType",
        "item_rank": "IntegerType",
        ITEM: "StringType",
    }
    processing = {"groupby_columns": [LOCATION], "rank_column": ITEM, "top_x": top_x}
    config = JobConfig.from_mapping(
        {
            "inputs": {
                name: {"file_path": data.path(table)} for name, table in inputs.items()
            },
            "output": {"output_path": f"{folder}/top"},
            "processing": {**processing, "dedup_columns": dedup},
            "schemas": {"output": {**output_schema, "n_detections": "LongType"}},
        }
    )
    written_df = run_top_items(spark, replace(config, skew=policy))
    unsalted_df = top_items(data.detections(), config.ranking).dropna()
    assert collect_multiset(written_df) == collect_multiset(
        unsalted_df, *written_df.columns
    )


def test_only_skewed_groups_are_salted(spark, sample_dir):
    detections_df = DataFolder(spark, sample_dir).detections()
    counts_df = count_with_salting(detections_df, DEFAULT_RANKING, SkewPolicy())
    bucket_counts_df = counts_df.groupBy("is_skewed").agg(count_distinct("bucket_no"))
    assert set(collect_multiset(bucket_counts_df)) == {(True, 10), (False, 1)}


@pytest.mark.parametrize(
    "bad", [{"sample_fraction": 0}, {"threshold": 0}, {"salt_factor": 0}]
)
def test_invalid_skew_policies_are_rejected(bad):
    with pytest.raises(ValueError):
        SkewPolicy(**bad)


def test_sample_is_unbiased_ten_percent_of_input(spark, data_dir):
    all_rows = collect_multiset(DataFolder(spark, data_dir).detections())
    sampled_rows = collect_multiset(skew.detection_sample(spark, data_dir))
    assert sampled_rows <= all_rows
    assert is_about_a_tenth(sampled_rows.total(), all_rows.total())
    for column_index in (0, 3):
        sampled_counts = Counter(row[column_index] for row in sampled_rows.elements())
        total_counts = Counter(row[column_index] for row in all_rows.elements())
        assert all(
            is_about_a_tenth(sampled_counts[value], n)
            for value, n in total_counts.items()
        )


def test_sampled_skew_profile_is_consistent_with_sampled_counts(spark, data_dir):
    exact_counts = {
        row[0]: row[1] for row in fetch_sql_rows(skew_sql.SKEW_PROFILE, data_dir)
    }
    rows = skew.skewed_locations_sampled(spark, data_dir).collect()
    sampled_counts = Counter({row[0]: row.sampled_count for row in rows})
    assert len(sampled_counts) == len(rows) and sampled_counts <= Counter(exact_counts)
    assert all(
        is_about_a_tenth(sampled_counts[location], n)
        for location, n in exact_counts.items()
    )
    for row in rows:
        assert row.median_count == sorted(sampled_counts.values())[len(rows) // 2]
        assert row.is_skewed == (row.sampled_count > 3 * row.median_count)


def test_skewed_locations_are_distributed_evenly_across_salt_buckets(spark, data_dir):
    rows = skew.skew_split_and_spread(spark, data_dir).collect()
    profile = fetch_sql_rows(skew_sql.SKEW_PROFILE, data_dir)
    assert {(row[0], row.location_rows, row.is_skewed) for row in rows} == {
        (location, n, is_skewed) for location, n, _, _, is_skewed in profile
    }
    for location, n, _, _, is_skewed in profile:
        bucket_sizes = Counter(
            {row.bucket_no: row.n_rows for row in rows if row[0] == location}
        )
        assert (
            sum(bucket_sizes[bucket] for bucket in range(10 if is_skewed else 1)) == n
        )
        assert not is_skewed or all(
            is_about_a_tenth(bucket_sizes[bucket], n) for bucket in range(10)
        )


def test_skew_split_writes_each_deduplicated_row_to_exactly_one_dataset(
    spark, awkward_dir, folder
):
    detections_df = DataFolder(spark, awkward_dir).detections()
    split_and_salt_skewed(detections_df, folder)
    skewed_rows, non_skewed_rows = (
        collect_multiset(spark.read.parquet(f"{folder}/{name}"), *DETECTION_FIELDS)
        for name in ("skewed", "ordinary")
    )
    assert skewed_rows + non_skewed_rows == collect_multiset(
        deduplicate_detections(detections_df)
    )
