import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from camtally.llm import linking
from camtally.llm.parcels import compress_array, plan_buckets, decompress_array
from camtally.llm.sampling import sample_stratified
from camtally.llm.tasks import slice_batches, select_texts
from camtally.llm.words import LOWER_CASE, Words
from tests.compare import collect_multiset, get_query_plan
from tests.llm.made_up import prose, split, table

TEXTS = st.lists(
    st.none() | st.text("aB é\t\n\x00\x1c") | st.text("ab", min_size=7, max_size=20)
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_and_hashed_as_bytes(texts):
    actual = Words.of(
        pa.array(["cut off", *texts], pa.string())[1:], LOWER_CASE
    ).single_spaced()
    expected = [word for text in texts for word in split(text, fold_case=True)]
    assert actual.counts.tolist() == [len(split(text)) for text in texts]
    assert actual.phrases(np.arange(len(expected)), 1).to_pylist() == [
        w + b" " for w in expected
    ]
    hashes = actual.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS, st.integers(1, 40))
@settings(deadline=None, database=None)
def test_slices_preserve_rows_and_exceed_limit_by_at_most_one_row(texts, limit):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    chunks = [
        chunk["text"].to_pylist() for chunk in slice_batches([batch], max_bytes=limit)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[1:]) <= limit
        for chunk in chunks
    )


@pytest.mark.parametrize("size", [0, 1, 1000])
def test_array_compression_round_trips(size):
    values = np.arange(-size, size, 2)
    assert np.array_equal(decompress_array(compress_array(values), np.int64), values)


def test_sample_respects_budget_and_keeps_rare_strata_regardless_of_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "id AS doc_id", "id < 10 AS rare", "id % 7 + 1 AS size"
    )
    first_sample, second_sample = (
        collect_multiset(
            sample_stratified(df.repartition(n), ["rare"], col("size"), 4_000)
        )
        for n in (1, 5)
    )
    assert first_sample == second_sample
    assert sum(rare for _, rare, _ in first_sample) == 10
    assert 1_800 < sum(size for _, rare, size in first_sample if not rare) <= 2_000


def test_plan_buckets_detects_hot_key_and_estimates_its_load(spark):
    texts_df = select_texts(
        table(spark, [(n, prose(n, 40) + " hot" * 20) for n in range(50)])
    )
    n_buckets, hot_keys, loads = plan_buckets(
        texts_df, 1_000, lambda batch: Words.of(batch).hashes()
    )
    assert hot_keys[loads.argmax()] == Words.of(pa.array(["hot"])).hashes()[0]
    assert loads.max() == pytest.approx(n_buckets / 3)


def test_chain_split_across_tasks_forms_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 12)
    nodes = np.random.default_rng(0).permutation(30).tolist()
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (51, 50)], linking.EDGE_SCHEMA
    )
    assert set(collect_multiset(linking.find_connected_components(edges_df))) == {
        (51, 50),
        *((n, 0) for n in range(1, 30)),
    }


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_filter_by_ids_respects_broadcast_threshold(spark, monkeypatch, limit, join):
    monkeypatch.setattr(linking, "BROADCAST_IDS", limit)
    ids_df = spark.createDataFrame([(1,), (None,)], "doc_id long")
    unmatched_df = linking.filter_by_ids(
        table(spark, [(1, "a"), (2, "b"), (None, "c")]), ids_df, "left_anti"
    )
    assert join in get_query_plan(unmatched_df) and collect_multiset(
        unmatched_df, "doc_id", "text"
    ) == {(2, "b"): 1}
