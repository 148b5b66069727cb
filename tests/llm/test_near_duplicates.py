import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from camtally.llm import linking, lsh_forest, near_duplicates, parities, prefix_join
from camtally.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from camtally.operators import hot_keys, joins
from camtally.session import configured
from camtally.sources.workspace import materialize
from tests.compare import collect_multiset
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    brute_force_components,
    prose,
    split,
    table,
    words,
)


def brute_force_near_duplicates(documents):
    shingle_sets = []
    for doc_id, text in documents:
        tokens = split(text, fold_case=True)
        starts = range(max(len(tokens) - 4, min(len(tokens), 1)))
        shingle_sets.append(
            (doc_id, {tuple(tokens[start : start + 5]) for start in starts})
        )
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingle_sets, 2)
        if None not in (a, b) and (n_shared := len(shingles_a & shingles_b))
        if 100 * n_shared >= 75 * (len(shingles_a) + len(shingles_b) - n_shared)
    ]
    components = brute_force_components([doc_id for doc_id, _ in shingle_sets], edges)
    return Counter(
        (n, len(shingles), components[n], components[n] == n)
        for n, shingles in shingle_sets
    )


def replace_random_words(original: list[str], seed: int, n_edits: int) -> str:
    positions = set(random.Random(seed).sample(range(len(original)), n_edits))
    return " ".join(
        f"new{seed}" if i in positions else word for i, word in enumerate(original)
    )


def test_edge_cases_chains_and_threshold_pairs_match_brute_force(spark):
    base_words = words(0, 400)
    long_doc_words = words(1, 100_000)
    documents = [(n, " ".join(base_words[12 * n : 12 * n + 104])) for n in range(20)]
    for n in range(100, 140, 2):
        documents += [(n, prose(n, 104)), (n + 1, prose(n, 79 if n % 4 else 78))]
    documents += [
        (200, " ".join(long_doc_words)),
        (201, replace_random_words(long_doc_words, 1, 900)),
        (202, replace_random_words(long_doc_words, 2, 9_000)),
    ]
    documents += [
        (300, "One Two"),
        (301, "one\ttwo\n"),
        (302, "É"),
        (303, "é"),
        (None, "one two"),
    ]
    documents += [
        *EDGE_CASE_ROWS,
        (400, prose(400, 50)),
        (401, prose(400, 50)),
        (401, "least"),
    ]
    assert collect_multiset(
        cluster_near_duplicates(table(spark, documents))
    ) == brute_force_near_duplicates(documents)


def test_large_clusters_split_across_tasks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "LINKS_PER_TASK", 500)
    monkeypatch.setattr(linking, "BROADCAST_IDS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 0)
    dense_base = words(1, 200)
    sparse_base = words(2, 200)
    passage = prose(3, 80)
    texts = [replace_random_words(dense_base, n, 2) for n in range(200)] + [
        prose(4, 30)
    ] * 200
    # These variants are near-duplicates of the original, but mostly not of each other.
    texts += [
        " ".join(sparse_base),
        *(replace_random_words(sparse_base, n, 5) for n in range(150)),
    ]
    texts += [f"{passage} {prose(n + 9, 5 + n % 60)}" for n in range(150)]
    random.Random(0).shuffle(texts)
    documents = list(enumerate(texts))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_multiset(
            cluster_near_duplicates(table(spark, documents))
        ) == brute_force_near_duplicates(documents)


def test_templated_documents_cluster_through_single_outlier(spark):
    def fill_template(doc_id: int, n_unique: int) -> str:
        return " ".join([prose(1, 104), *(f"own{doc_id}x{i}" for i in range(n_unique))])

    # Every document is a near-duplicate of the one with 13 unique words. No other pair matches.
    documents = [
        (n, fill_template(n, 13 if n == 700 else 18 + n % 3)) for n in range(2_000)
    ]
    clusters_df = cluster_near_duplicates(table(spark, documents))
    assert clusters_df.filter("kept").count() == 1
    assert collect_multiset(clusters_df) == brute_force_near_duplicates(documents)


def test_hubs_connect_sparse_cluster_across_pages_and_tasks_without_prefix_join(
    spark, monkeypatch
):
    monkeypatch.setattr(lsh_forest, "_PAGE_ROWS", 40)
    empty_df = spark.createDataFrame([], linking.EDGE_SCHEMA)
    monkeypatch.setattr(near_duplicates, "possible_pairs", lambda *_: empty_df)
    dataframe_cls = type(empty_df)
    repartition_by_range = dataframe_cls.repartitionByRange
    monkeypatch.setattr(
        dataframe_cls,
        "repartitionByRange",
        lambda df, *cols: repartition_by_range(df, 200, *cols),
    )
    base_words = words(2, 200)

    def make_variant(seed: int) -> str:
        """Replace five words that share no shingle, so variants do not match each other."""
        positions = random.Random(seed).sample(range(4, 196, 5), 5)
        return " ".join(
            f"new{seed}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    documents = list(enumerate([*map(make_variant, range(600)), " ".join(base_words)]))
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    with configured(spark, small_batch_conf):
        clusters_df = cluster_near_duplicates(table(spark, documents))
    assert clusters_df.filter("kept").count() == 1
    assert collect_multiset(clusters_df) == brute_force_near_duplicates(documents)


def test_small_root_buckets_are_not_split_across_tasks_or_pages(spark, monkeypatch):
    monkeypatch.setattr(lsh_forest, "_PAGE_ROWS", 4)
    constant_columns = "X'0000' AS path", "9L AS n_shingles", "X'00' AS parities"
    leaves_df = spark.range(96).selectExpr(
        "id % 3 AS root", "id AS doc_id", "id AS group", *constant_columns
    )
    forest = lsh_forest.LshForest()
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with configured(spark, small_batch_conf):
        actual = collect_multiset(
            forest.pairs_across_groups(leaves_df, forest.crowds(leaves_df), 0.75)
        )
    assert actual == Counter(
        (b, a) for a, b in combinations(range(96), 2) if a % 3 == b % 3
    )


@pytest.mark.parametrize("most_common", [3, 1_000])
def test_prefix_join_has_no_false_negatives_for_any_shingle_order(
    spark, monkeypatch, most_common
):
    monkeypatch.setattr(prefix_join, "_TILE_SIDE", 16)
    monkeypatch.setattr(prefix_join, "_MOST_COMMON", most_common)
    rng = random.Random(0)
    config = near_duplicates.SimilarityConfig(shingle_words=1)
    shingle_sets = [
        set(rng.sample("abcdefghijklmnop", rng.randint(1, 16))) for _ in range(300)
    ]
    texts_df = table(spark, list(enumerate(map(" ".join, shingle_sets)))).select(
        "doc_id", "text"
    )
    signatures_df = near_duplicates._signed(
        texts_df, config, lsh_forest.LshForest()
    ).selectExpr("doc_id", "n_shingles", "parities", "greatest(doc_id, 99) AS group")
    expected = {
        (high, low)
        for low, high in combinations(range(300), 2)
        if high > 99
        and 4 * len(shingle_sets[low] & shingle_sets[high])
        >= 3 * len(shingle_sets[low] | shingle_sets[high])
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        candidates = collect_multiset(
            prefix_join.possible_pairs(
                texts_df, signatures_df, config.sets, 75, materialize
            )
        )
    assert (
        expected
        and expected <= set(candidates)
        and all(high > 99 for high, _ in candidates)
    )


@pytest.mark.parametrize("original", [0, 2_999])
def test_pairs_with_skewed_join_key_are_spread_across_partitions(
    spark, monkeypatch, original
):
    monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 0)
    ids_df = spark.range(3_000)
    texts_df = ids_df.selectExpr("id AS doc_id", "string(id) AS text")
    pair_columns = f"greatest(id, {original}) AS high", f"least(id, {original}) AS low"
    pairs_df = ids_df.filter(ids_df.id != original).selectExpr(*pair_columns)
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(spark, shuffle_join_conf):
        joined_df = near_duplicates._join_pair_texts(pairs_df, texts_df)
        rows = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter((row.high, row.low) for row in rows) == collect_multiset(pairs_df)
    assert all(
        (row.text, row.other_text) == (str(row.high), str(row.low)) for row in rows
    )
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 3


def passes_parity_filter(n_shared: int, n_unique: int, seed: int) -> bool:
    hashes = np.random.default_rng(seed).integers(
        0, 1 << 64, n_shared + 2 * n_unique, np.uint64
    )
    shingle_sets = [hashes[: n_shared + n_unique], hashes[n_unique:]]
    bitmaps = (
        np.frombuffer(row, np.uint8)[None]
        for row in parities.compute_parities(shingle_sets).to_pylist()
    )
    return parities.may_reach_threshold(
        0.75, *bitmaps, np.array([sum(map(len, shingle_sets))])
    ).item()


@pytest.mark.parametrize("n_own", [1, 2, 17, 400, 20_000])
def test_parity_filter_keeps_pairs_at_threshold(n_own):
    assert all(passes_parity_filter(6 * n_own, n_own, seed) for seed in range(50))


def test_parity_filter_rejects_pairs_slightly_below_threshold():
    assert not any(passes_parity_filter(68, 16, seed) for seed in range(50))


def test_region_depth_adapts_to_bucket_size():
    roots = np.array([1, 1, 1, 2, 2, 2, 2, 2, 2, 2])
    paths = np.array(
        [[0x00], [0x70], [0xF0], *[[0x11]] * 2, *[[0x12]] * 2, [0x20], [0x2F], [0x30]]
    )
    page = lsh_forest._Page(roots, paths.astype(np.uint8), roots, roots, 0.75)
    assert page.regions(3).tolist() == [1, 1, 1, 2, 2, 3, 3, 4, 4, 5]


def test_deduplication_keeps_one_row_per_cluster_and_id(spark):
    documents = [(2, prose(0, 99)), (1, prose(0, 100)), (3, "b"), (3, "a"), (3, "a")]
    documents += [(None, "c"), (None, "c"), (4, None), (5, None)]
    deduplicated = collect_multiset(
        drop_near_duplicates(table(spark, documents)), "doc_id", "text", "kept"
    )
    assert deduplicated == Counter(
        (*row, "extra") for row in [documents[1], *documents[4:]]
    )
