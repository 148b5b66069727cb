import random
from collections import Counter
from itertools import combinations, product

import pytest
import regex

from camtally.llm import decontamination
from camtally.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    flag_contaminated,
)
from tests.compare import collect_multiset, get_query_plan
from tests.llm.made_up import EDGE_CASE_ROWS, prose, table, words

ITEM_SCHEMA = "item_id long, text string"


def brute_force_contamination(documents, items):
    """Find overlaps by comparing all 13-word windows of each document and benchmark item."""
    overlaps = Counter()
    for doc_id, text in documents:
        for item_id, item_text in items:
            doc_words, item_words = (
                regex.findall(r"[\p{L}\p{N}]+", t.lower()) for t in (text, item_text)
            )
            matches = [
                (start, distance)
                for start in range(len(doc_words) - 12)
                for item_start in range(len(item_words) - 12)
                for distance in [
                    sum(
                        map(
                            str.__ne__,
                            doc_words[start : start + 13],
                            item_words[item_start:],
                        )
                    )
                ]
                if distance <= 2
            ]
            if matches:
                starts, distances = zip(*matches)
                overlaps[
                    doc_id, item_id, min(starts), max(starts) + 12, min(distances)
                ] += 1
    return overlaps


def get_contaminated_ids(spark, documents, items):
    rows = flag_contaminated(
        table(spark, documents), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in documents)
    return {row.doc_id for row in rows if row.contaminated}


@pytest.mark.parametrize("block_bytes", [1 << 20, 130])
def test_overlaps_match_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(0)
    documents = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(70)))) for n in range(60)
    ]
    items = [(n, ", ".join(rng.choices("ABC", k=13 + 2 * n))) for n in range(4)]
    input_dfs = table(spark, documents), table(spark, items, ITEM_SCHEMA)
    expected = brute_force_contamination(documents, items)
    assert (
        expected
        and collect_multiset(
            find_benchmark_overlaps(*input_dfs, block_bytes=block_bytes)
        )
        == expected
    )


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    item_words = words(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    documents = [
        (
            n,
            " ".join(
                "other" if i in positions else word for i, word in enumerate(item_words)
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    assert get_contaminated_ids(spark, documents, [(1, " ".join(item_words))]) == set(
        range(78)
    )


def test_allowed_substitutions_scale_with_item_length(spark):
    rng = random.Random(1)
    documents = [rng.choices("ab", k=n % 40) for n in range(200)]
    items = [rng.choices("ab", k=n) for n in range(1, 16)]
    expected = Counter()
    for (doc_id, doc_words), (item_id, item_words) in product(
        enumerate(documents), enumerate(items)
    ):
        width = min(len(item_words), 13)
        matches = [
            (start, distance)
            for start in range(len(doc_words) - width + 1)
            for item_start in range(len(item_words) - width + 1)
            for distance in [
                sum(
                    map(
                        str.__ne__,
                        doc_words[start : start + width],
                        item_words[item_start:],
                    )
                )
            ]
            if distance <= (width >= 7) + (width == 13)
        ]
        if matches:
            starts, distances = zip(*matches)
            expected[
                doc_id, item_id, min(starts), max(starts) + width - 1, min(distances)
            ] += 1
    doc_rows, item_rows = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (documents, items)
    )
    actual = collect_multiset(
        find_benchmark_overlaps(
            table(spark, doc_rows), table(spark, item_rows, ITEM_SCHEMA)
        )
    )
    assert {row[1] for row in expected} == set(range(15))
    assert actual.total() == expected.total() and actual == expected


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="No mask finds"):
        SpacedSeeds(masks=("111111",))


def test_handles_edge_cases_short_items_and_match_at_end_of_long_text(spark):
    item = prose(1, 20)
    short_item = prose(2, 9)
    tiny_item = prose(3, 4)
    items = [
        (1, item),
        (1, item),
        (None, short_item),
        (3, tiny_item),
        (4, None),
        (5, ""),
    ]
    documents = [
        *EDGE_CASE_ROWS,
        (1, f"{prose(4, 100_000)}\n{item.upper().replace(' ', '; ')}"),
        (2, f"before {short_item} after"),
        (3, f"{short_item}x and so on"),
        (4, f"{prose(5, 20)} {tiny_item} {prose(6, 20)}"),
        (5, f"x{short_item}x and so on"),
        (6, f"{prose(5, 20)} {tiny_item}x {prose(6, 20)}"),
    ]
    assert get_contaminated_ids(spark, documents, items) == {1, 2, 3, 4}
    assert get_contaminated_ids(spark, [(None, item), (7, "clean")], items) == {None}
    assert get_contaminated_ids(spark, documents, []) == set()


def test_plan_has_no_python_udfs_or_seed_shuffle(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "materialize", lambda df: df)
    plan = get_query_plan(
        find_benchmark_overlaps(
            table(spark, EDGE_CASE_ROWS), table(spark, [(1, "a")], ITEM_SCHEMA)
        )
    )
    assert "BroadcastHashJoin" in plan
    assert not regex.search(r"Python|Pandas|Arrow|hashpartitioning\(seed", plan)
