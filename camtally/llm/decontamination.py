"""Finding the documents that overlap a benchmark, even where some words were replaced.

A spaced seed hashes the words that a fixed mask selects and ignores the others (Ma, Tromp and Li,
2002). Seeds of the corpus are joined with those of the benchmark, and the windows around each hit
are compared word by word. The masks are lossless: wherever the allowed substitutions fall in a
window, some mask fits between them, so no overlap is missed.

Only built-in functions are used. Splitting, hashing, joining and verifying run in one generated
stage over the scan, and nothing but verified overlaps is shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    get,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from camtally.llm.linking import filter_by_ids
from camtally.operators.joins import look_up
from camtally.sources.workspace import materialize

# Benchmark text that is indexed and broadcast at once. The index is about twenty times as large.
BLOCK_BYTES = 8 << 20

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is `window` aligned words of which at most `substitutions` differ."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self):
        if len({len(mask) for mask in self.masks}) != 1 or set(
            "".join(self.masks)
        ) - set("01"):
            raise ValueError("Masks must be strings of 0 and 1, all of one length")
        placements = [
            {shift + place for place in places}
            for places in self.selected
            for shift in range(self.window - self.span + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(changed) for placement in placements):
                raise ValueError(
                    f"No mask finds a window whose words {changed} were replaced"
                )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    @property
    def selected(self) -> list[list[int]]:
        return [
            [place for place, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    def narrowed(self, width: int) -> SpacedSeeds:
        """The seeds for an item of `width` words, with the substitutions scaled to its length."""
        if width >= self.window:
            return self
        allowed = self.substitutions * width // self.window
        # Of one more run of words than there are substitutions, one stays whole.
        return SpacedSeeds(width, allowed, ("1" * (width // (allowed + 1)),))


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per `doc_id` and `item_id` that overlap.

    Words are runs of letters and digits, in lower case. `first_word` and `last_word` enclose the
    overlaps in the document, counting from 0, and `substitutions` is the least that one needs.
    An item shorter than a window must occur whole, with proportionally fewer substitutions: by
    default one in 7 to 12 words and none in fewer. So an item of one common word overlaps every
    document that has it. Texts without a word overlap nothing. Null is an id like any other, and
    rows that share an id are searched separately and reported together.

    A benchmark of over `block_bytes` is searched in blocks, with one scan of the corpus for each.
    """
    corpus = documents.select("doc_id", _extract_words().alias("words"))
    found = [
        materialize(_verify_seed_matches(corpus, items, seeds))
        for items in _split_benchmark(
            benchmark.select("item_id", "text").distinct(), block_bytes
        )
    ]
    return reduce(DataFrame.union, found)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """For each row of `documents`: `doc_id`, `contaminated`, `n_items` and `first_item_id`.

    The last is the least item that it overlaps, or null. Rows that share an id share a verdict.
    """
    overlaps = (
        find_benchmark_overlaps(documents, benchmark, seeds)
        .groupBy("doc_id")
        .agg(count("*").alias("n_items"), F.min("item_id").alias("first_item_id"))
    )
    verdicts = look_up(documents.select("doc_id"), overlaps, ["doc_id"], {"n_items": 0})
    contaminated = (col("n_items") > 0).alias("contaminated")
    return verdicts.select("doc_id", contaminated, "n_items", "first_item_id")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The rows whose id overlaps no item, with all their columns."""
    leaking = (
        find_benchmark_overlaps(documents, benchmark, seeds).select("doc_id").distinct()
    )
    return filter_by_ids(documents, materialize(leaking), "left_anti")


def _extract_words() -> Column:
    return regexp_extract_all(lower(col("text").cast("string")), lit(_WORD_PATTERN), 0)


def _split_benchmark(items: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Parts of the benchmark, each measured to hold at most `block_bytes`."""
    size = F.sum(zeroifnull(octet_length("text")) + 1).alias("size")
    n_blocks = 1
    while True:
        block = pmod(xxhash64("item_id"), lit(n_blocks))
        if items.groupBy(block).agg(size).filter(col("size") > block_bytes).isEmpty():
            return (items.filter(block == number) for number in range(n_blocks))
        if (
            not items.groupBy("item_id")
            .agg(size)
            .filter(col("size") > block_bytes)
            .isEmpty()
        ):
            raise ValueError(
                f"A single benchmark item exceeds block_bytes={block_bytes}"
            )
        n_blocks += max(n_blocks // 2, 1)


def _generate_seeds(texts: DataFrame, families: Iterable[SpacedSeeds]) -> DataFrame:
    """A row with a `seed` for every mask at every `place` of the `words` where one of them fits."""
    masks = dict(
        pair for seeds in families for pair in zip(seeds.masks, seeds.selected)
    )
    last = F.size("words") - min(map(len, masks))
    places = when(last >= 0, sequence(lit(0), last))
    hashes = [
        xxhash64(lit(mask), *(get("words", col("place") + step) for step in steps))
        for mask, steps in masks.items()
    ]
    return texts.withColumn("place", explode(places)).withColumn(
        "seed", explode(array(*hashes))
    )


def _verify_seed_matches(
    corpus: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Join the seeds, and compare every window that contains a hit."""
    items = items.select(
        "item_id",
        xxhash64("item_id", "text").alias("item"),
        _extract_words().alias("words"),
    )
    worded = items.withColumnRenamed("words", "item_words")
    width = least(lit(seeds.window), F.size("item_words"))
    # The corpus is seeded only with the masks that some item needs.
    widths = worded.filter(F.size("item_words") > 0).select(width).distinct().collect()
    families = [seeds.narrowed(n_words) for (n_words,) in sorted(widths)] or [seeds]

    def indexed(own: SpacedSeeds) -> DataFrame:
        alike = worded.filter(width == own.window).withColumnRenamed(
            "item_words", "words"
        )
        return _generate_seeds(alike, [own]).select(
            "seed",
            "item",
            col("place").alias("item_place"),
            lit(own.span).alias("span"),
            lit(own.substitutions).alias("allowed"),
        )

    index = reduce(DataFrame.union, map(indexed, families))
    hits = _generate_seeds(corpus, families).join(broadcast(index), "seed")
    hits = hits.join(broadcast(worded), "item")

    start = col("place") - col("lead")
    item_start = col("item_place") - col("lead")
    fits = start.between(0, F.size("words") - width) & item_start.between(
        0, F.size("item_words") - width
    )
    differs = [
        (width > step)
        & (get("words", start + step) != get("item_words", item_start + step))
        for step in range(seeds.window)
    ]
    changed = reduce(operator.add, (word.cast("int") for word in differs))
    return (
        hits.withColumn("lead", explode(sequence(lit(0), width - col("span"))))
        .filter(fits & (changed <= col("allowed")))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(start).alias("first_word"),
            F.max(start + width - 1).alias("last_word"),
            F.min(changed).alias("substitutions"),
        )
    )
