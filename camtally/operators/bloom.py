"""A blocked Bloom filter stored as a DataFrame, so it does not need to fit on a single machine.

An id hashes to one block of four 64-bit words and sets two bits in each word (Putze, Sanders and
Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007). The filter is built by
aggregating by block and probed by joining on block. At 16 ids per block, the false positive rate is
about 1 in 700.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, isnotnull, lit, pmod, xxhash64

from camtally.functions.rules import all_of

IDS_PER_BLOCK = 16
_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")


def required_blocks(n_ids: int) -> int:
    return n_ids // IDS_PER_BLOCK + 1


def build_filter(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    """Build a Bloom filter over the non-null values of `key`, with one row per non-empty block."""
    hashed_df = _add_hash_columns(df.filter(isnotnull(key)), key, n_blocks)
    return hashed_df.groupBy("block").agg(
        *(
            bit_or(_word_mask(index)).alias(word)
            for index, word in enumerate(_WORD_COLUMNS)
        )
    )


def probe_filter(
    df: DataFrame, filter_df: DataFrame, key: str, n_blocks: int, flag_column: str
) -> DataFrame:
    """Add `flag_column`, which is false only if the key is definitely not in the filter.

    `df` must be unique by `key`.
    """
    might_contain = all_of(
        col(word).bitwiseAND(_word_mask(index)).eqNullSafe(_word_mask(index))
        for index, word in enumerate(_WORD_COLUMNS)
    )
    joined_df = _add_hash_columns(df, key, n_blocks).join(filter_df, "block", "left")
    return joined_df.select(*df.columns, might_contain.alias(flag_column))


def _add_hash_columns(df: DataFrame, key: str, n_blocks: int) -> DataFrame:
    return df.withColumns(
        {"block": pmod(xxhash64(key), lit(n_blocks)), "_bits": xxhash64(key, lit(1))}
    )


def _word_mask(word_index: int) -> Column:
    """Return a word's two-bit mask. Each bit position comes from a separate 6-bit hash slice."""
    first_bit, second_bit = (
        f"1L << CAST((_bits >> {12 * word_index + offset}) & 63 AS INT)"
        for offset in (0, 6)
    )
    return expr(f"({first_bit}) | ({second_bit})")
