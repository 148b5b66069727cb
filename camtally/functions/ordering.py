"""Column expressions for building sort keys and searching sorted arrays."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, isnull, lit, struct, try_element_at, when

_MAX_LINEAR_SEARCH_BOUNDS = 16


def nulls_last_key(
    order_columns: Sequence[str], payload_columns: Sequence[str] = ()
) -> Column:
    """Build an ascending, nulls-last struct sort key with `payload_columns` appended."""
    fields = []
    for position, name in enumerate(order_columns):
        fields += [isnull(name).alias(f"_null_{position}"), name]
    return struct(*fields, *payload_columns)


def search_sorted(bounds: Column, num_bounds: int, key: Column) -> Column:
    """Count the elements of the ascending `bounds` array that are <= `key`, or 0 for a null key.

    Small arrays use a linear search, which benefits from Spark's code generation. Larger arrays
    use a binary search.
    """
    if num_bounds <= _MAX_LINEAR_SEARCH_BOUNDS:
        return sum(
            (when(bounds[i] <= key, 1).otherwise(0) for i in range(num_bounds)), lit(0)
        )

    def advance(index: Column, step: Column) -> Column:
        next_index = index + step
        return when(try_element_at(bounds, next_index) <= key, next_index).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(num_bounds.bit_length()))]
    return aggregate(lit(steps), lit(0), advance)
