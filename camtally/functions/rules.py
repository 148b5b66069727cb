"""Combine row-level validation rules. Each maps a name to a condition that is true on failure."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule the row fails, or null if none fail."""
    return coalesce(*(when(condition, name) for name, condition in rules.items()))


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all failed rules, or an empty string if none fail."""
    return concat_ws(",", *(when(condition, name) for name, condition in rules.items()))
