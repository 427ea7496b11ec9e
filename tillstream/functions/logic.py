"""Multi-column predicates and let bindings for column expressions."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, transform, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def differing_fields(
    left: Column, right: Column, field_names: Sequence[str]
) -> list[Column]:
    """Compare two structs null-safely, returning each field's name if it differs, else null."""
    return [when(~left[name].eqNullSafe(right[name]), name) for name in field_names]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once however often `body` references it."""
    return transform(array(value), body)[0]
