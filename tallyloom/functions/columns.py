"""Helpers for naming and combining columns."""

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or slashes."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column named exactly ``name``, such as a CSV header containing a dot."""
    return F.col(quote_identifier(name))


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build an array literal of any length, avoiding the per-element JVM call that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Spark pushes a filter through a projection by inlining the expression at every reference.
    It cannot push one through a generator, so the values are exploded from a single-element array.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))
