"""String expressions for matching, splitting and recoding values. Input is not trimmed unless documented."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _matches_ignoring_case(text: Column, pattern: str) -> Column:
    # Unlike ``ilike``, this avoids allocating a lowercase copy of each value.
    return text.rlike(f"(?iu){pattern}")


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether ``text`` contains the literal ``substring``, ignoring case."""
    return _matches_ignoring_case(text, re.escape(substring))


def starts_with_ignoring_case(text: Column, prefix: str) -> Column:
    """Check whether ``text`` starts with the literal ``prefix``, ignoring case."""
    return _matches_ignoring_case(text, rf"\A{re.escape(prefix)}")


def equals_normalized(text: Column, value: str) -> Column:
    """Compare for equality ignoring case and trailing spaces, as many database collations do."""
    return _matches_ignoring_case(text, rf"\A{re.escape(value.rstrip(' '))} *+\z")


def recode(text: Column, replacements: Mapping[str, str]) -> Column:
    """Map values through ``replacements`` using :func:`equals_normalized`; unmatched values and nulls pass through."""
    return F.coalesce(
        *[
            F.when(equals_normalized(text, old), new)
            for old, new in replacements.items()
        ],
        text,
    )


def text_length(text: Column) -> Column:
    """Return the length in code points, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def _empty_to_null(text: Column) -> Column:
    return F.when(text != "", text)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces; return null if the result is empty."""
    return _empty_to_null(F.trim(text))


def nth_token(text: Column, separator: str, n: int) -> Column:
    """Split ``text`` on ``separator`` and return the ``n``-th token (1-based), or null if there are fewer."""
    return F.get(F.split(text, re.escape(separator), n + 1), n - 1)


def last_token(text: Column, separator: str) -> Column:
    """Return the text after the last separator, or the whole text if there is none."""
    return F.substring_index(text, separator, -1)


def split_at_first(text: Column, separator: str) -> list[Column]:
    """Return the text before and after the first separator, or the whole text and null if there is none."""
    position = F.instr(text, separator)
    return [
        F.substring_index(text, separator, 1),
        F.when(position > 0, F.substr(text, position + len(separator))),
    ]


def parse_qualified_name(
    text: Column, separators: str, count: int, max_parts: int
) -> list[Column]:
    """Return the last ``count`` parts of a qualified name, left to right.

    Each character of ``separators`` is a delimiter. Empty and missing parts are null. Text with more
    than ``max_parts`` parts is malformed and yields null for every part.
    """
    separator, *alt_separators = separators
    for alt_separator in alt_separators:
        text = F.replace(text, F.lit(alt_separator), F.lit(separator))
    well_formed = F.substring_index(text, separator, max_parts) == text
    # Left-pad with separators so that missing parts become empty strings.
    padded = F.when(well_formed, F.concat(F.lit(separator * count), text))
    parts = [
        F.substring_index(F.substring_index(padded, separator, index), separator, 1)
        for index in range(-count, 0)
    ]
    return [_empty_to_null(part) for part in parts]


def split_from_right(text: Column, separator: str, count: int) -> list[Column]:
    """Split ``text`` on its last ``count - 1`` separators and return the parts, left to right.

    The first part keeps any remaining separators. If there are too few, the leading parts are null.
    """
    parts = F.split(text, re.escape(separator))
    num_leading = F.size(parts) - (count - 1)
    return [
        F.when(
            num_leading > 0, F.array_join(F.slice(parts, 1, num_leading), separator)
        ),
        *[F.try_element_at(parts, F.lit(index)) for index in range(1 - count, 0)],
    ]
