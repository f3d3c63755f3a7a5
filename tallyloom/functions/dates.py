"""Parsing of dates with spelled-out month names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names in calendar order.
MONTHS = "january february march april may june july august september october november december".split()
_DAY_MONTH_YEAR = r"\A([0-9]{1,2}) ([A-Za-z]+) ([0-9]{4})\z"


def parse_day_month_year(text: Column, first_year: int = 1900) -> Column:
    """Parse a date such as '07 March 2021', ignoring case; return null if it is invalid or before ``first_year``.

    Input is not trimmed and must be ASCII. The result is independent of the session's parser policy and locale.
    """
    day, month_name, year = (
        F.regexp_extract(text, _DAY_MONTH_YEAR, group) for group in (1, 2, 3)
    )
    month = F.array_position(
        F.lit(MONTHS), F.translate(month_name, ascii_uppercase, ascii_lowercase)
    )
    return F.when(
        year.try_cast("int") >= first_year,
        F.concat_ws("-", year, month, day).try_cast("date"),
    )
