"""Parsing for dates in mixed formats."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lpad, substring_index, trim, when

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SLASH_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2}|[0-9]{4})\z"

# Two-digit years at or above the pivot map to the 1900s, as in POSIX.
CENTURY_PIVOT = "69"


def parse_date(text: Column, day_first: bool = True) -> Column:
    """Parse dates formatted like ``2011-04-03``, ``3/4/2011`` or ``03/04/11``; return null for anything else.

    Slash-separated dates use the preferred day/month order and fall back to the other, so ``12/25/2010``
    is December 25 regardless of ``day_first``. The format is detected per value, independently of other rows.
    """
    text = trim(text)
    first = substring_index(text, "/", 1)
    second = substring_index(substring_index(text, "/", 2), "/", -1)
    day, month = (first, second) if day_first else (second, first)

    year_digits = substring_index(text, "/", -1)
    year = lpad(
        year_digits, 4, when(year_digits >= CENTURY_PIVOT, "19").otherwise("20")
    )
    # Swapping day and month can only fix an invalid date when the month is greater than 12.
    needs_swap = month.try_cast("int") > 12
    reordered = when(needs_swap, concat_ws("-", year, day, month)).otherwise(
        concat_ws("-", year, month, day)
    )
    # Reject year 0, which Spark accepts but the Gregorian calendar does not have.
    iso_date = (
        when(text.contains("0000"), None)
        .when(text.rlike(SLASH_DATE_PATTERN), reordered)
        .when(text.rlike(ISO_DATE_PATTERN), text)
    )
    return iso_date.try_cast("date")
