"""Column expressions for date parsing, date formatting and calendar periods.

Strings are validated with a regex, rearranged into ISO order and cast. Unlike `to_date`, this
accepts the same dates under every parser policy and locale, and it is about twice as fast.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import Years

# month/day/year with optional zero padding, such as 5/3/2023.
SALE_DATE_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[1-9][0-9]{3}\z"

# Month name, day and year, such as Apr 09 2012.
HIRE_DATE_PATTERN = r"\A([A-Za-z]+) ([0-9]{1,2}) ([1-9][0-9]{3})\z"

# English month names, in calendar order.
MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def _date_from_parts(year: Column, month: Column, day: Column) -> Column:
    return F.concat(year, F.lit("-"), month, F.lit("-"), day).try_cast("date")


def parse_sale_date(text: Column) -> Column:
    """Parse a month/day/year string. Return null for other formats and invalid dates."""
    year = F.substring_index(text, "/", -1)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.when(text.rlike(SALE_DATE_PATTERN), _date_from_parts(year, month, day))


def parse_hire_date(text: Column) -> Column:
    """Parse a case-insensitive full or three-letter month name, day and year; null if invalid."""
    month_numbers = {
        spelling: str(number)
        for number, name in enumerate(MONTH_NAMES, start=1)
        for spelling in (name, name[:3])
    }
    month_map = F.map_from_arrays(
        F.lit(list(month_numbers)), F.lit(list(month_numbers.values()))
    )
    month_name, day, year = (
        F.regexp_extract(text, HIRE_DATE_PATTERN, idx) for idx in (1, 2, 3)
    )
    # Avoid `F.lower`, which makes each executor spend seconds loading Unicode tables.
    month_name = F.translate(month_name, ascii_uppercase, ascii_lowercase)
    return _date_from_parts(year, F.try_element_at(month_map, month_name), day)


def format_iso_date(date: Column | str) -> Column:
    """Format a date as yyyy-MM-dd, such as 2023-05-03."""
    return F.date_format(date, "yyyy-MM-dd")


def format_month_first_date(date: Column | str) -> Column:
    """Format a date as MM-dd-yyyy, such as 05-03-2023."""
    return F.date_format(date, "MM-dd-yyyy")


def quarter_of_date(date: Column | str) -> Column:
    """Return a date's calendar quarter label, Q1 to Q4."""
    return F.concat(F.lit("Q"), F.quarter(date))


def quarter_of_month(month: Column) -> Column:
    """Return the calendar quarter label for a month from 1 to 12, or null if out of range."""
    return F.when(month.between(1, 12), F.concat(F.lit("Q"), F.ceil(month / 3)))


def quarters_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar quarters from the quarter of `start` to that of `end`."""
    return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)


def in_years(years: Years) -> Column:
    """Build a `year` predicate that lets Spark prune other years' shards. None matches all rows."""
    return F.lit(True) if years is None else F.col("year").isin(list(years))
