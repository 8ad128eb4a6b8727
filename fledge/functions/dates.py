"""Day-first time text, calendar dates and week starts.

Raw exports write times day first, in several shapes.  Accepted shapes, tried
in this order after trimming surrounding blanks: ``d/M/yyyy H:mm:ss``,
``d/M/yyyy H:mm``, ``d/M/yyyy``, the same three with dashes, then
``yyyy-M-d H:mm:ss`` and ``yyyy-M-d``.  Day, month and hour take one or two
digits, minutes and seconds two, years exactly four.  Anything else, and any
impossible calendar date or clock time, yields NULL.

Day-first text is rewritten into year-month-day order with one regular
expression and cast with ``try_cast(... as timestamp_ntz)``: Spark's own
exception-free parser, which gives NULL for impossible dates.  The result is a
wall-clock timestamp that does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Day-first shapes: day, one separator ('/' or '-') used twice, month, four-digit
# year, then optionally " H:mm" or " H:mm:ss".
DAY_FIRST_SHAPE = r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4})((?: \d{1,2}:\d{2}(?::\d{2})?)?)$"
# The same text in year-month-day order.
DAY_FIRST_AS_ISO = "$4-$3-$1$5"
# ISO shapes: yyyy-M-d, optionally followed by " H:mm:ss".
ISO_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{2}:\d{2})?$"


def parse_dayfirst(col: Column | str) -> Column:
    """Parse day-first time text into ``timestamp_ntz`` (NULL when unusable)."""
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    return (F.when(text.rlike(DAY_FIRST_SHAPE),
                   F.regexp_replace(text, DAY_FIRST_SHAPE, DAY_FIRST_AS_ISO).try_cast("timestamp_ntz"))
             .when(text.rlike(ISO_SHAPE), text.try_cast("timestamp_ntz")))


def with_parsed_time(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``, the parsed ``text_col``."""
    return df.withColumn(out_col, parse_dayfirst(text_col))


def event_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def week_start(date: Column | str) -> Column:
    """The Monday on or before a date (a Monday maps to itself)."""
    return F.trunc(F.col(date) if isinstance(date, str) else date, "week")


def maturity_date(first_sale: Column | str, months: int = 1) -> Column:
    """Date ``months`` calendar months after ``first_sale``, clamped to month end."""
    return F.add_months(F.col(first_sale) if isinstance(first_sale, str) else first_sale, months)


def week_label(ordinal: Column | str) -> Column:
    """``'Week'`` followed by the ordinal in decimal, without padding."""
    return F.concat(F.lit("Week"), (F.col(ordinal) if isinstance(ordinal, str) else ordinal).cast("string"))
