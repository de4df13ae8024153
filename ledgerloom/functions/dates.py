"""Business dates cut from text by position, and delivery dates from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_digits(text: Column) -> Column:
    """Characters 1-4, 6-7 and 9-10 joined: '2024-01-05 10:00:00' gives '20240105'.

    Any separator passes, as in the feeds' own rule; the result is not checked
    against the calendar.
    """
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))


def is_date_text(text: Column) -> Column:
    """True when the text is long enough and the eight cut characters are digits."""
    return (F.length(text) >= 10) & date_digits(text).rlike("^[0-9]{8}$")


def delivery_date(file_name: Column) -> Column:
    """The date folder of a delivered file: 'ledger/2024-01-07/batch-000.txt' gives 2024-01-07."""
    return F.try_to_date(F.split_part(file_name, F.lit("/"), F.lit(2)), "yyyy-MM-dd")
