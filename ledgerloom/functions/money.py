"""Exact money arithmetic.

Amounts are ``decimal(18,2)``; sums widen to ``decimal(28,2)``. Text is accepted
only as an optional sign, digits and an optional point followed by digits, and is
rounded half-up to two places.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"

AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_money(text: Column, empty_is_zero: bool = True) -> Column:
    """Parse an amount; null when the text is not a plain decimal number.

    With ``empty_is_zero`` an empty field reads as 0.00. Values that do not fit
    ``decimal(18,2)`` are treated as unreadable.
    """
    parsed = F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))
    if empty_is_zero:
        return F.when(text == "", F.lit(0).cast(MONEY)).otherwise(parsed)
    return parsed


def zero_money(type_: str = MONEY_SUM) -> Column:
    return F.lit(0).cast(type_)


def format_money(amount: Column) -> Column:
    """Two decimals, a leading '-' when negative, no grouping."""
    return amount.cast(MONEY_SUM).cast("string")
