"""Column expressions shared by the operators. All are Spark built-ins."""

from ledgerloom.functions.fields import field, split_fields, strip_trailing
from ledgerloom.functions.money import (
    MONEY,
    MONEY_SUM,
    format_money,
    parse_money,
    zero_money,
)
from ledgerloom.functions.dates import date_digits, is_date_text, delivery_date
from ledgerloom.functions.numbers import parse_int64, is_prime

__all__ = [
    "MONEY",
    "MONEY_SUM",
    "date_digits",
    "delivery_date",
    "field",
    "format_money",
    "is_date_text",
    "is_prime",
    "parse_int64",
    "parse_money",
    "split_fields",
    "strip_trailing",
    "zero_money",
]
