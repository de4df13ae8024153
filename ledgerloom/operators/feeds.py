"""Ingestion of the three payment feeds and of the two-file check records.

Each feed is a bag of ``;``-separated lines with fixed field positions. A feed
layout names the positions; a few narrow projections, all within the scan's
tasks, turn lines into the *payments* schema:

    source, file_name, line_no, store_code, biz_date, channel, order_no,
    amount, reject_reason, raw_line

Rejected lines keep their source, file, line and raw text, get null keys and an
amount of 0.00, and carry the first failing reason of ``short_line``, ``bad_date``
and ``bad_amount``. The split happens once per line in its own projection,
and the parsed row leaves through a one-element ``inline`` so that filters on
parsed columns run on the parsed values instead of being pushed below the parse.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    MONEY,
    date_digits,
    field,
    is_date_text,
    parse_money,
    split_fields,
)

PAYMENT_COLUMNS = [
    "source",
    "file_name",
    "line_no",
    "store_code",
    "biz_date",
    "channel",
    "order_no",
    "amount",
    "reject_reason",
    "raw_line",
]

# Ledger tender names that identify the two providers; every other tender
# (cash, cards, vouchers, look-alike names) is channel N.
ALIPAY_TENDER = "手机支付宝支付"
WECHAT_TENDER = "微信顾客支付"

# The literal text that marks a missing trade number in the feeds.
NULL_TEXT = "NULL"

LEDGER = "BOH"
ALIPAY = "ALI"
WECHAT = "WX"

# How a fallback order number is judged missing. "f14" follows the feeds'
# historical rule, which tests the Alipay trade field for the NULL text on every
# rule; "own_field" tests each rule's own order field.
NULL_CHECKS = ("f14", "own_field")


@dataclass(frozen=True)
class FeedLayout:
    """Zero-based field positions of one feed."""

    source: str
    min_fields: int
    store: int
    date: int
    amount: int


LEDGER_LAYOUT = FeedLayout(LEDGER, min_fields=17, store=0, date=1, amount=10)
ALIPAY_LAYOUT = FeedLayout(ALIPAY, min_fields=42, store=1, date=36, amount=22)
WECHAT_LAYOUT = FeedLayout(WECHAT, min_fields=38, store=1, date=37, amount=21)


def _missing(text: Column) -> Column:
    return (text == "") | (text == NULL_TEXT)


def _order_rules(source: str, f, date8: Column, null_check: str):
    """(channel, order_no, is_fallback) expressions of one feed.

    ``order_no`` and ``is_fallback`` refer to the channel as the column
    ``_channel``, so they are computed in a step after the channel.
    """
    if null_check not in NULL_CHECKS:
        raise ValueError(f"null_check must be one of {NULL_CHECKS}")
    own = null_check == "own_field"
    ch = F.col("_channel")
    if source == LEDGER:
        tender = field(f, 7)
        ali_no, wx_no, ticket = field(f, 14), field(f, 15), field(f, 4)
        channel = (
            F.when(tender == ALIPAY_TENDER, F.lit("A"))
            .when(tender == WECHAT_TENDER, F.lit("W"))
            .otherwise(F.lit("N"))
        )
        a_fallback = _missing(ali_no)
        w_fallback = _missing(wx_no) if own else (wx_no == "") | (ali_no == NULL_TEXT)
        fallback = F.when(ch == "A", a_fallback).when(ch == "W", w_fallback).otherwise(F.lit(False))
        order_no = (
            F.when(ch == "A", F.when(a_fallback, F.concat(F.lit("BOHA"), ticket)).otherwise(F.upper(ali_no)))
            .when(
                ch == "W",
                F.when(w_fallback, F.concat(F.lit("BOHW"), ticket)).otherwise(F.concat(date8, F.upper(wx_no))),
            )
            .otherwise(F.lit(""))
        )
        return channel, order_no, fallback
    if source == ALIPAY:
        order, serial, marker = field(f, 37), field(f, 8), field(f, 14)
        channel = F.when(field(f, 39) == "2", F.lit("A")).otherwise(F.lit("N"))
        a_fallback = _missing(order) if own else (order == "") | (marker == NULL_TEXT)
        fallback = F.when(ch == "A", a_fallback).otherwise(F.lit(False))
        order_no = F.when(
            ch == "A",
            F.when(a_fallback, F.concat(F.lit("ALI"), serial)).otherwise(F.upper(order)),
        ).otherwise(F.lit(""))
        return channel, order_no, fallback
    if source == WECHAT:
        order, serial, marker = field(f, 7), field(f, 8), field(f, 14)
        fallback = _missing(order) if own else (order == "") | (marker == NULL_TEXT)
        order_no = F.when(fallback, F.concat(F.lit("WX"), serial)).otherwise(F.concat(date8, F.upper(order)))
        return F.lit("W"), order_no, fallback
    raise ValueError(f"unknown feed {source!r}")


def _parse_steps(layout: FeedLayout, null_check: str) -> list[list[Column]]:
    """The projections that parse one feed, as lists of column expressions.

    Each step refers to earlier results by name: the line is split once, and the
    plan stays small to analyze and compact to compile.
    """
    f = F.col("_f")
    date_text = field(f, layout.date)
    date8 = F.col("_date8")
    channel, order_no, fallback = _order_rules(layout.source, f, date8, null_check)
    reason = (
        F.when(F.size(f) < layout.min_fields, F.lit("short_line"))
        .when(~is_date_text(date_text), F.lit("bad_date"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
    )
    valid = F.col("_reason").isNull()
    return [
        [split_fields(F.col("value"), ";").alias("_f")],
        [
            date_digits(date_text).alias("_date8"),
            parse_money(field(f, layout.amount)).alias("_amount"),
            channel.alias("_channel"),
        ],
        [reason.alias("_reason"), order_no.alias("_order_no"), fallback.alias("_fallback")],
        [
            F.lit(layout.source).alias("source"),
            F.col("file_name"),
            F.col("line_no"),
            F.when(valid, F.upper(field(f, layout.store))).alias("store_code"),
            F.when(valid, date8.cast("int")).alias("biz_date"),
            F.when(valid, F.col("_channel")).alias("channel"),
            F.when(valid, F.col("_order_no")).alias("order_no"),
            F.when(valid, F.col("_amount")).otherwise(F.lit(0).cast(MONEY)).alias("amount"),
            F.col("_reason").alias("reject_reason"),
            F.col("value").alias("raw_line"),
        ],
        [F.when(valid, F.col("_fallback")).alias("is_fallback")],
    ]


_STEPS: dict[tuple, list[list[Column]]] = {}


def _steps(layout: FeedLayout, null_check: str) -> list[list[Column]]:
    # Column expressions live in the JVM of the active context; they are built
    # once per context and reused by every parse of the same feed.
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = (sc.applicationId, sc.startTime, layout, null_check)
    if key not in _STEPS:
        _STEPS[key] = _parse_steps(layout, null_check)
    return _STEPS[key]


def normalize_feed(
    lines: DataFrame,
    layout: FeedLayout,
    null_check: str = "f14",
    with_fallback: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Parse one feed's line table into the payments schema.

    ``lines`` has ``file_name, line_no, value``. With ``with_fallback`` the result
    also has ``is_fallback``: true when the order number came from the fallback
    branch of the feed's rule (a local id that cannot match the other side).
    Columns named in ``extra`` are carried through unchanged.
    """
    split, typed, ruled, final, flag = _steps(layout, null_check)
    df = lines.select("file_name", "line_no", *extra, "value", *split)
    df = df.select("*", *typed)
    df = df.select("*", *ruled)
    # The parsed row comes out of a one-element inline. A later filter on parsed
    # columns (valid rows, a channel) then runs on the parsed values; through
    # plain projections the optimizer would push it down and re-parse the line
    # inside the filter, once per use.
    # The feed tag, file and line stay plain columns: a filter on the tag still
    # prunes whole feeds at planning time, and unused columns are still pruned
    # from the scan.
    passed, parsed = final[:3], final[3:]
    row = F.struct(*parsed, *(flag if with_fallback else []))
    return df.select(*passed, F.inline(F.array(row)), *extra)


def normalize_ledger(
    lines: DataFrame, null_check: str = "f14", with_fallback: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Store ledger export lines (17 fields) to payments, source ``BOH``."""
    return normalize_feed(lines, LEDGER_LAYOUT, null_check, with_fallback, extra)


def normalize_alipay(
    lines: DataFrame, null_check: str = "f14", with_fallback: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Alipay statement lines (42 fields) to payments, source ``ALI``."""
    return normalize_feed(lines, ALIPAY_LAYOUT, null_check, with_fallback, extra)


def normalize_wechat(
    lines: DataFrame, null_check: str = "f14", with_fallback: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """WeChat Pay statement lines (38 fields) to payments, source ``WX``."""
    return normalize_feed(lines, WECHAT_LAYOUT, null_check, with_fallback, extra)


def valid_rows(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("reject_reason").isNull())


def rejected_rows(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("reject_reason").isNotNull())


def split_rejects(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) halves of a payments table."""
    return valid_rows(payments), rejected_rows(payments)


def reject_counts(payments: DataFrame, by: str = "source") -> DataFrame:
    """Rejected rows per ``by`` and reason: ``<by>, reject_reason, n_lines``."""
    return (
        rejected_rows(payments)
        .groupBy(by, "reject_reason")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def check_records(lines: DataFrame, default_type: str = "A") -> DataFrame:
    """Parse two-file check lines ``id,amount[,type]``.

    ``side`` is the first folder of ``file_name`` (``ledger`` or ``provider``).
    Lines with fewer than two fields are ``short_line``; an amount that is empty or
    not a plain decimal is ``bad_amount``. Ids keep their case; a missing type is
    ``default_type``; fields after the type are ignored.
    """
    split = lines.select(
        "file_name",
        "line_no",
        split_fields(F.col("value"), ",").alias("_f"),
    )
    f = F.col("_f")
    amount = parse_money(field(f, 1), empty_is_zero=False)
    reason = F.when(F.size(f) < 2, F.lit("short_line")).when(amount.isNull(), F.lit("bad_amount"))
    valid = reason.isNull()
    return split.select(
        F.split_part(F.col("file_name"), F.lit("/"), F.lit(1)).alias("side"),
        "file_name",
        "line_no",
        F.when(valid, field(f, 0)).alias("check_id"),
        F.when(valid, F.coalesce(field(f, 2), F.lit(default_type))).alias("check_type"),
        F.when(valid, amount).alias("amount"),
        reason.alias("reject_reason"),
    )
