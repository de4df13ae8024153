"""Small hand-built feed lines: every unlisted field is 'x', the store is 's01'.

The rows are made up for the tests; they exercise one parsing or matching rule
each (upper-casing, fallbacks, the NULL text, short lines, bad dates and amounts).
"""

from __future__ import annotations

ALIPAY_TENDER = "手机支付宝支付"
WECHAT_TENDER = "微信顾客支付"


def line(n_fields: int, values: dict[int, str]) -> str:
    fields = ["x"] * n_fields
    for i, v in values.items():
        fields[i] = v
    return ";".join(fields)


def ledger(date, ticket, tender, amount, ali, wx, last="x") -> str:
    return line(17, {0: "s01", 1: date, 4: ticket, 7: tender, 10: amount, 14: ali, 15: wx, 16: last})


def alipay(serial, amount, order, kind, marker="x") -> str:
    return line(42, {1: "s01", 8: serial, 14: marker, 22: amount, 36: "2018-03-07", 37: order, 39: kind})


def wechat(order, serial, amount, marker="x") -> str:
    return line(38, {1: "s01", 7: order, 8: serial, 14: marker, 21: amount, 37: "2018-03-07"})


LEDGER_LINES = [
    ledger("2018-03-07", "t1", ALIPAY_TENDER, "22.50", "k1", ""),
    ledger("2018-03-07", "t2", ALIPAY_TENDER, "10.00", "k2", ""),
    ledger("2018-03-07", "t3", ALIPAY_TENDER, "20.00", "K2", ""),
    ledger("2018-03-07", "t4", ALIPAY_TENDER, "7.00", "NULL", ""),
    ledger("2018/03/07 12:00", "t5", WECHAT_TENDER, "22.50", "", "w1"),
    ledger("2018-03-07", "t6", WECHAT_TENDER, "8.00", "NULL", "w2"),
    ledger("2018-03-07", "t7", "cash", "", "", ""),
    ledger("2018-03-07", "t8", WECHAT_TENDER, "1.00", "", "w8", last=""),
    ledger("2018-03-07", "t9", ALIPAY_TENDER, "NULL", "k9", ""),
    ledger("18-3-7", "t10", ALIPAY_TENDER, "1.00", "k10", ""),
    "",
]

ALIPAY_LINES = [
    alipay("p1", "22.50", "k1", "2"),
    alipay("p2", "25.00", "k2", "2"),
    alipay("p3", "-5.00", "k3", "2"),
    alipay("p4", "3.00", "", "2"),
    alipay("p5", "9.00", "k5", "1"),
    "",
]

WECHAT_LINES = [
    wechat("w1", "q1", "23.50"),
    wechat("w2", "q2", "8.00"),
    wechat("NULL", "q3", "1.20"),
    "",
]
