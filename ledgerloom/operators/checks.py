"""The two-file amount check: ledger and provider ``id,amount[,type]`` files.

Parsing is ``feeds.check_records``. Reconciliation keys on ``(check_id,
check_type)`` with the union-and-group of ``reconcile.reconcile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import MONEY_SUM, format_money
from ledgerloom.operators.feeds import rejected_rows, valid_rows
from ledgerloom.operators.reconcile import reconcile

CHECK_KEY = ("check_id", "check_type")
LEDGER_SIDE = "ledger"
PROVIDER_SIDE = "provider"


def reconcile_checks(records: DataFrame) -> DataFrame:
    """Per id and type: counts and sums per side, and ledger minus provider."""
    rows = valid_rows(records)
    ledger = rows.filter(F.col("side") == LEDGER_SIDE)
    provider = rows.filter(F.col("side") == PROVIDER_SIDE)
    return reconcile(ledger, provider, CHECK_KEY)


def unbalanced(recon: DataFrame, kinds=("A",)) -> DataFrame:
    """Keys of the wanted types whose difference is not zero (type compares exactly)."""
    return recon.filter(F.col("check_type").isin(list(kinds)) & (F.col("difference") != 0)).select(
        *CHECK_KEY, "row_count", "difference"
    )


def legacy_fold(records: DataFrame, kinds=("A",)) -> DataFrame:
    """The legacy check, which folded each key's amounts by subtraction in arrival order.

    Rows arrive ordered by ``(file_name, line_no)`` - the ledger files are listed
    before the provider files - and the fold gives ``x1 - x2 - ... - xn`` whatever
    side a row is on. That equals ``2 * x1 - sum(x)``, so it needs only the first
    row's amount and the total, both of which aggregate partially before the
    shuffle. Amounts are exact decimals.
    """
    rows = valid_rows(records)
    first = F.min_by(F.col("amount"), F.struct("file_name", "line_no"))
    folded = rows.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("row_count"),
        (2 * first - F.sum("amount")).cast(MONEY_SUM).alias("difference"),
    )
    return folded.filter(F.col("check_type").isin(list(kinds)) & (F.col("difference") != 0))


def check_report_lines(result: DataFrame) -> DataFrame:
    """``(<id>,<type>)\\tcheckResult=<difference>\\tcount=<rows>`` per result row."""
    line = F.concat(
        F.lit("("),
        F.col("check_id"),
        F.lit(","),
        F.col("check_type"),
        F.lit(")\tcheckResult="),
        format_money(F.col("difference")),
        F.lit("\tcount="),
        F.col("row_count").cast("string"),
    )
    return result.select(*CHECK_KEY, line.alias("line"))


def check_reject_counts(records: DataFrame) -> DataFrame:
    return rejected_rows(records).groupBy("side", "reject_reason").agg(F.count(F.lit(1)).alias("n_lines"))


def one_sided(recon: DataFrame) -> DataFrame:
    """Keys found on one side only: ``check_id, check_type, side, row_count, amount``."""
    ledger_only = F.col("provider_count") == 0
    return recon.filter(ledger_only | (F.col("ledger_count") == 0)).select(
        *CHECK_KEY,
        F.when(ledger_only, F.lit(LEDGER_SIDE)).otherwise(F.lit(PROVIDER_SIDE)).alias("side"),
        "row_count",
        F.when(ledger_only, F.col("ledger_amount")).otherwise(F.col("provider_amount")).alias("amount"),
    )
