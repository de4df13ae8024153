"""Delivery-by-delivery reconciliation equals the batch job, also after a stop."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import incremental as inc
from ledgerloom.plans import payments
from ledgerloom.sources.lines import LINE_SCHEMA
from tests.oracle import rows_of


def test_sliced_run_with_interrupted_delivery(spark, small_root, scratch):
    state = os.path.join(scratch, "state")
    lines = inc.feed_lines(spark, small_root)
    done = inc.run_incremental(spark, lines, state, max_deliveries=20)
    assert len(done) == 20
    assert done == sorted(done)
    # After each run the table holds what the lines delivered so far give.
    partial = rows_of(inc.current_orders(spark, state))
    assert partial and partial != rows_of(payments.order_reconciliation_query(spark, small_root))
    # A stop in the middle of the next delivery: its order partitions are
    # replaced but the delivery is not yet recorded in the manifest.
    load, day = inc.waiting_deliveries(spark, state)[0]
    assert inc.merge_delivery(spark, state, load, day)
    rest = inc.run_incremental(spark, lines, state)
    assert rest[0] == day
    assert inc.run_incremental(spark, lines, state) == []
    want = rows_of(payments.order_reconciliation_query(spark, small_root))
    assert rows_of(inc.current_orders(spark, state)) == want


def _ledger(spark, rows):
    """Made-up ledger lines: (file date, line number, business date, ticket, amount)."""
    texts = [
        (f"ledger/{delivered}/batch-001.txt" if delivered else "ledger/undated.txt", n,
         f"S1;{day} 10:00:00;1;c;{ticket};1;01;手机支付宝支付;CNY;{amount};{amount};0;0;PAID;A{ticket};;r")
        for delivered, n, day, ticket, amount in rows
    ]
    return spark.createDataFrame(texts, LINE_SCHEMA)


def test_new_and_late_files_are_folded_in(spark, scratch):
    none = spark.createDataFrame([], LINE_SCHEMA)
    state = os.path.join(scratch, "state")

    def run(rows):
        return inc.run_incremental(spark, {"BOH": _ledger(spark, rows), "ALI": none, "WX": none}, state)

    def amounts():
        return {(r.biz_date, r.order_no): str(r.ledger_amount) for r in inc.current_orders(spark, state).collect()}

    first = [("2024-01-02", 1, "2024-01-01", "1", "10.00")]
    assert run(first) == [20240102]
    later = [*first, ("2024-01-03", 1, "2024-01-01", "1", "5.00"), ("2024-01-03", 2, "2024-01-02", "2", "7.00")]
    assert run(later) == [20240103]
    assert sorted(amounts().values()) == ["15.00", "7.00"]
    # A late file for a day that is finished, delivered without the earlier ones.
    late = _ledger(spark, [("2024-01-02", 1, "2024-01-02", "3", "1.00")])
    late = late.withColumn("file_name", F.lit("ledger/2024-01-02/batch-002.txt"))
    assert inc.run_incremental(spark, {"BOH": late, "ALI": none, "WX": none}, state) == [20240102]
    assert sorted(amounts().values()) == ["1.00", "15.00", "7.00"]
    assert run(later) == []
    with pytest.raises(ValueError, match="undated"):
        run([(None, 1, "2024-01-02", "4", "1.00")])


def test_landed_folders_hold_one_file_however_many_parts_the_lines_come_in(spark, scratch):
    none = spark.createDataFrame([], LINE_SCHEMA)
    state = os.path.join(scratch, "state")
    rows = [("2024-01-03", n, f"2024-01-0{1 + n % 2}", str(n), "1.00") for n in range(32)]
    lines = {"BOH": _ledger(spark, rows).repartition(8), "ALI": none, "WX": none}
    assert inc.land_new_files(spark, lines, state) == 1
    folders = inc.landed_folders(spark, state)
    assert len(folders) == 2
    for folder in folders:
        files = [f for f in os.listdir(folder.removeprefix("file:")) if f.endswith(".parquet")]
        assert len(files) == 1
