"""Laws the results obey, approximate answers within their bounds, and plan shape."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators import reconcile as rc
from ledgerloom.operators.feeds import valid_rows
from ledgerloom.plans import common, keyed, logs, payments, words
from ledgerloom.sources import read_line_table
from tests.oracle import rows_of


def test_order_differences_add_up_to_daily(spark, odd_root):
    orders = payments.order_reconciliation_query(spark, odd_root)
    summed = orders.groupBy(*rc.DAY_KEY).agg(
        F.sum("ledger_count").alias("lc"),
        F.sum("provider_count").alias("pc"),
        F.sum("difference").cast("decimal(28,2)").alias("d"),
    )
    daily = payments.payment_daily_reconciliation(spark, odd_root).select(
        *rc.DAY_KEY, F.col("ledger_count").alias("lc"), F.col("provider_count").alias("pc"), F.col("difference").alias("d")
    )
    assert rows_of(summed) == rows_of(daily)


def test_swapping_sides_negates(spark, odd_root):
    rows = valid_rows(common.payments(spark, odd_root)).filter(F.col("channel").isin("A", "W"))
    ledger = rows.filter("source = 'BOH'")
    provider = rows.filter("source <> 'BOH'")
    a = {tuple(r[:4]): r.difference for r in rc.reconcile(ledger, provider, rc.ORDER_KEY).collect()}
    b = {tuple(r[:4]): r.difference for r in rc.reconcile(provider, ledger, rc.ORDER_KEY).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == -b[k] for k in a)


def test_valid_and_rejected_rows_cover_the_input(spark, odd_root):
    parsed = common.payments(spark, odd_root)
    per_source = Counter({r.source: r["count"] for r in parsed.groupBy("source").count().collect()})
    for source, table in common.FEED_TABLES.items():
        assert per_source[source] == pq.read_metadata(os.path.join(odd_root, f"{table}.parquet")).num_rows
    rejects = payments.payment_reject_counts(spark, odd_root).agg(F.sum("n_lines")).first()[0]
    assert valid_rows(parsed).count() + rejects == sum(per_source.values())


def test_requests_add_up_to_lines(spark, odd_root):
    total = logs.access_log_rollup(spark, odd_root).agg(F.sum("n_requests")).first()[0]
    assert total == read_line_table(spark, odd_root, "access_log").count()


def test_partitioning_does_not_matter(spark, small_root):
    one = common.payments(spark, small_root)
    lines = {
        src: read_line_table(spark, small_root, t).repartition(7) for src, t in common.FEED_TABLES.items()
    }
    from ledgerloom.operators.feeds import normalize_alipay, normalize_ledger, normalize_wechat
    from ledgerloom.sources import union_feeds

    many = union_feeds(normalize_ledger(lines["BOH"]), normalize_alipay(lines["ALI"]), normalize_wechat(lines["WX"]))
    assert rows_of(rc.reconcile_orders(one)) == rows_of(rc.reconcile_orders(many))


def test_overlay_is_idempotent(spark, odd_root):
    from ledgerloom.operators import keyed as kd

    once = keyed.keyed_overlay(spark, odd_root)
    updates = spark.read.parquet(os.path.join(odd_root, "kv_updates.parquet"))
    assert rows_of(kd.overlay(once, updates)) == rows_of(once)


def _exact_counts(spark, root):
    return {r.word: r.n for r in words.word_count(spark, root).collect()}


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_approximate_answers(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _exact_counts(spark, root)
    approx_words = words.approx_distinct_words(spark, root).first().approx_words
    assert abs(approx_words - len(exact)) <= 0.03 * len(exact)

    n = sum(exact.values())
    top = {r.word: r.approx_n for r in words.approx_top_words(spark, root).collect()}
    assert len(top) <= 50
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[49] if len(ranked) >= 50 else 0
    for word, count in exact.items():
        if count > cut + n / 1000:
            assert word in top
    for word, estimate in top.items():
        assert abs(estimate - exact[word]) <= n / 1000

    parsed = logs.access_log_parse(spark, root).filter("parsed")
    clients = {r.request: r.c for r in parsed.groupBy("request").agg(F.count_distinct("ip").alias("c")).collect()}
    approx = {r.request: r.approx_clients for r in logs.approx_distinct_clients_per_request(spark, root).collect()}
    assert approx.keys() == clients.keys()
    assert all(approx[k] >= 1 and abs(approx[k] - clients[k]) <= 0.05 * clients[k] for k in clients)

    orders = valid_rows(common.ledger(spark, root)).filter(F.col("channel").isin("A", "W"))
    exact_orders = {
        r.store_code: r.c
        for r in orders.groupBy("store_code")
        .agg(F.count_distinct("biz_date", "channel", "order_no").alias("c"))
        .collect()
    }
    approx_orders = {r.store_code: r.approx_orders for r in payments.approx_distinct_orders_per_store(spark, root).collect()}
    assert approx_orders.keys() == exact_orders.keys()
    assert all(abs(approx_orders[k] - exact_orders[k]) <= 0.05 * exact_orders[k] for k in exact_orders)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_root):
    for df in (
        payments.order_reconciliation_query(spark, small_root),
        payments.payment_daily_reconciliation(spark, small_root),
        logs.access_log_rollup(spark, small_root),
        words.word_count(spark, small_root),
        keyed.distinct_prime_sum(spark, small_root),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_reconciliation_shuffles_once_and_reads_one_column(spark, small_root):
    df = payments.order_reconciliation_query(spark, small_root)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:string>" in df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_task_writes_every_output(spark, small_root, scratch):
    from ledgerloom.plans.payments_sql import PAYMENT_DAILY_RECONCILIATION_SQL, RECONCILIATION_VERDICT_SQL
    from tests.oracle import duck_rows

    paths = payments.run_reconciliation_task(spark, small_root, scratch, "task")
    daily = spark.read.parquet(paths["daily"])
    assert rows_of(daily) == duck_rows(small_root, PAYMENT_DAILY_RECONCILIATION_SQL)
    lines = sorted(r.value for r in spark.read.text(paths["verdict"]).collect())
    assert lines == sorted(r[3] for r in duck_rows(small_root, RECONCILIATION_VERDICT_SQL).elements())
    stored = spark.read.parquet(paths["payments"]).count()
    assert stored == payments.union_payment_feeds(spark, small_root).count()
    # Running the task again replaces its outputs rather than adding to them.
    payments.run_reconciliation_task(spark, small_root, scratch, "task")
    assert spark.read.parquet(paths["payments"]).count() == stored
    assert len(spark.read.text(paths["verdict"]).collect()) == len(lines)


def test_source_trail_against_python(spark, odd_root):
    rows = payments.order_source_trail(spark, odd_root).collect()
    assert rows
    for r in rows:
        tag = "ALI" if r.channel == "A" else "WX"
        ledger = ":".join(["BOH"] * r.ledger_count)
        provider = ":".join([tag] * r.provider_count)
        if r.provider_count == 0:
            want = ledger
        elif r.ledger_count == 0:
            want = provider
        else:
            want = f"{ledger}:{float(r.ledger_amount)!r},{provider}:{float(r.provider_amount)!r}"
        assert r.source_trail == want


def test_parsing_needs_no_shuffle(spark, small_root):
    # Parsing and the rows written to the payments table stay in the scan's tasks.
    plan = _plan(valid_rows(common.payments(spark, small_root)))
    assert "Exchange" not in plan
    # A filter on parsed columns runs after the parse instead of re-parsing inside it.
    assert "Generate inline" in plan
