"""Plan shapes that matter at scale: one scan per suite, no Python UDFs, partial top-1."""

from __future__ import annotations

import datetime as dt

from vetline.operators import checks, curation, suites
from vetline.plans import runs
from vetline.sources import tables


def _plan(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_row_rules_share_one_scan_and_no_python(spark, sf001):
    df = tables.read_raw(spark, sf001, "transactions")
    plan = _plan(checks.suite_counts(df, suites.TRANSACTIONS))
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_do_not_grow_with_rules(spark, sf001):
    df = tables.read_raw(spark, sf001, "transactions")
    plan = _plan(checks.evaluate_suite(df, suites.TRANSACTIONS))
    # one scan for the row rules, one narrow scan for the uniqueness rule
    assert plan.count("FileScan") == 2


def test_keep_first_limits_before_the_shuffle(spark, sf001):
    df = tables.read_raw(spark, sf001, "transactions", ordered=True)
    plan = _plan(curation.keep_first(df, "transaction_id"))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_filters_reach_the_scan(spark, sf001):
    df = tables.read_raw(spark, sf001, "transactions")
    plan = _plan(checks.valid_rows(df, suites.TRANSACTIONS).select("transaction_id"))
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan


def test_lean_scans_read_no_row_index(spark, sf001):
    plan = _plan(checks.evaluate_suite(tables.read_raw(spark, sf001, "transactions"), suites.TRANSACTIONS))
    assert "row_index" not in plan


def test_a_raw_run_scans_transactions_three_times(spark, sf001):
    raw = tables.read_raw_all(spark, sf001)
    as_of = dt.datetime(2026, 7, 1)
    found = runs.raw_verdicts(raw, as_of)
    scans = [line for line in _plan(found).splitlines() if "FileScan" in line and "raw_transactions" in line]
    assert len(scans) == 3

    alone = [checks.evaluate_suite(raw[t], suites.SUITES[t]) for t in runs.TABLE_ORDER]
    alone += [checks.orphan_fk_verdict(raw[k.child], k.column, raw[k.parent], k.parent_column, k.child, k.parent) for k in suites.FOREIGN_KEYS]
    alone.append(checks.freshness_verdict(raw["transactions"], "transaction_ts", as_of))
    expected = [tuple(r) for f in alone for r in checks.drop_order(f.orderBy("rule_order")).collect()]
    assert [tuple(r) for r in checks.drop_order(found.orderBy("_seq")).collect()] == expected
