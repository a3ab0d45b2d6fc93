"""Report queries over a small made-up quality history with crashed runs and ties."""

from __future__ import annotations

import datetime as dt

import pytest

from vetline.operators import history as H
from vetline.sources.store import HISTORY_DDL

T = dt.datetime


@pytest.fixture(scope="module")
def hist(spark):
    runs = spark.createDataFrame(
        [
            ("r1", T(2026, 7, 1, 1), T(2026, 7, 1, 2), "raw", "failed"),
            ("r2", T(2026, 7, 2, 1), T(2026, 7, 2, 2), "raw", "warning"),
            ("r3", T(2026, 7, 3, 1), None, "raw", "running"),  # crashed, still the latest raw run
            ("c1", T(2026, 7, 1, 3), T(2026, 7, 1, 4), "curated", "passed"),
            ("c2", T(2026, 7, 1, 3), T(2026, 7, 1, 4), "curated", "failed"),  # same start: greater id wins
        ],
        HISTORY_DDL["validation_runs"],
    )
    v = lambda i, run, col, check, dim, passed, failed, sev: (
        i, run, "transactions", col, dim, check, passed, 100, failed, failed / 100, 0.0, sev, "m"
    )
    results = spark.createDataFrame(
        [
            v(1, "r1", "status", "not_nullable", "completeness", False, 3, "high"),
            v(2, "r1", "quantity", "validity_numeric_castable", "validity", False, 2, "medium"),
            v(3, "r2", "status", "not_nullable", "completeness", True, 0, "warning"),
            v(4, "r2", "quantity", "validity_numeric_castable", "validity", False, 5, "medium"),
            v(5, "r2", None, "custom_rowcount", "consistency", True, 0, "warning"),
            v(6, "r3", "status", "not_nullable", "completeness", True, 0, "warning"),
            v(7, "c2", "customer_id", "referential_integrity", "consistency", False, 1, "high"),
            v(8, "zz", "status", "not_nullable", "completeness", False, 1, "high"),  # unknown run
        ],
        HISTORY_DDL["check_results"],
    )
    metrics = spark.createDataFrame(
        [
            ("r1", "transactions", "row_count", 100.0, T(2026, 7, 1, 2)),
            ("r2", "transactions", "row_count", 80.0, T(2026, 7, 2, 2)),
            ("r2", "transactions", "row_count", 0.0, T(2026, 7, 2, 2)),
            ("c1", "transactions", "row_count", 70.0, T(2026, 7, 1, 4)),
            ("r1", "transactions", "daily_transaction_count", 10.0, T(2026, 6, 30)),
            ("r2", "transactions", "daily_transaction_count", 12.0, T(2026, 6, 30)),
            ("r2", "transactions", "daily_transaction_count", 50.0, T(2026, 7, 1)),
            ("zz", "transactions", "daily_transaction_count", 99.0, T(2026, 7, 1)),
        ],
        HISTORY_DDL["metrics_timeseries"],
    )
    anomalies = spark.createDataFrame(
        [(1, "r2", "transactions", "daily_transaction_count", 50.0, 0.0, 40.0, 3.5, T(2026, 7, 2, 2))],
        HISTORY_DDL["anomalies"],
    )
    return runs, results, metrics, anomalies


def test_latest_runs_include_crashed_and_break_ties(hist):
    runs, *_ = hist
    got = {r.dataset: (r.run_id, r.status) for r in H.latest_runs(runs).collect()}
    assert got == {"raw": ("r3", "running"), "curated": ("c2", "failed")}


def test_run_status_from_verdicts(hist):
    _, results, *_ = hist
    got = {r.run_id: (r.checks, r.failed, r.status) for r in H.run_status(results).collect()}
    assert got["r1"] == (2, 2, "failed") and got["r2"] == (3, 1, "warning") and got["r3"] == (1, 0, "passed")


def test_run_summary_zero_fills(hist):
    runs, results, _, anomalies = hist
    got = {r.run_id: (r.checks, r.failed, r.anomalies) for r in H.run_summary(runs, results, anomalies).collect()}
    assert got["c1"] == (0, 0, 0) and got["r2"] == (3, 1, 1)


def test_scorecard_and_dimensions(hist):
    runs, results, _, anomalies = hist
    s = H.quality_scorecard(runs, results, anomalies).first()
    assert (s.raw_status, s.curated_status, s.checks_total, s.checks_failed, s.anomalies_total) == ("RUNNING", "FAILED", 2, 1, 1)
    dims = [(r.dimension, r.passed, r.failed) for r in H.checks_by_dimension(runs, results, "curated").collect()]
    assert dims == [("completeness", 0, 0), ("uniqueness", 0, 0), ("validity", 0, 0), ("consistency", 0, 1), ("timeliness", 0, 0)]


def test_verdict_changes_between_last_two_runs_with_verdicts(hist):
    runs, results, *_ = hist
    got = {(r.dataset, r.column_name, r.check_name): r for r in H.verdict_changes(runs, results).collect()}
    # raw: r3 vs r2; quantity and the NULL-column check are absent from r3
    assert set(got) == {("raw", "quantity", "validity_numeric_castable"), ("raw", None, "custom_rowcount")}
    q = got[("raw", "quantity", "validity_numeric_castable")]
    assert (q.previous_failed_rows, q.latest_failed_rows, q.latest_passed) == (5, None, None)


def test_latest_verdict_per_check_survives_a_crash(hist):
    runs, results, *_ = hist
    got = {(r.dataset, r.column_name, r.check_name): r.run_id for r in H.latest_verdict_per_check(results, runs).collect()}
    assert got[("raw", "status", "not_nullable")] == "r3"
    assert got[("raw", "quantity", "validity_numeric_castable")] == "r2"


def test_daily_series_band_and_markers(hist):
    runs, _, metrics, anomalies = hist
    daily = H.daily_series_latest(metrics, runs)
    got = {r.captured_at: (r.metric_value, r.run_id) for r in daily.collect()}
    assert got == {T(2026, 6, 30): (12.0, "r2"), T(2026, 7, 1): (50.0, "r2")}
    band = H.expected_band(daily).first()
    assert (band.points, band.mean, band.stddev) == (2, 31.0, 19.0)
    assert [r.captured_at for r in H.anomaly_markers(daily, anomalies).collect()] == [T(2026, 7, 1)]


def test_row_count_changes_orders_repeats_by_value(hist):
    runs, _, metrics, _ = hist
    got = [(r.dataset, r.previous_value, r.metric_value, r.change_pct) for r in H.row_count_changes(metrics, runs).orderBy("captured_at", "metric_value").collect()]
    assert got == [("raw", 100.0, 0.0, -100.0), ("raw", 0.0, 80.0, None)]


def test_unfinished_and_outcomes(hist):
    runs, results, *_ = hist
    u = H.unfinished_runs(runs, results).collect()
    assert [(r.run_id, r.verdicts, r.superseded) for r in u] == [("r3", 1, False)]
    out = {(r.day, r.dataset): (r.runs, r.failed, r.running) for r in H.run_outcomes_by_day(runs).collect()}
    assert out[(dt.date(2026, 7, 1), "curated")] == (2, 1, 0)


def test_failure_trend_and_table_metrics(hist):
    runs, results, *_ = hist
    t = {(r.dataset, r.column_name): r for r in H.check_failure_trend(results, runs).collect()}
    q = t[("raw", "quantity")]
    assert (q.verdicts, q.failures, q.failure_share, q.max_failure_rate, q.last_failed_at) == (2, 2, 1.0, 0.05, T(2026, 7, 2, 1))
    m = {(r.run_id, r.metric_name): r.metric_value for r in H.table_metrics(results).collect()}
    assert m[("r2", "check_failure_rate")] == pytest.approx(1 / 3) and m[("r2", "row_count")] == 100.0


def test_gate_effectiveness_handles_missing_and_zero(spark):
    cur = spark.createDataFrame([("customers", 5), ("products", 3), ("transactions", 9)], "table_name string, row_count bigint")
    raw = spark.createDataFrame([("customers", 8.0), ("products", 0.0)], "table_name string, row_count double")
    got = {r.table_name: (r.raw, r.dropped, r.dropped_pct) for r in H.gate_effectiveness(cur, raw).collect()}
    assert got == {"customers": (8.0, 3.0, 37.5), "products": (0.0, -3.0, None), "transactions": (None, None, None)}
