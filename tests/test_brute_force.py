"""Jobs without reference SQL against a plain-Python brute force over the same files."""

from __future__ import annotations

import math
import os

import pytest

from tests import brute
from vetline.plans import jobs


def _rows(df):
    return sorted((tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r) for r in df.collect()), key=repr)


def _pd_rows(pdf):
    out = []
    for r in pdf.itertuples(index=False):
        out.append(tuple(None if (v is None or (isinstance(v, float) and math.isnan(v))) else v for v in r))
    return sorted(out, key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_dir):
    p = os.path.join(data_dir, request.param)
    if not os.path.isdir(p):
        pytest.skip(f"{p} not present")
    return p


@pytest.fixture(scope="module")
def expected(base):
    return brute.curated(base)


@pytest.mark.parametrize("table", ["customers", "products", "transactions"])
def test_curated_tables(spark, base, expected, table):
    got = _rows(getattr(jobs, f"curated_{table}")(spark, base))
    want = _pd_rows(expected[table])
    assert got == want


def test_build_curated_counts(spark, base, expected):
    got = {r.table_name: (r.raw_rows, r.curated_rows, r.dropped) for r in jobs.build_curated(spark, base).collect()}
    for t, pdf in expected.items():
        raw = len(brute.load(f"{base}/raw_{t}.parquet"))
        assert got[t] == (raw, len(pdf), raw - len(pdf))


def test_drop_reasons_sum_to_raw_and_kept_matches(spark, base, expected):
    rows = jobs.curation_drop_reasons(spark, base).collect()
    for t, pdf in expected.items():
        fates = {r.fate: r.rows for r in rows if r.table_name == t}
        raw = len(brute.load(f"{base}/raw_{t}.parquet"))
        assert sum(fates.values()) == raw
        assert fates.get("kept", 0) == len(pdf)


def test_dedupe_keep_first(spark, base):
    t = brute.load(f"{base}/raw_transactions.parquet")
    want = _pd_rows(brute.first_per_key(t, "transaction_id").drop(columns=["_pos"]))
    got = _rows(jobs.dedupe_keep_first(spark, base))
    assert got == want


def test_typed_raw_transactions_matches_python_typing(spark, base):
    t = brute.load(f"{base}/raw_transactions.parquet")
    want = sorted(
        (
            (r.transaction_id, brute.int_of(r.quantity), brute.decimal_of(r.unit_price, 10, 2), brute.decimal_of(r.total_amount, 12, 2), brute.timestamp(r.transaction_ts))
            for r in t.itertuples()
        ),
        key=repr,
    )
    got = sorted(
        ((r.transaction_id, r.quantity, r.unit_price, r.total_amount, r.transaction_ts) for r in jobs.typed_raw_transactions(spark, base).collect()),
        key=repr,
    )
    assert got == want


def test_approx_distinct_within_five_percent(spark, base):
    raw = {t: brute.load(f"{base}/raw_{t}.parquet") for t in ("customers", "products", "transactions")}
    for r in jobs.approx_distinct_keys(spark, base).collect():
        col = raw[r.table_name][r.column_name]
        exact = col.dropna().nunique()
        assert r.rows == len(col) and r.non_null_rows == col.notna().sum()
        assert abs(r.approx_distinct - exact) <= 0.05 * max(exact, 1)


def _zs(values: dict, k: float = 3.0):
    """Days with |z| > k over a {day: value} series (population deviation), plain Python."""
    import statistics

    if not values:
        return {}
    xs = [float(v) for v in values.values()]
    mean, sd = statistics.fmean(xs), statistics.pstdev(xs)
    if sd == 0:
        return {}
    return {d: (float(v) - mean) / sd for d, v in values.items() if abs((float(v) - mean) / sd) > k}


def test_curated_row_counts(spark, base, expected):
    got = {r.table_name: r.row_count for r in jobs.curated_row_counts(spark, base).collect()}
    assert got == {t: len(p) for t, p in expected.items()}


def test_curated_volume_and_revenue_anomalies(spark, base, expected):
    tx = expected["transactions"]
    days = tx.transaction_ts.map(lambda t: t.date())
    counts = days.value_counts().to_dict()
    want = _zs(counts)
    got = {r.day: r.z_score for r in jobs.curated_volume_anomalies(spark, base).collect()}
    assert set(got) == set(want) and all(abs(got[d] - want[d]) < 1e-9 for d in got)
    revenue = {}
    for d, amt in zip(days, tx.total_amount):
        revenue[d] = revenue.get(d, 0) + (amt if amt is not None else 0)
    want = _zs(revenue)
    got = {r.day: (r.revenue, r.z_score) for r in jobs.daily_revenue_anomalies(spark, base).collect()}
    assert set(got) == set(want)
    assert all(got[d][0] == revenue[d] and abs(got[d][1] - want[d]) < 1e-9 for d in got)


def test_write_guard_on_valid_rows(spark, base):
    raw = {t: brute.load(f"{base}/raw_{t}.parquet") for t in ("customers", "products", "transactions")}
    valid = {
        "customers": raw["customers"][[brute.customer_valid(r) for r in raw["customers"].itertuples()]],
        "products": raw["products"][[brute.product_valid(r) for r in raw["products"].itertuples()]],
        "transactions": raw["transactions"][[brute.transaction_valid(r) for r in raw["transactions"].itertuples()]],
    }
    keys = {"customers": "customer_id", "products": "product_id", "transactions": "transaction_id"}
    want = {}
    for t, df in valid.items():
        counts = df[keys[t]].value_counts()
        dup = int(counts[counts > 1].sum())
        if dup:
            want[(t, keys[t], "primary_key")] = dup
    got = {(r.table_name, r.column_name, r.rule): r.violating_rows for r in jobs.curated_write_guard(spark, base).collect()}
    assert got == want


def test_drop_reason_fates(spark, base, expected):
    raw = {t: brute.load(f"{base}/raw_{t}.parquet") for t in ("customers", "products", "transactions")}
    t = raw["transactions"]
    ok = t[[brute.transaction_valid(r) for r in t.itertuples()]]
    chosen = brute.first_per_key(ok, "transaction_id")
    cust_ok = chosen[chosen.customer_id.isin(set(expected["customers"].customer_id))]
    kept = cust_ok[cust_ok.product_id.isin(set(expected["products"].product_id))]
    want = {
        "kept": len(kept),
        "invalid": len(t) - len(ok),
        "duplicate": len(ok) - len(chosen),
        "orphan_customer": len(chosen) - len(cust_ok),
        "orphan_product": len(cust_ok) - len(kept),
    }
    got = {r.fate: r.rows for r in jobs.curation_drop_reasons(spark, base).collect() if r.table_name == "transactions"}
    assert got == {k: v for k, v in want.items() if v > 0}


def test_gate_effectiveness(spark, base, expected):
    import duckdb

    con = duckdb.connect()
    latest = dict(
        con.sql(
            f"SELECT table_name, metric_value FROM read_parquet('{base}/metrics_timeseries.parquet') "
            f"WHERE metric_name = 'row_count' AND run_id IN (SELECT run_id FROM read_parquet('{base}/validation_runs.parquet') "
            "WHERE dataset = 'raw') QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY captured_at DESC, metric_value DESC) = 1"
        ).fetchall()
    )
    for r in jobs.gate_effectiveness(spark, base).collect():
        cur = len(expected[r.table_name])
        raw = latest.get(r.table_name)
        assert r.curated == cur and r.raw == raw
        if raw:
            from decimal import ROUND_HALF_UP, Decimal

            pct = float(Decimal(100 * (raw - cur) / raw).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
            assert r.dropped == raw - cur and r.dropped_pct == pct
