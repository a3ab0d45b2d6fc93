"""Foreign keys, freshness, volume anomalies and curation on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest
from tests.helpers import raw, raw_set
from vetline.operators import anomalies as A
from vetline.operators import checks, curation, suites
from vetline.operators.joins import keep_resolved, with_key_found

AS_OF = dt.datetime(2026, 8, 3, 10, 0, 0)


def _fk(raw_tables, column):
    fk = next(f for f in suites.FOREIGN_KEYS if f.column == column)
    return checks.orphan_fk_verdict(
        raw_tables["transactions"], fk.column, raw_tables[fk.parent], fk.parent_column, fk.child, fk.parent
    ).first()


def test_orphan_customer_fails_with_one_row(spark):
    r = raw_set(spark, transactions=({}, {"transaction_id": "T2", "customer_id": "C9999"}))
    v = _fk(r, "customer_id")
    assert (v.passed, v.failed_rows, v.total_rows, v.severity) == (False, 1, 2, "high")
    assert v.message == "1 customer_id values missing from customers.customer_id"


def test_all_keys_resolve(spark):
    r = raw_set(spark)
    assert _fk(r, "customer_id").passed and _fk(r, "product_id").passed


def test_repeated_parents_and_null_keys_do_not_count(spark):
    r = raw_set(
        spark,
        customers=({}, {}, {"name": "dup"}),
        transactions=({}, {"transaction_id": "T2", "customer_id": None}, {"transaction_id": "T3", "customer_id": "c0001"}),
    )
    v = _fk(r, "customer_id")
    assert v.failed_rows == 1  # only the lower-case copy


def _fresh(spark, ts, as_of=AS_OF, rows=None):
    df = raw(spark, "transactions", *(rows or [{"transaction_ts": ts}]))
    return checks.freshness_verdict(df, "transaction_ts", as_of).first()


def test_stale_data_fails(spark):
    v = _fresh(spark, "2020-01-01 00:00:00")
    assert (v.passed, v.failed_rows, v.severity) == (False, 1, "high")


def test_fresh_data_passes(spark):
    v = _fresh(spark, "2026-08-03 09:00:00")
    assert v.passed and v.failed_rows == 0 and v.message == "latest transaction 0.0d old, threshold 2d"


@pytest.mark.parametrize(
    "ts,ok,msg",
    [
        ("2026-08-01 10:00:00", True, "latest transaction 2.0d old, threshold 2d"),
        ("2026-08-01 09:59:59", False, "latest transaction 2.0d old, threshold 2d"),
        ("2026-08-01 10:00:00.999", True, "latest transaction 2.0d old, threshold 2d"),
        ("2027-01-01 00:00:00", True, "latest transaction -150.6d old, threshold 2d"),
    ],
)
def test_freshness_boundaries(spark, ts, ok, msg):
    v = _fresh(spark, ts)
    assert v.passed is ok and v.message == msg


def test_no_valid_timestamp_fails_with_every_row(spark):
    v = _fresh(spark, None, rows=[{"transaction_ts": "bad-ts"}, {"transaction_id": "T2", "transaction_ts": None}])
    assert (v.passed, v.failed_rows, v.total_rows) == (False, 2, 2)
    assert v.message == "no valid transaction_ts values found"


def test_empty_table_fails_freshness_with_zero_rows(spark):
    df = raw(spark, "transactions").limit(0)
    v = checks.freshness_verdict(df, "transaction_ts", AS_OF).first()
    assert (v.passed, v.failed_rows, v.total_rows, v.failure_rate) == (False, 0, 0, 0.0)


def _series(spark, counts):
    rows = []
    for i, n in enumerate(counts):
        day = dt.date(2026, 7, 1) + dt.timedelta(days=i)
        rows += [{"transaction_id": f"T{i}-{k}", "transaction_ts": f"{day} 10:00:00"} for k in range(n)]
    return raw(spark, "transactions", *rows)


def test_spike_is_one_anomaly(spark):
    out = A.volume_anomalies(A.daily_volume(_series(spark, [5] * 10 + [200]))).collect()
    assert len(out) == 1 and out[0].observed_value == 200.0
    assert round(out[0].z_score, 4) == 3.1623


def test_flat_series_has_no_anomaly_and_no_points(spark):
    daily = A.daily_volume(_series(spark, [5] * 10))
    assert A.volume_anomalies(daily).count() == 0
    assert A.daily_count_points(daily, "r").count() == 0


def test_nine_days_cannot_flag(spark):
    assert A.volume_anomalies(A.daily_volume(_series(spark, [5] * 8 + [500]))).count() == 0


def test_sharp_dip_gives_negative_z(spark):
    out = A.volume_anomalies(A.daily_volume(_series(spark, [100] * 29 + [1]))).collect()
    assert len(out) == 1 and out[0].z_score < 0 and out[0].expected_low < 100


# ------------------------------------------------------------------ curation


def test_first_loaded_copy_wins(spark):
    c = raw(spark, "customers", {}, {"name": "Ava Tan Dupe"})
    out = curation.curated_customers(c).collect()
    assert [(r.customer_id, r.name) for r in out] == [("C0001", "Ava Tan")]


def test_earlier_load_beats_earlier_position(spark):
    late = raw(spark, "customers", {"name": "late"}, loaded_at=dt.datetime(2026, 8, 2))
    early = raw(spark, "customers", {"name": "early"}, loaded_at=dt.datetime(2026, 8, 1))
    out = curation.curated_customers(late.unionByName(early)).collect()
    assert [r.name for r in out] == ["early"]


def test_invalid_first_copy_loses_to_valid_second(spark):
    c = raw(spark, "customers", {"country": "XX"}, {"name": "second"})
    assert [r.name for r in curation.curated_customers(c).collect()] == ["second"]


def test_orphan_transaction_is_not_curated(spark):
    r = raw_set(spark, transactions=({}, {"transaction_id": "T000002", "customer_id": "C9999"}))
    out = curation.curate_all(r)["transactions"].collect()
    assert [x.transaction_id for x in out] == ["T000001"]


def test_orphan_first_copy_drops_the_key(spark):
    r = raw_set(spark, transactions=({"customer_id": "C9999"}, {}))
    assert curation.curate_all(r)["transactions"].count() == 0


def test_parent_invalid_in_raw_drops_child(spark):
    r = raw_set(spark, customers=({"country": "XX"},))
    assert _fk(r, "customer_id").passed  # the raw check sees the parent
    assert curation.curate_all(r)["transactions"].count() == 0


def test_price_is_typed(spark):
    out = curation.curated_products(raw(spark, "products", {"price": "$10.00"})).first()
    assert str(out.price) == "10.00"


def test_quantity_rounds_and_big_price_is_null(spark):
    r = raw_set(spark, transactions=({"quantity": "2.5", "unit_price": "123456789"},))
    out = curation.curate_all(r)["transactions"].first()
    assert out.quantity == 3 and out.unit_price is None


def test_write_guard_counts_all_copies_and_nulls(spark):
    r = raw_set(spark, customers=({}, {}, {"customer_id": "C2", "name": None}))
    frames = {t: curation.TYPERS[t](r[t]) for t in r}
    rows = {(x.table_name, x.rule): x.violating_rows for x in curation.write_guard(frames).collect()}
    assert rows == {("customers", "primary_key"): 2, ("customers", "not_null"): 1}


def test_hot_keys_split_off_and_results_equal_plain_join(spark):
    # made-up skew: one customer holds most rows, one hot key is an orphan
    rows = [(f"T{i}", "HOT" if i % 3 else f"C{i % 50}", "P1") for i in range(3000)]
    rows += [(f"X{i}", "GHOST", "P1") for i in range(900)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, product_id string")
    cust = spark.createDataFrame([("HOT",)] + [(f"C{i}",) for i in range(0, 50, 2)] + [("HOT",)], "customer_id string")
    prod = spark.createDataFrame([("P1",)], "product_id string")
    refs = [("customer_id", cust, "customer_id", "_c"), ("product_id", prod, "product_id", "_p")]
    got = sorted(r.transaction_id for r in keep_resolved(tx, refs, max_hot=10).collect())
    plain = tx.join(cust.distinct(), "customer_id", "left_semi").join(prod, "product_id", "left_semi")
    assert got == sorted(r.transaction_id for r in plain.collect())
    flags = with_key_found(tx, refs, max_hot=10).groupBy("_c").count().collect()
    assert {r._c: r["count"] for r in flags}[False] == 900 + sum(1 for i in range(3000) if i % 3 == 0 and (i % 50) % 2 == 1)


def test_drop_reasons_partition_every_row(spark):
    r = raw_set(
        spark,
        customers=({}, {"customer_id": "C2", "country": "XX"}),
        transactions=(
            {},
            {},
            {"transaction_id": "T2", "status": "shipped"},
            {"transaction_id": "T3", "customer_id": "C2"},
            {"transaction_id": "T4", "product_id": "P404"},
        ),
    )
    got = {(x.table_name, x.fate): x.rows for x in curation.drop_reasons(r).collect()}
    assert got == {
        ("customers", "kept"): 1,
        ("customers", "invalid"): 1,
        ("products", "kept"): 1,
        ("transactions", "kept"): 1,
        ("transactions", "duplicate"): 1,
        ("transactions", "invalid"): 1,
        ("transactions", "orphan_customer"): 1,
        ("transactions", "orphan_product"): 1,
    }


def test_revenue_anomaly(spark):
    rows = []
    for i in range(12):
        amt = "1000.00" if i == 11 else "10.00"
        rows.append({"transaction_id": f"T{i}", "total_amount": amt, "transaction_ts": f"2026-07-{i + 1:02d} 10:00:00"})
    r = raw_set(spark, transactions=rows)
    out = A.revenue_anomalies(curation.curate_all(r)["transactions"]).collect()
    assert len(out) == 1 and str(out[0].revenue) == "1000.00" and out[0].day == dt.date(2026, 7, 12)


def test_iqr_fences(spark):
    daily = spark.createDataFrame([(dt.date(2026, 7, i + 1), n) for i, n in enumerate([10, 11, 12, 13, 14, 100])], "day date, rows bigint")
    out = A.iqr_anomalies(daily).collect()
    # q1 = 11.25 and q3 = 13.75 (positions 1.25 and 3.75), iqr 2.5
    assert [(r.rows, r.low, r.high) for r in out] == [(100, 7.5, 17.5)]


def test_results_do_not_depend_on_the_session_time_zone(spark):
    df = raw(spark, "transactions", {"transaction_ts": "2026-03-08 02:30:00"}, {"transaction_id": "T2", "transaction_ts": "2026-03-09 10:00:00.5"})
    as_of = dt.datetime(2026, 3, 10, 2, 30, 0)

    def run():
        v = checks.freshness_verdict(df, "transaction_ts", as_of).first()
        days = sorted(tuple(r) for r in A.daily_volume(df).collect())
        typed = sorted(r.transaction_ts for r in curation.type_transactions(df).collect())
        return v.message, days, typed

    before = run()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert run() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before[0] == "latest transaction 0.7d old, threshold 2d"
