"""Defect injection is reproducible and the shipped rules catch every kind of defect."""

from __future__ import annotations

from tests.helpers import verdicts_by_name
from vetline.operators import anomalies as A
from vetline.operators import checks, defects, suites
from vetline.sources import tables


def test_injection_is_reproducible_and_caught(spark, sf001):
    clean = tables.business(tables.read_raw(spark, sf001, "transactions"))
    dirty = defects.inject_transaction_defects(clean)
    again = defects.inject_transaction_defects(clean.repartition(3))
    assert sorted(map(tuple, dirty.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    before = verdicts_by_name(checks.evaluate_suite(clean, suites.TRANSACTIONS))
    after = verdicts_by_name(checks.evaluate_suite(dirty, suites.TRANSACTIONS))
    for key in [
        ("quantity", "validity_numeric_castable"),
        ("unit_price", "validity_numeric_castable"),
        ("transaction_ts", "validity_timestamp_castable"),
        ("status", "validity_status_isin"),
        ("status", "not_nullable"),
        ("transaction_id", "field_uniqueness"),
        ("quantity", "null_rate"),
    ]:
        assert after[key]["failed_rows"] > before[key]["failed_rows"], key
    orphans = checks.orphan_values(dirty, "customer_id", tables.read_raw(spark, sf001, "customers"), "customer_id")
    assert orphans.where("value = 'C_ORPHAN'").count() == 1
    spike = A.daily_volume(dirty).where("day = DATE'2026-06-20'").first().rows
    base = A.daily_volume(clean).where("day = DATE'2026-06-20'").first().rows
    assert spike > base
