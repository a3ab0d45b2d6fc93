"""Every defect of the drill is found by its check, on the same rows every time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests import brute
from vetline.operators import drill, suites
from vetline.plans import jobs
from vetline.sources import tables


@pytest.mark.parametrize("bits", [16, 4])
def test_threshold_picks_exactly_the_asked_rows(spark, monkeypatch, bits):
    monkeypatch.setattr(drill, "BITS", bits)
    df = spark.range(3000).withColumn("key", F.concat(F.lit("T"), "id"))
    for rows in (0, 1, 89, 90, 2999, 3000):
        limit = drill.hash_threshold(df, "key", rows)
        assert df.where(drill.row_hash("key") <= limit).count() == rows
        assert drill.hash_threshold(df.repartition(7), "key", rows) == limit


def test_each_check_finds_its_defect(spark, sf001):
    kept = len(brute.curated(sf001)["transactions"])
    some = -(-3 * kept // 100)
    got = {r.defect: tuple(r)[1:] for r in jobs.defect_drill(spark, sf001).collect()}
    assert got.pop("spike")[:3] == ("transaction_ts", "volume_anomaly", kept)
    assert got == {
        "null": ("status", "not_nullable", some, 0, some),
        "malformed": ("unit_price", "validity_numeric_castable", some, 0, some),
        "orphan": ("customer_id", "referential_integrity", some, 0, some),
        "repeated": ("transaction_id", "field_uniqueness", some, 0, 2 * some),
        "stale": ("transaction_ts", "max_staleness_days", kept, 0, kept),
    }


def test_nothing_to_damage(spark, sf001):
    raw = tables.read_raw_all(spark, sf001)
    rows = drill.defect_drill(raw["transactions"].limit(0), suites.TRANSACTIONS, raw["customers"].limit(0)).collect()
    assert len(rows) == 6 and all(r.damaged_rows == r.failed_before == r.failed_after == 0 for r in rows)
