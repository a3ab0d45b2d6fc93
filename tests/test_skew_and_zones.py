"""Balanced key lookups, repeated keys without joins, zone-free ages, and rules of one's own."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vetline.operators import checks, curation, defects, joins, profiling, suites
from vetline.plans import jobs, runs
from vetline.sources import tables
from vetline.sources.store import QualityStore


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_null_and_hot_keys_are_spread(spark):
    key = F.when(F.col("id") % 2 == 0, None).when(F.col("id") % 4 == 1, "hot").otherwise(F.col("id").cast("string"))
    rows = spark.range(20_000).select("id", key.alias("k"))
    parents = spark.createDataFrame([("hot",), ("3",)], "p string")
    off = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in off}
    try:
        for k, v in off.items():
            spark.conf.set(k, v)
        found = joins.with_key_found(rows, [("k", parents, "p", "found")])
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
        assert found.where("found").count() == 5001
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) < 2 * 20_000 / 8


def test_gate_dedupes_transactions_once(spark, sf001):
    raw = tables.read_raw_all(spark, sf001, ordered=True)
    parents = {t: tables.read_raw(spark, sf001, t) for t in ("customers", "products")}
    gated = curation.curated_transactions(raw["transactions"], parents["customers"], parents["products"])
    assert _plan(gated).count("raw_transactions.parquet") == 1


def test_repeated_keys_are_listed_without_a_join(spark):
    rows = [("a", None)] * 3 + [("b", "x"), (None, "x"), (None, "x")]
    names = suites.RAW_COLUMNS["customers"]
    df = spark.createDataFrame(rows, "customer_id string, name string")
    df = df.select("customer_id", *(F.lit("x").alias(c) for c in names if c != "customer_id"))
    failures = checks.failure_cases(df, suites.CUSTOMERS).where("check_name = 'field_uniqueness'")
    assert "Join" not in _plan(failures)
    assert [tuple(r) for r in failures.collect()] == [("customers", "a", "customer_id", "field_uniqueness", "a")] * 3


def test_ages_ignore_clock_changes_of_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = spark.createDataFrame([("2026-03-06 02:30:00",)], "transaction_ts string")
        assert checks.freshness_verdict(rows, "transaction_ts", dt.datetime(2026, 3, 8, 2, 30)).first().passed
        loaded = F.lit("2026-03-08 03:30:00").cast("timestamp_ntz").alias("_loaded_at")
        lag = profiling.load_lag_by_batch(spark.range(1).select(F.lit("2026-03-08 02:30:00").alias("transaction_ts"), loaded))
        assert lag.first().max_lag_hours == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_stale_times_make_freshness_fail(spark):
    rows = spark.createDataFrame([("T1", "2026-07-30 10:00:00"), ("T2", "bad-ts"), ("T3", None)], "transaction_id string, transaction_ts string")
    stale = defects.inject_defects(rows, defects.DefectPlan("transaction_id", stale=("transaction_ts", 30)))
    now = dt.datetime(2026, 7, 31)
    assert checks.freshness_verdict(rows, "transaction_ts", now).first().passed
    assert not checks.freshness_verdict(stale, "transaction_ts", now).first().passed
    assert [r.transaction_ts for r in stale.orderBy("transaction_id").collect()] == ["2026-06-30 10:00:00", "bad-ts", None]


@pytest.mark.parametrize(("email", "fails"), [("a@b", 0), ("a@b\n", 1), ("a@ b", 1), ("@b", 1), (None, 0)])
def test_email_shape(spark, email, fails):
    df = spark.createDataFrame([(email,)], "email string")
    assert df.where(jobs.email_shape_rule().flag(F.col("email"))).count() == fails


def test_own_rules_keep_rows_out_of_a_refresh(spark, sf001, tmp_path):
    store = QualityStore(spark, str(tmp_path / "store"))
    for table, df in tables.read_raw_all(spark, sf001).items():
        if table == "customers":  # made-up text that is no address
            df = df.withColumn("email", F.when(F.crc32("email") % 10 == 0, "no address").otherwise(F.col("email")))
        store.write_raw(table, df.limit(2000))
    own = suites.SUITES | {"customers": jobs.customers_with_email_rule()}
    runs.refresh_from_raw(store, "raw", "curated", dt.datetime(2026, 8, 1), suite_map=own)
    rule = jobs.email_shape_rule()
    assert store.run_rows("check_results", "raw").where(F.col("check_name") == rule.check_name).count() == 1
    assert store.raw("customers").where(rule.flag(F.col("email"))).count() > 0
    assert store.curated("customers").where(rule.flag(F.col("email"))).count() == 0


def test_copies_are_counted_on_narrow_rows(spark):
    # loads differ for the first two rows only; NULLs and lengths must not make different rows alike
    rows = [("a", None, 1), ("a", None, 2), (None, "a", 1), (None, "a", 1), ("a", "1:b", 1), ("a1:", "b", 1), ("a", "", None)]
    df = spark.createDataFrame(rows, "x string, y string, _loaded_at int")
    copies = profiling.whole_row_duplicates(df, "t", ("x", "y"))
    assert "Expand" not in _plan(copies)
    assert [tuple(r) for r in copies.collect()] == [("t", 7, 5, 2, 1)]
    assert [tuple(r) for r in profiling.whole_row_duplicates(df.limit(0), "t", ("x", "y")).collect()] == [("t", 0, 0, 0, 0)]


def test_columns_are_profiled_on_narrow_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", "b"), (None, "a"), ("b", "")], "x string, y string")
    profile = profiling.column_profile(df, "t", ("x", "y"))
    assert "Expand" not in _plan(profile)
    assert [(r.column_name, r.rows, r.nulls, r.distinct_values) for r in profile.collect()] == [("x", 4, 1, 2), ("y", 4, 1, 3)]
    assert [tuple(r)[2:] for r in profiling.column_profile(df.limit(0), "t", ("x", "y")).collect()] == [(0, 0, 0.0, 0, 0.0)] * 2


def test_input_order_carries_short_paths(spark, tmp_path):
    # made-up loads in subfolders: file names alone would order them the wrong way round
    for load, name in (("load=1", "b"), ("load=2", "a")):
        spark.createDataFrame([("T1", name)], "transaction_id string, status string").coalesce(1).write.parquet(
            str(tmp_path / "raw_transactions.parquet" / load)
        )
    found = tables.read_raw(spark, str(tmp_path), "transactions", ordered=True).orderBy(tables.SOURCE_FILE).collect()
    assert [r.status for r in found] == ["b", "a"]
    assert all(r[tables.SOURCE_FILE].startswith(".parquet/load=") for r in found)


def test_transactions_are_typed_before_the_parent_lookups(spark, sf001):
    raw = tables.read_raw(spark, sf001, "transactions", ordered=True)
    parents = {t: tables.read_raw(spark, sf001, t) for t in ("customers", "products")}
    plan = _plan(curation.curated_transactions(raw, parents["customers"], parents["products"]))
    # from the result down: two joins for each parent, and only then the typing
    assert plan[: plan.index("AS quantity")].count("Join") == 4
