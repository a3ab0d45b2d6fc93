"""The backfilled history against a validation run repeated for every load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from vetline.plans import jobs, runs
from vetline.sources import tables

KEY = ("as_of", "table_name", "column_name", "check_name")


def rerun(raw, as_of):
    seen = {t: df.where(F.col("_loaded_at") <= F.lit(as_of)) for t, df in raw.items()}
    return {
        (as_of, r.table_name, r.column_name, r.check_name): (r.passed, r.total_rows, r.failed_rows)
        for r in runs.raw_verdicts(seen, as_of).collect()
    }


def history(df):
    return {tuple(r[c] for c in KEY): (r.passed, r.total_rows, r.failed_rows) for r in df.collect()}


def test_every_load_equals_a_rerun(spark, sf001, tmp_path):
    """Few rows, made up for the test, in which copies and parents land late."""
    day = lambda d: dt.datetime(2026, 5, d, 2)
    columns = {t: df.columns for t, df in tables.read_raw_all(spark, sf001).items()}
    customers = [("C1", "a", None, "2026-01-01", "ID", day(2)), ("C2", "b", "x", "bad", "XX", day(4)), ("C1", "a", "y", "2026-01-01", "ID", day(5)), (None, None, None, None, None, day(9))]
    products = [("P1", "p", None, "3", day(3)), ("P1", "p", "home", "$0", day(3)), ("P2", "q", "toys", None, day(6))]
    tx = lambda i, c, p, ts, d, q="1": (i, c, p, q, "2", "2", ts, "cod", "completed", day(d))
    transactions = [
        tx("T1", "C1", "P1", "2026-05-01 10:00:00", 2), tx("T1", "C1", "P1", "2026-05-01 10:00:00", 2), tx("T2", "C2", "P2", "bad-ts", 3, None),
        tx("T2", "C2", "P2", "2026-05-01 11:00:00.9", 5), tx("T2", None, "P9", "2026-04-01", 5), tx(None, "C2", None, None, 7), tx("T3", "C2", "P2", "2026-05-07", 8),
    ]
    for name, rows in (("customers", customers), ("products", products), ("transactions", transactions)):
        schema = tables.read_raw(spark, sf001, name).schema
        spark.createDataFrame(rows, schema).select(columns[name]).write.parquet(f"{tmp_path}/raw_{name}.parquet")
    raw = tables.read_raw_all(spark, str(tmp_path))
    want = {}
    for d in (2, 3, 5, 7, 8):
        want |= rerun(raw, day(d))
    assert len(want) == 5 * 34
    assert history(jobs.backfill_validation_history(spark, str(tmp_path))) == want


def test_whole_tables_at_some_loads(spark, sf001):
    raw = tables.read_raw_all(spark, sf001)
    found = jobs.backfill_validation_history(spark, sf001)
    found = history(found)
    loads = sorted({k[0] for k in found})
    assert len(found) == 34 * len(loads) == 34 * raw["transactions"].select("_loaded_at").distinct().count()
    for as_of in (loads[len(loads) // 2], loads[-1]):
        assert {k: v for k, v in found.items() if k[0] == as_of} == rerun(raw, as_of)


def test_no_transactions_means_no_loads(spark, sf001, tmp_path):
    for t in ("customers", "products", "transactions"):
        tables.read_raw(spark, sf001, t).limit(0).write.parquet(f"{tmp_path}/raw_{t}.parquet")
    assert jobs.backfill_validation_history(spark, str(tmp_path)).collect() == []
