"""Every job with reference SQL returns exactly what the SQL returns (order-insensitive)."""

from __future__ import annotations

import pytest

from tests.oracle import diff, duck, rows_of, sql_rows
from vetline.plans.reference_sql import oracle_queries

ORACLE = oracle_queries()


def test_logged_raw_run_equals_its_parts(spark, sf001):
    import datetime as dt

    from pyspark.sql import functions as F

    from vetline.plans import runs
    from vetline.session import fresh_store_root
    from vetline.sources import tables
    from vetline.sources.store import QualityStore

    as_of = dt.datetime(2026, 8, 2, 0, 0, 0)
    store = QualityStore(spark, fresh_store_root(spark, "oracle-run"), history_base=sf001)
    runs.raw_validation_run(store, tables.read_raw_all(spark, sf001), "oracle-run", as_of, lambda: as_of)
    logged = store.run_rows("check_results", "oracle-run")
    con = duck(sf001)
    start = con.sql("SELECT max(id) FROM check_results").fetchall()[0][0]
    ids = sorted(r.id for r in logged.collect())
    assert ids == list(range(start + 1, start + 35))
    cols = [c for c in logged.columns if c not in ("id", "run_id")]
    got = rows_of(logged.select(*[F.col(c) for c in ("table_name", "column_name", "check_name", "dimension", "passed", "total_rows", "failed_rows", "failure_rate", "threshold", "severity", "message")]))
    parts = sql_rows(con, ORACLE["validate_suite"]) + sql_rows(con, ORACLE["orphan_fk_verdicts"])
    fresh = [r for r in got if r[2] == "max_staleness_days"]
    assert sorted([r for r in got if r[2] != "max_staleness_days"], key=repr) == sorted(parts, key=repr)
    assert len(fresh) == 1 and len(cols) == 11
