"""Logged validation runs, curation and the full refresh, in their required order.

Each run materialises its verdicts once (a single append of a few dozen rows whose
ids continue after the stored maximum), then derives metrics, anomalies and the
status from the rows it wrote -- so nothing is re-evaluated and ids never shift.
Appends are keyed by run id: a rerun with the same ids skips what already landed,
which makes a restarted refresh leave history exactly as one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import anomalies as A
from vetline.operators import checks, curation, history, suites
from vetline.sources.store import QualityStore

Clock = Callable[[], dt.datetime]

TABLE_ORDER = ("customers", "products", "transactions")


@dataclass(frozen=True)
class RunOutcome:
    dataset: str
    run_id: str
    status: str
    checks: int
    failed: int
    anomalies: int


def _ordered_union(frames: list[DataFrame]) -> DataFrame:
    """Union verdict frames, numbering rows 1.. in list order, then rule order."""
    out = None
    base = 0
    for f in frames:
        g = f.withColumn("_seq", F.col(checks.ORDER_COLUMN) + F.lit(base))
        out = g if out is None else out.unionByName(g)
        base += 1000
    return out


def raw_verdicts(raw: dict[str, DataFrame], as_of: dt.datetime, suite_map=None) -> DataFrame:
    """The 34 verdicts of a raw run, with ``_seq`` giving their emission order."""
    s = suite_map or suites.SUITES
    parents = [checks.evaluate_suite(raw[t], s[t]) for t in ("customers", "products")]
    facts = checks.evaluate_fact_table(
        raw["transactions"], s["transactions"], suites.FOREIGN_KEYS, raw, "transaction_ts", as_of, suites.MAX_STALENESS_DAYS
    )
    return _ordered_union([*parents, facts])


def curated_verdicts(curated: dict[str, DataFrame], as_of: dt.datetime) -> DataFrame:
    frames = [
        checks.orphan_fk_verdict(curated[fk.child], fk.column, curated[fk.parent], fk.parent_column, fk.child, fk.parent, i)
        for i, fk in enumerate(suites.FOREIGN_KEYS)
    ]
    frames.append(checks.freshness_verdict(curated["transactions"], "transaction_ts", as_of, suites.MAX_STALENESS_DAYS))
    return _ordered_union(frames)


def number_verdicts(verdicts: DataFrame, run_id: str, first_id: int) -> DataFrame:
    """Give verdicts ids first_id, first_id+1, ... in emission order (a few dozen rows)."""
    w = Window.orderBy("_seq")
    return verdicts.select(
        (F.row_number().over(w) + F.lit(first_id - 1)).cast("bigint").alias("id"),
        F.lit(run_id).alias("run_id"),
        *[c for c in history.RESULT_COLUMNS if c not in ("id", "run_id")],
    )


def metric_points(verdicts: DataFrame, daily: DataFrame, run_id: str, now: dt.datetime) -> DataFrame:
    """row_count and check_failure_rate per table at ``now``, then the daily counts."""
    tm = history.table_metrics(verdicts.withColumn("run_id", F.lit(run_id))).select(
        "run_id", "table_name", "metric_name", "metric_value", parsing.ntz_literal(now).alias("captured_at")
    )
    return tm.unionByName(A.daily_count_points(daily, run_id))


def anomaly_rows(daily: DataFrame, run_id: str, now: dt.datetime, first_id: int) -> DataFrame:
    """Outlier days numbered first_id.. in ascending day order (one row per flagged day)."""
    w = Window.orderBy("day")
    return A.volume_anomalies(daily).select(
        (F.row_number().over(w) + F.lit(first_id - 1)).cast("bigint").alias("id"),
        F.lit(run_id).alias("run_id"),
        F.lit("transactions").alias("table_name"),
        F.lit("daily_transaction_count").alias("metric_name"),
        "observed_value",
        "expected_low",
        "expected_high",
        "z_score",
        parsing.ntz_literal(now).alias("detected_at"),
    )


def _now() -> dt.datetime:
    return checks.utc_now()


def logged_run(
    store: QualityStore,
    dataset: str,
    verdicts: DataFrame,
    tx: DataFrame,
    run_id: str,
    clock: Clock,
    n_verdicts: int,
) -> RunOutcome:
    """Log one run: start event, verdicts, metrics, anomalies, finish event.

    Steps already stored for ``run_id`` are skipped, so a rerun after a stop never
    doubles history.
    """
    started = clock()
    # a run id seen before means a restart: skip whatever that attempt already stored
    resumed = not store.run_rows("run_events", run_id).isEmpty()

    def stored_already(name: str) -> bool:
        return resumed and store.has_run_rows(name, run_id)

    if not stored_already("validation_runs"):
        store.log_run_event(run_id, dataset, "running", started)
    if not stored_already("check_results"):
        first = store.reserve_ids("check_results", run_id, n_verdicts)
        store.append("check_results", number_verdicts(verdicts, run_id, first).coalesce(1), run_id)
    stored = store.run_rows("check_results", run_id)
    now = clock()
    daily = A.daily_volume(tx, "transaction_ts")
    if not stored_already("metrics_timeseries"):
        store.append("metrics_timeseries", metric_points(stored, daily, run_id, now).coalesce(1), run_id)
    # the daily counts just logged are the series the anomalies are scored on
    logged_daily = (
        store.run_rows("metrics_timeseries", run_id)
        .where(F.col("metric_name") == "daily_transaction_count")
        .select(F.col("captured_at").cast("date").alias("day"), F.col("metric_value").cast("bigint").alias("rows"))
    )
    if not stored_already("anomalies"):
        # the flagged days are few (one row per day at most): count them, reserve, append
        n_days = A.volume_anomalies(logged_daily).count()
        first = store.reserve_ids("anomalies", run_id, n_days)
        store.append("anomalies", anomaly_rows(logged_daily, run_id, now, first).coalesce(1), run_id)
    st = history.run_status(stored).first()
    status = st["status"] if st else "passed"
    n_checks = st["checks"] if st else 0
    n_failed = st["failed"] if st else 0
    if not stored_already("validation_runs"):
        first_start = store.run_rows("run_events", run_id).agg(F.min("started_at")).first()
        store.log_run_event(run_id, dataset, status, first_start[0] or started, now)
    n_anoms = store.run_rows("anomalies", run_id).count()
    return RunOutcome(dataset, run_id, status, int(n_checks), int(n_failed), int(n_anoms))


def raw_validation_run(
    store: QualityStore,
    raw: dict[str, DataFrame],
    run_id: str | None = None,
    as_of: dt.datetime | None = None,
    clock: Clock = _now,
    suite_map=None,
) -> RunOutcome:
    """Validate the raw layer once and log it (34 verdicts, metrics, anomalies, status)."""
    run_id = run_id or str(uuid.uuid4())
    as_of = as_of or clock()
    s = suite_map or suites.SUITES
    n = sum(len(s[t].rules) for t in TABLE_ORDER) + len(suites.FOREIGN_KEYS) + 1
    return logged_run(store, "raw", raw_verdicts(raw, as_of, suite_map), raw["transactions"], run_id, clock, n)


def curated_validation_run(
    store: QualityStore,
    run_id: str | None = None,
    as_of: dt.datetime | None = None,
    clock: Clock = _now,
) -> RunOutcome:
    """Re-check the stored curated layer: two foreign keys and freshness, logged as a run."""
    run_id = run_id or str(uuid.uuid4())
    as_of = as_of or clock()
    cur = {t: store.curated(t) for t in TABLE_ORDER}
    n = len(suites.FOREIGN_KEYS) + 1
    return logged_run(store, "curated", curated_verdicts(cur, as_of), cur["transactions"], run_id, clock, n)


class CuratedWriteRefused(RuntimeError):
    pass


def build_curated(store: QualityStore, raw: dict[str, DataFrame], suite_map=None) -> DataFrame:
    """Build, guard and replace the three curated tables; parents before transactions.

    Each table is written once, as Parquet, into its slot that is not live (the
    written parents cut the lineage for the transaction gate). The guard reads only
    the key and required columns of what was written; only when no table breaks its
    key or not-null rules do all three go live together. A refused build leaves the
    live tables untouched. Returns per-table raw, curated and dropped counts.
    """
    s = suite_map or suites.SUITES
    slots = {
        "customers": store.stage_curated("customers", curation.curated_customers(raw["customers"], s["customers"])),
        "products": store.stage_curated("products", curation.curated_products(raw["products"], s["products"])),
    }
    cust = store.staged("customers", slots["customers"])
    prod = store.staged("products", slots["products"])
    tx = curation.curated_transactions(raw["transactions"], cust, prod, s["transactions"])
    slots["transactions"] = store.stage_curated("transactions", tx)
    frames = {t: store.staged(t, slots[t]) for t in TABLE_ORDER}
    bad = curation.write_guard(frames).collect()
    if bad:
        raise CuratedWriteRefused(f"curated write refused: {[r.asDict() for r in bad]}")
    store.publish_curated(slots)
    return curation_counts(raw, {t: store.curated(t) for t in TABLE_ORDER})


def curation_counts(raw: dict[str, DataFrame], curated: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for t in TABLE_ORDER:
        r = raw[t].agg(F.count(F.lit(1)).alias("raw_rows"))
        c = curated[t].agg(F.count(F.lit(1)).alias("curated_rows"))
        parts.append(r.crossJoin(c).select(F.lit(t).alias("table_name"), "raw_rows", "curated_rows"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name",
        F.col("raw_rows").cast("bigint"),
        F.col("curated_rows").cast("bigint"),
        (F.col("raw_rows") - F.col("curated_rows")).cast("bigint").alias("dropped"),
    )


def outcomes_frame(spark, outcomes: list[RunOutcome]) -> DataFrame:
    rows = [(o.dataset, o.run_id, o.status, o.checks, o.failed, o.anomalies) for o in outcomes]
    return spark.createDataFrame(
        rows, "dataset string, run_id string, status string, checks bigint, failed bigint, anomalies bigint"
    )


def refresh_from_raw(
    store: QualityStore,
    raw_run_id: str,
    curated_run_id: str,
    as_of: dt.datetime | None = None,
    clock: Clock = _now,
    stop_after: str | None = None,
    suite_map: dict | None = None,
    raw: dict[str, DataFrame] | None = None,
) -> list[RunOutcome]:
    """Validate raw, build curated, validate curated -- on ``raw``, else the tables landed in ``store``.

    ``suite_map`` replaces the shipped suites in both steps: rows that fail an added rule are
    logged by the raw run and kept out of the curated tables.

    ``stop_after`` ('raw_run' or 'curation') ends the refresh early, as a crash would.
    """
    raw = raw or store.raw_all()
    r = raw_validation_run(store, raw, raw_run_id, as_of, clock, suite_map)
    if stop_after == "raw_run":
        raise InterruptedError("refresh stopped after the raw run")
    build_curated(store, raw, suite_map)
    if stop_after == "curation":
        raise InterruptedError("refresh stopped after curation")
    c = curated_validation_run(store, curated_run_id, as_of, clock)
    return [r, c]
