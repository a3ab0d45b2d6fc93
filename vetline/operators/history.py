"""Report queries over the quality history: runs, verdicts, metrics and anomalies.

The history grows with every run, so every "latest per group" here is an aggregate
(``max`` of an ordered struct, partially aggregated map-side) rather than a window
over few huge partitions, and per-run counts are pre-aggregated by ``run_id``
before they meet the runs table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions.verdicts import half_up_round
from vetline.operators.rules import DIMENSIONS

RESULT_COLUMNS = (
    "id",
    "run_id",
    "table_name",
    "column_name",
    "dimension",
    "check_name",
    "passed",
    "total_rows",
    "failed_rows",
    "failure_rate",
    "threshold",
    "severity",
    "message",
)


def _count_by_run(df: DataFrame, name: str, failed: bool = False) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias(name)]
    if failed:
        aggs.append(F.count_if(~F.col("passed")).alias("failed"))
    return df.groupBy("run_id").agg(*aggs)


def table_metrics(results: DataFrame) -> DataFrame:
    """Per (run_id, table_name): 'row_count' (largest total_rows) and 'check_failure_rate'."""
    agg = results.groupBy("run_id", "table_name").agg(
        F.coalesce(F.max("total_rows").cast("double"), F.lit(0.0)).alias("row_count"),
        (F.count_if(~F.col("passed")) / F.count(F.lit(1))).cast("double").alias("check_failure_rate"),
    )
    return agg.select("run_id", "table_name", F.expr("stack(2, 'row_count', row_count, 'check_failure_rate', check_failure_rate) as (metric_name, metric_value)"))


def status_from_counts(failed_high: F.Column, failed_any: F.Column) -> F.Column:
    return F.when(failed_high > 0, F.lit("failed")).when(failed_any > 0, F.lit("warning")).otherwise(F.lit("passed"))


def run_status(results: DataFrame) -> DataFrame:
    """Per run with verdicts: checks, failed, status (failed / warning / passed)."""
    failed = ~F.col("passed")
    agg = results.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & F.col("severity").isin("critical", "high")).alias("_high"),
    )
    return agg.select("run_id", "checks", "failed", status_from_counts(F.col("_high"), F.col("failed")).alias("status"))


def run_summary(runs: DataFrame, results: DataFrame, anomalies: DataFrame) -> DataFrame:
    r = _count_by_run(results, "checks", failed=True)
    a = _count_by_run(anomalies, "anomalies")
    out = runs.select("run_id", "dataset", "status").join(r, "run_id", "left").join(a, "run_id", "left")
    return out.select(
        "run_id",
        "dataset",
        "status",
        F.coalesce("checks", F.lit(0)).cast("bigint").alias("checks"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
        F.coalesce("anomalies", F.lit(0)).cast("bigint").alias("anomalies"),
    )


def latest_runs(runs: DataFrame) -> DataFrame:
    """Newest run per dataset by started_at (ties: greater run_id), whatever its status."""
    best = runs.groupBy("dataset").agg(
        F.max(F.struct("started_at", "run_id", "status", "finished_at")).alias("b")
    )
    return best.select("b.run_id", "dataset", "b.status", "b.started_at", "b.finished_at").orderBy("dataset")


def run_history(runs: DataFrame) -> DataFrame:
    return runs.select("run_id", "dataset", F.upper("status").alias("status"), "started_at", "finished_at").orderBy(
        "started_at", "run_id"
    )


def latest_check_results(runs: DataFrame, results: DataFrame) -> DataFrame:
    """All verdicts of each dataset's newest run, with the dataset."""
    # one row per dataset: a bounded broadcast spares the results a shuffle
    latest = latest_runs(runs).select("run_id", "dataset")
    out = results.join(F.broadcast(latest), "run_id")
    return out.select("dataset", *RESULT_COLUMNS).orderBy(
        "dataset", "dimension", "table_name", F.col("column_name").asc_nulls_last(), "id"
    )


def threshold_headroom(runs: DataFrame, results: DataFrame) -> DataFrame:
    """How far each null-rate verdict of the newest run per dataset lies from its threshold.

    The observed rate is taken from the counts, unrounded; headroom below zero is beyond the
    threshold. A dataset whose newest run logged no such verdict has no rows.
    """
    total, failed = F.col("total_rows"), F.col("failed_rows")
    rate = F.when(total.isNull() | failed.isNull(), None).when(total == 0, F.lit(0.0)).otherwise(F.try_divide(failed, total))
    latest = latest_check_results(runs, results).where(F.col("check_name") == "null_rate").withColumn("observed_rate", rate)
    return latest.select(
        "id", "dataset", "run_id", "table_name", "column_name", "observed_rate", "threshold",
        (F.col("threshold") - F.col("observed_rate")).alias("headroom"), "passed",
    )


def check_drilldown(
    runs: DataFrame,
    results: DataFrame,
    dataset: str = "raw",
    dimensions: Sequence[str] = DIMENSIONS,
    failing_only: bool = True,
) -> DataFrame:
    latest = latest_check_results(runs, results).where(
        (F.col("dataset") == dataset) & F.col("dimension").isin(list(dimensions))
    )
    if failing_only:
        latest = latest.where(~F.col("passed"))
    return latest.orderBy("passed", F.asc_nulls_last("severity"), "table_name", "column_name", "check_name").select(
        "table_name",
        "column_name",
        "dimension",
        "check_name",
        "passed",
        "total_rows",
        "failed_rows",
        "failure_rate",
        "threshold",
        "severity",
        "message",
    )


def _with_dataset(df: DataFrame, runs: DataFrame) -> DataFrame:
    return df.join(runs.select("run_id", "dataset"), "run_id")


def row_count_trend(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    m = _with_dataset(metrics.where(F.col("metric_name") == "row_count"), runs)
    return m.select("run_id", "table_name", "dataset", "captured_at", "metric_value").orderBy("table_name", "captured_at")


def metrics_history(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    m = _with_dataset(metrics, runs)
    return m.select("run_id", "table_name", "metric_name", "metric_value", "captured_at", "dataset").orderBy("captured_at")


def anomaly_log(anomalies: DataFrame, runs: DataFrame) -> DataFrame:
    a = _with_dataset(anomalies, runs)
    return a.select(
        "id",
        "run_id",
        "table_name",
        "metric_name",
        "observed_value",
        "expected_low",
        "expected_high",
        "z_score",
        "detected_at",
        "dataset",
    ).orderBy(F.col("detected_at").desc(), "id")


def quality_scorecard(runs: DataFrame, results: DataFrame, anomalies: DataFrame) -> DataFrame:
    latest = latest_runs(runs)
    status = latest.agg(
        F.max(F.when(F.col("dataset") == "raw", F.upper("status"))).alias("raw_status"),
        F.max(F.when(F.col("dataset") == "curated", F.upper("status"))).alias("curated_status"),
    )
    checks = latest_check_results(runs, results).agg(
        F.count_if(F.col("passed")).alias("checks_passed"),
        F.count_if(~F.col("passed")).alias("checks_failed"),
        F.count(F.lit(1)).alias("checks_total"),
    )
    anoms = anomalies.join(runs.select("run_id"), "run_id", "left_semi").agg(F.count(F.lit(1)).alias("anomalies_total"))
    # three global aggregates: one row each
    out = status.crossJoin(checks).crossJoin(anoms)
    return out.select(
        F.coalesce("raw_status", F.lit("N/A")).alias("raw_status"),
        F.coalesce("curated_status", F.lit("N/A")).alias("curated_status"),
        F.col("checks_passed").cast("bigint"),
        F.col("checks_failed").cast("bigint"),
        F.col("checks_total").cast("bigint"),
        F.col("anomalies_total").cast("bigint"),
    )


def checks_by_dimension(runs: DataFrame, results: DataFrame, dataset: str = "raw") -> DataFrame:
    spark = runs.sparkSession
    spine = spark.createDataFrame([(i, d) for i, d in enumerate(DIMENSIONS)], "ord int, dimension string")
    latest = latest_check_results(runs, results).where(F.col("dataset") == dataset)
    counts = latest.groupBy("dimension").agg(
        F.count_if(F.col("passed")).alias("passed"), F.count_if(~F.col("passed")).alias("failed")
    )
    out = spine.join(counts, "dimension", "left").orderBy("ord")
    return out.select(
        "dimension",
        F.coalesce("passed", F.lit(0)).cast("bigint").alias("passed"),
        F.coalesce("failed", F.lit(0)).cast("bigint").alias("failed"),
    )


def latest_row_counts(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    raw_runs = runs.where(F.col("dataset") == "raw").select("run_id")
    m = metrics.where(F.col("metric_name") == "row_count").join(raw_runs, "run_id", "left_semi")
    best = m.groupBy("table_name").agg(F.max(F.struct("captured_at", "metric_value")).alias("b"))
    return best.select("table_name", F.col("b.metric_value").alias("row_count"))


def gate_effectiveness(curated_counts: DataFrame, raw_counts: DataFrame) -> DataFrame:
    """curated (table_name, row_count) against logged raw (table_name, row_count)."""
    c = curated_counts.select("table_name", F.col("row_count").cast("bigint").alias("curated"))
    r = raw_counts.select("table_name", F.col("row_count").alias("raw"))
    out = c.join(r, "table_name", "left")
    dropped = F.col("raw") - F.col("curated").cast("double")
    pct = F.when(F.col("raw") != 0, half_up_round(F.lit(100.0) * dropped / F.col("raw"), 1))
    return out.select("table_name", "curated", "raw", dropped.alias("dropped"), pct.alias("dropped_pct"))


def daily_series_latest(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    m = metrics.where(F.col("metric_name") == "daily_transaction_count").join(
        runs.select("run_id", "started_at"), "run_id"
    )
    best = m.groupBy("captured_at").agg(F.max(F.struct("started_at", "run_id", "metric_value")).alias("b"))
    return best.select("captured_at", F.col("b.metric_value").alias("metric_value"), F.col("b.run_id").alias("run_id"))


def expected_band(daily: DataFrame) -> DataFrame:
    """points, mean, population stddev, low and high = mean -/+ 3 stddev; no row when empty."""
    from vetline.operators.anomalies import series_stats

    stats = series_stats(daily, "metric_value")
    return stats.where(F.col("points") > 0).select(
        F.col("points").cast("bigint"),
        "mean",
        "stddev",
        (F.col("mean") - F.lit(3.0) * F.col("stddev")).alias("low"),
        (F.col("mean") + F.lit(3.0) * F.col("stddev")).alias("high"),
    )


def anomaly_markers(daily: DataFrame, anomalies: DataFrame) -> DataFrame:
    values = anomalies.where(F.col("metric_name") == "daily_transaction_count").select(F.col("observed_value").alias("_v"))
    return daily.join(values, daily["metric_value"] == values["_v"], "left_semi").select("captured_at", "metric_value")


def anomaly_day_history(anomalies: DataFrame, metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Every (dataset, day) that a run ever flagged as a volume outlier, and whether the newest still does.

    An anomaly stores no day; it is the day of the count that the same run logged with its value.
    Repeated points or anomalies change nothing.
    """
    daily = F.col("metric_name") == "daily_transaction_count"
    flagged = anomalies.where(daily).select("run_id", "observed_value").distinct()
    points = metrics.where(daily).select(
        "run_id", F.col("metric_value").alias("observed_value"), F.col("captured_at").cast("date").alias("day")
    )
    finished = runs.where(F.col("finished_at").isNotNull())
    newest = finished.groupBy("dataset").agg(F.max(F.struct("started_at", "run_id")).alias("_newest"))
    started = runs.select("run_id", "dataset", "started_at").join(newest, "dataset", "left")
    flags = flagged.join(points, ["run_id", "observed_value"]).join(started, "run_id")
    return flags.groupBy("dataset", "day").agg(
        F.count_distinct("run_id").alias("runs_flagged"),
        F.min("started_at").alias("first_flagged_at"),
        F.max("started_at").alias("last_flagged_at"),
        F.max(F.struct("started_at", "run_id", "observed_value"))["observed_value"].alias("last_observed_value"),
        F.coalesce(F.bool_or(F.col("run_id") == F.col("_newest.run_id")), F.lit(False)).alias("still_flagged"),
    )


def needed_metrics(metrics: DataFrame, runs: DataFrame, anomalies: DataFrame) -> DataFrame:
    """The metric points that reports still need; all reports give the same on them as on all points.

    Every rerun logs all daily counts again. Of these, only the newest run's point of each day stays,
    and points that an anomaly refers to, which tell its day. Other metrics of known runs stay whole.
    """
    daily = F.col("metric_name") == "daily_transaction_count"
    known = metrics.join(runs.select("run_id", "started_at"), "run_id")
    latest = F.max(F.struct("started_at", "run_id", "metric_value", "table_name")).alias("b")
    series = known.where(daily).groupBy("metric_name", "captured_at").agg(latest)
    series = series.select("b.run_id", "b.table_name", "metric_name", "b.metric_value", "captured_at")
    flagged = anomalies.where(daily).select("run_id", F.col("observed_value").alias("metric_value"))
    named = known.where(daily).select(*metrics.columns).join(flagged, ["run_id", "metric_value"], "left_semi")
    points = series.select(*metrics.columns).unionByName(named).distinct()
    return known.where(~daily).select(*metrics.columns).unionByName(points)


def unfinished_runs(runs: DataFrame, results: DataFrame) -> DataFrame:
    newest = runs.groupBy("dataset").agg(F.max("started_at").alias("_newest"))
    open_runs = runs.where(F.col("finished_at").isNull() | (F.col("status") == "running"))
    counts = _count_by_run(results.join(open_runs.select("run_id"), "run_id", "left_semi"), "verdicts")
    out = open_runs.join(counts, "run_id", "left").join(newest, "dataset")
    return out.select(
        "run_id",
        "dataset",
        "started_at",
        F.coalesce("verdicts", F.lit(0)).cast("bigint").alias("verdicts"),
        (F.col("started_at") < F.col("_newest")).alias("superseded"),
    )


def run_outcomes_by_day(runs: DataFrame) -> DataFrame:
    s = F.col("status")
    return runs.groupBy(F.col("started_at").cast("date").alias("day"), "dataset").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(s == "passed").alias("passed"),
        F.count_if(s == "warning").alias("warning"),
        F.count_if(s == "failed").alias("failed"),
        F.count_if(s == "running").alias("running"),
    )


CHECK_KEY = ("dataset", "table_name", "column_name", "check_name")


def _runs_with_verdicts(runs: DataFrame, results: DataFrame) -> DataFrame:
    return runs.join(results.select("run_id"), "run_id", "left_semi").select("run_id", "dataset", "started_at")


def verdict_changes(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Checks whose outcome or failed_rows differ between each dataset's last two runs with verdicts."""
    rv = _runs_with_verdicts(runs, results)
    last = rv.groupBy("dataset").agg(F.max(F.struct("started_at", "run_id")).alias("b")).select(
        "dataset", F.col("b.run_id").alias("latest_run")
    )
    rest = rv.join(last, rv["run_id"] == last["latest_run"], "left_anti")
    prev = rest.groupBy("dataset").agg(F.max(F.struct("started_at", "run_id")).alias("b")).select(
        "dataset", F.col("b.run_id").alias("previous_run")
    )
    pair = last.join(prev, "dataset")
    r = results.select("run_id", "table_name", "column_name", "check_name", "passed", "failed_rows")
    lat = r.join(pair.select("dataset", F.col("latest_run").alias("run_id")), "run_id").drop("run_id")
    pre = r.join(pair.select("dataset", F.col("previous_run").alias("run_id")), "run_id").drop("run_id")
    cond = [lat[c].eqNullSafe(pre[c]) for c in CHECK_KEY]
    j = lat.alias("l").join(pre.alias("p"), cond, "full_outer")
    out = j.select(
        *[F.coalesce(F.col(f"l.{c}"), F.col(f"p.{c}")).alias(c) for c in CHECK_KEY],
        F.col("p.passed").alias("previous_passed"),
        F.col("l.passed").alias("latest_passed"),
        F.col("p.failed_rows").alias("previous_failed_rows"),
        F.col("l.failed_rows").alias("latest_failed_rows"),
        F.col("l.check_name").isNull().alias("_no_l"),
        F.col("p.check_name").isNull().alias("_no_p"),
    )
    changed = (
        F.col("_no_l")
        | F.col("_no_p")
        | ~F.col("previous_passed").eqNullSafe(F.col("latest_passed"))
        | ~F.col("previous_failed_rows").eqNullSafe(F.col("latest_failed_rows"))
    )
    return out.where(changed).drop("_no_l", "_no_p")


def row_count_changes(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Each row_count point with its predecessor per (dataset, table_name).

    A two-level lag keeps the work spread out: points are windowed within
    (group, hour) buckets, and the first point of a bucket takes the last point of
    the nearest earlier bucket, found with a lag over the per-bucket summaries.
    """
    m = _with_dataset(metrics.where(F.col("metric_name") == "row_count"), runs).select(
        "dataset", "table_name", "run_id", "captured_at", "metric_value"
    )
    ts = F.col("captured_at")
    m = m.withColumn(
        "_bucket",
        F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0).cast("decimal(8,6)")),
    )
    order = ["captured_at", "run_id", "metric_value"]
    within = Window.partitionBy("dataset", "table_name", "_bucket").orderBy(*order)
    m = m.withColumn("_prev", F.lag("metric_value").over(within)).withColumn("_pos", F.row_number().over(within))
    last_in_bucket = m.groupBy("dataset", "table_name", "_bucket").agg(
        F.max(F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy("dataset", "table_name").orderBy("_bucket")
    carry = last_in_bucket.select(
        "dataset", "table_name", "_bucket", F.lag(F.col("_last.metric_value")).over(across).alias("_carry")
    )
    m = m.join(carry, ["dataset", "table_name", "_bucket"], "left")
    prev = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    out = m.select("dataset", "table_name", "run_id", "captured_at", prev.alias("previous_value"), "metric_value")
    out = out.where(F.col("previous_value").isNotNull())
    change = F.col("metric_value") - F.col("previous_value")
    return out.select(
        "dataset",
        "table_name",
        "run_id",
        "captured_at",
        "previous_value",
        "metric_value",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, F.lit(100.0) * change / F.col("previous_value")).alias("change_pct"),
    )


def check_failure_trend(results: DataFrame, runs: DataFrame) -> DataFrame:
    r = results.join(runs.select("run_id", "dataset", "started_at"), "run_id")
    failed = ~F.col("passed")
    agg = r.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(failed).alias("failures"),
        F.max("failure_rate").alias("max_failure_rate"),
        F.max(F.when(failed, F.col("started_at"))).alias("last_failed_at"),
    )
    return agg.select(
        *CHECK_KEY,
        F.col("verdicts").cast("bigint"),
        F.col("failures").cast("bigint"),
        (F.col("failures") / F.col("verdicts")).cast("double").alias("failure_share"),
        "max_failure_rate",
        "last_failed_at",
    )


def latest_verdict_per_check(results: DataFrame, runs: DataFrame) -> DataFrame:
    r = results.join(runs.select("run_id", "dataset", "started_at"), "run_id")
    best = r.groupBy(*CHECK_KEY).agg(
        F.max(
            F.struct("started_at", "id", "run_id", "passed", "failed_rows", "failure_rate", "severity")
        ).alias("b")
    )
    return best.select(
        *CHECK_KEY,
        "b.run_id",
        "b.started_at",
        "b.passed",
        "b.failed_rows",
        "b.failure_rate",
        "b.severity",
    )


def null_rate_trend(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Each logged null-rate verdict with its run: the NULL share against its tolerance.

    One row per null_rate verdict of a known run: dataset, table_name, column_name, run_id,
    started_at, null_share = failed_rows / total_rows (unrounded; NULL without rows),
    threshold and headroom = threshold - null_share, so a tolerance being approached shows
    before the verdict fails.
    """
    r = results.where(F.col("check_name") == "null_rate").join(runs.select("run_id", "dataset", "started_at"), "run_id")
    share = F.when(F.col("total_rows") > 0, F.col("failed_rows") / F.col("total_rows")).cast("double")
    return r.select(
        "dataset",
        "table_name",
        "column_name",
        "run_id",
        "started_at",
        share.alias("null_share"),
        "threshold",
        (F.col("threshold") - share).alias("headroom"),
    )
