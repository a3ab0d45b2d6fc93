"""Daily volume series and their outliers.

The daily count is a partial-then-final aggregation whose result has one row per
calendar day (bounded by the time span, not by the data). Series statistics are a
global aggregate of that small frame -- one row -- joined back by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.functions import parsing


def _ts(df: DataFrame, ts_column: str) -> Column:
    if dict(df.dtypes)[ts_column] == "string":
        return parsing.to_timestamp_ntz(F.col(ts_column))
    return F.col(ts_column)


def daily_volume(df: DataFrame, ts_column: str = "transaction_ts") -> DataFrame:
    """(day, rows): rows per calendar day of the valid timestamps; no zero days."""
    day = _ts(df, ts_column).cast("date")
    return df.select(day.alias("day")).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count(F.lit(1)).alias("rows")
    )


def series_stats(series: DataFrame, value: str) -> DataFrame:
    """One row: points, mean and population standard deviation of ``value``.

    Integer and decimal series use exact moments -- n, sum(x) and sum(x * x) in
    decimal arithmetic -- and convert once to double:
    ``mean = sum / n`` and ``var = (n * sum(x * x) - sum(x)^2) / n^2``. The result
    does not depend on how rows were partitioned or in which order partial sums
    merged, so reruns and other engines agree to the last bit. Double series are
    taken in millionths (rounded once, deterministically) and treated the same way.
    """
    dtype = dict(series.dtypes)[value]
    exact = dtype in ("tinyint", "smallint", "int", "bigint") or dtype.startswith("decimal")
    # doubles are taken in exact millionths (deterministic rounding, then integer moments)
    unit = 1.0 if exact else 1e6
    if exact:
        x = F.col(value) if dtype.startswith("decimal") else F.col(value).cast("decimal(38,0)")
    else:
        x = F.round(F.col(value) * F.lit(unit)).cast("decimal(38,0)")
    agg = series.agg(F.count(F.lit(1)).alias("points"), F.sum(x).alias("_s1"), F.sum(x * x).alias("_s2"))
    n = F.col("points")
    num = n.cast("decimal(20,0)") * F.col("_s2") - F.col("_s1") * F.col("_s1")
    var = num.cast("double") / (n.cast("double") * n.cast("double"))
    mean = F.col("_s1").cast("double") / n.cast("double")
    sd = F.sqrt(F.greatest(var, F.lit(0.0)))
    if not exact:
        mean, sd = mean / F.lit(unit), sd / F.lit(unit)
    return agg.select("points", mean.alias("mean"), F.when(n > 0, sd).alias("stddev"))


def zscores(series: DataFrame, value: str = "rows") -> DataFrame:
    """Adds mean, stddev and z; empty when there are no points or the deviation is 0."""
    stats = series_stats(series, value).where(F.col("stddev") > 0).select("mean", "stddev")
    return series.crossJoin(F.broadcast(stats)).withColumn(
        "z", (F.col(value).cast("double") - F.col("mean")) / F.col("stddev")
    )


def volume_zscore(daily: DataFrame) -> DataFrame:
    return zscores(daily, "rows").select("day", "rows", "mean", "stddev", "z")


def volume_anomalies(daily: DataFrame, k: float = 3.0) -> DataFrame:
    """Days with |z| > k: day, observed_value, expected_low, expected_high, z_score."""
    z = zscores(daily, "rows")
    return z.where(F.abs(F.col("z")) > F.lit(k)).select(
        "day",
        F.col("rows").cast("double").alias("observed_value"),
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("expected_low"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("expected_high"),
        F.col("z").alias("z_score"),
    )


def iqr_anomalies(daily: DataFrame, value: str = "rows", fence: float = 1.5) -> DataFrame:
    """Days outside [q1 - fence*iqr, q3 + fence*iqr], quartiles linearly interpolated.

    ``percentile`` (exact, interpolating at p * (n - 1)) runs over the daily series,
    whose size is the number of days.
    """
    q = daily.agg(
        F.percentile(F.col(value).cast("double"), F.lit(0.25)).alias("q1"),
        F.percentile(F.col(value).cast("double"), F.lit(0.75)).alias("q3"),
    ).where(F.col("q1").isNotNull())
    q = q.select(
        (F.col("q1") - F.lit(fence) * (F.col("q3") - F.col("q1"))).alias("low"),
        (F.col("q3") + F.lit(fence) * (F.col("q3") - F.col("q1"))).alias("high"),
    )
    out = daily.crossJoin(F.broadcast(q))
    return out.where((F.col(value) < F.col("low")) | (F.col(value) > F.col("high"))).select(
        "day", value, "low", "high"
    )


def daily_revenue(curated_tx: DataFrame) -> DataFrame:
    """(day, revenue): sum of total_amount per day of transaction_ts, NULLs ignored, 0.00 if all NULL."""
    return (
        curated_tx.select(F.col("transaction_ts").cast("date").alias("day"), "total_amount")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("revenue"))
    )


def revenue_anomalies(curated_tx: DataFrame, k: float = 3.0) -> DataFrame:
    """Days whose revenue lies more than k population deviations from the daily mean."""
    z = zscores(daily_revenue(curated_tx), "revenue")
    return z.where(F.abs(F.col("z")) > F.lit(k)).select(
        "day",
        "revenue",
        F.col("z").alias("z_score"),
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("expected_low"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("expected_high"),
    )


def daily_count_points(daily: DataFrame, run_id: str) -> DataFrame:
    """Metric points of a daily series, captured at each day's midnight; none for a flat or empty series."""
    z = zscores(daily, "rows")
    return z.select(
        F.lit(run_id).alias("run_id"),
        F.lit("transactions").alias("table_name"),
        F.lit("daily_transaction_count").alias("metric_name"),
        F.col("rows").cast("double").alias("metric_value"),
        parsing.day_start(F.col("day")).alias("captured_at"),
    )
