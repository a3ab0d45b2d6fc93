"""Prove that the checks work: damage clean transactions in one way at a time and check them again."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import anomalies, checks
from vetline.operators.rules import Suite

#: Bits of a row's hash that one count looks at.
BITS = 16


def row_hash(key: str) -> Column:
    """A hash of the key as a non-negative number of 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key).cast("string"), F.lit("drill")), 1)


def hash_threshold(df: DataFrame, key: str, rows: int) -> int:
    """The hash up to which exactly ``rows`` rows of ``df`` lie; ``key`` must be unique.

    The same rows are found on every run and however they are partitioned, without sorting them: each
    step counts the rows by the next bits of their hash and goes on inside the one range that holds the
    threshold. Usually two steps do, with at most 65,536 counts each.
    """
    if rows <= 0:
        return -1
    hashes, low, width = df.select(row_hash(key).alias("h")), 0, 64
    while width > 0:
        width = max(0, width - BITS)
        part = F.shiftright(F.col("h"), width)
        counts = sorted(hashes.groupBy(part.alias("part")).count().collect())
        for value, n in counts:
            if rows <= n:
                break
            rows -= n
        low, high = value << width, ((value + 1) << width) - 1
        if rows >= n:
            return high
        hashes = hashes.where(F.col("h").between(low, high))
    return low


def _failed(df: DataFrame, suite: Suite, column: str, check: str) -> DataFrame:
    only = Suite(suite.table, suite.key, tuple(r for r in suite.rules if (r.column, r.check_name) == (column, check)))
    return checks.evaluate_suite(df, only).select("failed_rows")


def defect_drill(
    clean: DataFrame, suite: Suite, customers: DataFrame, share: float = 0.03, stale_days: int = 5, max_days: float = 2.0
) -> DataFrame:
    """One row per defect: how many rows were damaged, and what its check finds before and after.

    ``clean`` holds sound transactions as text with a unique ``transaction_id`` and is read several times,
    so it should be a stored table; ``customers`` holds their customers. ``null``, ``malformed``,
    ``orphan`` and ``repeated`` hit the same ``share`` of the rows (rounded up) on every run, ``stale`` all
    of them. ``spike`` doubles the table by rows on its quietest day. Without rows nothing is damaged.
    """
    spark, key, ts = clean.sparkSession, "transaction_id", "transaction_ts"
    time = parsing.to_timestamp_ntz(F.col(ts))
    total, newest = clean.agg(F.count("*"), F.max(time)).first()
    some = ceil(round(total * share, 6))
    hit = row_hash(key) <= hash_threshold(clean, key, some)
    longest = customers.agg(F.max(F.length("customer_id"))).first()[0] or 0
    days = anomalies.daily_volume(clean)
    quietest = days.orderBy("rows", "day").first()

    def changed(column: str, value: Column) -> DataFrame:
        return clean.withColumn(column, F.when(hit, value).otherwise(F.col(column)))

    def orphans(df: DataFrame) -> DataFrame:
        return checks.orphan_fk_verdict(df, "customer_id", customers, "customer_id", suite.table, "customers").select("failed_rows")

    def stale(df: DataFrame) -> DataFrame:
        return checks.freshness_verdict(df, ts, newest, max_days).select("failed_rows")

    def spiked(series: DataFrame) -> DataFrame:
        found = F.col("day") == F.lit(quietest.day if quietest else None).cast("date")
        return anomalies.volume_anomalies(series).agg(F.count_if(found).alias("failed_rows"))

    def rule(column: str, check: str):
        return lambda df: _failed(df, suite, column, check)

    moved = F.date_format(time - F.make_dt_interval(F.lit(stale_days)), "yyyy-MM-dd HH:mm:ss")
    extra = clean.withColumn(key, F.concat(key, F.lit("-again"))).withColumn(ts, F.lit(str(quietest.day) if quietest else None))
    defects = (
        ("null", "status", "not_nullable", some, changed("status", F.lit(None)), None),
        ("malformed", "unit_price", "validity_numeric_castable", some, changed("unit_price", F.concat(F.lit("$"), "unit_price")), None),
        ("orphan", "customer_id", "referential_integrity", some, changed("customer_id", F.lit("?" * (longest + 1))), orphans),
        ("repeated", key, "field_uniqueness", some, clean.unionByName(clean.where(hit)), None),
        ("stale", ts, "max_staleness_days", total, clean.withColumn(ts, moved), stale),
        ("spike", ts, "volume_anomaly", total, clean.unionByName(extra), lambda df: spiked(anomalies.daily_volume(df))),
    )
    out = None
    for name, column, check, damaged, dirty, find in defects:
        find = find or rule(column, check)
        before, after = (find(df).withColumnRenamed("failed_rows", c) for df, c in ((clean, "failed_before"), (dirty, "failed_after")))
        # both sides are global aggregates: one row each
        row = before.crossJoin(after).select(
            F.lit(name).alias("defect"), F.lit(column).alias("column_name"), F.lit(check).alias("check_name"),
            F.lit(damaged).cast("bigint").alias("damaged_rows"), "failed_before", "failed_after",
        )
        out = row if out is None else out.unionByName(row)
    return out
