"""Verdict arithmetic: half-up rates, percent text and the uniform verdict row.

Rates are computed with integer arithmetic, ``(f * 2 * 10^p + t) div (2 * t)``, so
Spark and any SQL engine agree to the last digit (floating ``round`` splits ties
differently between engines).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERDICT_COLUMNS = (
    "table_name",
    "column_name",
    "check_name",
    "dimension",
    "passed",
    "total_rows",
    "failed_rows",
    "failure_rate",
    "threshold",
    "severity",
    "message",
)

VERDICT_DDL = (
    "table_name string, column_name string, check_name string, dimension string, "
    "passed boolean, total_rows bigint, failed_rows bigint, failure_rate double, "
    "threshold double, severity string, message string"
)


def half_up_units(f: Column, t: Column, places: int) -> Column:
    """``f / t`` in units of 10^-places, rounded half-up, as a bigint; 0 when t is 0.

    Computes ``(f * 2 * 10^p + t) div (2 * t)`` exactly: the numerator minus its
    remainder divides evenly, so the double quotient is an integer that ``round``
    recovers without error.
    """
    scale = 10**places
    num = f.cast("bigint") * F.lit(2 * scale) + t.cast("bigint")
    den = t.cast("bigint") * F.lit(2)
    units = F.round((num - F.pmod(num, den)) / den, 0).cast("bigint")
    return F.when(t > 0, units).otherwise(F.lit(0).cast("bigint"))


def half_up_ratio(f: Column, t: Column, places: int = 4) -> Column:
    """``f / t`` rounded half-up to ``places`` decimals as a double; 0.0 when t is 0."""
    return (half_up_units(f, t, places) / F.lit(float(10**places))).cast("double")


def fixed_text(units: Column, places: int) -> Column:
    """Format a non-negative integer count of 10^-places as text with ``places`` decimals."""
    scale = 10**places
    whole = F.floor(units / F.lit(scale)).cast("bigint").cast("string")
    frac = F.lpad(F.pmod(units, F.lit(scale)).cast("string"), places, "0")
    return F.concat(whole, F.lit("."), frac)


def half_up_round(x: Column, places: int) -> Column:
    """Round a double half-up (away from zero) through an exact decimal."""
    return F.round(x.cast("decimal(38,12)"), places).cast("double")


def verdict(
    table_name: Column,
    column_name: Column,
    check_name: Column,
    dimension: Column,
    passed: Column,
    total_rows: Column,
    failed_rows: Column,
    threshold: Column,
    fail_severity: Column,
    message: Column,
) -> list[Column]:
    """The eleven verdict columns in their fixed order."""
    return [
        table_name.cast("string").alias("table_name"),
        column_name.cast("string").alias("column_name"),
        check_name.cast("string").alias("check_name"),
        dimension.cast("string").alias("dimension"),
        passed.cast("boolean").alias("passed"),
        total_rows.cast("bigint").alias("total_rows"),
        failed_rows.cast("bigint").alias("failed_rows"),
        half_up_ratio(failed_rows, total_rows).alias("failure_rate"),
        threshold.cast("double").alias("threshold"),
        F.when(passed, F.lit("warning")).otherwise(fail_severity).alias("severity"),
        message.alias("message"),
    ]


def rows_failed_message(failed: Column, total: Column, check_name: Column) -> Column:
    """'{failed}/{total} rows failed {check_name}'."""
    return F.concat(
        failed.cast("string"), F.lit("/"), total.cast("string"), F.lit(" rows failed "), check_name
    )


def null_rate_message(failed: Column, total: Column, threshold: Column) -> Column:
    """'{failed}/{total} null ({rate}%), threshold {t}%' with the rate half-up to 2 places."""
    pct = fixed_text(half_up_units(failed, total, 4), 2)
    whole_t = F.round(threshold * F.lit(100.0), 0).cast("bigint").cast("string")
    return F.concat(
        failed.cast("string"),
        F.lit("/"),
        total.cast("string"),
        F.lit(" null ("),
        pct,
        F.lit("%), threshold "),
        whole_t,
        F.lit("%"),
    )
