"""Evaluate rules into uniform verdict rows.

Scan discipline: all ``row`` and ``null_rate`` rules of a table are answered by ONE
global aggregate (a ``count_if`` per rule: map-side partial aggregation, a single
tiny exchange); each uniqueness rule adds one aggregate over the key column alone,
pre-aggregated per key before its shuffle. Foreign keys are counted per distinct
child value first, so hot keys collapse before the anti join.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.functions.verdicts import (
    VERDICT_COLUMNS,
    null_rate_message,
    rows_failed_message,
    verdict,
)
from vetline.operators.rules import CONSISTENCY, TIMELINESS, ForeignKey, Rule, Suite

ORDER_COLUMN = "rule_order"
# copies of one repeated key that a task writes out at a time
EXPAND_ROWS = 10_000


def require_columns(df: DataFrame, columns: Sequence[str], what: str) -> None:
    """Raise before any job when a declared column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what}: missing column(s) {missing}; have {df.columns}")


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One row, ``rows``: rows whose non-NULL key occurs more than once (all copies)."""
    per_key = df.select(key).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows"))


def rule_counter(rule: Rule, i: int) -> Column:
    c = F.col(rule.column)
    if rule.kind == "null_rate":
        return F.count_if(c.isNull()).alias(f"f{i}")
    return F.count_if(rule.flag(c)).alias(f"f{i}")


def suite_counts(df: DataFrame, suite: Suite, *more: Column) -> DataFrame:
    """One row: ``total``, ``f<i>`` for every row and null-rate rule, and ``more`` aggregates (one scan, no shuffle)."""
    require_columns(df, suite.columns, f"suite {suite.table}")
    counters = [rule_counter(r, i) for i, r in enumerate(suite.rules) if r.kind != "unique"]
    return df.agg(F.count(F.lit(1)).alias("total"), *counters, *more)


def _with_unique_counts(counts: DataFrame, df: DataFrame, suite: Suite) -> DataFrame:
    for i, r in enumerate(suite.rules):
        if r.kind == "unique":
            dup = duplicate_key_rows(df, r.column).withColumnRenamed("rows", f"f{i}")
            # both sides are global aggregates: exactly one row each
            counts = counts.crossJoin(F.broadcast(dup))
    return counts


def evaluate_suite(df: DataFrame, suite: Suite) -> DataFrame:
    """One verdict per rule of ``suite`` (with ``rule_order``), even on an empty table."""
    return counts_to_verdicts(_with_unique_counts(suite_counts(df, suite), df, suite), suite)


def _rule_specs(suite: Suite) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("ord"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.check_name).alias("check_name"),
                F.lit(r.dimension).alias("dimension"),
                F.lit(r.kind).alias("kind"),
                F.lit(float(r.threshold)).alias("threshold"),
                F.lit(r.severity).alias("sev"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
            for i, r in enumerate(suite.rules)
        ]
    )


def counts_to_verdicts(counts: DataFrame, suite: Suite) -> DataFrame:
    """Verdicts from a one-row frame holding ``total`` and ``f<i>`` for every rule."""
    long = counts.select(F.col("total").cast("bigint").alias("total"), F.inline(_rule_specs(suite)))
    return rule_verdicts(long, F.lit(suite.table))


def rule_verdicts(long: DataFrame, table_name: Column) -> DataFrame:
    """Verdict rows from (total, ord, column_name, check_name, dimension, kind, threshold, sev, failed)."""
    return long.select(*_rule_columns(F.col, F.col("total"), table_name))


def rule_passes(is_rate: Column, failed: Column, total: Column, threshold: Column) -> Column:
    """Whether a rule passes: a NULL rate up to its threshold, any other rule without failed rows."""
    share = failed.cast("double") / F.greatest(total, F.lit(1)).cast("double")
    return F.when(is_rate, (total == 0) | (share <= threshold)).otherwise(failed == 0)


def _rule_columns(of: Callable[[str], Column], total: Column, table_name: Column) -> list[Column]:
    """Order and verdict of one rule, whose description ``of`` gives by name."""
    failed, is_rate = of("failed"), of("kind") == "null_rate"
    passed = rule_passes(is_rate, failed, total, of("threshold"))
    message = F.when(is_rate, null_rate_message(failed, total, of("threshold"))).otherwise(
        rows_failed_message(failed, total, of("check_name"))
    )
    cols = verdict(
        table_name,
        of("column_name"),
        of("check_name"),
        of("dimension"),
        passed,
        total,
        failed,
        of("threshold"),
        of("sev"),
        message,
    )
    return [of("ord").alias(ORDER_COLUMN), *cols]


def drop_order(df: DataFrame) -> DataFrame:
    return df.select(*VERDICT_COLUMNS)


def any_violation(suite: Suite) -> Column:
    flags = [r.flag(F.col(r.column)) for r in suite.gating_rules()]
    out = F.lit(False)
    for f in flags:
        out = out | f
    return out


def valid_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Rows failing no not-null or validity rule; copies, orphans and null rates stay."""
    require_columns(df, suite.columns, f"suite {suite.table}")
    return df.where(~any_violation(suite))


def failed_check_names(suite: Suite) -> Column:
    """Ascending array of 'column:check_name' texts a row fails (gating rules only)."""
    items = [F.when(r.flag(F.col(r.column)), F.lit(f"{r.column}:{r.check_name}")) for r in suite.gating_rules()]
    return F.array_sort(F.array_compact(F.array(*items)))


def _repeated_key_failures(df: DataFrame, rule: Rule, key: str) -> DataFrame:
    """One row per copy of a repeated value, without looking rows up.

    All copies of a value fail alike, so their number says everything. It is expanded in
    chunks that are dealt out first, so no task writes all copies of a hot value.
    """
    groups = df.where(F.col(rule.column).isNotNull()).groupBy(F.col(rule.column).alias("_v"), F.col(key).alias("row_key"))
    counts = groups.agg(F.count(F.lit(1)).alias("n"))
    copies = F.col("n") if rule.column == key else F.sum("n").over(Window.partitionBy("_v"))
    counts = counts.withColumn("_copies", copies).where(F.col("_copies") > 1)
    last_chunk = F.floor((F.col("n") - 1) / EXPAND_ROWS).cast("int")
    chunks = counts.select("_v", "row_key", "n", F.explode(F.sequence(F.lit(0), last_chunk)).alias("_chunk"))
    size = F.least(F.lit(EXPAND_ROWS), F.col("n") - F.col("_chunk") * EXPAND_ROWS).cast("int")
    return chunks.repartition("_v", "_chunk").select(
        "row_key",
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.check_name).alias("check_name"),
        F.col("_v").cast("string").alias("failure_value"),
        F.explode(F.sequence(F.lit(1), size)).alias("_copy"),
    ).drop("_copy")


def failure_cases(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per (row, failed row check): table_name, row_key, column_name, check_name, failure_value.

    Row rules come from one projection per row (``inline`` of the failed checks);
    uniqueness failures are written out from the number of copies of each key.
    """
    require_columns(df, suite.columns, f"suite {suite.table}")
    key = suite.key
    items = [
        F.when(
            r.flag(F.col(r.column)),
            F.struct(
                F.lit(r.column).alias("column_name"),
                F.lit(r.check_name).alias("check_name"),
                (F.lit(None).cast("string") if r.check_name == "not_nullable" else F.col(r.column).cast("string")).alias(
                    "failure_value"
                ),
            ),
        )
        for r in suite.gating_rules()
    ]
    row_fails = df.select(
        F.col(key).alias("row_key"), F.inline(F.array_compact(F.array(*items)))
    )
    out = row_fails
    for r in suite.rules:
        if r.kind != "unique":
            continue
        out = out.unionByName(_repeated_key_failures(df, r, key))
    return out.select(F.lit(suite.table).alias("table_name"), "row_key", "column_name", "check_name", "failure_value")


# ---------------------------------------------------------------- foreign keys


def child_key_counts(child: DataFrame, column: str) -> DataFrame:
    """(value, rows) per child key value, NULL included; partial aggregation collapses hot keys."""
    return child.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """(value, rows): non-NULL child values equal to no parent key, with their row counts.

    The child side is aggregated per value before the anti join, so a key held by a
    third of all rows is one row in the join. Repeated parent keys cannot inflate an
    anti join. AQE turns the join into a broadcast when the parent side is small.
    """
    counts = child_key_counts(child, column).where(F.col("value").isNotNull())
    parent_keys = parent.select(F.col(parent_column).alias("_pk")).where(F.col("_pk").isNotNull())
    return counts.join(parent_keys, counts["value"] == parent_keys["_pk"], "left_anti")


def orphan_fk_verdict(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    child_table: str,
    parent_table: str,
    order: int = 0,
) -> DataFrame:
    """The referential-integrity verdict of one foreign key."""
    require_columns(child, [column], f"foreign key {child_table}.{column}")
    require_columns(parent, [parent_column], f"parent key {parent_table}.{parent_column}")
    total = child.agg(F.count(F.lit(1)).alias("total"))
    orphans = orphan_values(child, column, parent, parent_column).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("failed")
    )
    both = total.crossJoin(F.broadcast(orphans))
    return both.select(*_fk_columns(ForeignKey(child_table, column, parent_table, parent_column), F.col("failed"), order))


def _fk_columns(fk: ForeignKey, failed: Column, order: int) -> list[Column]:
    msg = F.concat(failed.cast("string"), F.lit(f" {fk.column} values missing from {fk.parent}.{fk.parent_column}"))
    return [
        F.lit(order).alias(ORDER_COLUMN),
        *verdict(
            F.lit(fk.child),
            F.lit(fk.column),
            F.lit("referential_integrity"),
            F.lit(CONSISTENCY),
            failed == 0,
            F.col("total"),
            failed,
            F.lit(0.0),
            F.lit("high"),
            msg,
        ),
    ]


def orphan_totals(child: DataFrame, keys: Sequence[ForeignKey], parents: dict[str, DataFrame]) -> DataFrame:
    """One row, ``orphans<i>``: child rows without a parent, for all ``keys`` from one pass over the child.

    Values are counted before the anti join, like in :func:`orphan_values`.
    """
    for fk in keys:
        require_columns(child, [fk.column], f"foreign key {fk.child}.{fk.column}")
        require_columns(parents[fk.parent], [fk.parent_column], f"parent key {fk.parent}.{fk.parent_column}")
    pairs = F.array(*(F.struct(F.lit(i).alias("fk"), F.col(k.column).cast("string").alias("value")) for i, k in enumerate(keys)))
    counts = child.select(F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("fk", "value").agg(F.count(F.lit(1)).alias("rows"))
    known = None
    for i, k in enumerate(keys):
        part = parents[k.parent].select(F.lit(i).alias("fk"), F.col(k.parent_column).cast("string").alias("value"))
        known = part if known is None else known.unionByName(part)
    orphans = counts.join(known, ["fk", "value"], "left_anti")
    return orphans.agg(
        *(F.coalesce(F.sum(F.when(F.col("fk") == i, F.col("rows"))), F.lit(0)).cast("bigint").alias(f"orphans{i}") for i in range(len(keys)))
    )


# ------------------------------------------------------------------- freshness


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def freshness_verdict(
    df: DataFrame,
    ts_column: str,
    as_of: dt.datetime | None = None,
    max_days: float = 2.0,
    table_name: str = "transactions",
    order: int = 0,
) -> DataFrame:
    """Passes when the newest valid timestamp is at most ``max_days`` before ``as_of``.

    Age is whole elapsed seconds (both ends cut to the second) over 86400; a future
    time gives a negative age and passes. No valid timestamp fails with every row.
    """
    require_columns(df, [ts_column], f"freshness {table_name}.{ts_column}")
    as_of = as_of or utc_now()
    ts = parsing.to_timestamp_ntz(F.col(ts_column)) if dict(df.dtypes)[ts_column] == "string" else F.col(ts_column)
    # parse once per row in a projection; cut the fraction off the single maximum
    agg = (
        df.select(ts.alias("_ts"))
        .agg(F.count(F.lit(1)).alias("total"), F.max("_ts").alias("_max"))
        .select("total", parsing.truncate_to_second(F.col("_max")).alias("latest"))
    )
    return agg.select(*_freshness_columns(ts_column, as_of, max_days, table_name, order))


def age_in_days(as_of: Column, latest: Column) -> Column:
    """Exact days between two times; both are zone-less, so the session zone's clock changes don't count."""
    return (as_of - latest).cast("interval second").cast("bigint").cast("decimal(38,6)") / F.lit(86400)


def _freshness_columns(ts_column: str, as_of: dt.datetime, max_days: float, table_name: str, order: int) -> list[Column]:
    """The freshness verdict from ``total`` and ``latest``."""
    as_of_lit = parsing.ntz_literal(as_of.replace(microsecond=0))
    age = age_in_days(as_of_lit, F.col("latest"))
    passed = F.col("latest").isNotNull() & (age <= F.lit(max_days))
    age_text = F.round(age, 1).cast("string")
    message = F.when(F.col("latest").isNull(), F.lit(f"no valid {ts_column} values found")).otherwise(
        F.concat(F.lit("latest transaction "), age_text, F.lit(f"d old, threshold {max_days:g}d"))
    )
    failed = F.when(passed, F.lit(0)).otherwise(F.col("total"))
    return [
        F.lit(order).alias(ORDER_COLUMN),
        *verdict(
            F.lit(table_name),
            F.lit(ts_column),
            F.lit("max_staleness_days"),
            F.lit(TIMELINESS),
            passed,
            F.col("total"),
            failed,
            F.lit(float(max_days)),
            F.lit("high"),
            message,
        ),
    ]


def evaluate_fact_table(
    df: DataFrame,
    suite: Suite,
    keys: Sequence[ForeignKey],
    parents: dict[str, DataFrame],
    ts_column: str,
    as_of: dt.datetime | None = None,
    max_days: float = 2.0,
) -> DataFrame:
    """The verdicts of ``suite``, then of each foreign key, then of freshness, from shared scans.

    One scan answers all row rules and finds the newest time, one counts the values of all
    foreign keys, and each uniqueness rule reads its own column.
    """
    require_columns(df, [ts_column], f"freshness {suite.table}.{ts_column}")
    ts = parsing.to_timestamp_ntz(F.col(ts_column)) if dict(df.dtypes)[ts_column] == "string" else F.col(ts_column)
    counts = _with_unique_counts(suite_counts(df, suite, F.max(ts).alias("latest")), df, suite)
    counts = counts.crossJoin(F.broadcast(orphan_totals(df, keys, parents)))
    counts = counts.withColumn("latest", parsing.truncate_to_second(F.col("latest")))
    counts = counts.withColumn("total", F.col("total").cast("bigint"))
    n = len(suite.rules)
    rules = F.transform(_rule_specs(suite), lambda s: F.struct(*_rule_columns(lambda name: s[name], F.col("total"), F.lit(suite.table))))
    others = [F.struct(*_fk_columns(fk, F.col(f"orphans{i}"), n + i)) for i, fk in enumerate(keys)]
    others.append(F.struct(*_freshness_columns(ts_column, as_of or utc_now(), max_days, suite.table, n + len(keys))))
    return counts.select(F.inline(F.concat(rules, F.array(*others))))


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """(table_name, column_name, total_rows, null_rows) for each column, from one aggregate."""
    require_columns(df, columns, table_name)
    agg = df.agg(F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    spec = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(columns)])
    return agg.select(F.lit(table_name).alias("table_name"), F.col("total"), F.inline(spec)).select(
        "table_name", "column_name", F.col("total").cast("bigint").alias("total_rows"), F.col("null_rows").cast("bigint")
    )
