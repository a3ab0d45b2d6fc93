"""The verdicts that a validation after every past load would have given, from one pass over the rows.

Nothing is validated again for each load. Every row, key or foreign-key value changes a check's count of
failed rows at certain loads: a repeated key when its second copy lands, an orphan when it lands and
again when its parent does. Summed per load, these steps are a table of a few rows per load, and a
running sum over it gives every check's count at any time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import checks
from vetline.operators.rules import ForeignKey, Suite
from vetline.sources.tables import LOADED_AT

STEP = ("table_name", "check", "at", "rows", "failed", "latest")


def _row_steps(df: DataFrame, suite: Suite, n_checks: int, ts_column: str | None) -> DataFrame:
    """Per load: its rows for all checks of the table, and the rows that fail each row rule."""
    checks.require_columns(df, [*suite.columns, LOADED_AT], f"suite {suite.table}")
    counters = [checks.rule_counter(r, i) for i, r in enumerate(suite.rules) if r.kind != "unique"]
    latest = F.max(parsing.to_timestamp_ntz(F.col(ts_column))) if ts_column else F.lit(None).cast("timestamp_ntz")
    per_load = df.groupBy(F.col(LOADED_AT).alias("at")).agg(F.count(F.lit(1)).alias("rows"), *counters, latest.alias("latest"))
    known = set(per_load.columns)
    each = F.array(
        *(F.struct(F.lit(i).alias("check"), (F.col(f"f{i}") if f"f{i}" in known else F.lit(0)).cast("bigint").alias("failed")) for i in range(n_checks))
    )
    return per_load.select(F.lit(suite.table).alias("table_name"), "at", "rows", "latest", F.inline(each)).select(*STEP)


def _repeat_steps(df: DataFrame, suite: Suite, column: str, check: int) -> DataFrame:
    """A key starts to fail with all its copies when the second one lands; each further copy adds one.

    A key has one row per load here, however many copies that load brings.
    """
    per_load = df.where(F.col(column).isNotNull()).groupBy(column, F.col(LOADED_AT).alias("at")).agg(F.count(F.lit(1)).alias("n"))
    copies = F.sum("n").over(Window.partitionBy(column).orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    before = F.col("copies") - F.col("n")
    step = F.when(F.col("copies") == 1, 0).otherwise(F.col("copies") - F.when(before > 1, before).otherwise(0))
    steps = per_load.withColumn("copies", copies).groupBy("at").agg(F.sum(step).alias("failed"))
    return _failed_only(steps, suite.table, F.lit(check))


def _orphan_steps(child: DataFrame, keys: Sequence[ForeignKey], parents: dict[str, DataFrame], first_check: int) -> DataFrame:
    """Rows become orphans when they land before their parent, and stop to be when it lands."""
    pairs = F.array(*(F.struct(F.lit(i).alias("fk"), F.col(k.column).alias("value")) for i, k in enumerate(keys)))
    rows = child.select(F.col(LOADED_AT).alias("at"), F.inline(pairs)).where(F.col("value").isNotNull())
    rows = rows.groupBy("fk", "value", "at").agg(F.count(F.lit(1)).alias("n"))
    landed = None
    for i, k in enumerate(keys):
        part = parents[k.parent].groupBy(F.lit(i).alias("fk"), F.col(k.parent_column).alias("value")).agg(F.min(LOADED_AT).alias("landed"))
        landed = part if landed is None else landed.unionByName(part)
    late = F.col("landed").isNull() | (F.col("landed") > F.col("at"))
    waited = rows.join(landed, ["fk", "value"], "left").where(late)
    both = F.array(F.struct("at", F.col("n").alias("failed")), F.struct(F.col("landed").alias("at"), (-F.col("n")).alias("failed")))
    steps = waited.select("fk", F.inline(both)).where(F.col("at").isNotNull()).groupBy("fk", "at").agg(F.sum("failed").alias("failed"))
    return _failed_only(steps, keys[0].child, F.col("fk") + first_check)


def _failed_only(steps: DataFrame, table: str, check) -> DataFrame:
    nothing = {"table_name": F.lit(table), "check": check, "rows": F.lit(0).cast("bigint"), "latest": F.lit(None).cast("timestamp_ntz")}
    return steps.withColumns(nothing).select(*STEP)


def validation_history(
    raw: dict[str, DataFrame], suite_map: dict[str, Suite], keys: Sequence[ForeignKey], fact: str, ts_column: str, max_days: float
) -> DataFrame:
    """For each load of the table ``fact``: every check's verdict on all rows landed until then.

    Returns ``as_of, table_name, column_name, check_name, passed, total_rows, failed_rows``. ``keys`` refer
    from ``fact`` to the other tables, and ``ts_column`` of ``fact`` is checked for freshness at each load.
    A table without rows at a load has verdicts over 0 rows.
    """
    specs, steps = [], []
    for table, suite in suite_map.items():
        listed = [(r.column, r.check_name, r.kind, r.threshold) for r in suite.rules]
        if table == fact:
            listed += [(k.column, "referential_integrity", "key", 0.0) for k in keys]
            listed.append((ts_column, "max_staleness_days", "freshness", max_days))
            steps.append(_orphan_steps(raw[fact], keys, raw, len(suite.rules)))
        steps.append(_row_steps(raw[table], suite, len(listed), ts_column if table == fact else None))
        steps += [_repeat_steps(raw[table], suite, r.column, i) for i, r in enumerate(suite.rules) if r.kind == "unique"]
        names = ("table_name", "check", "column_name", "check_name", "kind", "threshold")
        specs += [F.struct(*(F.lit(v).alias(n) for n, v in zip(names, (table, i, *c), strict=True))) for i, c in enumerate(listed)]

    out = steps[0]
    for part in steps[1:]:
        out = out.unionByName(part)
    loads = raw[fact].select(F.col(LOADED_AT).alias("at")).distinct()
    out = out.unionByName(loads.select("at", F.inline(F.array(*specs))), allowMissingColumns=True)
    described = [F.max(c).alias(c) for c in ("column_name", "check_name", "kind", "threshold")]
    out = out.groupBy("table_name", "check", "at").agg(F.sum("rows").alias("rows"), F.sum("failed").alias("failed"), F.max("latest").alias("latest"), *described)

    # one row per check and load: a few thousand rows in each window, whatever the tables hold
    until = Window.partitionBy("table_name", "check").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = {c: F.coalesce(F.sum(c).over(until), F.lit(0)) for c in ("rows", "failed")}
    out = out.withColumns(running | {"latest": F.max("latest").over(until)}).where(F.col("check_name").isNotNull())
    cut = [parsing.truncate_to_second(F.col(c)) for c in ("at", "latest")]
    fresh = F.coalesce(checks.age_in_days(*cut) <= F.col("threshold"), F.lit(False))
    dated = F.col("kind") == "freshness"
    passed = F.when(dated, fresh).otherwise(checks.rule_passes(F.col("kind") == "null_rate", F.col("failed"), F.col("rows"), F.col("threshold")))
    failed = F.when(dated, F.when(fresh, 0).otherwise(F.col("rows"))).otherwise(F.col("failed"))
    return out.select(
        F.col("at").alias("as_of"), "table_name", "column_name", "check_name", passed.alias("passed"),
        F.col("rows").alias("total_rows"), failed.cast("bigint").alias("failed_rows"),
    )
