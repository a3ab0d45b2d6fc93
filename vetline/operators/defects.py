"""Reproducible defect injection, to prove that a suite catches what it should.

Rows are picked by a hash of their key and a seed (``xxhash64`` modulo 10,000), never
by ``rand()``, so the same input always yields the same corrupted output, on any
partitioning and after any task retry. Value defects are ``when`` projections;
extra rows (repeated keys, a volume spike) are unions -- one pass, no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.functions import parsing

BASIS = 10_000


def picked(key: str, seed: int, rate: float) -> Column:
    """True for about ``rate`` of the rows, chosen by hash of the key and seed."""
    h = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(BASIS))
    return h < F.lit(int(round(rate * BASIS)))


@dataclass(frozen=True)
class DefectPlan:
    key: str
    nulls: Mapping[str, float] = field(default_factory=dict)  # column -> share set to NULL
    values: Mapping[str, tuple[str, float]] = field(default_factory=dict)  # column -> (bad text, share)
    repeat_share: float = 0.0  # share of rows landed a second time
    spike: tuple[str, str, int] | None = None  # (time column, time text, extra copies of its rows)
    spike_share: float = 0.0  # share of rows copied onto the spike time
    stale: tuple[str, int] | None = None  # (time column, days that every readable time moves back)
    seed: int = 7


def inject_defects(df: DataFrame, plan: DefectPlan) -> DataFrame:
    """Apply ``plan`` to any table with a key column; the schema is unchanged."""
    out = df
    seed = plan.seed
    for i, (col, share) in enumerate(plan.nulls.items()):
        out = out.withColumn(col, F.when(picked(plan.key, seed + 1 + i, share), F.lit(None)).otherwise(F.col(col)))
    for i, (col, (bad, share)) in enumerate(plan.values.items()):
        out = out.withColumn(col, F.when(picked(plan.key, seed + 101 + i, share), F.lit(bad)).otherwise(F.col(col)))
    if plan.stale:
        ts_col, days = plan.stale
        moved = parsing.to_timestamp_ntz(F.col(ts_col)) - F.make_dt_interval(F.lit(days))
        out = out.withColumn(ts_col, F.coalesce(F.date_format(moved, "yyyy-MM-dd HH:mm:ss"), F.col(ts_col)))
    if plan.repeat_share > 0:
        out = out.unionByName(out.where(picked(plan.key, seed + 201, plan.repeat_share)))
    if plan.spike and plan.spike_share > 0:
        ts_col, ts_text, copies = plan.spike
        extra = df.where(picked(plan.key, seed + 301, plan.spike_share))
        n = F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy")
        extra = extra.select("*", n).withColumn(plan.key, F.concat(F.col(plan.key), F.lit("-S"), F.col("_copy").cast("string")))
        extra = extra.withColumn(ts_col, F.lit(ts_text)).drop("_copy")
        out = out.unionByName(extra)
    return out


TRANSACTION_DEFECTS = DefectPlan(
    key="transaction_id",
    nulls={"quantity": 0.01, "payment_method": 0.05, "status": 0.002},
    values={
        "quantity": ("two", 0.005),
        "unit_price": ("nan", 0.003),
        "transaction_ts": ("bad-ts", 0.004),
        "customer_id": ("C_ORPHAN", 0.02),
        "product_id": ("P_ORPHAN", 0.02),
        "status": ("shipped", 0.003),
    },
    repeat_share=0.005,
    spike=("transaction_ts", "2026-06-20 12:00:00", 3),
    spike_share=0.02,
    stale=("transaction_ts", 5),
)


def inject_transaction_defects(df: DataFrame) -> DataFrame:
    return inject_defects(df, TRANSACTION_DEFECTS)
