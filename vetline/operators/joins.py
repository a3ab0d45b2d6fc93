"""Key lookups that stay balanced when one key holds a large share of the rows.

Checking a big table's foreign keys against a parent is a join on the key, and a
shuffle join sends every row of a key to one task: when one account holds a third
of all rows, that task holds a third of the table. :func:`with_key_found` avoids it:

1. One pass counts rows per (foreign key, value) -- partially aggregated map-side,
   so the counting itself is skew-free -- and marks as *hot* the values holding at
   least ``1 / max_hot`` of the rows. There are at most ``max_hot`` of them per key
   (they cannot hold more than all rows), a proven bound, so they are broadcast.
2. Hot values are looked up in the parent once, on that bounded set.
3. All rows then take one shuffle join with the parent keys. Hot rows and rows with
   a NULL key join on a salt instead of their key, so they spread over many partitions
   (and, being flagged, can never match a parent key); cold rows join on their key.

The counts may come from another table with the same keys, such as the raw table that
the rows were chosen from: :func:`stored_hot_values` counts once, and the result is reused.

The result is the input with one boolean column per foreign key: whether the
value exists in the parent. NULL never exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000

# (column of the big table, parent table, parent column, name of the flag column)
KeyRef = tuple[str, DataFrame, str, str]


def hot_values(df: DataFrame, columns: Sequence[str], max_hot: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """(ref, value) for values holding >= 1/max_hot of the rows; <= max_hot rows per ref."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(i).alias("ref"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    )
    counts = df.select(pairs.alias("p")).select("p.ref", "p.value").groupBy("ref", "value").agg(
        F.count(F.lit(1)).alias("n")
    )
    # one row per ref: a bounded broadcast
    totals = counts.groupBy("ref").agg(F.sum("n").alias("total"))
    return (
        counts.where(F.col("value").isNotNull())
        .join(F.broadcast(totals), "ref")
        .where(F.col("n") * F.lit(max_hot) >= F.col("total"))
        .select("ref", "value")
    )


def stored_hot_values(df: DataFrame, columns: Sequence[str], max_hot: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """:func:`hot_values`, computed now in one pass and kept as a table of at most ``max_hot`` rows per column."""
    return df.sparkSession.createDataFrame(hot_values(df, columns, max_hot).collect(), "ref int, value string")


def with_key_found(
    df: DataFrame,
    refs: Sequence[KeyRef],
    max_hot: int = DEFAULT_MAX_HOT_KEYS,
    hot: DataFrame | None = None,
    spread: str | None = None,
) -> DataFrame:
    """``df`` plus a boolean column per reference: its value exists in the parent.

    ``hot`` are the stored hot values of the references, in their order; without it they are
    counted on ``df``. ``spread`` names a column of many values by which rows of hot keys are dealt
    out; without it all columns are, which earlier shuffles must then carry.
    """
    if hot is None:
        hot = stored_hot_values(df, [r[0] for r in refs], max_hot)
    # many salts for each partition, so that their hashes fill all partitions evenly
    salts = 64 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # deterministic spread of hot rows (same value after any task retry)
    salt = F.pmod(F.xxhash64(*([spread] if spread else df.columns)), F.lit(max(salts, 1))).cast("string")
    out = df
    for i, (column, parent, parent_column, flag) in enumerate(refs):
        pk = parent.select(F.col(parent_column).cast("string").alias("_pv")).where(F.col("_pv").isNotNull())
        hot_i = hot.where(F.col("ref") == i).select(F.col("value").alias("_hv"))
        found_i = hot_i.join(pk, hot_i["_hv"] == pk["_pv"], "left_semi").select(F.col("_hv").alias("_hf"))
        hot_flags = hot_i.join(found_i, hot_i["_hv"] == found_i["_hf"], "left").select(
            "_hv", F.col("_hf").isNotNull().alias("_hot_found")
        )
        x = out.join(F.broadcast(hot_flags), out[column].cast("string") == hot_flags["_hv"], "left")
        is_hot = F.col("_hv").isNotNull() | F.col(column).isNull()
        x = x.withColumns(
            {
                "_jf": F.when(is_hot, F.lit(1)).otherwise(F.lit(0)),
                "_jv": F.when(is_hot, salt).otherwise(F.col(column).cast("string")),
            }
        )
        parent_keys = pk.select(F.lit(0).alias("_pf"), "_pv").distinct()
        j = x.join(parent_keys, (x["_jf"] == parent_keys["_pf"]) & (x["_jv"] == parent_keys["_pv"]), "left")
        found = F.when(F.col("_hv").isNotNull(), F.col("_hot_found")).otherwise(F.col("_pv").isNotNull())
        out = j.withColumn(flag, F.coalesce(found, F.lit(False))).drop("_hv", "_hot_found", "_jf", "_jv", "_pf", "_pv")
    return out


def keep_resolved(
    df: DataFrame,
    refs: Sequence[KeyRef],
    max_hot: int = DEFAULT_MAX_HOT_KEYS,
    hot: DataFrame | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Rows whose every referenced value exists in its parent (a skew-safe multi-key semi join)."""
    flagged = with_key_found(df, refs, max_hot, hot, spread)
    cond = F.lit(True)
    for r in refs:
        cond = cond & F.col(r[3])
    return flagged.where(cond).drop(*[r[3] for r in refs])
