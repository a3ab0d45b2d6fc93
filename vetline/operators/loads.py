"""Compare each load of a table with the loads before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.sources.tables import LOADED_AT

#: Size of the quantile sketches, which keeps ranks within 0.2 %, and how many quantiles are compared.
SKETCH, POINTS = 2000, 400


def key_overlap(df: DataFrame, key: str) -> DataFrame:
    """How many distinct keys each load has, brings first, brings again, and lacks of the load just before.

    A key that a load repeats is one row here, and a key has at most one row per load in the window.
    """
    pairs = df.where(F.col(key).isNotNull()).select(key, LOADED_AT).distinct()
    pairs = pairs.withColumn("_last", F.lag(LOADED_AT).over(Window.partitionBy(key).orderBy(LOADED_AT)))
    # from here on a row per pair of loads at most
    counts = pairs.groupBy(LOADED_AT, "_last").agg(F.count("*").alias("n"))
    loads = df.select(LOADED_AT).distinct().withColumn("_before", F.lag(LOADED_AT).over(Window.orderBy(LOADED_AT)))
    n = F.coalesce("n", F.lit(0))
    out = loads.join(counts, LOADED_AT, "left").groupBy(LOADED_AT, "_before").agg(
        F.sum(n).alias("keys"),
        F.sum(F.when(F.col("_last").isNull(), n).otherwise(0)).alias("new_keys"),
        F.sum(F.when(F.col("_last") == F.col("_before"), n).otherwise(0)).alias("_kept"),
    )
    missing = F.lag("keys", 1, 0).over(Window.orderBy(LOADED_AT)) - F.col("_kept")
    return out.select(LOADED_AT, "keys", "new_keys", (F.col("keys") - F.col("new_keys")).alias("returning_keys"), missing.alias("missing_keys"))


def amount_summaries(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per load and column: how many valid positive numbers it holds and a sketch of their distribution.

    A few kilobytes each, whatever the load holds. Store them: ``amount_drift`` needs nothing else.
    """
    number = lambda c: F.when(parsing.is_positive_number(F.col(c)), parsing.number_text(F.col(c)).try_cast("double"))
    sums = [x for c in columns for x in (F.count(number(c)).alias(f"n_{c}"), F.kll_sketch_agg_double(number(c), F.lit(SKETCH)).alias(f"s_{c}"))]
    each = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("n"), F.col(f"s_{c}").alias("sketch")) for c in columns))
    return df.groupBy(LOADED_AT).agg(*sums).select(LOADED_AT, F.inline(each))


def amount_drift(summaries: DataFrame) -> DataFrame:
    """For each load but the first: the largest distance between its distribution and that of all before it.

    That is the greatest difference, over all numbers, between the shares of values up to it, within 0.01.
    It is NULL if either side has no valid number.
    """
    before = Window.partitionBy("column_name").orderBy(LOADED_AT).rowsBetween(Window.unboundedPreceding, -1)
    some = summaries.withColumn("sketch", F.when(F.col("n") > 0, F.col("sketch")))
    both = some.withColumns({"earlier": F.sum("n").over(before), "past": F.kll_merge_agg_double("sketch", F.lit(SKETCH)).over(before)})
    both = both.where(F.col("earlier").isNotNull()).withColumn("past", F.when(F.col("earlier") > 0, F.col("past")))
    # each side as its quantiles: the share of values up to x is the share of quantiles up to x
    points = F.array(*(F.lit((i + 1) / POINTS) for i in range(POINTS)))
    sides = F.array(*(F.struct(F.lit(sign).alias("sign"), F.kll_sketch_get_quantile_double(c, points).alias("x")) for c, sign in (("sketch", 1), ("past", -1))))
    load = (LOADED_AT, "column_name", "n", "earlier")
    values = both.select(*load, F.inline(sides)).select(*load, "sign", F.explode_outer("x").alias("x"))
    # 800 rows in each window; equal values count together
    ahead = F.sum("sign").over(Window.partitionBy(LOADED_AT, "column_name").orderBy("x"))
    apart = F.when((F.col("n") > 0) & (F.col("earlier") > 0), F.max(F.abs("ahead")) / POINTS)
    return values.withColumn("ahead", ahead).groupBy(*load).agg(apart.alias("distance")).select(
        LOADED_AT, "column_name", F.col("n").alias("load_values"), F.col("earlier").alias("earlier_values"), "distance"
    )
