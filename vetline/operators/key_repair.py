"""Find the keys that misspelled ones stand for, without comparing every pair.

Two texts within ``d`` typing errors share a text that deleting at most ``d`` characters from each
gives. Joined on these variants, only similar keys meet. A long key has too many variants; it is cut
into parts instead, one more than errors are allowed, of which one must stand in the other text unharmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Parent keys up to this length are found by deletion variants, longer ones by their parts.
SHORT = 32


def _plain(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _without_one(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _variants(text: Column, errors: int) -> Column:
    out = F.array(text)
    for _ in range(errors):
        out = F.array_distinct(F.concat(out, F.flatten(F.transform(out, _without_one))))
    return out


def _part(text: Column, length: Column, errors: int, i: int, shift: int = 0) -> Column:
    """Part ``i`` of a text of ``length``, with its number and length; ``shift`` looks beside its place."""
    begin, end = F.floor(length * i / (errors + 1)), F.floor(length * (i + 1) / (errors + 1))
    found = F.substring(text, (begin + 1 + shift).cast("int"), (end - begin).cast("int"))
    return F.when(begin + shift >= 0, F.concat(length.cast("string"), F.lit(f"/{i}/"), found))


def _near(orphans: DataFrame, parents: DataFrame, errors: int) -> DataFrame:
    """``(value, parent)`` for keys at most ``errors`` apart."""
    size, nothing = F.length("key"), F.array().cast("array<string>")
    own = F.when(size <= SHORT, _variants(F.col("key"), errors)).otherwise(F.array(*(_part(F.col("key"), size, errors, i) for i in range(errors + 1))))
    around = [
        F.when(size + d > SHORT, _part(F.col("key"), size + d, errors, i, shift))
        for d in range(-errors, errors + 1) for i in range(errors + 1) for shift in range(-errors, errors + 1)
    ]
    asked = F.concat(
        F.when(size <= SHORT + errors, _variants(F.col("key"), errors)).otherwise(nothing),
        F.when(size + errors > SHORT, F.array_compact(F.array(*around))).otherwise(nothing),
    )
    left = orphans.select("value", F.col("key").alias("a"), F.explode(F.array_distinct(asked)).alias("sign"))
    right = parents.select("parent", F.explode(own).alias("sign"))
    left, right = (side.withColumn("sign", F.xxhash64("sign")) for side in (left, right))
    # a key has dozens of signs, which Spark's size estimates leave out: a table of keys that seems small enough to broadcast isn't
    pairs = left.join(right.hint("merge"), "sign").where(F.levenshtein(F.col("a"), _plain(F.col("parent")), errors) >= 0)
    return pairs.select("value", "parent").distinct()


def likely_parents(orphans: DataFrame, parents: DataFrame, errors: int = 2) -> DataFrame:
    """For each orphan ``(value, rows)``: how near the nearest ``parent`` is, how many are, and which if one is.

    Case and outer white space don't count; repeated and NULL parents neither. Each number of errors is
    tried only for orphans without a nearer parent. ``distance`` is NULL if none lies within ``errors``.
    """
    left = orphans.withColumn("key", _plain(F.col("value"))).checkpoint()
    known = parents.where(F.col("parent").isNotNull()).distinct().withColumn("key", _plain(F.col("parent")))
    out = None
    for distance in range(errors + 1):
        pairs = left.join(known, "key").select("value", "parent") if distance == 0 else _near(left, known, distance)
        best = pairs.groupBy("value").agg(F.count("*").alias("candidates"), F.min("parent").alias("suggestion"))
        found = left.join(best, "value", "left").checkpoint()
        done = found if distance == errors else found.where(F.col("candidates").isNotNull())
        row = done.select(
            "value", F.col("rows").cast("bigint").alias("rows"), F.when(F.col("candidates").isNotNull(), distance).alias("distance"),
            F.coalesce("candidates", F.lit(0)).cast("bigint").alias("candidates"), F.when(F.col("candidates") == 1, F.col("suggestion")).alias("suggestion"),
        )
        out = row if out is None else out.unionByName(row)
        left = found.where(F.col("candidates").isNull()).select("value", "rows", "key")
    return out
