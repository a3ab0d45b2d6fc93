"""Training batches of texts of similar length, with as little padding as possible.

The lengths of all documents go into one histogram. Dynamic programming over it finds the bucket
boundaries that minimise padding, and batches of a fixed token budget form inside each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vetline.llm.scratch import written

FINE = 128


def word_count(text: str = "text") -> Column:
    """Words of a text: runs of characters other than space and the controls from tab to return."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _bin(length: Column) -> Column:
    """Histogram bin of a length: exact up to ``2 * FINE``, then ``FINE`` bins for each doubling."""
    power = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)) + 0.5)) - FINE.bit_length() + 1)
    return (power * FINE + F.floor(length / F.pow(F.lit(2.0), power))).cast("long")


def bucket_bounds(counts: Sequence[int], totals: Sequence[int], longest: Sequence[int], buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that need the least padding.

    The arguments describe histogram bins in order of length: documents, summed length and longest
    document. Every document is padded to the upper length of its bucket.
    """
    n = len(counts)
    if not n:
        return []
    docs, tokens = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (counts, totals))
    top = np.asarray(longest, float)
    best = docs[1:] * top - tokens[1:]
    cuts = []
    for _ in range(min(buckets, n) - 1):
        # cost of bins i+1..j as the last bucket, after the best split of bins 0..i
        last = (docs[None, 1:] - docs[1:, None]) * top[None, :] - (tokens[None, 1:] - tokens[1:, None])
        cost = np.where(np.arange(n)[:, None] < np.arange(n)[None, :], best[:, None] + last, np.inf)
        cut = cost.argmin(0)
        better = cost[cut, np.arange(n)] < best
        cuts.append(np.where(better, cut, -1))
        best = np.where(better, cost[cut, np.arange(n)], best)
    bounds, j = [], n - 1
    for cut in reversed(cuts):
        if cut[j] >= 0:
            bounds.append(int(top[j]))
            j = int(cut[j])
    return [*reversed([*bounds, int(top[j])])]


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 16,
    token_budget: int = 65_536,
    shard_rows: int = 500_000,
) -> DataFrame:
    """Assign every document to a batch of documents padded to the same length.

    Returns a row per document: ``id_col, n_tokens, bucket_length`` (what it is padded to),
    ``batch_id`` and ``position`` in the batch. Tokens are words. A batch holds as many documents as
    fit ``token_budget`` at its bucket's length; a document longer than the budget is alone in its
    batch, whole. Only the last batch of a bucket can be short. Texts that are null or without words
    have no tokens and nothing to train on: their bucket, batch and position are null. Repeated rows
    and rows with a null id are packed like any other.
    """
    sized = written(docs.select(F.col(id_col).alias("id"), word_count(text_col).alias("n")), "lengths")
    filled = sized.where("n > 0")
    bins = filled.groupBy(_bin(F.col("n")).alias("bin")).agg(F.count("*"), F.sum("n"), F.max("n")).orderBy("bin").collect()
    bounds = bucket_bounds(*([r[k] for r in bins] for k in (1, 2, 3)), buckets)
    rows = sum(r[1] for r in bins)
    if not bounds:
        bounds = [1]

    upper = F.lit(bounds[-1])
    for b in reversed(bounds[:-1]):
        upper = F.when(F.col("n") <= b, F.lit(b)).otherwise(upper)
    shards = max(1, -(-rows // shard_rows))
    shard = F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(shards))
    placed = filled.select("id", "n", upper.cast("long").alias("bucket"), shard.alias("shard"))
    placed = written(placed.withColumn("k", F.row_number().over(Window.partitionBy("bucket", "shard").orderBy("n", "id"))), "places")
    before = Window.partitionBy("bucket").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("bucket", "shard").agg(F.count("*").alias("rows"))
    starts = starts.select("bucket", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    at = F.col("start") + F.col("k") - 1
    room = F.greatest(F.lit(1), F.floor(F.lit(token_budget) / F.col("bucket")))
    packed = placed.join(starts, ["bucket", "shard"]).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_tokens"),
        F.col("bucket").alias("bucket_length"),
        F.concat_ws("-", "bucket", F.floor(at / room)).alias("batch_id"),
        (at % room).cast("int").alias("position"),
    )
    empty = sized.where("n = 0").select(F.col("id").alias(id_col), F.col("n").alias("n_tokens"))
    return packed.unionByName(empty, allowMissingColumns=True)
