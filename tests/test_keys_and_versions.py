"""Likely parents, versions in force and undeclared foreign keys against plain restatements."""

from __future__ import annotations

import collections

import numpy as np
from pyspark.sql import functions as F

from tests import brute
from vetline.operators import key_repair
from vetline.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_likely_parents_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(7)
    long = "".join(rng.choice(list("abcdé"), 60))
    parents = ["C001", "C002", "c001 ", "C0100", "", "X", "ÄB", long[:31], long[:33], long[:40], long, *("C" + "".join(rng.choice(list("0123"), 6)) for _ in range(60))]

    def slip(text):
        for _ in range(rng.integers(0, 4)):
            i, kind, c = rng.integers(0, len(text) + 1), rng.integers(3), str(rng.choice(list("03z")))
            text = text[:i] + (c if kind else "") + text[i + (kind != 1) :]
        return text

    orphans = sorted({slip(p) for p in parents for _ in range(4)} | {" C001\t", "y", "C00", long[:32], "far away from all"})
    got = key_repair.likely_parents(
        spark.createDataFrame([(o, i) for i, o in enumerate(orphans)], "value string, rows int"),
        spark.createDataFrame([(p,) for p in [*parents, *parents[:5], None]], "parent string"),
    )
    plain = lambda s: s.strip(" \t\n\r\f\v").lower()
    want = []
    for i, o in enumerate(orphans):
        near = collections.defaultdict(list)
        for p in set(parents):
            near[edits(plain(o), plain(p))].append(p)
        least = min(near)
        best = near[least] if least <= 2 else []
        want.append((o, i, least if best else None, len(best), best[0] if len(best) == 1 else None))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_variants_of_keys_are_never_broadcast(spark):
    orphans = spark.createDataFrame([("C0000001", 1)], "value string, rows int").withColumn("key", F.col("value"))
    parents = spark.range(2000).select(F.format_string("C%07d", "id").alias("parent")).withColumn("key", F.col("parent"))
    near = key_repair._near(orphans, parents, 2)
    assert near.where("parent = 'C0000011'").count() == 1
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()


def test_versions_in_force(spark, sf001):
    want, rows, versions = brute.curated(sf001)["transactions"], {}, {}
    for name, key, valid in (("customers", "customer_id", brute.customer_valid), ("products", "product_id", brute.product_valid)):
        raw = brute.load(f"{sf001}/raw_{name}.parquet").sort_values(["_loaded_at", "_pos"], kind="stable")
        for r in raw.rename(columns={"_loaded_at": "since"}).itertuples():
            if valid(r):
                versions.setdefault(getattr(r, key), []).append(r)
    for t in want.itertuples():
        c, p = ([r for r in versions[k] if r.since <= t.transaction_ts][-1:] for k in (t.customer_id, t.product_id))
        person = (c[0].email, c[0].country, c[0].since) if c else (None,) * 3
        thing = (brute.decimal_of(p[0].price.strip("$"), 10, 2), p[0].since) if p else (None,) * 2
        rows[t.transaction_id] = (t.customer_id, *person, t.product_id, *thing)
    got = {r.transaction_id: tuple(r)[2:9] for r in jobs.point_in_time_transactions(spark, sf001).collect()}
    assert got == rows and any(r[3] for r in rows.values()) and any(r[3] is None for r in rows.values())


def test_undeclared_foreign_keys(spark, sf001):
    columns = {}
    for t in ("raw_customers", "raw_products", "raw_transactions", "validation_runs", "check_results", "metrics_timeseries", "anomalies"):
        df = spark.read.parquet(f"{sf001}/{t}.parquet")
        data = df.toPandas()
        for c in (f.name for f in df.schema if f.dataType.simpleString() == "string"):
            columns[t, c] = collections.Counter(v for v in data[c] if v is not None)
    want = []
    for child, values in columns.items():
        for parent, others in columns.items():
            covered = sum(n for v, n in values.items() if v in others)
            if child != parent and values and covered >= 0.9 * values.total():
                repeats = sum(n > 1 for n in others.values())
                want.append((*child, *parent, len(values), len(values.keys() & others.keys()), covered / values.total(), repeats))
    got = sorted(map(tuple, jobs.discover_foreign_keys(spark, sf001).collect()))
    assert got == sorted(want) and ("raw_transactions", "customer_id", "raw_customers", "customer_id") in [g[:4] for g in got]
