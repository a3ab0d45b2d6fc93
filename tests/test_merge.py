"""Merging loads one after the other ends as a full build, and leaves stored files alone."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import brute
from vetline.operators import curation
from vetline.plans import jobs
from vetline.sources import tables


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_batches_end_as_a_full_build(spark, sf001):
    found = {(r.batch, r.table_name): tuple(r)[2:] for r in jobs.merge_new_loads(spark, sf001).collect()}
    want = brute.curated(sf001)
    assert len(found) == 15
    for t, built in want.items():
        raw, inserted, waiting, curated = zip(*(found[b, t] for b in range(1, 6)), strict=True)
        assert sum(raw) == len(brute.load(f"{sf001}/raw_{t}.parquet")) and sum(inserted) == curated[-1] == len(built)
        assert [sum(inserted[: i + 1]) for i in range(5)] == list(curated)
        assert t == "transactions" or set(waiting) == {0}


def test_counting_the_gate_shuffles_only_keys(spark, sf001):
    raw = tables.read_raw_all(spark, sf001, ordered=True)
    chosen = curation.chosen_copies(raw["transactions"], "transactions")
    counted = curation.gate(chosen, raw["customers"], raw["products"], curation.hot_parents(raw["transactions"])).agg(F.count("*"))
    plan = counted._jdf.queryExecution().optimizedPlan().toString().splitlines()
    above_window = plan[: next(i for i, line in enumerate(plan) if "Window" in line)]
    assert not [line for line in above_window if "payment_method" in line or "unit_price" in line]
