"""Rules found from the data, and repairs before curation, against plain restatements."""

from __future__ import annotations

import collections
import itertools
import math
import pathlib
import random
import re

import pandas as pd
import pytest

from tests import brute
from vetline.operators import checks
from vetline.operators.suites import RAW_COLUMNS
from vetline.plans import jobs, runs


def plain_rules(names, rows):
    """Every set of columns that determines another, by grouping all distinct rows for each pair."""
    rows, found = set(rows), collections.defaultdict(list)
    for size in range(4):
        for x in itertools.combinations(range(len(names)), size):
            groups = collections.defaultdict(list)
            for r in rows:
                if None not in (key := tuple(r[i] for i in x)):
                    groups[key].append(r)
            shared = [g for g in groups.values() if len(g) > 1]
            n = sum(map(len, shared))
            for y in set(range(len(names))) - set(x):
                exceptions = sum(len(g) - max(collections.Counter(r[y] for r in g).values()) for g in shared)
                if n and 20 * exceptions <= n and not any(set(s) < set(x) for s, _, _ in found[y]):
                    found[y].append((x, n, exceptions))
    return {(tuple(names[i] for i in x), names[y], n, e) for y, sets in found.items() for x, n, e in sets if x}


def test_column_rules_of_raw_tables(spark, sf001):
    want = set()
    for t in ("customers", "products"):
        rows = brute.load(f"{sf001}/raw_{t}.parquet")[list(RAW_COLUMNS[t])].itertuples(index=False, name=None)
        want |= {(t, *r) for r in plain_rules(RAW_COLUMNS[t], rows)}
    got = {(r[0], tuple(r[1]), *r[2:]) for r in jobs.discover_column_rules(spark, sf001).collect()}
    assert {g for g in got if g[0] != "transactions"} == want
    assert ("quantity", "unit_price") in {x for t, x, y, *_ in got if (t, y) == ("transactions", "total_amount")}


def plain_suggestions(values):
    """check -> (allowed values, threshold, failed rows) for one column."""
    filled, out = [v for v in values if v is not None], {}
    nulls, counts = len(values) - len(filled), collections.Counter(filled)
    if values and 20 * nulls <= len(values):
        out["not_nullable"] = (None, 0.0, nulls)
    elif values:
        out["null_rate"] = (None, math.ceil(20 * nulls / len(values)) / 20, nulls)
    if not filled:
        return out
    if 20 * (len(filled) - len(counts)) <= len(filled):
        out["field_uniqueness"] = (None, 0.0, sum(n for n in counts.values() if n > 1))
    for check, valid in (("numeric", brute.positive), ("timestamp", brute.timestamp)):
        bad = sum(not valid(v) for v in filled)
        if 20 * bad <= len(filled):
            out[f"validity_{check}_castable"] = (None, 0.0, bad)
    allowed = sorted(v for v, n in counts.items() if 100 * n >= len(filled))
    bad = len(filled) - sum(counts[v] for v in allowed)
    if 1 <= len(allowed) <= 20 and 20 * bad <= len(filled):
        out["validity_isin"] = (allowed, 0.0, bad)
    return out
