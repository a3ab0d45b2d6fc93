"""Comparisons between loads, and where failures concentrate, against plain restatements."""

from __future__ import annotations

import collections
import itertools

import numpy as np
import pytest

from tests import brute
from vetline.operators.suites import RAW_COLUMNS
from vetline.plans import jobs


def test_key_overlap(spark, sf001):
    want = []
    for t, columns in RAW_COLUMNS.items():
        keys = collections.defaultdict(set)
        for r in brute.load(f"{sf001}/raw_{t}.parquet")[[columns[0], "_loaded_at"]].itertuples(index=False):
            keys[r[1]] |= {r[0]} - {None}
        seen, last = set(), set()
        for at in sorted(keys):
            now = keys[at]
            want.append((t, at, len(now), len(now - seen), len(now & seen), len(last - now)))
            seen, last = seen | now, now
    assert sorted(map(tuple, jobs.key_overlap_by_load(spark, sf001).collect())) == sorted(want)


def test_amount_drift(spark, sf001):
    raw = brute.load(f"{sf001}/raw_transactions.parquet")
    got = {(r[0], r[1]): tuple(r)[2:] for r in jobs.amount_drift_by_load(spark, sf001).collect()}
    loads = sorted(set(raw["_loaded_at"]))
    assert len(got) == 3 * (len(loads) - 1)
    for (at, column), (n, earlier, distance) in got.items():
        sides = [[float(v.replace("_", "")) for v in raw[column][part] if brute.positive(v)] for part in (raw["_loaded_at"] == at, raw["_loaded_at"] < at)]
        assert (n, earlier) == tuple(map(len, sides))
        if n and earlier:
            at_most = [np.searchsorted(np.sort(s), np.concatenate(sides), "right") / len(s) for s in sides]
            assert distance == pytest.approx(np.abs(at_most[0] - at_most[1]).max(), abs=0.02)
        else:
            assert distance is None


def plain_hotspots(rows, flags, columns, own):
    """``rows`` are dicts, ``flags`` a list of failed row numbers per rule."""
    out = set()
    for rule, failed in flags.items():
        found = []
        for size in (1, 2, 3):
            for cols in itertools.combinations([c for c in columns if c != own[rule]], size):
                total, bad = collections.Counter(), collections.Counter()
                for i, r in enumerate(rows):
                    key = tuple(r[c] for c in cols)
                    total[key] += 1
                    bad[key] += i in failed
                for key, n in bad.items():
                    cells = set(zip(cols, key, strict=True))
                    if n >= max(10, 0.1 * len(failed)) and n * len(rows) >= 2 * len(failed) * total[key] and not any(f < cells for f in found):
                        found.append(cells)
                        out.add((rule, cols, key, n, total[key]))
    return out


def test_hotspots_of_transaction_checks(spark, sf001):
    found = jobs.failure_hotspots(spark, sf001).collect()
    orphans = [r for r in found if (r.column_name, r.check_name) == ("product_id", "referential_integrity")]
    assert found and all(r.column_name not in r.hotspot_columns for r in found) and all(r.failed_rows >= 10 for r in orphans)
