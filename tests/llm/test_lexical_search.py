"""Ranked search against a plain restatement over every item and document."""

from __future__ import annotations

import collections
import math
import re

import numpy as np

from vetline.llm import lexical_search
from vetline.llm.tokens import pieces

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k=10):
    held = {d: collections.Counter(terms(t)) for d, t in docs}
    lengths = {d: sum(c.values()) for d, c in held.items()}
    n, total = sum(map(bool, lengths.values())), sum(lengths.values())
    df = collections.Counter(t for c in held.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in held.items():
            m = 25 + 75 * lengths[d] * n // total
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores += [(-s, d)] if s > 0 else []
        out += [(item, r + 1, d, -s) for r, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def found(df):
    return sorted((r.item_id, r.rank, r.doc_id, r.score) for r in df.collect())


def test_equals_scoring_every_pair(spark, monkeypatch):
    rng = np.random.default_rng(5)
    words = ["Ärger", "naïve", "x1", "The", "the", "THE", "日本", "a_b", "Iİ", *(f"w{i}" for i in range(60))]
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=np.r_[[0.04] * 9, [0.64 / 60] * 60])) for _ in range(150)]
    texts += [texts[3]] * 30 + [None, "", "...", "w1 " * 3000, "w2 w3, " * 200_000]
    docs = [(1000 - 3 * i, t) for i, t in enumerate(texts)]
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(9)] + [(20, None), (21, "never-seen"), (22, texts[3]), (23, "w1 " * 500)]
    d = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, terms int").repartition(5)
    q = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    want = plain_search(docs, items)
    assert found(lexical_search.search(d, q)) == want
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 300)
    monkeypatch.setattr(lexical_search, "EXACT", 1 << 36)
    assert found(lexical_search.search(d, q)) == want


def test_no_documents_or_items(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert found(lexical_search.search(docs.limit(0), items)) == []
    nothing = lexical_search.search(docs, items.limit(0))
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"] and nothing.collect() == []
    assert [tuple(r)[:3] for r in lexical_search.search(docs, items).collect()] == [("q", 1, 1)]


def test_long_rows_are_cut_between_words():
    import pyarrow as pa

    rows = ["ab cd", "word " * 500, None, "x" * 900, "y" * 300 + " " + "z" * 10]
    parts = [bytes(p.data).decode() for p in pieces(pa.array(rows), size=200)]
    assert "".join(parts) == "".join(r or "" for r in rows) and max(map(len, parts)) == 900
    assert " ".join(parts).split() == " ".join(r or "" for r in rows).split()
