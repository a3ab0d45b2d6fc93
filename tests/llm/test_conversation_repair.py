"""Conversation repair against a search through all repairs, and long conversations in pieces."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from vetline.llm import conversation_repair as cr

NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """The expected audit row of one conversation, from a search over all edits with memory."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, made, inserted=0):
        """Cheapest cost and least edits from turn ``i`` on; ``made`` is the last initial so far."""
        role = "a" if made == "u" else "u"
        found = [(0, "")] if i == len(rows) and made in ("", "a") else []
        options = [(2, "I", role, i, inserted + 1)] if inserted < 3 else []
        if i < len(rows):
            options.append((3, "D", made, i + 1, 0))
            if faults[i] not in ("blank", "duplicate"):
                cut, own = faults[i] == "truncated", rows[i][1][:1]
                options.append((2 + cut, "R", role, i + 1, 0))
                if own == role or (own == "s" and made == ""):
                    options.append((cut, "K", own, i + 1, 0))
        for cost, edit, then, *rest in options:
            more, edits = best(rest[0], then, rest[1])
            found.append((cost + more, edit + edits))
        return min(found, default=(10**6, ""))

    cost, edits = best(0, "")
    lines, i, made = [], 0, ""
    for e in edits:
        role = "a" if made == "u" else "u"
        if e == "I":
            lines.append(NAMES[role] + ":")
        elif e != "D":
            role = rows[i][1][:1] if e == "K" else role
            lines.append((rows[i][1] if e == "K" else NAMES[role]) + ":" + rows[i][2])
        made = made if e == "D" else role
        i += e != "I"
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [(a[1][:1] or " ") + (b[1][:1] or " ") for a, b in zip(rows, rows[1:], strict=False)]
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def conversations(rng, count, longest):
    """Conversations made up for the test, many of them broken."""
    roles, texts = ["user", "assistant", "system", None, "tool", ""], ["Yes.", "No!", "cut off", " \n", None, "Ärger?", "Why? ", "a", "b.", "c.", "d."]
    return {
        c: [
            (None if rng.random() < 0.1 else int(rng.integers(0, 12)), roles[rng.choice(6, p=[0.4, 0.3, 0.15, 0.05, 0.05, 0.05])], texts[rng.integers(len(texts))])
            for _ in range(rng.integers(1, longest))
        ]
        for c in range(count)
    }


@pytest.mark.parametrize("pieces", [False, True])
def test_equals_a_search_through_all_repairs(spark, monkeypatch, pieces):
    rng = np.random.default_rng(11)
    talks = conversations(rng, 120, 14) | {None: [(1, "user", "Hi.")]}
    talks[500] = [(i, ("user", "assistant", "user")[i % 3], f"Line {i % 150}" + "." * (i % 7 > 0)) for i in range(230)]
    if pieces:
        monkeypatch.setattr(cr, "_cut", small_pieces(cr._cut))
    rows = [(c, t, r, x, 1) for c, turns in talks.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, piece int").repartition(6)
    repaired = cr.repair(df)
    ids = spark.createDataFrame([(c,) for c in [*talks, 9999]], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in cr.audit(repaired, ids).collect()}
    assert found.pop(9999) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: plain_repair(turns) for c, turns in talks.items()}
    texts = {}
    for r in sorted(cr.repaired_turns(repaired).collect(), key=lambda r: r.place):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert all(hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() == f[-1] for c, f in found.items())


def small_pieces(cut):
    """``cut`` with five turns a piece; the limit is set where it runs, in Spark's workers."""

    def run(rows):
        from vetline.llm import conversation_repair

        before, conversation_repair.TURNS = conversation_repair.TURNS, 5
        try:
            yield from cut(rows)
        finally:
            conversation_repair.TURNS = before

    return run


def test_every_piece_fits_every_neighbour():
    rng = np.random.default_rng(4)
    for _ in range(60):
        kinds = bytes(rng.integers(0, 1 + len(cr._KINDS), rng.integers(0, 40)).tolist())
        into, states = cr.crossings(kinds)
        for form in range(len(cr.FORMS)):
            forms = cr._backwards(kinds, form)
            assert into[form] == forms[0]
            for state in range(4):
                at = state
                for i, kind in enumerate(kinds):
                    at = cr.CHOICES[forms[i + 1]][kind][at][1]
                assert states[4 * form + state] == at


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    repaired = cr.repair(empty)
    assert cr.audit(repaired).collect() == [] and cr.repaired_turns(repaired).collect() == []
