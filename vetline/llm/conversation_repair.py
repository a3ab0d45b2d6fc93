"""Make conversations alternate between user and assistant with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Where such a sequence stands is one of four states, and the cheapest edits follow
from four costs at each turn: what the rest of the conversation costs from each state. These costs
are computed backwards.

Long conversations are cut into pieces that are worked on in parallel. A piece doesn't know the costs
behind its end, so it starts from speculative ones. It then runs again from every other vector that can
occur there, each time only until that differs from the first run's by a constant alone: from there on
both choose the same edits. Few vectors can occur up to a constant. Stitching the pieces of a
conversation together is then a walk over small tables.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.llm.scratch import written

#: Turns and characters of one piece.
TURNS, CHARACTERS = 4096, 1 << 18

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a turn of the role that may follow, other than a system turn.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: A turn that must go; others are numbered by role initial and whether they are truncated.
GONE = 0
_KINDS = {(role, cut): 1 + 2 * i + cut for i, role in enumerate(("s", "u", "a", "")) for cut in (0, 1)}
_SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def _moves(state: int, kind: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a turn in ASCII order, with their costs and the states they lead to."""
    yield "D", DELETE, state
    if kind != GONE:
        role, cut = (kind - 1) // 2, (kind - 1) % 2
        if (role, state) == (0, START):
            yield "K", cut * TRUNCATED, SYSTEM
        elif role == NEXT[state] - 1:
            yield "K", cut * TRUNCATED, NEXT[state]
        yield "R", REROLE + cut * TRUNCATED, NEXT[state]


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    """The costs if turns may also be inserted."""
    user, assistant = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    return min(costs[START], INSERT + user), min(costs[SYSTEM], INSERT + user), user, assistant


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """Costs before a turn, from those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _moves(s, kind)) for s in range(4)])


def _choice(state: int, after: tuple[int, ...], kind: int) -> tuple[str, int]:
    """The ASCII-least of the cheapest edits up to and including a turn, and the state they lead to."""
    before, edits = _before(after, kind), ""
    while True:
        for edit, cost, to in sorted([*_moves(state, kind), ("I", INSERT, -1)]):
            if before[state] == cost + (before[NEXT[state]] if edit == "I" else after[to]):
                break
        edits += edit
        if edit != "I":
            return edits, to
        state = NEXT[state]


def _tables() -> tuple[list[tuple[int, ...]], list[list[int]], list[list[list[tuple[str, int]]]]]:
    """All cost vectors that can occur, less their minimum; how a turn changes them; and what to do.

    The first vector is that of a conversation's end.
    """
    forms, before, choices = [_with_inserts([0, 99, 99, 0])], [], []
    for form in forms:
        before.append([])
        for kind in range(1 + len(_KINDS)):
            costs = _before(form, kind)
            normal = tuple(c - min(costs) for c in costs)
            if normal not in forms:
                forms.append(normal)
            before[-1].append(forms.index(normal))
        choices.append([[_choice(state, form, kind) for state in range(4)] for kind in range(1 + len(_KINDS))])
    return forms, before, choices


FORMS, BEFORE, CHOICES = _tables()


def _backwards(kinds: bytes, form: int) -> bytearray:
    """The number of the cost vector before each turn and, last, after all."""
    out = bytearray(len(kinds) + 1)
    out[-1] = form
    for i in range(len(kinds) - 1, -1, -1):
        out[i] = form = BEFORE[form][kinds[i]]
    return out


def crossings(kinds: bytes) -> tuple[bytes, bytes]:
    """What a piece does for every cost vector behind it.

    Returns the vector before the piece, by the one behind it, and the state behind the piece, by that
    vector and the state before the piece.
    """
    first = _backwards(kinds, 0)
    path = [bytes(range(4))]
    for i, kind in enumerate(kinds):
        path.append(bytes(CHOICES[first[i + 1]][kind][s][1] for s in path[-1]))
    into, states = bytearray(), bytearray()
    for form in range(len(FORMS)):
        at, forms = len(kinds), [form]
        while at and form != first[at]:
            at -= 1
            form = BEFORE[form][kinds[at]]
            forms.append(form)
        into.append(first[0] if form == first[at] else form)
        reached = path[at]
        for kind, after in zip(kinds[at:], forms[-2::-1], strict=True):
            reached = bytes(CHOICES[after][kind][s][1] for s in reached)
        states += reached
    return bytes(into), bytes(states)


def _key(role: str, text: str) -> str:
    return hashlib.md5((hashlib.md5(role.encode()).hexdigest() + text).encode()).hexdigest()


def turn_kinds(roles: list[str], texts: list[str], earlier: list[str] | None) -> tuple[bytes, list[int]]:
    """The kind of each turn, and how many are blank, repeated and truncated; each counts once.

    ``earlier`` has the keys of turns that stood in an earlier piece of the conversation.
    """
    seen, before = set(), set(earlier or ())
    kinds, faults = bytearray(), [0, 0, 0]
    for role, text in zip(roles, texts, strict=True):
        last = text.rstrip(_SPACE)[-1:]
        repeated = (role, text) in seen or (bool(before) and _key(role, text) in before)
        seen.add((role, text))
        cut = last not in (".", "!", "?")
        if not last or repeated or cut:
            faults[0 if not last else 1 if repeated else 2] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        kinds.append(GONE if not last or repeated else _KINDS[initial, int(cut)])
    return bytes(kinds), faults


def mend(kinds: bytes, roles: list[str], texts: list[str], form: int, state: int, last: bool) -> tuple[str, int, list[str], list[str]]:
    """The edits of a piece, their cost, and the roles and texts of the repaired turns."""
    forms, edits, cost = _backwards(kinds, form), [], 0
    out_roles, out_texts = [], []

    def put(role: str, text: str) -> None:
        out_roles.append(role)
        out_texts.append(text)

    for i, kind in enumerate(kinds):
        chosen, to = CHOICES[forms[i + 1]][kind][state]
        edits.append(chosen)
        for edit in chosen:
            if edit == "D":
                cost += DELETE
                continue
            cost += (INSERT if edit != "K" else 0) + (edit != "I" and (kind - 1) % 2)
            if edit == "K":
                put(roles[i], texts[i])
            else:
                state = NEXT[state]
                put(ROLE[state], texts[i] if edit == "R" else "")
        state = to
    while last and state in (SYSTEM, USER):
        state = NEXT[state]
        edits.append("I")
        cost += INSERT
        put(ROLE[state], "")
    return "".join(edits), cost, out_roles, out_texts


_ARROW = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}
_PIECE = "piece bigint, open boolean, turns array<bigint>, roles array<string>, texts array<string>"
_CROSSED = "piece bigint, into binary, states binary"
_PLACED = "piece bigint, form bigint, state bigint, last boolean"
_MENDED = f"{_PIECE}, initials string, faults array<bigint>, edits string, cost bigint"
_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDIT = ", ".join(f"{c} bigint" for c in _COUNTS) + ", audit string, repaired_sha256 string"
_SOME = 16


def _streamed(rows: Callable[[Iterator[dict]], Iterator[dict]], conv: T.StructField, fields: str):
    """An Arrow function that passes rows through ``rows``, and the schema of its result."""
    out = T.StructType([conv, *T.StructType.fromDDL(fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = []

        def read() -> Iterator[dict]:
            for batch in batches:
                kept[:] = [batch.schema.field("conv")]
                for i in range(0, batch.num_rows, _SOME):
                    yield from batch.slice(i, _SOME).to_pylist()

        made = rows(read())
        while some := list(islice(made, _SOME)):
            types = [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in out[1:]]
            yield pa.RecordBatch.from_pylist(some, pa.schema(kept + types))

    return run, out


def _cut(rows: Iterator[dict]) -> Iterator[dict]:
    """Cut sorted turns into pieces. A piece is open unless it is surely a whole conversation."""
    number, held = TaskContext.get().partitionId() << 32, None
    for n, (conv, turns) in enumerate(groupby(rows, itemgetter("conv"))):
        if held:
            yield held
        piece, size, divided = None, 0, n == 0
        for row in turns:
            if piece and (len(piece["turns"]) >= TURNS or size > CHARACTERS):
                yield piece | {"open": True}
                piece, size, divided = None, 0, True
            if not piece:
                piece, number = {"conv": conv, "piece": number, "turns": [], "roles": [], "texts": []}, number + 1
            piece["turns"].append(row["turn"])
            piece["roles"].append(row["role"])
            piece["texts"].append(row["text"])
            size += len(row["text"])
        held = piece | {"open": divided}
    if held:
        yield held | {"open": True}


def _crossed(rows: Iterator[dict]) -> Iterator[dict]:
    for r in rows:
        into, states = crossings(turn_kinds(r["roles"], r["texts"], r["earlier"])[0])
        yield {"conv": r["conv"], "piece": r["piece"], "into": into, "states": states}


def _placed(rows: Iterator[dict]) -> Iterator[dict]:
    """For the pieces of one conversation: the costs behind each and the state before it."""
    pieces = sorted((r["piece"], r["into"], r["states"], r["conv"]) for r in rows)
    forms, state = [0], START
    for _, into, _, _ in reversed(pieces):
        forms.append(into[forms[-1]])
    for i, (piece, _, states, conv) in enumerate(pieces):
        form = forms[len(pieces) - 1 - i]
        yield {"conv": conv, "piece": piece, "form": form, "state": state, "last": i == len(pieces) - 1}
        state = states[4 * form + state]


def _mended(rows: Iterator[dict]) -> Iterator[dict]:
    for r in rows:
        kinds, faults = turn_kinds(r["roles"], r["texts"], r["earlier"])
        edits, cost, roles, texts = mend(kinds, r["roles"], r["texts"], r["form"], r["state"], r["last"])
        initials = "".join(role[:1] or " " for role in r["roles"])
        yield r | {"initials": initials, "faults": faults, "edits": edits, "cost": cost, "roles": roles, "texts": texts}


def _audited(rows: Iterator[dict]) -> Iterator[dict]:
    """One row per conversation, from its pieces in order; texts are only passed through."""
    for conv, pieces in groupby(rows, itemgetter("conv")):
        out, digest, edits = dict.fromkeys(_COUNTS, 0), hashlib.sha256(), []
        turn = first = None
        distinct, initial, begun = 0, "", False
        for r in pieces:
            for t in r["turns"]:
                if t is not None and t != turn:
                    first, turn, distinct = t if first is None else first, t, distinct + 1
            initials = initial + r["initials"]
            out["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))
            initial = initials[-1]
            for column, n in zip(("blank", "duplicate", "truncated", "cost"), [*r["faults"], r["cost"]], strict=True):
                out[column] += n
            edits.append(r["edits"])
            for role, text in zip(r["roles"], r["texts"], strict=True):
                digest.update(f"{chr(10) * begun}{role}:{text}".encode())
                begun = True
        out["gaps"] = 0 if turn is None else turn - first + 1 - distinct
        yield out | {"conv": conv, "audit": "".join(edits), "repaired_sha256": digest.hexdigest()}


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repaired conversations in pieces, for ``repaired_turns`` and ``audit``.

    Turns are taken by number, nulls first, then by role and text. A null role or text is one space. A
    turn is blank if it has no character but white space, a duplicate if the same role and text stood
    earlier in its conversation, and truncated if its last character is not ``.``, ``!`` or ``?``.
    Keeping a turn costs nothing, making its role user or assistant 2, deleting it 3, inserting an empty
    turn 2, and a truncated turn that stays 1. Blank and duplicate turns must go. Of equally cheap repairs
    the one whose initials (K, R, D, I) come first in ASCII is chosen. A null conversation id is one
    conversation. Most conversations fit into a piece; one of any length is spread over many tasks.
    """
    filled = [F.coalesce(turns[c].cast("string"), F.lit(" ")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]
    rows = turns.select(turns[conv_col].alias("conv"), turns[turn_col].cast("long").alias("turn"), *filled)
    rows = rows.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    conv = rows.schema["conv"]
    pieces = written(rows.mapInArrow(*_streamed(_cut, conv, _PIECE)), "conversation-pieces")

    parts = pieces.where("open")
    line = F.explode(F.array_distinct(F.transform(F.arrays_zip("roles", "texts"), lambda t: F.md5(F.concat(F.md5(t.roles), t.texts)))))
    lines = parts.select("conv", "piece", line.alias("line"))
    first = lines.groupBy("conv", "line").agg(F.min("piece"), F.count("*").alias("n")).where("n > 1").toDF("of", "same", "first", "n")
    again = lines.join(first, F.col("conv").eqNullSafe(F.col("of")) & (F.col("line") == F.col("same"))).where("piece > first")
    earlier = again.groupBy("piece").agg(F.collect_list("line").alias("earlier"))
    parts = written(parts.join(earlier, "piece", "left"), "open-pieces")

    crossed = parts.select("conv", "piece", "roles", "texts", "earlier").mapInArrow(*_streamed(_crossed, conv, _CROSSED))
    place = crossed.groupBy("conv").applyInArrow(*_streamed(_placed, conv, _PLACED)).drop("conv")
    whole = pieces.where("not open").selectExpr("*", "cast(null as array<string>) as earlier", "0L as form", "0L as state", "true as last")
    mended = whole.unionByName(parts.join(place, "piece")).mapInArrow(*_streamed(_mended, conv, _MENDED))
    return mended.withColumnRenamed("conv", conv_col)


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns of repaired conversations as ``place, role, text`` after the id; places ascend."""
    conv = repaired.columns[0]
    turn = F.posexplode(F.arrays_zip("roles", "texts")).alias("at", "turn")
    return repaired.select(conv, "piece", turn).select(conv, F.struct("piece", "at").alias("place"), "turn.roles", "turn.texts").toDF(
        conv, "place", "role", "text"
    )


def audit(repaired: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, in one row each.

    ``gaps`` counts the turn numbers missing between the smallest and the largest, ``illegal`` the
    neighbours that no sound conversation has; ``blank``, ``duplicate`` and ``truncated`` are as in
    ``repair``. ``audit`` has the initials of all edits, ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. Ids of ``conversations`` that have no turns get zeros and an empty audit.
    """
    name = repaired.columns[0]
    rows = repaired.withColumnRenamed(name, "conv")
    ordered = rows.where("open").repartition("conv").sortWithinPartitions("conv", "piece")
    run, schema = _streamed(_audited, rows.schema["conv"], _AUDIT)
    found = rows.where("not open").mapInArrow(run, schema).unionByName(ordered.mapInArrow(run, schema))
    if conversations is not None:
        ids = conversations.select(F.col(name).alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("id", "conv")
        found = found.fillna(0, list(_COUNTS)).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.withColumnRenamed("conv", name)
