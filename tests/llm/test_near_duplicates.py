"""Both near-duplicate joins against all-pairs comparisons, with odd rows among the input."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from vetline.llm.components import components
from vetline.llm.embedding_join import bucket_keys, near_vectors, tables_needed
from vetline.llm.shingle_join import near_copies
from vetline.llm.tokens import shingle_sets


def roots(nodes, links):
    """Smallest reachable node of each node, by repeated passes over the links."""
    root = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_up_texts():
    """A family of edited copies, a shared passage in unrelated texts, exact copies and odd rows."""
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 5))
    base, passage = [word() for _ in range(80)], [word() for _ in range(40)]
    texts = []
    for i in range(70):
        copy = list(base)
        for at in rng.integers(0, 80, i % 5):
            copy[at] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(60)] + passage) for _ in range(60)]
    texts += ["One two\tthree four", "one TWO three\n four", "one two three", "É x", "é x", "", " \n", None, "same words " * 30, "same words " * 40]
    return texts + texts[:8]


def test_near_copies_equal_all_pairs(spark):
    texts = made_up_texts()
    sets = [shingles(t) for t in texts]
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = roots(range(len(texts)), pairs)
    rows = [(i, t, "x", 9) for i, t in enumerate(texts)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, token string, n int")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), expected[i]) for i, s in enumerate(sets)}
    assert len(found) == len(texts)


def test_a_set_at_the_threshold_joins_a_large_group_through_one_member(spark):
    """Sets of 100 and 103 words with 87 in common; the group's other sets have 102 or 104 and link with the second only."""
    place = lambda w: int(next(shingle_sets(pa.array([w]), 1))[1][0])
    words = sorted((f"w{i}" for i in range(117)), key=place)
    only_one, only_group, odd, common = words[:13], words[13:29], words[29:30], words[30:]
    others = [only_group + [w for w in common if w != left_out] for left_out in common[-50:]] + [only_group + odd + common]
    texts = [only_one + common, only_group + common, *others]
    assert [len(t) for t in texts] == [100, 103, *[102] * 50, 104]
    assert [100 * len({*texts[0]} & {*t}) >= 75 * len({*texts[0]} | {*t}) for t in texts] == [True, True, *[False] * 51]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_copies(docs, width=1).collect()} == {0}


def test_near_copies_of_nothing_and_without_ids(spark):
    schema = "doc_id long, text string"
    assert near_copies(spark.createDataFrame([], schema)).collect() == []
    found = near_copies(spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (7, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in found) == [(0, 0, 1), (5, 5, 1), (5, 5, 1), (7, 7, 0)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 24))
    x = np.concatenate([c + rng.standard_normal((20, 24)) * s for c, s in zip(centres, np.linspace(0.05, 0.5, 12), strict=True)])
    x = np.concatenate([x, x[:5], x[:3] * 7])
    rows = [(i, v.tolist(), i % 3) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    root = roots(range(len(x)), zip(*np.nonzero(near), strict=True))
    expected = {i: (int(near[i].sum()), root[i]) for i in range(len(x))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_near_vectors_of_nothing(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []


@pytest.mark.parametrize("rotations", [1, 2])
def test_pairs_at_the_threshold_share_a_bucket(rotations):
    tables = tables_needed(64, 0.9, rotations, 0.999)
    rng = np.random.default_rng(11)
    a, b = rng.standard_normal((2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    ka, kb = bucket_keys(a, tables, rotations), bucket_keys(b, tables, rotations)
    assert (ka[..., :, None] == kb[..., None, :]).any((1, 2, 3)).mean() > 0.99
