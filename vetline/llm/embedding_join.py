"""Near-equal embeddings by cosine, found with cross-polytope hashing.

A few fast Hadamard rotations with random signs spread a vector's weight evenly; its hash is the
axis, with sign, nearest to the rotated vector. Several rotations together name a bucket, several
tables of buckets make a miss unlikely, and each vector also enters the buckets next to its own.
Vectors that share a bucket are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.llm.components import components
from vetline.llm.scratch import written

PART = 1024
BUCKET = 16


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of the rows; their length is a power of two."""
    n, d, h = *x.shape, 1
    while h < d:
        x = x.reshape(n, -1, 2, h)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        h *= 2
    return x.reshape(n, d) / math.sqrt(d)


@lru_cache(maxsize=8)
def _signs(count: int, d: int) -> np.ndarray:
    return np.random.default_rng(7).choice([-1.0, 1.0], (count, 3, d))


def bucket_keys(x: np.ndarray, tables: int, rotations: int) -> np.ndarray:
    """Buckets of unit vectors as ``[vector, table, probe]``.

    The first probe is the vector's own bucket; each further one takes the second nearest axis in
    one of the rotations.
    """
    d = 1 << max(1, (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, d - x.shape[1])))
    codes = np.empty((len(x), tables * rotations, 2), np.int64)
    for r, signs in enumerate(_signs(tables * rotations, d)):
        y = x
        for s in signs:
            y = _hadamard(y * s)
        near = np.argpartition(-np.abs(y), 1, axis=1)[:, :2]
        size = np.take_along_axis(y, near, 1)
        order = np.argsort(-np.abs(size), axis=1, kind="stable")
        near, size = np.take_along_axis(near, order, 1), np.take_along_axis(size, order, 1)
        codes[:, r] = 2 * near + (size < 0)
    codes = codes.reshape(len(x), tables, rotations, 2)
    place = (2 * d) ** np.arange(rotations, dtype=np.int64)
    own = codes[..., 0] @ place + np.arange(tables) * (2 * d) ** rotations
    moved = own[..., None] + (codes[..., 1] - codes[..., 0]) * place
    return np.concatenate([own[..., None], moved], axis=2)


def tables_needed(dim: int, cosine: float, rotations: int, recall: float) -> int:
    """Tables that find a pair exactly at ``cosine`` with probability ``recall``, by simulation."""
    rng = np.random.default_rng(1)
    a, b = rng.standard_normal((2, 2000, dim))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b = cosine * a + math.sqrt(1 - cosine**2) * b / np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-12)
    ka, kb = bucket_keys(a, 4, rotations), bucket_keys(b, 4, rotations)
    met = (ka[..., :, None] == kb[..., None, :]).any((2, 3)).mean()
    return max(1, math.ceil(math.log(1 - recall) / math.log(max(1e-9, 1 - min(met, 1 - 1e-9)))))


def _unit(column: pa.Array) -> np.ndarray:
    x = np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _hash(tables: int, rotations: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, PART):
                part = batch.slice(i, PART)
                keys = bucket_keys(_unit(part.column("v")), tables, rotations).reshape(part.num_rows, -1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(keys))], ["id", "copies", "v", "keys"])

    return run


def _compare(tables: int, rotations: int, cosine: float):
    """Links inside each piece of a bucket, as counts per vector and a local root.

    Two vectors can share several buckets. Their link is counted in the first one only.
    """

    def links(key: int, i: int, j: int, rows: list[tuple]) -> list[tuple[int, int, int]]:
        ids, copies, part = (np.array([r[k] for r in rows], np.int64) for k in (0, 1, 3))
        x = np.stack([r[2] for r in rows]).astype(np.float64)
        x /= np.abs(x).max(1, keepdims=True)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        near = np.triu(x @ x.T >= cosine, 1)
        if i != j:
            near &= part[:, None] != part[None, :]
        a, b = np.nonzero(near)
        if not len(a):
            return []
        root, before = ids.copy(), None
        while before is None or (before != root).any():
            before = root.copy()
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, a, low)
            np.minimum.at(root, b, low)
        touched = np.unique(np.concatenate([a, b]))
        keys = bucket_keys(x[touched], tables, rotations)
        ids, copies, root = ids[touched], copies[touched], root[touched]
        a, b = np.searchsorted(touched, a), np.searchsorted(touched, b)
        count = np.zeros(len(ids), np.int64)
        for s in range(0, len(a), 1 << 16):
            p, q = a[s : s + (1 << 16)], b[s : s + (1 << 16)]
            first = np.full(len(p), np.iinfo(np.int64).max)
            for t in range(tables):
                for u in range(rotations + 1):
                    met = (keys[p, t, u][:, None] == keys[q, t]).any(1)
                    first = np.where(met, np.minimum(first, keys[p, t, u]), first)
            own = first == key
            np.add.at(count, p[own], copies[q[own]])
            np.add.at(count, q[own], copies[p[own]])
        return list(zip(ids.tolist(), count.tolist(), root.tolist(), strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece, rows = None, []
        pack = lambda out: pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(3)], ["id", "links", "root"])
        for batch in batches:
            marks = zip(*(batch.column(c).to_pylist() for c in ("key", "i", "j")), strict=True)
            vectors = batch.column("v").to_numpy(zero_copy_only=False)
            rest = zip(batch.column("id").to_pylist(), batch.column("copies").to_pylist(), vectors, batch.column("part").to_pylist(), strict=True)
            out = []
            for mark, row in zip(marks, rest, strict=True):
                if mark != piece:
                    if len(rows) > 1:
                        out += links(*piece, rows)
                    piece, rows = mark, []
                rows.append(row)
            yield pack(out)
        if len(rows) > 1:
            yield pack(links(*piece, rows))

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9, recall: float = 0.9999
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is at least ``cosine``.

    Returns a row per vector: ``id_col, n_links`` (other vectors it is linked with directly),
    ``component_id`` (smallest id reachable by links, itself included) and ``kept`` (true for that
    smallest one). Every returned link is exact; a pair right at the threshold is found with
    probability ``recall``, a closer one with a higher one. Equal vectors are always linked. A vector
    that is null, empty, zero or holds a null or non-finite component links with nothing. Vectors of
    another length than most are compared among their own length. A row with a null id is kept and
    links with nothing.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    sound = F.forall("v", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))) & F.exists("v", lambda c: c != 0)
    rows = rows.withColumn("v", F.when(F.col("id").isNotNull() & sound, F.transform("v", lambda c: c + F.lit(0.0))))
    groups = written(rows.where("v is not null").groupBy("v").agg(F.min("id").alias("one"), F.count("*").alias("copies")), "vectors")
    results = None
    for (dim,) in groups.groupBy(F.size("v")).count().select(F.col("size(v)")).collect():
        same = groups.where(F.size("v") == dim)
        found = _links_of_length(same, dim, cosine, recall)
        results = found if results is None else results.unionByName(found)
    out = [F.col("id").alias(id_col)]
    if results is None:
        return rows.select(*out, F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.col("id").isNotNull().alias("kept"))
    results = written(results, "vector-links")
    counts = results.groupBy("id").agg(F.sum("links").alias("links"))
    roots = components(results.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = groups.join(counts, F.col("one") == F.col("id"), "left").drop("id").join(roots, F.col("one") == F.col("node"), "left")
    groups = groups.select(F.col("v").alias("w"), "one", "copies", F.coalesce("links", F.lit(0)).alias("links"), "component")
    linked = rows.join(groups, F.col("v") == F.col("w"), "left")
    component = F.coalesce("component", "one", "id")
    return linked.select(
        *out,
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )


def _links_of_length(groups: DataFrame, dim: int, cosine: float, recall: float) -> DataFrame:
    """``(id, links, root)`` of distinct vectors of one length, possibly several rows for each.

    The number of rotations follows from the number of vectors, so that a bucket of unrelated
    vectors stays small at any size.
    """
    count = groups.count()
    axes = 2 << max(1, (dim - 1).bit_length())
    rotations = max(1, math.ceil(math.log(max(2, count / BUCKET)) / math.log(axes)))
    tables = tables_needed(dim, cosine, rotations, recall)
    hashed = groups.select(F.col("one").alias("id"), "copies", "v").mapInArrow(
        _hash(tables, rotations), "id long, copies long, v array<double>, keys array<long>"
    )
    hashed = written(hashed, "hashes")
    sizes = hashed.select(F.explode("keys").alias("key")).groupBy("key").count().where("count > 1")
    sizes = sizes.select("key", F.ceil(F.col("count") / PART).cast("int").alias("parts"))
    placed = hashed.select("id", F.explode("keys").alias("key")).join(sizes, "key")
    placed = placed.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    placed = placed.select("id", "key", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    pieces = placed.join(hashed.select("id", "copies", "v"), "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j")
    return pieces.mapInArrow(_compare(tables, rotations, cosine), "id long, links long, root long")
