"""The best documents for each item of a stated set, ranked by the terms they share.

Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z taken as a-z. A document's
score is a sum over the item's terms: the term's weight, which falls with the number of documents
that hold it, times an impact that grows with its occurrences and falls with the document's length.

Weights of a tile of items and impacts of a tile of documents are two dense matrices over the terms
of these items alone, so that BLAS multiplies them. All factors are whole numbers, and the terms are
taken in slices whose sums stay below 2^53; a float64 product is then exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.llm.columns import with_text_columns
from vetline.llm.scratch import written
from vetline.llm.tokens import LOWER_ASCII, pieces, span_hashes, split_words

#: Items of one tile, documents of one tile, and bytes of item texts searched in one pass.
ITEMS, DOCUMENTS, PASS_BYTES = 64, 1024, 1 << 24
#: No impact is greater: 10^9 * tf div (1000 * tf + 8 * m).
TOP_IMPACT = 10**6
EXACT = 1 << 53
_LAST = np.iinfo(np.int64).max

_TERM_BYTE = np.zeros(256, np.uint8)
for _first, _end in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    _TERM_BYTE[_first:_end] = 1


def _term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and hashes of all terms; a very long row comes in several parts."""
    for chunk in pieces(texts, _TERM_BYTE):
        chunk.data = LOWER_ASCII[chunk.data]
        terms = split_words(chunk, _TERM_BYTE)
        yield chunk.first + np.repeat(np.arange(chunk.rows), terms.counts), span_hashes(chunk.data, terms.start, terms.end)


@dataclass
class Tile:
    """Some items, the vocabulary positions of their terms, and how often each item holds each."""

    first: int
    terms: np.ndarray
    repeats: np.ndarray

    def slices(self, weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Runs of terms with their weights, short enough for exact sums of products.

        A single term too heavy for that stays in whole numbers.
        """
        factors = self.repeats * weights[self.terms]
        most = np.cumsum(factors.max(0, initial=0).astype(np.float64) * TOP_IMPACT)
        at = 0
        while at < len(self.terms):
            before = most[at - 1] if at else 0.0
            end = max(at + 1, int(np.searchsorted(most, before + EXACT / 2)))
            exact = most[end - 1] - before < EXACT / 2
            yield slice(at, end), factors[:, at:end].astype(np.float64 if exact else np.int64)
            at = end


def item_tiles(texts: list[str | None]) -> tuple[np.ndarray, list[Tile]]:
    """The sorted hashes of all terms of the items, and the items in tiles."""
    found = list(_term_hashes(pa.array(texts, pa.string())))
    rows, hashes = (np.concatenate([f[k] for f in found]) for k in (0, 1))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    tiles = []
    for first in range(0, len(texts), ITEMS):
        own = (rows >= first) & (rows < first + ITEMS)
        terms, column = np.unique(term[own], return_inverse=True)
        repeats = np.zeros((min(ITEMS, len(texts) - first), len(terms)), np.int64)
        np.add.at(repeats, (rows[own] - first, column), 1)
        tiles.append(Tile(first, terms, repeats))
    return vocabulary, tiles


def _item_terms(docs: DataFrame, id_col: str, text_col: str, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(texts: pa.Array) -> list[pa.Array]:
        known, n, keys, counts = shared.value, np.zeros(len(texts), np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for rows, hashes in _term_hashes(texts):
            np.add.at(n, rows, 1)
            place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[place] == hashes
            key, count = np.unique(rows[hit] * len(known) + place[hit], return_counts=True)
            keys.append(key)
            counts.append(count)
        key, part = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(part, np.concatenate(counts), len(key)).astype(np.int64)
        ends = pa.array(np.searchsorted(key, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
        terms = (key % len(known)).astype(np.int32)
        return [pa.array(n), *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (terms, count))]

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    return with_text_columns(rows, "text", count, "n bigint, terms array<int>, counts array<bigint>", keep=["id"])


def _lengths(n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """25 plus three quarters of each document's length in hundredths of the mean, rounded down."""
    if 75 * int(n.max(initial=0)) * documents > _LAST:
        n = n.astype(object)
    return (25 + 75 * n * documents // total).astype(np.int64)


def best_of(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Positions of each item's ``k`` best rows, best first; of equal scores the smallest ids."""
    order = np.lexsort((doc, -score, item))
    item = item[order]
    return order[np.arange(len(order)) - np.searchsorted(item, item) < k]


def _ranker(tiles: list[Tile], weights: np.ndarray, items: int, documents: int, total: int, k: int):
    """Keep the best documents of a partition for every item, one tile of documents at a time."""

    def scores(tile: Tile, row: np.ndarray, term: np.ndarray, impact: np.ndarray, rows: int) -> np.ndarray:
        column = np.full(len(weights), -1)
        column[tile.terms] = np.arange(len(tile.terms))
        column = column[term]
        own = column >= 0
        dense = np.zeros((len(tile.terms), rows))
        dense[column[own], row[own]] = impact[own]
        out = np.zeros((len(tile.repeats), rows), np.int64)
        for part, factors in tile.slices(weights):
            out += (factors @ dense[part].astype(factors.dtype)).astype(np.int64)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(items, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS):
                ids, n, terms, counts = batch.slice(at, DOCUMENTS).columns
                ids, n = ids.fill_null(_LAST).to_numpy(), n.to_numpy()
                row = np.repeat(np.arange(len(n)), pc.list_value_length(terms).to_numpy())
                tf = counts.flatten().to_numpy()
                impact = 10**9 * tf // (1000 * tf + 8 * _lengths(n, documents, total)[row])
                found = [best]
                for tile in tiles:
                    score = scores(tile, row, terms.flatten().to_numpy(), impact, len(n))
                    floor = least[tile.first : tile.first + len(score)]
                    if len(n) > k:
                        floor = np.maximum(floor, np.partition(score, -k, axis=1)[:, -k])
                    item, doc = np.nonzero(score >= floor[:, None])
                    found.append((item + tile.first, score[item, doc], ids[doc]))
                item, score, doc = (np.concatenate(c) for c in zip(*found, strict=True))
                kept = best_of(item, score, doc, k)
                best = item[kept], score[kept], doc[kept]
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == k)
                least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
        item, score, doc = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array(doc, mask=doc == _LAST), pa.array(score)], ["item", "doc", "score"]
        )

    return run


def _passes(items: DataFrame) -> Iterator[list[Row]]:
    """Items in runs of about ``PASS_BYTES`` of text, so that no pass holds all of a large set."""
    part, size = [], 0
    for row in items.toLocalIterator():
        part.append(row)
        size += 100 + len(row.text or "")
        if size > PASS_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def search(
    docs: DataFrame, items: DataFrame, k: int = 10, doc_id: str = "doc_id", doc_text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """The ``k`` best documents of each item as ``item_id, rank, doc_id, score``, rank 1 being the best.

    All documents count and are scored over their whole texts. Equal scores rank by ascending document
    id, which must be a whole number; a null id comes last. Only scores above 0 are listed, so an item
    without terms, or whose terms no document holds, has no rows. Items are few compared with
    documents: they are read in runs of 16 MB of text, and each run reads all documents once.
    Repeated item rows count once; different texts under one id are one item. Repeated document ids
    are documents of their own. Null texts hold no terms.
    """
    spark = docs.sparkSession
    texts = F.array_join(F.array_sort(F.collect_set(items[item_text].cast("string"))), "\n")
    asked = items.groupBy(items[item_id].alias("id")).agg(texts.alias("text"))
    fields = T.StructType([T.StructField("item", T.LongType()), T.StructField("name", asked.schema["id"].dataType)])
    out = None
    for part in _passes(asked):
        vocabulary, tiles = item_tiles([r.text for r in part])
        if not len(vocabulary):
            continue
        counted = written(_item_terms(docs, doc_id, doc_text, vocabulary), "item-terms")
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(vocabulary), np.int64)
        for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        run = _ranker(tiles, weights, len(part), documents, total, k)
        best = counted.where("size(terms) > 0").select("id", "n", "terms", "counts").mapInArrow(run, "item bigint, doc bigint, score bigint")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, r.id) for i, r in enumerate(part)], fields)
        found = ranked.join(F.broadcast(names), "item").select(
            F.col("name").alias("item_id"), "rank", F.col("doc").alias("doc_id"), "score"
        )
        out = found if out is None else out.unionByName(found)
    if out is None:
        empty = T.StructType([T.StructField("item_id", asked.schema["id"].dataType)])
        out = spark.createDataFrame([], empty).selectExpr("item_id", "0 as rank", "0L as doc_id", "0L as score")
    return out
