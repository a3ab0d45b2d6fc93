"""How much more a text resembles a target domain than the corpus as a whole.

Two word bigram models, one of the target texts and one of the whole corpus, share their vocabulary
and smoothing. A document's score is its mean loss under the target model minus that under the
corpus model: the lower, the closer to the target.

Every word counts, however rare. Documents are dealt into parts of limited size. Each part sends its
distinct n-grams, sorted and packed, to be added up over all parts and the target, a range of hashes
in each task. Back come the sums alone, in the order sent, so no task holds a whole model and a
frequent n-gram is one entry for each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vetline.llm.tokens import LOWER_ASCII, Chunk, chunks, mix, span_hashes, split_words

PART_BYTES = 8 << 20
#: Different words that a task holds before it sends their counts.
HELD_WORDS = 1 << 20
SMOOTHING = 8.0
START = np.uint64(0)
RESULT = "n_tokens long, target_loss double, corpus_loss double, score double"


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, A-Z taken as a-z, and each row's range in them. Words are odd, other n-grams even."""
    data = LOWER_ASCII[chunk.data]
    words = split_words(chunk)
    return span_hashes(data, words.start, words.end) | np.uint64(1), words.first


def _ngrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Three rows of hashes: each word, what it follows, and both together; and each text's range in them."""
    word, first = _words(chunk)
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[first[:-1][np.diff(first) > 0]] = START
    context = mix(before + np.uint64(0x9FB21C651E98DF25))
    pair = mix(context + word * np.uint64(0xA0761D6478BD642F))
    return np.stack([word, context & ~np.uint64(1), pair & ~np.uint64(1)]), first


def _distinct(found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes in ascending order, and how often each occurs."""
    every = np.sort(np.concatenate([np.empty(0, np.uint64), *(f.ravel() for f in found)]))
    begins = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
    return every[begins], np.diff(begins, append=len(every))


def _places(own: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Where ``grams`` stand in the ascending ``own``; looking them up in order is several times faster."""
    order, at = np.argsort(grams, axis=None), np.empty(grams.size, np.int64)
    at[order] = np.searchsorted(own, grams.ravel()[order])
    return at.reshape(grams.shape)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, in one or more rows for each task."""
    words, n, new, size = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

    def added() -> tuple[np.ndarray, np.ndarray]:
        fresh, times = _distinct(new)
        every, at = np.unique(np.concatenate([words, fresh]), return_inverse=True)
        return every, np.bincount(at, np.concatenate([n, times]), len(every)).astype(np.int64)

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["gram", "n"])

    for batch in batches:
        for chunk in chunks(batch.column(0)):
            new.append(_words(chunk)[0])
            size += len(chunk.data)
            if size >= PART_BYTES:
                (words, n), new, size = added(), [], 0
                if len(words) >= HELD_WORDS:
                    yield row()
                    words, n = words[:0], n[:0]
    words, n = added()
    yield row()


def _dealt(texts: DataFrame) -> tuple[DataFrame, int]:
    """``texts`` with a column ``part``, and the number of parts, each of about ``PART_BYTES``.

    Equal rows are spread by the partition they come from.
    """
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PART_BYTES + 1
    mark = F.xxhash64("text", F.col("row").cast("string"), F.spark_partition_id())
    return texts.withColumn("part", F.pmod(mark, F.lit(parts))), parts


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers by place of their bytes: the high ones are mostly zeros, which compression removes."""
    return x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _send_grams(buckets: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct n-grams of a part and their counts, a row for each range of hashes."""
    limits = np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets if buckets > 1 else 0)

    def send(rows: pa.Table) -> pa.Table:
        found = [_ngrams(chunk)[0] for column in rows.column("text").chunks for chunk in chunks(column)]
        grams, n = _distinct(found)
        ends = [0, *np.searchsorted(grams, limits), len(grams)]
        spans = [(b, slice(ends[b], ends[b + 1])) for b in range(buckets) if ends[b] < ends[b + 1]]
        return pa.table(
            {
                "part": pa.array([rows.column("part")[0].as_py()] * len(spans), pa.int64()),
                "bucket": pa.array([b for b, _ in spans], pa.int64()),
                "grams": pa.array([_packed(np.diff(grams[s], prepend=np.uint64(0))) for _, s in spans], pa.binary()),
                "n": pa.array([_packed(n[s]) for _, s in spans], pa.binary()),
            }
        )

    return send


def _add_grams(rows: pa.Table) -> pa.Table:
    """For each part's n-grams of one range, how often the target and the corpus have them."""
    grams = [np.cumsum(_unpacked(g), dtype=np.uint64) for g in rows.column("grams").to_pylist()]
    n = np.concatenate([_unpacked(x) for x in rows.column("n").to_pylist()])
    ends = np.cumsum([len(g) for g in grams])
    near = np.repeat(rows.column("near").to_numpy(), np.diff(ends, prepend=0))
    at = np.unique(np.concatenate(grams), return_inverse=True)[1]
    sums = [np.bincount(at, n * side)[at].astype(np.uint64) for side in (near, ~near)]
    made = [pa.array([_packed(x) for x in np.split(s, ends[:-1])], pa.binary()) for s in sums]
    return pa.table([rows.column("part"), rows.column("bucket"), *made], ["part", "bucket", "near", "whole"]).filter(pc.invert(rows.column("near")))


def _losses(counts: np.ndarray, total: int, tokens: int, words: int) -> np.ndarray:
    """Natural log loss of each word after the one before it.

    ``counts`` has a row each for the words, what they follow, and both together. They are scaled
    from ``total`` to ``tokens`` in all.
    """
    scale = tokens / max(1, total)
    word, context, pair = counts * scale
    single = (word + 1.0) / (total * scale + words)
    return -np.log((pair + SMOOTHING * single) / (context + SMOOTHING))


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, text_col: str = "text", target_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with the loss of each whole text under both models, in nats for each word.

    New columns: ``n_tokens, target_loss, corpus_loss, score``, the last being the difference; lower
    is closer to the target. The vocabulary is every word of ``docs`` and ``target``, with A-Z taken as
    a-z. The corpus model is counted over all of ``docs``, whose counts are scaled to the size of
    ``target`` so that both models are smoothed alike. Texts that are null or without words have null
    losses and score. An empty target makes both models uniform. ``keep`` names the columns of ``docs``
    to return, all by default; a column with a new one's name is replaced.
    """
    new = T.StructType.fromDDL(RESULT)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]
    others = [docs[c].alias(c) for c in kept if c != text_col]
    texts = docs.select(F.struct(*others, F.lit(True).alias("_")).alias("row"), docs[text_col].cast("string").alias("text"))
    wanted = target.select(F.struct(F.lit(True).alias("_")).alias("row"), F.col(target_col).cast("string").alias("text"))

    words = [t.select("text").mapInArrow(_count_words, "gram long, n long") for t in (wanted, texts)]
    words = words[0].withColumn("near", F.lit(True)).unionByName(words[1].withColumn("near", F.lit(False)))
    words = words.groupBy("gram").agg(*(F.sum(F.when(c, F.col("n"))).alias(k) for k, c in (("near", F.col("near")), ("whole", ~F.col("near")))))
    n_words, *totals = words.agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("near", "whole"))).first()

    (texts, buckets), (wanted, _) = _dealt(texts), _dealt(wanted)
    sent = "part long, bucket long, grams binary, n binary"
    # all columns are passed on, so that these groups and those scored below share one shuffle of the texts
    grams = [t.groupBy("part").applyInArrow(_send_grams(buckets), sent).withColumn("near", F.lit(k)) for t, k in ((wanted, True), (texts, False))]
    summed = grams[0].unionByName(grams[1]).groupBy("bucket").applyInArrow(_add_grams, "part long, bucket long, near binary, whole binary")

    with_text = text_col in kept
    out = T.StructType([texts.schema["row"], *([texts.schema["text"]] if with_text else []), *new])

    def score(rows: pa.Table, counted: pa.Table) -> pa.Table:
        n, sums = np.zeros(len(rows), np.int64), np.zeros((2, len(rows)))
        found, done = [], 0
        for column in rows.column("text").chunks:
            found += [(done + chunk.first, *_ngrams(chunk)) for chunk in chunks(column)]
            done += len(column)
        own, _ = _distinct([grams for _, grams, _ in found])
        counted = counted.sort_by("bucket")  # ranges ascend, so this is the order of ``own``
        seen = [np.concatenate([np.empty(0, "<u8"), *map(_unpacked, counted.column(c).to_pylist())]) for c in ("near", "whole")]
        for begin, grams, first in found:
            at, here = _places(own, grams), slice(begin, begin + len(first) - 1)
            n[here] = np.diff(first)
            for k in range(2):
                total = np.concatenate([[0.0], np.cumsum(_losses(seen[k][at], totals[k], totals[0], n_words))])
                sums[k, here] = total[first[1:]] - total[first[:-1]]
        mean = sums / np.maximum(n, 1)
        made = [pa.array(n), *(pa.array(x, mask=n == 0) for x in (mean[0], mean[1], mean[0] - mean[1]))]
        return pa.Table.from_arrays([rows.column("row"), *([rows.column("text")] if with_text else []), *made], out.names)

    scored = texts.groupBy("part").cogroup(summed.groupBy("part")).applyInArrow(score, out)
    own = [F.col("text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in kept]
    return scored.select(*own, *new.names)
