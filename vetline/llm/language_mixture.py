"""Languages of a text as a mixture, each with its share of the words.

Every learned language is a letter trigram model. Expectation-maximisation finds the shares under
which a text's words are most likely; a language is only added to a text's set if the likelihood
rises by more than a penalty for the extra share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.llm import counters
from vetline.llm.columns import with_text_columns
from vetline.llm.sampling import class_sample
from vetline.llm.tokens import LOWER_ASCII, Chunk, chunks

SLOTS = 1 << 16
SMOOTHING = 0.5
ROUNDS = 10
UNKNOWN = "und"
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>, fit double"

_LETTER = LOWER_ASCII.astype(np.uint16)
_LETTER[:128] *= np.isin(LOWER_ASCII[:128], np.arange(97, 123))


@dataclass
class LanguageModel:
    """Log counts of letter trigrams and of their first two letters, ``[language, slot]``."""

    languages: list[str]
    trigrams: np.ndarray
    pairs: np.ndarray


def _trigrams(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Slots of trigrams and of their contexts, first trigram of each word, first word of each row.

    A word is a run of letters; the gap after it is its last symbol.
    """
    gaps = np.arange(chunk.rows + 1)
    c = np.zeros(len(chunk.data) + chunk.rows + 3, np.uint16)
    row = np.repeat(gaps[:-1], np.diff(chunk.at))
    c[np.arange(len(chunk.data)) + row + 2] = _LETTER[chunk.data]
    a, b, last = c[:-2], c[1:-1], c[2:]
    context = a * np.uint16(40503) + b * np.uint16(30011)
    at = np.flatnonzero((last > 0) | (b > 0))
    words = np.flatnonzero(b[at] == 0)
    rows = np.searchsorted(at[words], chunk.at + gaps) if len(at) else np.zeros(chunk.rows + 1, np.int64)
    return (context + last * np.uint16(9973))[at], context[at], words, rows


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 5000
) -> LanguageModel:
    """Count letter trigrams in about ``per_language`` whole texts of each language."""
    rows, sizes = class_sample(docs.where(F.col(text_col).isNotNull()), id_col, lang_col, per_language)
    languages = sorted(sizes)
    number = {name: i for i, name in enumerate(languages)}
    length = 2 * SLOTS * len(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = counters.Counter(length)
        for batch in batches:
            lang = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            for chunk in chunks(batch.column(0)):
                three, two, words, first = _trigrams(chunk)
                sizes = np.diff(np.append(words, len(three)))
                of = np.repeat(np.repeat(lang[chunk.first : chunk.first + chunk.rows], np.diff(first)), sizes)
                seen.add(of * 2 * SLOTS + three)
                seen.add((of * 2 + 1) * SLOTS + two)
        for b, width, raw in seen.blocks():
            yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([width], pa.int32()), pa.array([raw])], ["block", "width", "counts"])

    if not languages:
        return LanguageModel([], np.zeros((0, SLOTS)), np.zeros((0, SLOTS)))
    table = counters.total(rows.select(text_col, lang_col).mapInArrow(count, counters.BLOCK_FIELDS), length)
    table = table.reshape(len(languages), 2, SLOTS)
    return LanguageModel(
        languages, np.log(table[:, 0] + SMOOTHING).astype(np.float32), np.log(table[:, 1] + 30 * SMOOTHING).astype(np.float32)
    )


def _shares(fit: np.ndarray, first: np.ndarray, start: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once.

    ``fit[word, language]`` are likelihoods relative to the word's best language; ``start`` are the
    first shares by text, zero for languages left out. Returns shares and log-likelihoods.
    """
    share, words = start, np.diff(first)
    for _ in range(rounds):
        joint = fit * np.repeat(share, words, axis=0)
        joint /= np.maximum(joint.sum(1, keepdims=True), 1e-30)
        share = np.add.reduceat(joint, first[:-1], axis=0) / words[:, None]
    total = np.log(np.maximum((fit * np.repeat(share, words, axis=0)).sum(1), 1e-30))
    return share, np.add.reduceat(total, first[:-1])


def _mixtures(model: LanguageModel, chunk: Chunk) -> Iterator[tuple[int, np.ndarray, float]]:
    """Row, shares of the chosen languages and mean log-likelihood of a letter."""
    three, two, words, first = _trigrams(chunk)
    rows = np.flatnonzero(np.diff(first))
    if not len(rows):
        return
    logs = np.stack([np.add.reduceat(model.trigrams[k][three] - model.pairs[k][two], words) for k in range(len(model.languages))], axis=1)
    best = logs.max(1, keepdims=True)
    fit = np.exp(logs - best)
    first = np.append(first[rows], len(words))
    words_in = np.diff(first)
    even = np.full((len(rows), fit.shape[1]), 1 / fit.shape[1], np.float32)
    share, _ = _shares(fit, first, even, ROUNDS)
    order = np.argsort(-share, axis=1, kind="stable")
    chosen = np.zeros_like(share)
    np.put_along_axis(chosen, order[:, :1], 1.0, 1)
    _, likely = _shares(fit, first, chosen, 0)
    open_rows = np.arange(len(rows))
    for k in range(2, share.shape[1] + 1):
        # another language has to pay for its share
        open_rows = open_rows[np.take_along_axis(share[open_rows], order[open_rows, k - 1 : k], 1)[:, 0] * words_in[open_rows] >= 1]
        if not len(open_rows):
            break
        own = np.concatenate([np.arange(first[r], first[r + 1]) for r in open_rows])
        some = np.concatenate([[0], np.cumsum(words_in[open_rows])])
        start = np.zeros((len(open_rows), share.shape[1]), np.float32)
        np.put_along_axis(start, order[open_rows, :k], np.take_along_axis(share[open_rows], order[open_rows, :k], 1) + 1e-3, 1)
        start /= start.sum(1, keepdims=True)
        mixed, gain = _shares(fit[own], some, start, ROUNDS)
        better = gain - likely[open_rows] > np.log(words_in[open_rows] + 1.0)
        open_rows = open_rows[better]
        chosen[open_rows], likely[open_rows] = mixed[better], gain[better]
    letters = np.add.reduceat(np.diff(np.append(words, len(three))), first[:-1])
    level = (np.add.reduceat(best[:, 0], first[:-1]) + likely) / letters
    yield from zip(rows.tolist(), chosen, level.tolist(), strict=True)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: list[str] | None = None, into: str | None = None
) -> DataFrame:
    """``docs`` with the languages of each whole text.

    New columns: ``lang_pred`` (the language with the largest share), ``score`` (that share),
    ``languages`` and ``shares`` (all chosen ones, largest first) and ``fit`` (mean natural
    log-likelihood of a letter). Null, empty and letterless texts, and all texts if nothing was
    learned, get ``und``, score 0 and no languages. ``keep`` names the columns of ``docs`` to return,
    all by default; a column with a new one's name is replaced. ``into`` names one struct column to
    hold the new ones instead.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        out: list = [(UNKNOWN, 0.0, [], [], None)] * len(texts)
        for chunk in chunks(texts) if model.languages else ():
            plain = np.concatenate([[0], np.cumsum((_LETTER[chunk.data] > 0) & (chunk.data < 128))])[chunk.at]
            for row, share, level in _mixtures(model, chunk):
                if plain[row] == plain[row + 1] and not any(map(str.isalpha, texts[chunk.first + row].as_py())):
                    continue
                found = [k for k in np.argsort(-share, kind="stable").tolist() if share[k] > 0]
                shares = [min(1.0, float(share[k])) for k in found]
                out[chunk.first + row] = (model.languages[found[0]], shares[0], [model.languages[k] for k in found], shares, level)
        kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64()), pa.float64()]
        return [pa.array([o[k] for o in out], kind) for k, kind in enumerate(kinds)]

    return with_text_columns(docs, text_col, compute, RESULT, keep, into)
