"""Quality rules whose cutoffs are certain to reject few good documents.

Each text is counted once. Labelled good documents are split in two: one half proposes cutoffs
from lenient to strict, the other half tests how many good documents they would reject. An exact
binomial test for every stratum, corrected for the number of strata, decides how strict the
cutoffs may become.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.llm.columns import with_text_columns
from vetline.llm.tokens import chunks, mix, shingle_hashes, span_hashes, split_words

COUNTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_capitals long, n_marks long"
)
#: Tried shares of good documents beyond a cutoff, from lenient to strict.
STEPS = (0.0005, 0.001, 0.002, 0.004, 0.008, 0.016, 0.032)

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_MARK = np.isin(np.arange(256), list(b"!?"))
_FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _by_row(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def _repeats(keys: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each key occurs in its row, and which are first occurrences."""
    own = mix(keys ^ mix(row.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, counts = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    is_first = np.zeros(len(own), bool)
    is_first[first] = True
    return counts[inverse], is_first, own


def _counts(texts: pa.Array) -> list[pa.Array]:
    parts = []
    for chunk in chunks(texts):
        words, n = split_words(chunk), chunk.rows
        in_word = np.zeros(len(chunk.data) + 1, np.int8)
        in_word[words.start] += 1
        in_word[words.end] -= 1
        in_word = np.cumsum(in_word[:-1], dtype=np.int8).astype(bool) if len(chunk.data) else np.zeros(0, bool)

        breaks = np.union1d(chunk.at[:-1], np.flatnonzero(chunk.data == 10) + 1)
        breaks = breaks[breaks < len(chunk.data)]
        stops = np.append(breaks[1:], len(chunk.data)) if len(breaks) else breaks
        stops = stops - (chunk.data[stops - 1] == 10) if len(breaks) else stops
        filled = np.searchsorted(words.start, stops) > np.searchsorted(words.start, breaks)
        begin, stop = breaks[filled], stops[filled]
        line_row = np.searchsorted(chunk.at, begin, "right") - 1
        _, new_line, _ = _repeats(span_hashes(chunk.data, begin, stop), line_row)

        hashes, first = shingle_hashes(words, span_hashes(chunk.data, words.start, words.end), 3)
        row = np.repeat(np.arange(n), np.diff(first))
        often = (_repeats(hashes, row)[0] > 1) & (words.counts[row] >= 3)
        at = (words.first[row] + np.arange(len(row)) - first[row])[often]
        covered = np.zeros(len(words.start), bool)
        for k in range(3):
            covered[at + k] = True
        parts.append(
            np.stack([
                words.counts,
                _by_row(in_word & _FIRST_BYTE[chunk.data], chunk.at),
                _by_row(_SYMBOL[chunk.data], chunk.at),
                np.bincount(line_row[~new_line], minlength=n),
                _by_row(covered, words.first),
                np.bincount(line_row, minlength=n),
                _by_row(_CAPITAL[chunk.data], chunk.at),
                _by_row(_MARK[chunk.data], chunk.at),
            ])
        )
    table = np.concatenate(parts, axis=1) if parts else np.zeros((8, 0), np.int64)
    return [pa.array(c.astype(np.int64)) for c in table]


def text_counts(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None, into: str | None = None) -> DataFrame:
    """``docs`` with counts over each whole text; a null or empty text has zero of everything.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, any of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that repeat an earlier line; ``n_repeat_words``, words in
    three-word windows that occur more than once; ``n_lines``, lines with a word; ``n_capitals``, A to
    Z; ``n_marks``, ``!`` and ``?``. ``keep`` names the columns of ``docs`` to return, all by default; a
    column with a count's name is replaced. ``into`` names one struct column to hold the counts instead.
    """
    return with_text_columns(docs, text_col, _counts, COUNTS, keep, into)


def base_failed() -> Column:
    """Too short, or mostly repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> list[Column]:
    """What the rules limit; more is worse."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return [
        share("n_symbols", "n_words"),
        share("n_capitals", "word_chars"),
        share("n_marks", "n_words"),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
    ]


def _beyond(cuts: Column) -> Column:
    """True if any measure is over its cutoff; a null cutoff limits nothing."""
    out = F.lit(False)
    for i, m in enumerate(_measures()):
        out = out | F.coalesce(m > cuts[i], F.lit(False))
    return out


def rejection_risk(rejected: int, good: int, limit: float) -> float:
    """Exact probability of at most ``rejected`` among ``good`` if the true share were ``limit``."""
    if not good:
        return 1.0
    logs = [
        math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1) + k * math.log(limit) + (good - k) * math.log1p(-limit)
        for k in range(rejected + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_cutoffs(counted: DataFrame, stratum: Column, limit: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs ``(stratum, cuts)`` from labelled documents with ``id``, ``good`` and their counts.

    With probability ``1 - error``, the rules reject at most a share ``limit`` of good documents in
    every stratum. Steps are tested from lenient to strict until one fails, which needs no further
    correction; the strata share ``error`` equally. Among the steps that pass, the one with the best
    balance of rejected bad and good documents is used. A stratum with too few labels to certify any
    step gets no cutoffs. Documents that fail the base rules take no part.
    """
    rows = counted.where(~base_failed() & F.col("good").isNotNull()).withColumn("stratum", F.coalesce(stratum.cast("string"), F.lit("")))
    rows = rows.withColumn("proposes", F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0)
    levels = F.array(*(F.lit(1 - s) for s in STEPS))
    proposed = rows.where("proposes and good").groupBy("stratum").agg(
        *(F.percentile_approx(m, levels, F.lit(10_000)).alias(f"q{i}") for i, m in enumerate(_measures()))
    )
    n = len(_measures())
    tried = rows.join(proposed, "stratum")
    fired = [F.count_if(_beyond(F.array(*(F.col(f"q{i}")[s] for i in range(n))))).alias(f"s{s}") for s in range(len(STEPS))]
    tallies: dict[str, dict[tuple[bool, bool], list[int]]] = {}
    for r in tried.groupBy("stratum", "proposes", "good").agg(F.count("*").alias("n"), *fired).collect():
        tallies.setdefault(r.stratum, {})[(r.proposes, r.good)] = [r.n, *r[4:]]
    chosen = []
    for name, tally in tallies.items():
        none = [0] * (len(STEPS) + 1)
        test, good, bad = tally.get((False, True), none), tally.get((True, True), none), tally.get((True, False), none)
        best, gain = None, 0.0
        for s in range(len(STEPS)):
            if rejection_risk(test[s + 1], test[0], limit) > error / len(tallies):
                break
            balance = bad[s + 1] / max(1, bad[0]) - good[s + 1] / max(1, good[0])
            if balance > gain:
                best, gain = s, balance
        chosen.append((name, best))
    steps = counted.sparkSession.createDataFrame(chosen, "stratum string, step int")
    cuts = F.array(*(F.get(F.col(f"q{i}"), F.col("step")) for i in range(n)))
    return proposed.join(steps, "stratum").select("stratum", F.when(F.col("step").isNotNull(), cuts).alias("cuts"))


def judged(counted: DataFrame, cutoffs: DataFrame, stratum: Column) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``; a stratum without cutoffs keeps what passes the base rules.

    The cutoffs are one row for each stratum and are collected into the plan.
    """
    name, cuts = F.coalesce(stratum.cast("string"), F.lit("")), F.lit(None).cast("array<double>")
    for r in cutoffs.where("cuts is not null").collect():
        cuts = F.when(name == r.stratum, F.array(*(F.lit(float(c)) for c in r.cuts))).otherwise(cuts)
    beyond = F.coalesce(_beyond(cuts), F.lit(False))
    return counted.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & ~beyond})
