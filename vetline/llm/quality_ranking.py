"""Quality scores learned from preferences between documents.

A Bradley-Terry model gives every document a strength, linear in what is counted in its text, so
that a preferred document of a labelled pair is the stronger one with the highest likelihood. The
threshold is a quantile of the strengths.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetline.llm.scratch import written

THRESHOLD = 0.3


@dataclass
class RankingModel:
    """Centre, scale and weight of each measure, and the strength that scores ``THRESHOLD``."""

    centre: np.ndarray
    scale: np.ndarray
    weight: np.ndarray
    cut: float


def _measures() -> list[Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return [
        F.log1p(F.col("n_words")),
        share("word_chars", "n_words"),
        F.sqrt(share("n_symbols", "n_words")),
        F.sqrt(share("n_capitals", "word_chars")),
        F.sqrt(share("n_marks", "n_words")),
        share("n_dup_lines", "n_lines"),
        share("n_repeat_words", "n_words"),
        F.log1p(share("n_words", "n_lines")),
        (F.col("n_words") < 50).cast("double"),
        (2 * F.col("n_repeat_words") > F.col("n_words")).cast("double"),
    ]


def _sums(gap: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Number of pairs, then the sums over them of the loss, its slope and its curvature, in one row."""
    p = 1 / (1 + np.exp(np.clip(gap @ weight, -500, 500)))
    curve = (gap * (p * (1 - p))[:, None]).T @ gap
    return np.concatenate([[len(gap), np.logaddexp(0, -(gap @ weight)).sum()], -gap.T @ p, curve.ravel()])


def _minimise(sums: Callable[[np.ndarray], np.ndarray], size: int, penalty: float, rounds: int) -> np.ndarray:
    def at(w: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        n, loss, *rest = sums(w)
        slope, curve = np.array(rest[:size]) / n, np.array(rest[size:]).reshape(size, size) / n
        return loss / n + penalty * w @ w / 2, slope + penalty * w, curve + penalty * np.eye(size)

    weight = np.zeros(size)
    loss, slope, curve = at(weight)
    for _ in range(rounds):
        step, rate = np.linalg.solve(curve, slope), 1.0
        if slope @ step < 1e-10:  # twice what the loss can still fall by; sums differ by more in their last digits
            break
        while (new := at(weight - rate * step))[0] > loss and rate > 1e-4:
            rate /= 2
        weight, (loss, slope, curve) = weight - rate * step, new
    return weight


def fit_pairs(better: np.ndarray, worse: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights that minimise the mean logistic loss of ``weight @ (better - worse)``, by Newton steps."""
    return _minimise(lambda w: _sums(better - worse, w), better.shape[1], penalty, rounds)


def _preferences(good: np.ndarray, bad: np.ndarray, each: int = 8) -> np.ndarray:
    """Differences between good and bad documents, every document being in ``each`` pairs or more."""
    n = np.arange(max(len(good), len(bad)))
    return np.concatenate([good[n % len(good)] - bad[(n + i) % len(bad)] for i in range(each)])


def learn_ranking(counted: DataFrame, penalty: float = 1e-3, rounds: int = 50) -> RankingModel | None:
    """Learn from labelled documents with ``id``, ``good`` (boolean) and their text counts.

    All of them are learned from: each is compared with documents of the other label that are stored
    near it, or with their mean where there are none. The threshold is the quantile of all strengths at
    the share of bad labels. With only one label there is nothing to prefer and no model.
    """
    size = len(_measures())
    rows = written(counted.where(F.col("good").isNotNull()).select("good", F.array(*_measures()).alias("x")), "measures")
    each = [F.get("x", F.lit(i)) for i in range(size)]
    of_label = {r.good: r for r in rows.groupBy("good").agg(F.count("*").alias("n"), F.array(*map(F.avg, each)).alias("mean")).collect()}
    if len(of_label) < 2:
        return None
    every = rows.agg(F.array(*map(F.avg, each)).alias("mean"), F.array(*map(F.stddev_pop, each)).alias("spread")).first()
    centre, scale = np.array(every["mean"]), np.array(every.spread) + 1e-9
    means = {label: (np.array([r["mean"]]) - centre) / scale for label, r in of_label.items()}

    def sums(weight: np.ndarray) -> np.ndarray:
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    z = (batch["x"].flatten().to_numpy().reshape(-1, size) - centre) / scale
                    good = batch["good"].to_numpy(zero_copy_only=False).astype(bool)
                    sides = (z[good == label] if (good == label).any() else means[label] for label in (True, False))
                    yield pa.record_batch({"sums": [_sums(_preferences(*sides), weight)]})

        found = rows.mapInArrow(of_batches, "sums array<double>")
        return np.array(found.agg(F.array(*(F.sum(F.get("sums", F.lit(i))) for i in range(2 + size + size * size)))).first()[0])

    weight = _minimise(sums, size, penalty, rounds)
    strength = sum((x - float(c)) * float(w / s) for x, c, w, s in zip(each, centre, weight, scale, strict=True))
    bad, n = of_label[False].n, of_label[False].n + of_label[True].n
    beside = rows.agg(F.percentile_approx(strength, [(bad - 0.5) / n, (bad + 0.5) / n], 1_000_000)).first()[0]
    return RankingModel(centre, scale, weight, sum(beside) / 2)


def ranked(counted: DataFrame, model: RankingModel | None) -> DataFrame:
    """``counted`` with ``score`` from 0 to 1 and ``predicted``, 1 if the score reaches ``THRESHOLD``.

    A score is a logistic function of the strength. Empty and null texts are scored by their counts,
    which are zero. Without a model every score is 0.5.
    """
    if model is None:
        score = F.lit(0.5)
    else:
        strength = F.lit(math.log(THRESHOLD / (1 - THRESHOLD)) - model.cut)
        for m, c, s, w in zip(_measures(), model.centre, model.scale, model.weight, strict=True):
            strength = strength + (m - float(c)) * float(w / s)
        score = 1 / (1 + F.exp(-strength))
    return counted.withColumn("score", score).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
