"""Languages, quality, scoring and packing on small texts, against plain restatements."""

from __future__ import annotations

import collections
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vetline.llm import lm_scoring
from vetline.llm.language_mixture import identify_languages, learn_languages
from vetline.llm.lm_scoring import cross_entropy_difference
from vetline.llm.packing import bucket_bounds, pack
from vetline.llm.quality_ranking import fit_pairs, learn_ranking, ranked
from vetline.llm.quality_rules import certified_cutoffs, judged, rejection_risk, text_counts

WORD = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " ", "\n\n", "a", "a b c a b c a b", "é é é é\né é é é\n", "x\r\nx\r\nx", "#|<> *", "a\n \na\na", "word " * 9000, "z" * 50_000]


def plain_counts(text):
    text = text or ""
    words, seen, repeated = re.findall(WORD, text), set(), 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            repeated += line in seen
            seen.add(line)
    windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_text_counts_equal_a_plain_count(spark):
    rows = [(i, t, -1) for i, t in enumerate(ODD)]
    found = text_counts(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert [r.doc_id for r in found] == list(range(len(ODD)))
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(r.text)


def sentence(rng, syllables, n):
    return " ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def two_languages():
    """Texts of two made-up languages."""
    rng = np.random.default_rng(2)
    a, b = ["ka", "mo", "ri", "tu"], ["shel", "dorf", "ein", "gü"]
    rows = [(i, sentence(rng, a if i % 2 else b, 40), "aa" if i % 2 else "bb") for i in range(80)]
    return rows, sentence(rng, a, 60), sentence(rng, b, 30)


def test_languages_of_held_out_mixed_and_odd_texts(spark, two_languages):
    rows, long_a, short_b = two_languages
    docs = spark.createDataFrame([*rows, (900, "x y z", None), (901, None, "aa")], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 4 != 2"))
    assert model.languages == ["aa", "bb"]
    held_out = identify_languages(docs.where("doc_id % 4 = 2 or doc_id % 4 = 3"), model)
    assert held_out.where("lang != lang_pred and text is not null").count() == 0

    odd = [long_a + " " + short_b, None, "", "123 ... 456", "① ② —", "日本", "A", long_a * 50]
    found = identify_languages(spark.createDataFrame(list(enumerate(odd)), "score long, text string"), model, into="found").collect()
    assert [r.score for r in found] == list(range(len(odd)))
    mixed = found[0].found
    assert mixed.languages == ["aa", "bb"] and mixed.shares[0] == pytest.approx(2 / 3, abs=0.05)
    assert [r.found.lang_pred for r in found[1:5]] == ["und"] * 4
    assert all(r.found.lang_pred in model.languages for r in found[5:])
    assert all(0 <= r.found.score <= 1 for r in found)


def test_nothing_learned_means_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert identify_languages(docs, learn_languages(docs)).first().lang_pred == "und"
    assert identify_languages(docs.limit(0), learn_languages(docs)).collect() == []


def test_rejection_risk_is_the_binomial_tail():
    exact = sum(math.comb(300, k) * 0.02**k * 0.98 ** (300 - k) for k in range(3))
    assert rejection_risk(2, 300, 0.02) == pytest.approx(exact)
    assert rejection_risk(0, 0, 0.02) == 1.0


def labelled(spark, n, seed=0):
    """Made-up counts: good documents have few symbols, bad ones many."""
    rng = np.random.default_rng(seed)
    good = rng.random(n) < 0.8
    symbols = np.where(good, rng.integers(0, 4, n), rng.integers(60, 100, n))
    rows = [(i, bool(g), "ab"[i % 2], 100, 500, int(s), 0, 0, 5, 10, 1) for i, (g, s) in enumerate(zip(good, symbols, strict=True))]
    names = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_capitals long, n_marks long"
    return spark.createDataFrame(rows, f"id long, good boolean, lang string, {names}")


def test_cutoffs_reject_bad_and_protect_good(spark):
    rows = labelled(spark, 3000)
    cutoffs = certified_cutoffs(rows, F.col("lang"))
    verdicts = judged(labelled(spark, 3000, seed=9), cutoffs, F.col("lang"))
    shares = {(r.lang, r.good): r.kept for r in verdicts.groupBy("lang", "good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert all(shares[lang, True] >= 0.98 and shares[lang, False] == 0 for lang in "ab")


def test_too_few_labels_certify_nothing(spark):
    rows = labelled(spark, 60)
    cutoffs = certified_cutoffs(rows, F.col("lang"))
    assert cutoffs.where("cuts is not null").count() == 0
    assert judged(rows, cutoffs, F.col("lang")).where("not kept").count() == 0
    assert certified_cutoffs(rows.limit(0), F.col("lang")).count() == 0


def test_ranking_separates_held_out_labels(spark):
    model = learn_ranking(labelled(spark, 600))
    found = ranked(labelled(spark, 600, seed=4), model)
    assert found.where("good != (predicted = 1)").count() <= 12
    assert found.where("score < 0 or score > 1 or score is null").count() == 0
    assert learn_ranking(labelled(spark, 50).where("good")) is None
    assert ranked(labelled(spark, 5), None).where("predicted = 1").count() == 5


def test_ranking_learns_from_every_labelled_document(spark):
    """A made-up measure differs in one good document of 200,000 only."""
    counts = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_marks", "n_dup_lines", "n_lines", "n_repeat_words")
    rows = spark.range(200_000).select("id", (F.col("id") % 2 == 0).alias("good"), *(F.lit(100).alias(c) for c in counts if c != "n_symbols"))
    for odd in (4, 77_778, 199_998):
        model = learn_ranking(rows.withColumn("n_symbols", F.when(F.col("id") == odd, 50).otherwise(0)))
        assert model.scale[2] > 1e-4 and model.weight[2] > 1e-4


def test_pair_fit_is_a_minimum():
    rng = np.random.default_rng(0)
    better, worse = rng.normal(0.5, 1, (400, 3)), rng.normal(0, 1, (400, 3))
    loss = lambda w: np.logaddexp(0, -((better - worse) @ w)).mean() + 1e-3 * w @ w / 2
    weight = fit_pairs(better, worse)
    assert all(loss(weight) <= loss(weight + d) for d in rng.normal(0, 0.05, (50, 3)))


def test_scores_prefer_the_target_domain(spark, two_languages):
    rows, long_a, short_b = two_languages
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, " ")], "doc_id long, text string")
    found = cross_entropy_difference(docs, spark.createDataFrame([(long_a,), (None,)], "text string")).collect()
    near = [r.score for r in found if r.doc_id < 900 and r.doc_id % 2]
    far = [r.score for r in found if r.doc_id < 900 and not r.doc_id % 2]
    assert max(near) < min(far)
    assert [(r.n_tokens, r.score) for r in found if r.doc_id >= 900] == [(0, None), (0, None)]
    assert all(r.score == pytest.approx(r.target_loss - r.corpus_loss) for r in found if r.n_tokens)
    assert cross_entropy_difference(docs.limit(0), docs.limit(0)).collect() == []


def plain_scores(texts, target):
    """Score of each text with words, from bigrams counted in dictionaries."""
    split = lambda t: re.findall(WORD, (t or "").lower())
    models, size = [], sum(len(split(t)) for t in target)
    known = {w for t in [*texts, *target] for w in split(t)}
    for every in (target, texts):
        pairs = collections.Counter(p for t in every for p in itertools.pairwise([None, *split(t)]))
        before, word = collections.Counter(), collections.Counter()
        for (a, b), n in pairs.items():
            before[a] += n
            word[b] += n
        scale = size / sum(pairs.values())
        single = lambda b, word=word, scale=scale: (word[b] * scale + 1) / (size + len(known))
        models.append(lambda a, b, p=pairs, c=before, s=scale, one=single: -math.log((p[a, b] * s + 8 * one(b)) / (c[a] * s + 8)))
    mean = lambda t, loss: sum(loss(a, b) for a, b in itertools.pairwise([None, *split(t)])) / len(split(t))
    return [mean(t, models[0]) - mean(t, models[1]) if split(t) else None for t in texts]


def test_rare_words_tell_documents_apart(spark):
    common = [" ".join(f"w{i + k}" for k in range(50)) for i in range(0, 3000, 50)] * 2
    texts = [*common, "w1 Quark w2", "w1 turnip w2", None, " "]
    target = ["the quark", "quark w2 gluon", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = cross_entropy_difference(docs, spark.createDataFrame([(t,) for t in target], "text string"), keep=["doc_id"])
    score = {r.doc_id: r.score for r in found.collect()}
    assert [score[i] for i in range(len(texts))] == [s if s is None else pytest.approx(s) for s in plain_scores(texts, target)]
    assert score[len(common)] < score[len(common) + 1]


def test_scores_from_many_parts(spark, monkeypatch):
    """Counts of every part and range of hashes come back to the n-grams they belong to."""
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 700)
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{k}" for k in rng.zipf(1.4, rng.integers(1, 60)) % 500) for _ in range(80)] + ["same words here"] * 40
    docs = spark.createDataFrame([(i, t, {"k": i}) for i, t in enumerate(texts)], "doc_id long, text string, extra map<string,int>").repartition(3, "doc_id")
    target = texts[:9]
    found = cross_entropy_difference(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    score = {r.doc_id: r.score for r in found.collect()}
    assert [score[i] for i in range(len(texts))] == [pytest.approx(s) for s in plain_scores(texts, target)]


def test_packed_ngrams_are_small():
    """A million n-grams with their counts take under 7 bytes each in a compressed shuffle."""
    grams = np.unique(np.random.default_rng(5).integers(0, 1 << 64, 1_000_000, np.uint64))
    steps, n = np.diff(grams, prepend=np.uint64(0)), np.ones(len(grams), np.int64)
    packed = [lm_scoring._packed(steps), lm_scoring._packed(n)]
    assert (np.cumsum(lm_scoring._unpacked(packed[0]), dtype=np.uint64) == grams).all() and (lm_scoring._unpacked(packed[1]) == 1).all()
    assert sum(len(pa.compress(p, "lz4", asbytes=True)) for p in packed) < 7 * len(grams)


def padding(lengths, bounds):
    return sum(min(b for b in bounds if b >= n) - n for n in lengths)


def test_bounds_have_the_least_padding():
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 12, 30).tolist()
        values = sorted(set(lengths))
        counts = [lengths.count(v) for v in values]
        found = bucket_bounds(counts, [c * v for c, v in zip(counts, values, strict=True)], values, 3)
        every = (set(c) | {values[-1]} for c in itertools.combinations(values, min(3, len(values)) - 1))
        assert len(found) <= 3 and padding(lengths, found) == min(padding(lengths, b) for b in every)
    assert bucket_bounds([], [], [], 4) == []


def test_batches_keep_the_budget_and_every_document(spark):
    lengths = [1, 1, 1, 3, 3, 7, 7, 7, 7, 40, 500, *[5] * 300]
    rows = [(i, "w " * n, 1) for i, n in enumerate(lengths)] + [(None, "a b", 1), (0, "w", 1), (997, None, 1), (998, "", 1)]
    found = pack(spark.createDataFrame(rows, "doc_id long, text string, bucket int"), buckets=4, token_budget=60, shard_rows=50).collect()
    assert len(found) == len(rows)
    assert sorted(r.n_tokens for r in found if r.batch_id is None) == [0, 0]
    groups = collections.defaultdict(list)
    for r in found:
        if r.batch_id is not None:
            groups[r.batch_id].append(r)
    short = collections.Counter()
    for batch in groups.values():
        size = batch[0].bucket_length
        room = max(1, 60 // size)
        assert sorted(r.position for r in batch) == list(range(len(batch))) and len(batch) <= room
        assert all(r.bucket_length == size >= r.n_tokens for r in batch)
        short[size] += len(batch) < room
    assert max(short.values()) <= 1
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
