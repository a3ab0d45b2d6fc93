"""Pseudonyms, page verdicts and subwords. All personal values here are made up for the tests."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from vetline.llm.pseudonyms import DIGITS, date_pseudonym, permuted, pseudonymise, session_key
from vetline.llm.subwords import Pieces, decode_ids, encode_texts
from vetline.llm.url_filter import judge_urls, learn_urls, seed_labels

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"))


def valid_check_digit(number):
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_digits_are_permuted(spark):
    rows = spark.range(1000).select(permuted(F.lpad(F.col("id").cast("string"), 3, "0"), F.lit(DIGITS), "k").alias("p"))
    found = [r.p for r in rows.collect()]
    assert len(set(found)) == 1000 and all(re.fullmatch(r"\d{3}", p) for p in found)


def test_days_are_permuted_within_their_century(spark):
    for first, days in (("1900-01-01", 36_524), ("2000-01-01", 36_525)):
        day = F.date_add(F.lit(first).cast("date"), F.col("id").cast("int")).cast("string")
        rows = spark.range(days).select(date_pseudonym(day, "k").alias("p"))
        assert rows.where(F.col("p").startswith(first[:2])).distinct().count() == days


def test_values_keep_their_format_and_stay_linked(spark):
    values = ["4111 1111 1111 1111", "+1 (017) 555-7713", "152.143.123.131", "the.72@mail3.example.com", "1999-12-31", "04dbebab91ab85687d33eeaaf9ac699e1188f962"]
    texts = [f"a {v}### b {v}, c" for v in values] + [" | ".join(values), "no values, 12 cats", "2001-02-30", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = [r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert found[-4:] == texts[-4:]
    new = found[len(values)].split(" | ")
    for old, now, text in zip(values, new, found, strict=False):
        assert now != old and text == f"a {now}### b {now}, c"
        if "@" not in old and old.count(".") != 3:
            shape = lambda s: re.sub("[0-9a-f]", "9", s)
            assert shape(now) == shape(old)
    assert valid_check_digit(new[0]) and new[0][0] == "4" and new[1].startswith("+1 (")
    assert all(0 <= int(p) <= 255 for p in new[2].split(".")) and new[3].endswith(".com")
    other = pseudonymise(docs, "another key").where(F.col("doc_id") == len(values)).first().text.split(" | ")
    assert all(a != b for a, b in zip(new, other, strict=True))


def test_only_cards_with_a_valid_check_digit_are_replaced(spark):
    kept = ["9807915762804490", "9807 9157 6280 4490", "1700000000123", "978-3-16-148410-1", "1 2 3 " * 30_000]
    card, phone = "4111 1111 1111 1111", "555-123-4567"
    rows = [card, phone, f"{card} 123", f"12 {card}", f"2027 {card}", f"{phone} {phone}", f"{phone} {card}", f"{card} 9807 9157 6280 4490", f"{card} 10.20.30.40"]
    docs = spark.createDataFrame(list(enumerate(kept + rows)), "doc_id long, text string")
    found = [r.text for r in pseudonymise(docs, "k").orderBy("doc_id").collect()]
    assert found[: len(kept)] == kept
    new_card, new_phone, *mixed = found[len(kept) :]
    assert new_card != card and valid_check_digit(new_card) and new_phone != phone
    assert mixed[:-1] == [r.replace(card, new_card).replace(phone, new_phone) for r in rows[2:-1]]
    assert mixed[-1].startswith(f"{new_card} ") and not mixed[-1].endswith("10.20.30.40")


def test_long_addresses_keep_all_characters_and_counts_stay(spark):
    long = ["x" * 60 + f"@{c}" + ".".join(["y" * 60] * 3) + ".org" for c in "ab"]
    texts = [*long, "population 7900000000", "bytes 2000000000"]
    found = [r.text for r in pseudonymise(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), "k").collect()]
    assert len(set(found)) == 4 and found[2:] == texts[2:]
    for old, new in zip(long, found, strict=False):
        assert len(old) > 240 and re.sub("[a-z0-9]", "z", new) == re.sub("[a-z0-9]", "z", old) and "yyyy" not in new


def test_an_unset_key_is_random(spark):
    assert session_key(spark) != session_key(spark)
    spark.conf.set("vetline.pseudonym.key", "own")
    try:
        assert session_key(spark) == "own"
    finally:
        spark.conf.unset("vetline.pseudonym.key")


@pytest.mark.parametrize(
    ("value", "shape"),
    [
        ("9233A8EC04DBEBAB91AB85687D33EEAA", r"[0-9A-F]{32}"),
        ("+15551234567", r"\+\d{11}"),
        ("5551234567", r"\d{10}"),
        ("+33 1 23 45 67 89", r"\+33 \d \d\d \d\d \d\d \d\d"),
        ("-bob@example.com", r"-[a-z0-9]{3}@[a-z0-9]{7}\.com"),
        ("_bob@example.com", r"_[a-z0-9]{3}@[a-z0-9]{7}\.com"),
        ("31/12/1999", r"[0-3]\d/[01]\d/19\d\d"),
        ("12/31/1999", r"[01]\d/[0-3]\d/19\d\d"),
        ("31.12.1999", r"[0-3]\d\.[01]\d\.19\d\d"),
        ("1999/12/31", r"19\d\d/[01]\d/[0-3]\d"),
    ],
)
def test_other_usual_forms_are_replaced(spark, value, shape):
    found = pseudonymise(spark.createDataFrame([(f'a = "{value}".',)], "text string"), "k").first().text
    assert re.fullmatch(f'a = "{shape}"\\.', found) and value not in found


def test_rules_and_model_judge_every_address(spark):
    urls = {
        "https://Shop.EXAMPLE.com/en/1?x=/net/es/": ("shop.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/2#top": ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "http://free-casino-bets.com/win": ("free-casino-bets.com", "/win", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://casino-win.example.org/en/4": ("casino-win.example.org", "/en/4", None, "block"),
        "http://cheap-pills.example.org/en/4": ("cheap-pills.example.org", "/en/4", None, "block"),
        "http://blog.gardens.example.org/en/4": ("blog.gardens.example.org", "/en/4", None, "allow"),
        "https://xcom": ("xcom", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages, learn_urls(seed_labels(spark)), RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, urls.values(), strict=True):
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict or (verdict is None and row.verdict in ("allow", "block"))
    assert judge_urls(pages, None).where("verdict = 'allow'").count() == len(urls)
    assert learn_urls(seed_labels(spark).limit(0)) is None


@pytest.fixture(scope="module")
def scored_model():
    """A small model of scored pieces, written by hand."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=2)
    rng = np.random.default_rng(8)
    pieces = ["▁", *"abc", *("".join(p) for n in (2, 3) for p in itertools.product("abc", repeat=n)), "▁a", "▁ab", "▁cab", "▁bb"]
    for p in pieces:
        model.pieces.add(piece=p, score=-float(rng.uniform(1, 4) + 1.5 * len(p)))
    return model.SerializeToString()


def test_scored_pieces_equal_the_library(scored_model):
    rng = np.random.default_rng(6)
    texts = ["", " ", "abc", "a  b", "xaby", "ab xx ca", *("".join(rng.choice(list("aabbcc "), 60)) for _ in range(200))]
    ours, library = Pieces.load(scored_model), SentencePieceProcessor(model_proto=scored_model)
    assert [ours.encode(t) for t in texts] == library.encode(texts)


def test_merged_pieces_equal_the_library_and_decode_exactly(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    texts = ["Hello world, don't 123456 ...", "   a  b ", "\n\ta", "é ① 😀 x", "日本語のテキスト", "ab " * 500, "a" * 3000, " ", "", None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    encoded = encode_texts(docs, model)
    library = SentencePieceProcessor(model_proto=model)
    found = encoded.orderBy("doc_id").collect()
    assert [r.token_ids for r in found] == [None if t is None else library.encode(t) for t in texts]
    assert [r.row for r in found] == ["x"] * len(texts)
    assert [r.text for r in decode_ids(encoded.drop("text"), model).orderBy("doc_id").collect()] == texts
    assert encode_texts(docs.limit(0), model).collect() == []
