"""Byte-level BPE against the tiktoken library and as an exact round trip."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken

from vetline.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=table, special_tokens={})


def odd_texts():
    """Texts made up for the test."""
    rng = np.random.default_rng(3)
    letters = lambda n, some: "".join(rng.choice(list(some), n))
    return [
        None, "", " ", "\n\n  x", "I'll say it's <|endoftext|> \x00\x1c\x85　end", "=" * 5001, " " * 3000 + "a", "ab" * 2000, "zzzz" * 30_000,
        "日本語のテキスト、句読点。" * 40, letters(1500, "abcdefghijklmnop"), letters(900, "aà́é😀ß"), "é‍🏳️‍🌈 ١٢٣ ½ Ⅷ", "tab\tnew\r\nline \t\n ",
        *(letters(400, "aeinrst  .,'\n19") for _ in range(40)), "some words again and again. " * 40_000,
    ]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, decoded string").repartition(4)
    found = byte_pairs.encode_texts(docs, ranks).drop("decoded")
    assert found.columns == ["doc_id", "text", "token_ids"]
    rows = {r.doc_id: r for r in byte_pairs.decode_ids(found, ranks).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        if text is None:
            assert rows[i].token_ids is None and rows[i].decoded is None
        else:
            assert rows[i].token_ids == library.encode_ordinary(text)
            assert bytes(rows[i].decoded).decode() == text


def test_every_token_is_its_own_id(ranks):
    """Contracting equal pairs together relies on this."""
    pairs = byte_pairs.BytePairs(ranks, byte_pairs.SPLIT)
    tokens = list(pairs.ids)
    for query in (byte_pairs.MERGE, byte_pairs.MERGE_LONG):
        assert pairs._merged(tokens, query) == [np.int32(i).tobytes() for i in pairs.ids.values()]


def test_one_pass_small_memory_and_odd_ids(spark, ranks, monkeypatch):
    texts = odd_texts()[:20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    both = byte_pairs.encode_texts(docs, ranks, keep=["doc_id"], decoded_col="text").collect()
    assert [None if r.text is None else bytes(r.text).decode() for r in both] == texts
    ids = spark.createDataFrame([([1, None, 10**6, 1],), ([],), (None,)], "token_ids array<int>")
    assert [r.decoded for r in byte_pairs.decode_ids(ids, ranks).collect()] == [b'""', b"", None]
    assert byte_pairs.encode_texts(docs.limit(0), ranks).collect() == []

    for name in ("REMEMBERED", "WORDS", "TOKENS"):
        monkeypatch.setattr(byte_pairs, name, 7)
    import pyarrow as pa

    pairs = byte_pairs.BytePairs(ranks, byte_pairs.SPLIT)
    few = [t and t[:200] for t in texts]
    assert [b if b is None else b.decode() for b in pairs.decode(pairs.encode(pa.array(few))).to_pylist()] == few
