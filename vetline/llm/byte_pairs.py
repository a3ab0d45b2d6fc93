"""Byte-level BPE ids of whole text columns and back, with the ranks of an existing vocabulary.

A split pattern cuts each text into words, and each word's bytes are merged in pairs until no pair
of neighbours is in the vocabulary. Both directions are DuckDB queries that run on the batches of a
partition: merging is a recursive query over the tokens of all new words, decoding an ordered
aggregation. A merged pair always has a higher rank than its halves, so ids don't depend on how
words are grouped into batches.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.llm.columns import with_text_columns

#: Contractions, letters, digits, other characters (each with a space before), and white space.
SPLIT = r"""'(?:s|t|re|ve|m|ll|d)| ?(?:\p{L}++|\p{N}++|[^\s\p{L}\p{N}]++)|\s+(?!\S)|\s+"""

#: Words remembered, words taken from a text at once, tokens decoded at once, and bytes of a long word.
REMEMBERED, WORDS, TOKENS, LONG = 300_000, 200_000, 500_000, 64
#: Rows of which ids are held in memory at once.
ROWS = 1_000

#: Contracts the leftmost pair of the lowest rank in each word until no word has a pair left.
MERGE = """
WITH RECURSIVE step(word, ids) AS (
    SELECT word, ids FROM words
    UNION ALL
    SELECT word, ids[:pos - 1] || [merged] || ids[pos + 2:]
    FROM step JOIN (
        SELECT word, min(id) AS merged, (min(id::BIGINT << 20 | pos) & 1048575)::INTEGER AS pos
        FROM (SELECT word, generate_subscripts(ids, 1) AS pos, unnest(ids) AS a, unnest(ids[2:]) AS b FROM step)
        JOIN merges USING (a, b)
        GROUP BY word
    ) USING (word)
)
SELECT word, arg_min(ids, len(ids)) AS ids FROM step GROUP BY word ORDER BY word
"""

#: The same for long words. Equal pairs of a word are contracted in one step: from the left, each
#: that doesn't overlap the one before. No pair made by them ranks lower, so the result is the same.
MERGE_LONG = """
WITH RECURSIVE step(word, ids) USING KEY (word) AS (
    SELECT word, ids FROM words
    UNION
    SELECT word, list(coalesce(merged, a) ORDER BY pos)
    FROM (
        SELECT *, lag(merged) OVER (PARTITION BY word ORDER BY pos) AS taken
        FROM (
            SELECT word, pos, a, CASE WHEN id = lowest AND (pos - max(CASE WHEN id IS DISTINCT FROM lowest THEN pos ELSE 0 END)
                OVER (PARTITION BY word ORDER BY pos)) % 2 = 1 THEN id END AS merged
            FROM (
                SELECT *, min(id) OVER (PARTITION BY word) AS lowest
                FROM (SELECT word, generate_subscripts(ids, 1) AS pos, unnest(ids) AS a, unnest(ids[2:]) AS b FROM step)
                LEFT JOIN merges USING (a, b)
            )
            WHERE lowest IS NOT NULL
        )
    )
    WHERE taken IS NULL
    GROUP BY word
)
SELECT word, ids FROM step ORDER BY word
"""

#: Puts the tokens of each text in order and joins the bytes that they stand for.
JOIN_BYTES = """
SELECT text, unhex(array_to_string(list_transform(ids, lambda i: bytes[i + 1]), '')) AS bytes
FROM (SELECT text, list(id ORDER BY pos) AS ids FROM tokens GROUP BY text), vocabulary
ORDER BY text
"""


class BytePairs:
    """A vocabulary in DuckDB, with the ids of words that it has met."""

    def __init__(self, ranks: bytes, split: str) -> None:
        self.split = regex.compile(split)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self.whole = {token: np.int32(rank).tobytes() for token, rank in self.ids.items()}
        self.known: dict[str, bytes] = {}
        self.byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        #: Neighbouring bytes that occur in some token; a word can be cut between all others.
        self.together = np.zeros((256, 256), bool)
        merges = []
        for token, rank in self.ids.items():
            both = np.frombuffer(token, np.uint8)
            self.together[both[:-1], both[1:]] = True
            halves = ((self.ids.get(token[:i]), self.ids.get(token[i:])) for i in range(1, len(token)))
            merges += [(a, b, rank) for a, b in halves if a is not None and b is not None]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self._store("merges", dict(zip(("a", "b", "id"), np.array(merges, np.int32).reshape(-1, 3).T, strict=True)))
        token_of = {rank: token.hex() for token, rank in self.ids.items()}
        self._store("vocabulary", {"bytes": [[token_of.get(i, "") for i in range(max(token_of) + 1)]]})

    def _store(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merged(self, words: list[bytes], query: str) -> list[bytes]:
        ends = np.cumsum([0, *map(len, words)]).astype(np.int32)
        ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(self.byte[np.frombuffer(b"".join(words), np.uint8)]))
        self.db.register("words", pa.table({"word": np.arange(len(words), dtype=np.int32), "ids": ids}))
        out = self.db.sql(query).to_arrow_table().column("ids").combine_chunks()
        self.db.unregister("words")
        at, flat = out.offsets.to_numpy(), out.values.to_numpy().astype(np.int32)
        return [flat[i:j].tobytes() for i, j in zip(at[:-1], at[1:], strict=True)]

    def _long(self, word: bytes) -> bytes:
        """Packed ids of a long word, which is cut where no token reaches across."""
        both = np.frombuffer(word, np.uint8)
        cuts = [0, *(np.flatnonzero(~self.together[both[:-1], both[1:]]) + 1).tolist(), len(word)]
        parts = [word[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
        some = list(set(parts))
        ids = dict(zip(some, self._merged(some, MERGE_LONG), strict=True))
        return b"".join(map(ids.__getitem__, parts))

    def _learn(self, words: set[str]) -> None:
        """Remember the packed ids of new words."""
        rest, raw = [], []
        for word in words:
            packed = word.encode()
            if packed in self.whole:
                self.known[word] = self.whole[packed]
            elif len(packed) > LONG:
                self.known[word] = self._long(packed)
            else:
                rest.append(word)
                raw.append(packed)
        if rest:
            self.known.update(zip(rest, self._merged(raw, MERGE), strict=True))

    def _words(self, text: str) -> Iterator[list[str]]:
        if len(text) < WORDS:
            yield self.split.findall(text)
            return
        matches = (m[0] for m in self.split.finditer(text))
        while words := list(islice(matches, WORDS)):
            yield words

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; null for null."""
        waiting, size = [], 0
        parts: list[list[bytes]] = [[] for _ in texts]

        def flush() -> None:
            nonlocal waiting, size
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self._learn(set().union(*(words for _, words in waiting)) - self.known.keys())
            for i, words in waiting:
                parts[i].append(b"".join(map(self.known.__getitem__, words)))
            waiting, size = [], 0

        for i, text in enumerate(texts.to_pylist()):
            for words in self._words(text or ""):
                waiting.append((i, words))
                size += len(words)
                if size >= WORDS:
                    flush()
        flush()
        packed = [b"".join(p) for p in parts]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)]).astype(np.int32)
        ids = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), ids, mask=texts.is_null())

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes of each list of ids; null for null."""
        flat, row = ids.flatten().fill_null(-1).to_numpy(), np.repeat(np.arange(len(ids)), ids.value_lengths().fill_null(0).to_numpy())
        out = [None if null else [] for null in ids.is_null().to_pylist()]
        for i in range(0, len(flat), TOKENS):
            part = slice(i, i + TOKENS)
            tokens = {"text": row[part].astype(np.int32), "pos": np.arange(len(flat[part]), dtype=np.int32), "id": flat[part]}
            self.db.register("tokens", pa.table(tokens))
            found = self.db.sql(JOIN_BYTES).to_arrow_table()
            self.db.unregister("tokens")
            for text, part_bytes in zip(found.column("text").to_pylist(), found.column("bytes").to_pylist(), strict=True):
                out[text].append(part_bytes or b"")
        return pa.array([None if b is None else b"".join(b) for b in out], pa.binary())


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes, split: str) -> BytePairs:
    return BytePairs(ranks, split)


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    text_col: str = "text",
    ids_col: str = "token_ids",
    keep: list[str] | None = None,
    split: str = SPLIT,
    decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the ids of each whole text in ``ids_col``; no special tokens.

    ``ranks`` is the content of a rank file and must hold all 256 bytes. A null text has null ids, an
    empty one none. ``keep`` names the columns of ``docs`` to return, all by default; a column named
    like a new one is replaced. With ``decoded_col``, the ids are decoded again in the same pass, which
    gives the bytes of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(texts: pa.Array) -> list[pa.Array]:
        pairs = _vocabulary(shared.value, split)
        ids = pairs.encode(texts)
        return [ids, pairs.decode(ids)] if decoded_col else [ids]

    fields = f"`{ids_col}` array<int>" + (f", `{decoded_col}` binary" if decoded_col else "")
    return with_text_columns(docs, text_col, compute, fields, keep, rows=ROWS)


def decode_ids(rows: DataFrame, ranks: bytes, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``rows`` with the bytes that each list of ids stands for in ``bytes_col``; null ids give null.

    Null ids in a list and ids that the vocabulary doesn't have stand for nothing. A column named like
    ``bytes_col`` is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(ranks)
    others = [rows[c].alias(c) for c in rows.columns if c != bytes_col]
    packed = rows.select(F.struct(*others).alias("row"), F.col(ids_col).cast("array<int>").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                row, ids = batch.slice(i, ROWS).columns
                yield pa.RecordBatch.from_arrays([row, _vocabulary(shared.value, SPLIT).decode(ids)], ["row", "bytes"])

    out = packed.drop("ids").withColumn("bytes", F.lit(None).cast("binary")).schema
    return packed.mapInArrow(run, out).select("row.*", F.col("bytes").alias(bytes_col))
