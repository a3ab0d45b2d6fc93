"""SentencePiece encoding and decoding of whole text columns with an existing model file.

An Aho-Corasick automaton over the pieces runs once over a word. At each position its output links
name every piece that ends there, and each of them may improve the best segmentation up to that
position. Pieces don't reach across a space, so every distinct word is segmented once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from vetline.llm.columns import with_text_columns
from vetline.llm.tokens import chunks

SPACE = "▁"
REMEMBERED = 800_000
#: Rows of which ids are held in memory at once.
ROWS = 1_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]*")


@dataclass
class Pieces:
    """The pieces of a model and how to segment a word into them."""

    text: list[str]
    score: list[float]
    byte_ids: list[int]
    unknown: int
    merges: bool
    prefix: bool
    automaton: ahocorasick.Automaton
    least: float
    decoded: list[bytes]
    known: dict[str, bytes] = field(default_factory=dict)
    stable: dict[tuple[int, int], bool] = field(default_factory=dict)

    @classmethod
    def load(cls, model: bytes) -> Pieces:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that leave texts unnormalised are supported")
        kind = spec.pieces[0].__class__
        automaton, plain = ahocorasick.Automaton(), (kind.NORMAL, kind.USER_DEFINED)
        for i, p in enumerate(spec.pieces):
            if p.type in plain:
                automaton.add_word(p.piece, (i, len(p.piece)))
        automaton.make_automaton()
        least = min((p.score for p in spec.pieces if p.type == kind.NORMAL), default=0.0) - 10.0
        texts = [p.piece for p in spec.pieces]
        number = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.BYTE}
        byte_ids = [number[f"<0x{b:02X}>"] for b in range(256)] if len(number) == 256 else []
        unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kind.UNKNOWN)
        decoded = [t.replace(SPACE, " ").encode() for t in texts]
        decoded[unknown] = " ⁇ ".encode()
        for b, i in enumerate(byte_ids):
            decoded[i] = bytes([b])
        return cls(
            texts, [p.score for p in spec.pieces], byte_ids,
            unknown,
            spec.trainer_spec.model_type == spec.trainer_spec.BPE, spec.normalizer_spec.add_dummy_prefix, automaton, least,
            decoded,
        )

    def _merged(self, text: str) -> list[str]:
        """Segmentation of a short text by merging neighbours, best piece first."""
        parts = list(text)
        while True:
            best = None
            for i in range(len(parts) - 1):
                found = self.automaton.get(parts[i] + parts[i + 1], None)
                if found and (best is None or self.score[found[0]] > best[0]):
                    best = self.score[found[0]], i
            if best is None:
                return parts
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging leaves these two pieces side by side."""
        if (left, right) not in self.stable:
            pair = [self.text[left], self.text[right]]
            self.stable[left, right] = self._merged("".join(pair)) == pair
        return self.stable[left, right]

    def segment(self, word: str) -> list[int]:
        """Ids of one word.

        ``best[i]`` holds the score up to position ``i``, the last piece and where it begins. A model
        of scored pieces takes the highest sum. In a model of merges, the last piece is the one that
        merging leaves next to the piece before it; exactly one does.
        """
        best: list[tuple[float, int, int] | None] = [(0.0, -1, 0)] + [None] * len(word)
        reached = 0

        def pass_unknown(end: int) -> None:
            nonlocal reached
            while reached < end:
                reached += 1
                if best[reached] is None or (not self.merges and best[reached - 1][0] + self.least > best[reached][0]):
                    best[reached] = (best[reached - 1][0] + self.least, self.unknown, reached - 1)

        for last, (piece, size) in self.automaton.iter(word):
            start, end = last + 1 - size, last + 1
            pass_unknown(last)
            before, now = best[start], best[end]
            if self.merges:
                if now is None and (start == 0 or before[1] == self.unknown or self._fits(before[1], piece)):
                    best[end] = (0.0, piece, start)
            elif now is None or before[0] + self.score[piece] > now[0]:
                best[end] = (before[0] + self.score[piece], piece, start)
        pass_unknown(len(word))
        out, at = [], len(word)
        while at:
            _, piece, start = best[at]
            if piece != self.unknown:
                out.append(piece)
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in reversed(word[start:at].encode()))
            elif not out or out[-1] != self.unknown:
                out.append(piece)
            at = start
        return out[::-1]

    def _learned(self, word: str) -> bytes:
        """The packed ids of a word, which is remembered unless it is long."""
        ids = np.array(self.segment(word), np.int32).tobytes()
        if len(self.known) >= REMEMBERED:
            self.known.clear()
            self.stable.clear()
        if len(word) < 64:
            self.known[word] = ids
        return ids

    def packed(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers."""
        if not text:
            return b""
        text, known = text.replace(" ", SPACE), self.known
        return b"".join([known.get(w) or self._learned(w) for w in _WORD.findall(SPACE + text if self.prefix else text) if w])

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.packed(text), np.int32).tolist()

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.decoded.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _pieces(model: bytes) -> Pieces:
    return Pieces.load(model)


def encode_texts(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    ids_col: str = "token_ids",
    keep: list[str] | None = None,
    decoded_col: str | None = None,
) -> DataFrame:
    """``docs`` with the piece ids of each whole text in ``ids_col``.

    ``model`` is the content of a SentencePiece model file that leaves texts unnormalised. A null text
    has null ids and an empty one none. ``keep`` names the columns of ``docs`` to return, all by
    default; a column named like a new one is replaced. With ``decoded_col``, the ids are decoded again
    in the same pass, as ``decode_ids`` does it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        pieces, parts = _pieces(shared.value), []
        for chunk in chunks(texts):
            ids = [np.frombuffer(pieces.packed(t or ""), np.int32) for t in texts.slice(chunk.first, chunk.rows).to_pylist()]
            ends = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))))
        out = pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
        if texts.null_count:
            out = pa.ListArray.from_arrays(out.offsets, out.values, mask=texts.is_null())
        if not decoded_col:
            return [out]
        return [out, pa.array([pieces.decode(i.as_py()) if i.is_valid else None for i in out], pa.string())]

    fields = f"`{ids_col}` array<int>" + (f", `{decoded_col}` string" if decoded_col else "")
    return with_text_columns(docs, text_col, compute, fields, keep, rows=ROWS)


def decode_ids(rows: DataFrame, model: bytes, ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """``rows`` with the text of each list of piece ids in ``text_col``; null ids give null.

    The text of encoded ids is the original one, character for character, if the model has byte
    pieces for what it doesn't know; only the character that stands for a space in pieces, U+2581,
    comes back as a space. A column named like ``text_col`` is replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    others = [rows[c].alias(c) for c in rows.columns if c != text_col]
    packed = rows.select(F.struct(*others).alias("row"), F.col(ids_col).cast("array<int>").alias("ids"))
    out = T.StructType([packed.schema["row"], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(shared.value)
        for batch in batches:
            texts = [None if i is None else pieces.decode(i.as_py()) if i.is_valid else None for i in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])

    return packed.mapInArrow(run, out).select("row.*", F.col("text").alias(text_col))
