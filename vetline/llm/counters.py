"""Corpus-wide counts kept in a table of fixed length, whatever the corpus holds.

Each task counts into its own array and sends it as blocks; blocks with the same number are added
as a stream. The sum has a fixed size, so it can be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 16
BLOCK_FIELDS = "block int, width int, counts binary"


class Counter:
    """Adds up positions of a table; positions are buffered so that adding stays cheap."""

    def __init__(self, length: int) -> None:
        self.table = np.zeros(length, np.int64)
        self._waiting: list[np.ndarray] = []
        self._n = 0

    def add(self, positions: np.ndarray) -> None:
        self._waiting.append(positions)
        self._n += len(positions)
        if self._n > 2 * len(self.table) + BLOCK:
            self._flush()

    def _flush(self) -> None:
        if self._waiting:
            self.table += np.bincount(np.concatenate(self._waiting), minlength=len(self.table))
            self._waiting, self._n = [], 0

    def blocks(self) -> Iterator[tuple[int, int, bytes]]:
        """The non-zero blocks as (number, bytes per count, packed counts)."""
        self._flush()
        for b in range(0, len(self.table), BLOCK):
            part = self.table[b : b + BLOCK]
            if top := int(part.max()):
                width = next(w for w in (1, 2, 4, 8) if top < 1 << (8 * w))
                yield b // BLOCK, width, part.astype(f"<u{width}").tobytes()


def total(blocks: DataFrame, length: int) -> np.ndarray:
    """Add the blocks of all tasks; the driver receives ``length`` counts, never more."""

    def add(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, table = None, np.zeros(BLOCK, np.int64)
        for part in parts:
            for b, width, raw in zip(*(c.to_pylist() for c in part.columns), strict=True):
                number = b
                counts = np.frombuffer(raw, f"<u{width}")
                table[: len(counts)] += counts
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([table.tobytes()])], ["block", "sums"])

    out = np.zeros(-(-length // BLOCK) * BLOCK, np.int64)
    summed = blocks.select("block", "width", "counts").groupBy("block").applyInArrow(add, "block int, sums binary")
    for row in summed.toLocalIterator():
        out[row.block * BLOCK : (row.block + 1) * BLOCK] = np.frombuffer(row.sums, np.int64)
    return out[:length]
