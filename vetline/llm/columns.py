"""Add columns that numpy computes from whole texts, without moving rows between tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_columns(
    docs: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], Sequence[pa.Array]],
    fields: str,
    keep: Sequence[str] | None = None,
    into: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """``docs`` with the columns ``fields`` that ``compute`` returns for each batch of texts.

    ``keep`` names the columns of ``docs`` to return, all by default. A column that ``docs`` already
    has under a new name is replaced. With ``into``, the new columns come as one struct of that name, so
    that no others can clash with them. ``rows`` limits how many rows are computed at once, where new
    columns take much memory.
    """
    new = T.StructType.fromDDL(fields)
    made = [into] if into else new.names
    kept = [c for c in (docs.columns if keep is None else keep) if c not in made]
    others = [docs[c].alias(c) for c in kept if c != text_col]
    packed = docs.select(F.struct(*others, F.lit(True).alias("_")).alias("row"), docs[text_col].cast("string").alias("text"))
    with_text = text_col in kept
    out = T.StructType([packed.schema["row"], *([packed.schema["text"]] if with_text else []), T.StructField("new", new)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows or max(b.num_rows, 1))):
            found = pa.StructArray.from_arrays(list(compute(batch.column("text"))), new.names)
            yield pa.RecordBatch.from_arrays([*batch.columns[: 1 + with_text], found], [f.name for f in out])

    done = packed.mapInArrow(run, out)
    own = [F.col("text").alias(text_col) if c == text_col else F.col("row")[c].alias(c) for c in kept]
    return done.select(*own, *([F.col("new").alias(into)] if into else (F.col("new")[c].alias(c) for c in new.names)))
