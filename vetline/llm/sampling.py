"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def class_sample(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> tuple[DataFrame, dict]:
    """About ``per_class`` rows of each class, or all of a smaller class, and the size of each class.

    Rows are chosen by the hash of their id.

    Rows whose class is null are left out. The number of classes must be small.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    sizes, share = dict(rows.groupBy(class_col).count().collect()), F.lit(0.0)
    for value, n in sizes.items():
        share = F.when(F.col(class_col) == value, F.lit(min(1.0, per_class / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(1 << 30)) < share * (1 << 30)), sizes
