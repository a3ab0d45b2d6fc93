"""Read the shop's tables and fix the input order used to break ties.

"First loaded" means the earliest ``_loaded_at``; rows of one load tie, and the
earlier row in the input wins: files in name order, then row order within a file.
Parquet exposes both through the hidden ``_metadata`` struct, so the order is taken
at the scan, before any shuffle, and travels with the row as two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "_src_file"
SOURCE_ROW = "_src_row"
LOADED_AT = "_loaded_at"
POSITION_DDL = f"{SOURCE_FILE} string, {SOURCE_ROW} bigint"
# Sort order that defines "first": load time, then input position.
INPUT_ORDER = (LOADED_AT, SOURCE_FILE, SOURCE_ROW)

RAW_TABLES = {"customers": "raw_customers", "products": "raw_products", "transactions": "raw_transactions"}
HISTORY_TABLES = ("validation_runs", "check_results", "metrics_timeseries", "anomalies")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def with_input_order(df: DataFrame, name: str = "") -> DataFrame:
    """Add the file path and row index of a Parquet scan as tie-break columns.

    ``name`` stands in the path of the table's folder. What precedes it is the same for all files, so it
    is left out with the name: every row carries its path through sorts and shuffles.
    """
    if SOURCE_FILE in df.columns:
        return df
    path = F.col("_metadata.file_path")
    if name:
        path = F.substr(path, F.locate(name, path) + len(name))
    return df.select("*", path.alias(SOURCE_FILE), F.col("_metadata.row_index").alias(SOURCE_ROW))


def with_row_order(df: DataFrame) -> DataFrame:
    """Tie-break columns for frames not read from files (position within the frame)."""
    if SOURCE_FILE in df.columns:
        return df
    return df.withColumns({SOURCE_FILE: F.lit(""), SOURCE_ROW: F.monotonically_increasing_id()})


def read_raw(spark: SparkSession, base: str, table: str, ordered: bool = False) -> DataFrame:
    """A raw landing table (``customers``, ``products`` or ``transactions``).

    ``ordered`` adds the input-order columns that keep-first needs; other jobs leave
    them out, so their scans read no file metadata or row indexes.
    """
    df = read_table(spark, base, RAW_TABLES[table])
    return with_input_order(df, RAW_TABLES[table]) if ordered else df


def read_raw_all(spark: SparkSession, base: str, ordered: bool = False) -> dict[str, DataFrame]:
    return {t: read_raw(spark, base, t, ordered) for t in RAW_TABLES}


def business(df: DataFrame) -> DataFrame:
    """Drop the tie-break columns again."""
    return df.drop(SOURCE_FILE, SOURCE_ROW)
