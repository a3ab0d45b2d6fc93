"""Small frames built inside tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from vetline.sources import tables
from vetline.sources.store import RAW_DDL

LOAD = dt.datetime(2026, 8, 1, 2, 0, 0)

CUSTOMER = {"customer_id": "C0001", "name": "Ava Tan", "email": "ava@example.com", "signup_date": "2026-01-01", "country": "SG"}
PRODUCT = {"product_id": "P001", "product_name": "Widget", "category": "home", "price": "10.00"}
TRANSACTION = {
    "transaction_id": "T000001",
    "customer_id": "C0001",
    "product_id": "P001",
    "quantity": "1",
    "unit_price": "10.00",
    "total_amount": "10.00",
    "transaction_ts": "2026-08-01 10:00:00",
    "payment_method": "cod",
    "status": "completed",
}
BASE = {"customers": CUSTOMER, "products": PRODUCT, "transactions": TRANSACTION}


def raw(spark: SparkSession, table: str, *changes: dict, loaded_at: dt.datetime = LOAD) -> DataFrame:
    """Raw rows of ``table``: the valid base row with each dict's changes applied, in order."""
    cols = [c.split(" ")[0] for c in RAW_DDL[table].split(", ")]
    rows = []
    for ch in changes or ({},):
        r = {**BASE[table], "_loaded_at": loaded_at, **ch}
        rows.append(tuple(r.get(c) for c in cols))
    df = spark.createDataFrame(rows, RAW_DDL[table]).coalesce(1)
    return tables.with_row_order(df)


def raw_set(spark, customers=({},), products=({},), transactions=({},)) -> dict[str, DataFrame]:
    return {
        "customers": raw(spark, "customers", *customers),
        "products": raw(spark, "products", *products),
        "transactions": raw(spark, "transactions", *transactions),
    }


def verdicts_by_name(df) -> dict[tuple[str, str], dict]:
    return {(r.column_name, r.check_name): r.asDict() for r in df.collect()}
