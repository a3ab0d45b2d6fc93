"""A plain-Python restatement of the rules, used as a brute-force check of Spark jobs.

Independent of the Spark code: Python's ``re``, ``float``, ``Decimal`` and
``datetime`` decide validity and typing, and pandas keeps the file's row order.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pyarrow.parquet as pq

SPACE = " \t\n\r\f\v"
NUMBER = re.compile(r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity))")
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?")


def _norm(v: str) -> str:
    return re.sub(r"(?<=\d)_(?=\d)", "", v.strip(SPACE))


def positive(v) -> bool:
    if v is None:
        return False
    s = _norm(v)
    if not NUMBER.fullmatch(s):
        return False
    return float(s) > 0


def price_ok(v) -> bool:
    return v is not None and positive(v.strip("$"))


def timestamp(v):
    if v is None:
        return None
    m = DATE.fullmatch(v.strip(SPACE))
    if not m:
        return None
    y, _, mo, d, hh, mi, ss, frac = m.groups()
    hh, mi, ss = int(hh or 0), int(mi or 0), int(ss or 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(int(y), int(mo), int(d), hh, mi, ss, micros)
    except ValueError:
        return None


def decimal_of(v, precision: int, scale: int):
    if v is None:
        return None
    s = _norm(v)
    if not DECIMAL.fullmatch(s):
        return None
    try:
        q = Decimal(s).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def int_of(v):
    q = decimal_of(v, 38, 0)
    if q is None or not (-(2**31) <= q < 2**31):
        return None
    return int(q)


COUNTRIES = {"ID", "SG", "MY", "PH", "VN", "TH"}
CATEGORIES = {"electronics", "apparel", "home", "beauty", "sports"}
PAYMENTS = {"credit_card", "e_wallet", "bank_transfer", "cod"}
STATUSES = {"completed", "refunded", "cancelled", "pending"}


def customer_valid(r) -> bool:
    return (
        r.customer_id is not None
        and r.name is not None
        and r.signup_date is not None
        and r.country is not None
        and timestamp(r.signup_date) is not None
        and r.country in COUNTRIES
    )


def product_valid(r) -> bool:
    return (
        r.product_id is not None
        and r.product_name is not None
        and r.price is not None
        and (r.category is None or r.category in CATEGORIES)
        and price_ok(r.price)
    )


def transaction_valid(r) -> bool:
    return (
        all(getattr(r, c) is not None for c in ("transaction_id", "customer_id", "product_id", "unit_price", "transaction_ts", "status"))
        and all(getattr(r, c) is None or positive(getattr(r, c)) for c in ("quantity", "unit_price", "total_amount"))
        and timestamp(r.transaction_ts) is not None
        and (r.payment_method is None or r.payment_method in PAYMENTS)
        and r.status in STATUSES
    )


def load(path: str) -> pd.DataFrame:
    df = pq.read_table(path).to_pandas()
    df = df.astype(object).where(df.notna(), None)
    df["_pos"] = range(len(df))
    return df


def first_per_key(df: pd.DataFrame, key: str) -> pd.DataFrame:
    return df.sort_values(["_loaded_at", "_pos"], kind="stable").drop_duplicates(key, keep="first")


def curated(base: str) -> dict[str, pd.DataFrame]:
    c = load(f"{base}/raw_customers.parquet")
    p = load(f"{base}/raw_products.parquet")
    t = load(f"{base}/raw_transactions.parquet")
    c = first_per_key(c[[customer_valid(r) for r in c.itertuples()]], "customer_id")
    p = first_per_key(p[[product_valid(r) for r in p.itertuples()]], "product_id")
    t = first_per_key(t[[transaction_valid(r) for r in t.itertuples()]], "transaction_id")
    t = t[t.customer_id.isin(set(c.customer_id)) & t.product_id.isin(set(p.product_id))]
    out_c = pd.DataFrame(
        {
            "customer_id": c.customer_id,
            "name": c["name"],
            "email": c.email,
            "signup_date": [timestamp(v).date() for v in c.signup_date],
            "country": c.country,
        }
    )
    out_p = pd.DataFrame(
        {
            "product_id": p.product_id,
            "product_name": p.product_name,
            "category": p.category,
            "price": [decimal_of(v.strip("$"), 10, 2) for v in p.price],
        }
    )
    out_t = pd.DataFrame(
        {
            "transaction_id": t.transaction_id,
            "customer_id": t.customer_id,
            "product_id": t.product_id,
            "quantity": [int_of(v) for v in t.quantity],
            "unit_price": [decimal_of(v, 10, 2) for v in t.unit_price],
            "total_amount": [decimal_of(v, 12, 2) for v in t.total_amount],
            "transaction_ts": [timestamp(v) for v in t.transaction_ts],
            "payment_method": t.payment_method,
            "status": t.status,
        }
    )
    return {"customers": out_c, "products": out_p, "transactions": out_t}
