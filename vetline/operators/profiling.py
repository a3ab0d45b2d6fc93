"""Profiles and listings of raw tables: bad values, domains, keys, copies, loads.

All of these are single scans with map-side partial aggregation; listings are
narrow projections with a filter, so they stream without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import checks, suites
from vetline.operators.rules import Suite
from vetline.sources.tables import LOADED_AT


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def bad_numeric_values(tx: DataFrame, columns=("quantity", "unit_price", "total_amount")) -> DataFrame:
    """One row per (row, amount column) whose value is present but not a valid positive number."""
    items = [
        F.when(
            F.col(c).isNotNull() & ~parsing.is_positive_number(F.col(c)),
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")),
        )
        for c in columns
    ]
    return tx.select("transaction_id", F.inline(F.array_compact(F.array(*items))), LOADED_AT).select(
        "transaction_id", "column_name", "value", LOADED_AT
    )


def bad_transaction_timestamps(tx: DataFrame) -> DataFrame:
    c = F.col("transaction_ts")
    return tx.where(c.isNotNull() & ~parsing.is_valid_date(c)).select("transaction_id", "transaction_ts", LOADED_AT)


def bad_product_prices(products: DataFrame) -> DataFrame:
    c = F.col("price")
    return products.where(c.isNotNull() & ~parsing.is_positive_price(c)).select("product_id", "price", LOADED_AT)


def bad_signup_dates(customers: DataFrame) -> DataFrame:
    c = F.col("signup_date")
    return customers.where(c.isNotNull() & ~parsing.is_valid_date(c)).select("customer_id", "signup_date", LOADED_AT)


# (table, column, allowed values) of the coded raw columns
DOMAINS = (
    ("customers", "country", suites.COUNTRIES),
    ("products", "category", suites.CATEGORIES),
    ("transactions", "payment_method", suites.PAYMENT_METHODS),
    ("transactions", "status", suites.STATUSES),
)


def domain_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, value, rows) for every non-NULL value outside its allowed set."""
    parts = []
    for table, column, allowed in DOMAINS:
        c = F.col(column)
        parts.append(
            raw[table]
            .where(c.isNotNull() & ~c.isin(list(allowed)))
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "rows")
        )
    return _union_all(parts)


REQUIRED = {
    "customers": ("customer_id", "name", "signup_date", "country"),
    "products": ("product_id", "product_name", "price"),
    "transactions": ("transaction_id", "customer_id", "product_id", "unit_price", "transaction_ts", "status"),
}


def required_field_nulls(raw: dict[str, DataFrame]) -> DataFrame:
    return _union_all([checks.null_counts(raw[t], t, cols) for t, cols in REQUIRED.items()])


def column_profile(df: DataFrame, table: str, columns) -> DataFrame:
    """rows, nulls, exact distinct non-NULL values and percentages for each column.

    Rows are counted by column and value, so a task's groups hold one value each, not a row of all columns.
    """
    cells = F.array(*(F.struct(F.lit(i).alias("col"), F.col(c).alias("value")) for i, c in enumerate(columns)))
    held = df.select(F.inline(cells)).groupBy("col", "value").agg(F.count(F.lit(1)).alias("n"))
    aggs = [F.coalesce(F.sum(F.when(F.col("col") == 0, F.col("n"))), F.lit(0)).alias("rows")]
    for i in range(len(columns)):
        mine, null = F.col("col") == i, F.col("value").isNull()
        aggs += [F.coalesce(F.sum(F.when(mine & null, F.col("n"))), F.lit(0)).alias(f"n{i}"), F.count_if(mine & ~null).alias(f"d{i}")]
    agg = held.agg(*aggs)
    spec = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"), F.col(f"d{i}").alias("distinct_values"))
            for i, c in enumerate(columns)
        ]
    )
    long = agg.select(F.lit(table).alias("table_name"), F.col("rows"), F.inline(spec))
    rows, nulls, dist = F.col("rows"), F.col("nulls"), F.col("distinct_values")
    nonnull = rows - nulls
    return long.select(
        "table_name",
        "column_name",
        rows.cast("bigint").alias("rows"),
        nulls.cast("bigint").alias("nulls"),
        F.when(rows > 0, F.lit(100.0) * nulls / rows).otherwise(F.lit(0.0)).cast("double").alias("null_pct"),
        dist.cast("bigint").alias("distinct_values"),
        F.when(nonnull > 0, F.lit(100.0) * (nonnull - dist) / nonnull).otherwise(F.lit(0.0)).cast("double").alias("duplicate_pct"),
    )


def repeated_keys(df: DataFrame, table: str, key: str, content_columns) -> DataFrame:
    """Keys held by more than one row: copies, distinct versions, first and last load.

    Versions count distinct content structs per key (NULLs compare equal in grouping),
    aggregated map-side before the shuffle on the key.
    """
    content = F.struct(*[F.col(c) for c in content_columns])
    per_key = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(content).alias("versions"),
            F.min(LOADED_AT).alias("first_loaded_at"),
            F.max(LOADED_AT).alias("last_loaded_at"),
        )
    )
    return per_key.where(F.col("copies") > 1).select(
        F.lit(table).alias("table_name"), "key_value", F.col("copies").cast("bigint"), F.col("versions").cast("bigint"), "first_loaded_at", "last_loaded_at"
    )


def whole_row_duplicates(df: DataFrame, table: str, content_columns) -> DataFrame:
    """rows, distinct content (ignoring _loaded_at), redelivered rows and exact copies.

    Rows are grouped by the SHA-256 of their content, which is much shorter than the content itself.
    """
    # each text follows its length, so that no two contents give the same bytes
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in content_columns]
    per_content = df.groupBy(F.unhex(F.sha2(F.concat(*texts), 256)).alias("content")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.count_distinct(LOADED_AT) + F.max(F.col(LOADED_AT).isNull().cast("int"))).alias("loads"),
    )
    agg = per_content.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.count(F.lit(1)).alias("distinct_content"),
        F.coalesce(F.sum("loads"), F.lit(0)).alias("distinct_full"),
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.col("rows").cast("bigint"),
        F.col("distinct_content").cast("bigint"),
        (F.col("rows") - F.col("distinct_content")).cast("bigint").alias("redelivered_rows"),
        (F.col("rows") - F.col("distinct_full")).cast("bigint").alias("exact_copies"),
    )


KEY_COLUMNS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("transactions", "transaction_id"),
    ("transactions", "customer_id"),
    ("transactions", "product_id"),
)


def approx_distinct_keys(raw: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct estimates (``rsd`` relative standard deviation) per key column.

    One scan per table, sketch merge map-side; no shuffle of key values at all.
    """
    parts = []
    for table in ("customers", "products", "transactions"):
        cols = [c for t, c in KEY_COLUMNS if t == table]
        agg = raw[table].agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(c)).alias(f"nn{i}") for i, c in enumerate(cols)],
            *[F.approx_count_distinct(F.col(c), rsd).alias(f"ad{i}") for i, c in enumerate(cols)],
        )
        spec = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").cast("bigint").alias("non_null_rows"), F.col(f"ad{i}").cast("double").alias("approx_distinct"))
                for i, c in enumerate(cols)
            ]
        )
        parts.append(agg.select(F.lit(table).alias("table_name"), F.col("rows").cast("bigint"), F.inline(spec)))
    return _union_all(parts).select("table_name", "column_name", "rows", "non_null_rows", "approx_distinct")


def load_lag_by_batch(tx: DataFrame, late_hours: float = 48.0) -> DataFrame:
    ts = parsing.to_timestamp_ntz(F.col("transaction_ts"))
    # both times are zone-less: their plain difference ignores the session zone's clock changes
    lag = F.col(LOADED_AT).cast("timestamp_ntz") - ts
    lag_hours = lag.cast("interval second").cast("decimal(24,6)").cast("double") / F.lit(3600.0)
    return tx.groupBy(LOADED_AT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNotNull()).alias("valid_ts_rows"),
        F.count_if(lag_hours > F.lit(late_hours)).alias("late_rows"),
        F.max(lag_hours).alias("max_lag_hours"),
    )


def quality_by_load_batch(tx: DataFrame, customers: DataFrame, products: DataFrame, suite: Suite = suites.TRANSACTIONS) -> DataFrame:
    """Per load: rows, invalid rows, orphan customer and product rows (raw parents).

    Orphans are counted per (load, key) first, so the anti joins see each hot key once
    per load rather than once per row.
    """
    base = tx.groupBy(LOADED_AT).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(checks.any_violation(suite)).alias("invalid_rows")
    )

    def orphans(col: str, parent: DataFrame, pcol: str, name: str) -> DataFrame:
        per = tx.where(F.col(col).isNotNull()).groupBy(LOADED_AT, col).agg(F.count(F.lit(1)).alias("n"))
        pk = parent.select(F.col(pcol).alias("_pk")).where(F.col("_pk").isNotNull())
        o = per.join(pk, per[col] == pk["_pk"], "left_anti")
        return o.groupBy(LOADED_AT).agg(F.sum("n").alias(name))

    out = base.join(orphans("customer_id", customers, "customer_id", "oc"), LOADED_AT, "left").join(
        orphans("product_id", products, "product_id", "op"), LOADED_AT, "left"
    )
    return out.select(
        LOADED_AT,
        F.col("rows").cast("bigint"),
        F.col("invalid_rows").cast("bigint"),
        F.coalesce("oc", F.lit(0)).cast("bigint").alias("orphan_customer_rows"),
        F.coalesce("op", F.lit(0)).cast("bigint").alias("orphan_product_rows"),
    )


def hot_foreign_keys(tx: DataFrame, columns=("customer_id", "product_id"), min_share: float = 0.001) -> DataFrame:
    """Foreign-key values holding at least ``min_share`` of all rows: column_name, value, rows, share.

    One pass: (column, value) pairs counted with map-side partial aggregation.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = tx.select(pairs.alias("p")).select("p.*").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    # one row per column: a bounded broadcast
    totals = counts.groupBy("column_name").agg(F.sum("rows").alias("total"))
    out = counts.where(F.col("value").isNotNull()).join(F.broadcast(totals), "column_name")
    return out.where(F.col("rows") >= F.lit(min_share) * F.col("total")).select(
        "column_name", "value", F.col("rows").cast("bigint"), (F.col("rows") / F.col("total")).cast("double").alias("share")
    )


def key_version_changes(df: DataFrame, table: str, key: str, columns) -> DataFrame:
    """Per column: repeated keys, and those whose copies carry more than one value (NULL is a value).

    A key's copies differ in a column exactly when min != max, or when some copies are
    NULL and some are not -- so one grouped aggregate of min, max and count per column
    answers every column at once, without an Expand per distinct count.
    """
    cols = [c for c in columns if c != key]
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, c in enumerate(cols):
        aggs += [F.min(c).alias(f"mn{i}"), F.max(c).alias(f"mx{i}"), F.count(c).alias(f"ct{i}")]
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs).where(F.col("_n") > 1)
    changed = [
        F.count_if(
            (F.col(f"mn{i}") != F.col(f"mx{i}")) | ((F.col(f"ct{i}") > 0) & (F.col(f"ct{i}") < F.col("_n")))
        ).alias(f"ch{i}")
        for i in range(len(cols))
    ]
    agg = per_key.agg(F.count(F.lit(1)).alias("repeated_keys"), *changed)
    spec = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"ch{i}").cast("bigint").alias("changed_keys")) for i, c in enumerate(cols)])
    return agg.select(F.lit(table).alias("table_name"), F.col("repeated_keys").cast("bigint"), F.inline(spec)).select(
        "table_name", "column_name", "repeated_keys", "changed_keys"
    )
