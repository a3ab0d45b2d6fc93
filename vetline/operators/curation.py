"""Curation: valid rows, first copy per key, parent gate, typed projection.

Order (per table): drop rows failing a not-null or validity rule, keep the
first-loaded copy per key, and for transactions only then gate on the curated
parents. So an invalid first copy loses to a later valid copy, but a chosen copy
whose parent is missing drops the key even if a later copy would resolve.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import checks, suites
from vetline.operators.joins import keep_resolved, stored_hot_values, with_key_found
from vetline.sources.tables import INPUT_ORDER

CURATED_DDL = {
    "customers": "customer_id string, name string, email string, signup_date date, country string",
    "products": "product_id string, product_name string, category string, price decimal(10,2)",
    "transactions": (
        "transaction_id string, customer_id string, product_id string, quantity int, "
        "unit_price decimal(10,2), total_amount decimal(12,2), transaction_ts timestamp_ntz, "
        "payment_method string, status string"
    ),
}
# Columns that must not be NULL in each curated table, key first.
CURATED_REQUIRED = {
    "customers": ("customer_id", "name"),
    "products": ("product_id", "product_name"),
    "transactions": ("transaction_id", "transaction_ts"),
}
KEYS = {"customers": "customer_id", "products": "product_id", "transactions": "transaction_id"}


def keep_first(df: DataFrame, key: str, order: Sequence[str] = INPUT_ORDER) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the first by ``order``.

    ``row_number() == 1`` is planned with a partial WindowGroupLimit before the
    shuffle, so every map task forwards at most one row per key: a hot key (or the
    NULL group) never concentrates its copies in one reducer.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def type_customers(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id", "name", "email", parsing.to_date(F.col("signup_date")).alias("signup_date"), "country"
    )


def type_products(df: DataFrame) -> DataFrame:
    price = parsing.to_decimal(parsing.strip_dollars(F.col("price")), 10, 2)
    return df.select("product_id", "product_name", "category", price.alias("price"))


def type_transactions(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return df.select(
        "transaction_id",
        "customer_id",
        "product_id",
        parsing.to_int(F.col("quantity")).alias("quantity"),
        parsing.to_decimal(F.col("unit_price"), 10, 2).alias("unit_price"),
        parsing.to_decimal(F.col("total_amount"), 12, 2).alias("total_amount"),
        parsing.to_timestamp_ntz(F.col("transaction_ts")).alias("transaction_ts"),
        "payment_method",
        "status",
        *keep,
    )


TYPERS = {"customers": type_customers, "products": type_products, "transactions": type_transactions}


def chosen_copies(raw: DataFrame, table: str, suite=None) -> DataFrame:
    """Valid raw rows, first-loaded copy per key (untyped, with input order columns)."""
    suite = suite or suites.SUITES[table]
    return keep_first(checks.valid_rows(raw, suite), KEYS[table])


def parent_refs(customers: DataFrame, products: DataFrame) -> list:
    return [
        ("customer_id", customers, "customer_id", "_customer_found"),
        ("product_id", products, "product_id", "_product_found"),
    ]


def hot_parents(raw: DataFrame) -> DataFrame:
    """Customers and products that hold many raw transactions, from one pass over the two key columns."""
    return stored_hot_values(raw, ["customer_id", "product_id"])


def gate(transactions: DataFrame, customers: DataFrame, products: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Keep transactions whose customer and product exist in the curated parents.

    Hot accounts are looked up by broadcast and their rows salted across the
    shuffle (:func:`vetline.operators.joins.with_key_found`), so the joins stay
    balanced however many rows one customer or product holds.
    """
    return keep_resolved(transactions, parent_refs(customers, products), hot=hot, spread="transaction_id")


def curated_customers(raw: DataFrame, suite=None) -> DataFrame:
    return type_customers(chosen_copies(raw, "customers", suite))


def curated_products(raw: DataFrame, suite=None) -> DataFrame:
    return type_products(chosen_copies(raw, "products", suite))


def curated_transactions(raw: DataFrame, customers: DataFrame, products: DataFrame, suite=None) -> DataFrame:
    """``customers`` and ``products`` are the curated parent tables (typed or not).

    The first copies are typed before the parent lookups: numbers and times take half the room of their
    texts there.
    """
    chosen = type_transactions(chosen_copies(raw, "transactions", suite))
    return gate(chosen, customers, products, hot_parents(raw))


def curate_all(raw: dict[str, DataFrame], suites_by_table: dict | None = None) -> dict[str, DataFrame]:
    """The three curated frames; transactions are gated on the curated parents."""
    s = suites_by_table or suites.SUITES
    cust = curated_customers(raw["customers"], s["customers"])
    prod = curated_products(raw["products"], s["products"])
    tx = curated_transactions(raw["transactions"], cust, prod, s["transactions"])
    return {"customers": cust, "products": prod, "transactions": tx}


def gate_root_causes(raw: dict[str, DataFrame], curated: dict[str, DataFrame]) -> DataFrame:
    """What keeps the parents of lost transactions out of the curated tables, and what that costs.

    (parent_table, cause, missing_parents, transactions, amount): a cause is 'never_landed' or a
    'column:check_name' that some raw row of the missing parent fails. A transaction counts under
    every cause of its missing parents.
    """
    found = with_key_found(
        chosen_copies(raw["transactions"], "transactions"),
        parent_refs(curated["customers"], curated["products"]),
        hot=hot_parents(raw["transactions"]),
        spread="transaction_id",
    )
    parents = (("customers", "customer_id", "_customer_found"), ("products", "product_id", "_product_found"))
    missing = [F.when(~F.col(f), F.struct(F.lit(t).alias("parent_table"), F.col(k).alias("parent_id"))) for t, k, f in parents]
    lost = found.select(
        parsing.to_decimal(F.col("total_amount"), 12, 2).alias("amount"), F.inline(F.array_compact(F.array(*missing)))
    )
    # one row per missing parent before the join, so a parent named by many transactions is one row in it
    lost = lost.groupBy("parent_table", "parent_id").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    causes = None
    for table, key, _ in parents:
        failed = F.explode(checks.failed_check_names(suites.SUITES[table])).alias("cause")
        part = raw[table].select(F.lit(table).alias("parent_table"), F.col(key).alias("parent_id"), failed)
        causes = part if causes is None else causes.unionByName(part)
    traced = lost.join(causes.distinct(), ["parent_table", "parent_id"], "left")
    return traced.groupBy("parent_table", F.coalesce("cause", F.lit("never_landed")).alias("cause")).agg(
        F.count(F.lit(1)).alias("missing_parents"),
        F.sum("n").alias("transactions"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount"),
    )


def write_guard(frames: dict[str, DataFrame]) -> DataFrame:
    """Rows that would break a curated table's primary key or not-null rules.

    (table_name, column_name, rule, violating_rows) with violating_rows > 0: rule
    'primary_key' counts rows whose key is NULL or held by more than one row (all
    copies); 'not_null' counts NULLs of the required non-key column.
    """
    parts = []
    for table, df in frames.items():
        key, required = CURATED_REQUIRED[table]
        per_key = (
            df.groupBy(F.col(key).alias("_k"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(required).isNull()).alias("nulls"))
        )
        agg = per_key.agg(
            F.coalesce(F.sum(F.when(F.col("_k").isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("pk"),
            F.coalesce(F.sum("nulls"), F.lit(0)).alias("nn"),
        )
        spec = F.array(
            F.struct(F.lit(key).alias("column_name"), F.lit("primary_key").alias("rule"), F.col("pk").cast("bigint").alias("violating_rows")),
            F.struct(F.lit(required).alias("column_name"), F.lit("not_null").alias("rule"), F.col("nn").cast("bigint").alias("violating_rows")),
        )
        parts.append(agg.select(F.lit(table).alias("table_name"), F.inline(spec)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violating_rows") > 0)


def guard_input(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Valid raw rows typed like curated rows, neither deduplicated nor gated."""
    return {t: TYPERS[t](checks.valid_rows(raw[t], suites.SUITES[t])) for t in ("customers", "products", "transactions")}


def drop_reasons(raw: dict[str, DataFrame], curated: dict[str, DataFrame] | None = None) -> DataFrame:
    """(table_name, fate, rows): kept, invalid, duplicate, orphan_customer, orphan_product.

    Counted, not listed: invalid rows from the rule flags in one aggregate, duplicates
    as valid rows minus chosen copies, and the transaction gate's losses from the
    chosen copies' parent lookups.
    """
    curated = curated or curate_all(raw)
    out = []
    for table in ("customers", "products", "transactions"):
        df = raw[table]
        suite = suites.SUITES[table]
        counts = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(checks.any_violation(suite)).alias("invalid"))
        if table == "transactions":
            refs = parent_refs(curated["customers"], curated["products"])
            flagged = with_key_found(chosen_copies(df, table), refs, hot=hot_parents(df), spread=KEYS[table])
            gate_counts = flagged.agg(
                F.count(F.lit(1)).alias("chosen"),
                F.count_if(F.col("_customer_found")).alias("cust_ok"),
                F.count_if(F.col("_customer_found") & F.col("_product_found")).alias("kept"),
            )
            # both sides are global aggregates: one row each
            both = counts.crossJoin(F.broadcast(gate_counts))
            fates = [
                ("kept", F.col("kept")),
                ("invalid", F.col("invalid")),
                ("duplicate", F.col("rows") - F.col("invalid") - F.col("chosen")),
                ("orphan_customer", F.col("chosen") - F.col("cust_ok")),
                ("orphan_product", F.col("cust_ok") - F.col("kept")),
            ]
        else:
            chosen = chosen_copies(df, table).agg(F.count(F.lit(1)).alias("chosen"))
            both = counts.crossJoin(F.broadcast(chosen))
            fates = [
                ("kept", F.col("chosen")),
                ("invalid", F.col("invalid")),
                ("duplicate", F.col("rows") - F.col("invalid") - F.col("chosen")),
            ]
        spec = F.array(*[F.struct(F.lit(n).alias("fate"), c.cast("bigint").alias("rows")) for n, c in fates])
        out.append(both.select(F.lit(table).alias("table_name"), F.inline(spec)))
    res = out[0].unionByName(out[1]).unionByName(out[2])
    return res.where(F.col("rows") > 0)
