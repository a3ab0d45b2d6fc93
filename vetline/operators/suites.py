"""The shipped rule suite for the shop's customers, products and transactions.

Allowed value sets, null-rate tolerances and the foreign keys are the defaults of
the landing layer; callers may build their own suites from the same builders.
"""

from __future__ import annotations

from vetline.operators import rules as R

# Allowed values of the coded columns.
COUNTRIES = ("ID", "SG", "MY", "PH", "VN", "TH")
CATEGORIES = ("electronics", "apparel", "home", "beauty", "sports")
PAYMENT_METHODS = ("credit_card", "e_wallet", "bank_transfer", "cod")
STATUSES = ("completed", "refunded", "cancelled", "pending")

# Business columns of each raw table, in landing order.
RAW_COLUMNS = {
    "customers": ("customer_id", "name", "email", "signup_date", "country"),
    "products": ("product_id", "product_name", "category", "price"),
    "transactions": (
        "transaction_id",
        "customer_id",
        "product_id",
        "quantity",
        "unit_price",
        "total_amount",
        "transaction_ts",
        "payment_method",
        "status",
    ),
}

CUSTOMERS = R.Suite(
    "customers",
    "customer_id",
    (
        R.null_rate("email", 0.05),
        R.not_null("customer_id"),
        R.unique("customer_id"),
        R.not_null("name"),
        R.not_null("signup_date"),
        R.date_castable("signup_date"),
        R.not_null("country"),
        R.in_set("country", COUNTRIES, "validity_country_isin"),
    ),
)

PRODUCTS = R.Suite(
    "products",
    "product_id",
    (
        R.null_rate("category", 0.20),
        R.not_null("product_id"),
        R.unique("product_id"),
        R.not_null("product_name"),
        R.in_set("category", CATEGORIES, "validity_category_isin"),
        R.not_null("price"),
        R.positive_price("price"),
    ),
)

TRANSACTIONS = R.Suite(
    "transactions",
    "transaction_id",
    (
        R.null_rate("quantity", 0.02),
        R.null_rate("total_amount", 0.02),
        R.null_rate("payment_method", 0.25),
        R.not_null("transaction_id"),
        R.unique("transaction_id"),
        R.not_null("customer_id"),
        R.not_null("product_id"),
        R.positive_number("quantity"),
        R.not_null("unit_price"),
        R.positive_number("unit_price"),
        R.positive_number("total_amount"),
        R.not_null("transaction_ts"),
        R.timestamp_castable("transaction_ts"),
        R.in_set("payment_method", PAYMENT_METHODS, "validity_payment_method_isin"),
        R.not_null("status"),
        R.in_set("status", STATUSES, "validity_status_isin"),
    ),
)

SUITES = {"customers": CUSTOMERS, "products": PRODUCTS, "transactions": TRANSACTIONS}


FOREIGN_KEYS = (
    R.ForeignKey("transactions", "customer_id", "customers", "customer_id"),
    R.ForeignKey("transactions", "product_id", "products", "product_id"),
)

# Freshness: the newest valid transaction time may be at most this many days old.
MAX_STALENESS_DAYS = 2.0
