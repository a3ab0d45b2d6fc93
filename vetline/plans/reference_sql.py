"""Reference SQL (DuckDB dialect) stating what the jobs in :mod:`vetline.plans.jobs` return.

Each constant is one query over the shop's tables registered as views under their
own names (``raw_transactions``, ``check_results``, ...). They restate the rules
independently of the Spark code -- regular expressions, integer half-up rounding,
calendar checks -- and serve as an oracle in the tests. Queries whose result depends
on the physical position of tied rows, or that write, have no entry.
"""

from __future__ import annotations

# ------------------------------------------------------------------ snippets

_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
_DATE_RE = r"\d{{4}}{sep}\d{{1,2}}{sep}\d{{1,2}}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"


def _num(c: str) -> str:
    t = _TRIM.format(c=c)
    once = rf"regexp_replace({t}, '(\d)_(\d)', '\1\2', 'g')"
    return rf"regexp_replace({once}, '(\d)_(\d)', '\1\2', 'g')"


def positive(c: str) -> str:
    """SQL: c is a valid positive number (false for NULL)."""
    n = _num(c)
    shape = rf"(regexp_full_match({n}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') OR regexp_full_match(lower({n}), '[+-]?(inf|infinity)'))"
    return f"coalesce({shape} AND TRY_CAST({n} AS DOUBLE) > 0, false)"


def strip_dollars(c: str) -> str:
    return rf"regexp_replace({c}, '^\$+|\$+$', '', 'g')"


def ts(c: str) -> str:
    """SQL: the timestamp a valid date text names, else NULL."""
    t = _TRIM.format(c=c)
    p = rf"string_split_regex({t}, '[-/ T:]')"
    shape = f"(regexp_full_match({t}, '{_DATE_RE.format(sep='-')}') OR regexp_full_match({t}, '{_DATE_RE.format(sep='/')}'))"
    text = (
        f"{p}[1] || '-' || lpad({p}[2], 2, '0') || '-' || lpad({p}[3], 2, '0') || ' ' || "
        f"coalesce({p}[4], '00') || ':' || coalesce({p}[5], '00') || ':' || "
        rf"coalesce(regexp_extract({p}[6], '^\d+(\.\d{{0,6}})?', 0), '00')"
    )
    return f"(CASE WHEN {shape} THEN TRY_CAST({text} AS TIMESTAMP) END)"


def dec(c: str, precision: int, scale: int) -> str:
    n = _num(c)
    return (
        rf"(CASE WHEN regexp_full_match({n}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') "
        f"THEN TRY_CAST(TRY_CAST({n} AS DECIMAL(38,{scale})) AS DECIMAL({precision},{scale})) END)"
    )


def to_int(c: str) -> str:
    n = _num(c)
    return (
        rf"(CASE WHEN regexp_full_match({n}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') "
        f"THEN TRY_CAST(TRY_CAST({n} AS DECIMAL(38,0)) AS INTEGER) END)"
    )


def _in(c: str, values) -> str:
    return f"{c} IN ({', '.join(repr(v) for v in values)})"


COUNTRIES = ("ID", "SG", "MY", "PH", "VN", "TH")
CATEGORIES = ("electronics", "apparel", "home", "beauty", "sports")
PAYMENTS = ("credit_card", "e_wallet", "bank_transfer", "cod")
STATUSES = ("completed", "refunded", "cancelled", "pending")

# (column, check_name, dimension, severity, kind, threshold, violation SQL or None)
_RULES = {
    "customers": [
        ("email", "null_rate", "completeness", "high", "null_rate", 0.05, "email IS NULL"),
        ("customer_id", "not_nullable", "completeness", "high", "row", 0.0, "customer_id IS NULL"),
        ("customer_id", "field_uniqueness", "uniqueness", "critical", "unique", 0.0, None),
        ("name", "not_nullable", "completeness", "high", "row", 0.0, "name IS NULL"),
        ("signup_date", "not_nullable", "completeness", "high", "row", 0.0, "signup_date IS NULL"),
        ("signup_date", "validity_date_castable", "validity", "medium", "row", 0.0, f"signup_date IS NOT NULL AND {ts('signup_date')} IS NULL"),
        ("country", "not_nullable", "completeness", "high", "row", 0.0, "country IS NULL"),
        ("country", "validity_country_isin", "validity", "medium", "row", 0.0, f"country IS NOT NULL AND NOT {_in('country', COUNTRIES)}"),
    ],
    "products": [
        ("category", "null_rate", "completeness", "high", "null_rate", 0.20, "category IS NULL"),
        ("product_id", "not_nullable", "completeness", "high", "row", 0.0, "product_id IS NULL"),
        ("product_id", "field_uniqueness", "uniqueness", "critical", "unique", 0.0, None),
        ("product_name", "not_nullable", "completeness", "high", "row", 0.0, "product_name IS NULL"),
        ("category", "validity_category_isin", "validity", "medium", "row", 0.0, f"category IS NOT NULL AND NOT {_in('category', CATEGORIES)}"),
        ("price", "not_nullable", "completeness", "high", "row", 0.0, "price IS NULL"),
        ("price", "validity_price_castable", "validity", "medium", "row", 0.0, f"price IS NOT NULL AND NOT {positive(strip_dollars('price'))}"),
    ],
    "transactions": [
        ("quantity", "null_rate", "completeness", "high", "null_rate", 0.02, "quantity IS NULL"),
        ("total_amount", "null_rate", "completeness", "high", "null_rate", 0.02, "total_amount IS NULL"),
        ("payment_method", "null_rate", "completeness", "high", "null_rate", 0.25, "payment_method IS NULL"),
        ("transaction_id", "not_nullable", "completeness", "high", "row", 0.0, "transaction_id IS NULL"),
        ("transaction_id", "field_uniqueness", "uniqueness", "critical", "unique", 0.0, None),
        ("customer_id", "not_nullable", "completeness", "high", "row", 0.0, "customer_id IS NULL"),
        ("product_id", "not_nullable", "completeness", "high", "row", 0.0, "product_id IS NULL"),
        ("quantity", "validity_numeric_castable", "validity", "medium", "row", 0.0, f"quantity IS NOT NULL AND NOT {positive('quantity')}"),
        ("unit_price", "not_nullable", "completeness", "high", "row", 0.0, "unit_price IS NULL"),
        ("unit_price", "validity_numeric_castable", "validity", "medium", "row", 0.0, f"unit_price IS NOT NULL AND NOT {positive('unit_price')}"),
        ("total_amount", "validity_numeric_castable", "validity", "medium", "row", 0.0, f"total_amount IS NOT NULL AND NOT {positive('total_amount')}"),
        ("transaction_ts", "not_nullable", "completeness", "high", "row", 0.0, "transaction_ts IS NULL"),
        ("transaction_ts", "validity_timestamp_castable", "validity", "medium", "row", 0.0, f"transaction_ts IS NOT NULL AND {ts('transaction_ts')} IS NULL"),
        ("payment_method", "validity_payment_method_isin", "validity", "medium", "row", 0.0, f"payment_method IS NOT NULL AND NOT {_in('payment_method', PAYMENTS)}"),
        ("status", "not_nullable", "completeness", "high", "row", 0.0, "status IS NULL"),
        ("status", "validity_status_isin", "validity", "medium", "row", 0.0, f"status IS NOT NULL AND NOT {_in('status', STATUSES)}"),
    ],
}
_KEYS = {"customers": "customer_id", "products": "product_id", "transactions": "transaction_id"}


def _units(f: str, t: str, places: int) -> str:
    s = 10**places
    return f"(CASE WHEN {t} > 0 THEN ({f} * {2 * s} + {t}) // (2 * {t}) ELSE 0 END)"


def verdict_select(table_expr: str) -> str:
    """Verdict columns from a relation with total, column_name, check_name, dimension, kind, threshold, sev, failed."""
    pct = _units("failed", "total", 4)
    passed = "(CASE WHEN kind = 'null_rate' THEN total = 0 OR failed / total <= threshold ELSE failed = 0 END)"
    msg = (
        "(CASE WHEN kind = 'null_rate' THEN failed || '/' || total || ' null (' || "
        f"({pct} // 100) || '.' || lpad(({pct} % 100)::VARCHAR, 2, '0') || '%), threshold ' || "
        "CAST(round(threshold * 100) AS BIGINT) || '%' ELSE failed || '/' || total || ' rows failed ' || check_name END)"
    )
    return (
        f"SELECT {table_expr} AS table_name, column_name, check_name, dimension, {passed} AS passed, "
        f"CAST(total AS BIGINT) AS total_rows, CAST(failed AS BIGINT) AS failed_rows, "
        f"{_units('failed', 'total', 4)} / 10000.0 AS failure_rate, CAST(threshold AS DOUBLE) AS threshold, "
        f"CASE WHEN {passed} THEN 'warning' ELSE sev END AS severity, {msg} AS message"
    )


def suite_sql(table: str, kinds=("null_rate", "row", "unique")) -> str:
    rules = [(i, r) for i, r in enumerate(_RULES[table]) if r[4] in kinds]
    key = _KEYS[table]
    counters = ", ".join(f"count_if({r[6]}) AS f{i}" for i, r in rules if r[4] != "unique") or "0 AS _none"
    uniq = (
        f"(SELECT CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS dup FROM "
        f"(SELECT {key}, count(*) AS n FROM raw_{table} WHERE {key} IS NOT NULL GROUP BY {key}))"
    )
    rows = []
    for i, (col, name, dim, sev, kind, thr, _) in rules:
        failed = "u.dup" if kind == "unique" else f"c.f{i}"
        rows.append(
            f"SELECT c.total, {i} AS ord, '{col}' AS column_name, '{name}' AS check_name, '{dim}' AS dimension, "
            f"'{kind}' AS kind, {thr} AS threshold, '{sev}' AS sev, {failed} AS failed FROM c, u"
        )
    body = " UNION ALL ".join(rows)
    return (
        f"WITH c AS (SELECT count(*) AS total, {counters} FROM raw_{table}), u AS {uniq}, "
        f"l AS ({body}) {verdict_select(repr(table))} FROM l"
    )


def _union(*parts: str) -> str:
    return " UNION ALL ".join(f"SELECT * FROM ({p})" for p in parts)


TRANSACTIONS_VERDICTS = suite_sql("transactions")
VALIDATE_SUITE = _union(suite_sql("customers"), suite_sql("products"), suite_sql("transactions"))
NULL_RATE_VERDICTS = _union(*(suite_sql(t, ("null_rate",)) for t in ("customers", "products", "transactions")))
CUSTOM_CHECK = (
    "WITH c AS (SELECT count(*) AS total, count_if(email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s]+@[^@\\s]+')) AS failed "
    "FROM raw_customers), l AS (SELECT total, 'email' AS column_name, 'validity_email_shape' AS check_name, "
    "'validity' AS dimension, 'row' AS kind, 0.0 AS threshold, 'medium' AS sev, failed FROM c) "
    + verdict_select("'customers'")
    + " FROM l"
)

_FKS = (("customer_id", "customers"), ("product_id", "products"))


def _orphans(col: str, parent: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, {col} AS value, count(*) AS rows FROM raw_transactions t "
        f"WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_{parent} p WHERE p.{col} = t.{col}) GROUP BY {col}"
    )


ORPHAN_VALUES = _union(*(_orphans(c, p) for c, p in _FKS))


def _fk_verdict(col: str, parent: str) -> str:
    return (
        f"WITH o AS (SELECT CAST(coalesce(sum(rows), 0) AS BIGINT) AS failed FROM ({_orphans(col, parent)})), "
        f"c AS (SELECT count(*) AS total FROM raw_transactions) "
        f"SELECT 'transactions' AS table_name, '{col}' AS column_name, 'referential_integrity' AS check_name, "
        f"'consistency' AS dimension, failed = 0 AS passed, total AS total_rows, failed AS failed_rows, "
        f"{_units('failed', 'total', 4)} / 10000.0 AS failure_rate, 0.0::DOUBLE AS threshold, "
        f"CASE WHEN failed = 0 THEN 'warning' ELSE 'high' END AS severity, "
        f"failed || ' {col} values missing from {parent}.{col}' AS message FROM o, c"
    )


ORPHAN_FK_VERDICTS = _union(*(_fk_verdict(c, p) for c, p in _FKS))

_TX_TS = ts("transaction_ts")
DAILY_VOLUME = (
    f"SELECT CAST({_TX_TS} AS DATE) AS day, count(*) AS rows FROM raw_transactions "
    f"WHERE {_TX_TS} IS NOT NULL GROUP BY 1"
)
VOLUME_ZSCORE = (
    f"WITH d AS ({DAILY_VOLUME}), s AS (SELECT CAST(sum(rows) AS DOUBLE) / count(*) AS mean, "
    "sqrt(greatest(CAST(count(*) * sum(CAST(rows AS HUGEINT) * rows) - sum(CAST(rows AS HUGEINT)) * sum(CAST(rows AS HUGEINT)) AS DOUBLE) "
    "/ (CAST(count(*) AS DOUBLE) * CAST(count(*) AS DOUBLE)), 0)) AS sd FROM d) "
    "SELECT day, rows, mean, sd AS stddev, (rows - mean) / sd AS z FROM d, s WHERE sd > 0"
)
VOLUME_ANOMALIES = (
    f"SELECT day, CAST(rows AS DOUBLE) AS observed_value, mean - 3 * stddev AS expected_low, "
    f"mean + 3 * stddev AS expected_high, z AS z_score FROM ({VOLUME_ZSCORE}) WHERE abs(z) > 3"
)
VOLUME_IQR_ANOMALIES = (
    f"WITH d AS ({DAILY_VOLUME}), q AS (SELECT quantile_cont(rows, 0.25) AS q1, quantile_cont(rows, 0.75) AS q3 FROM d) "
    "SELECT day, rows, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM d, q "
    "WHERE rows < q1 - 1.5 * (q3 - q1) OR rows > q3 + 1.5 * (q3 - q1)"
)

BAD_NUMERIC_VALUES = _union(
    *(
        f"SELECT transaction_id, '{c}' AS column_name, {c} AS value, _loaded_at FROM raw_transactions "
        f"WHERE {c} IS NOT NULL AND NOT {positive(c)}"
        for c in ("quantity", "unit_price", "total_amount")
    )
)
BAD_TRANSACTION_TIMESTAMPS = (
    f"SELECT transaction_id, transaction_ts, _loaded_at FROM raw_transactions "
    f"WHERE transaction_ts IS NOT NULL AND {_TX_TS} IS NULL"
)
BAD_PRODUCT_PRICES = (
    f"SELECT product_id, price, _loaded_at FROM raw_products WHERE price IS NOT NULL AND NOT {positive(strip_dollars('price'))}"
)
BAD_SIGNUP_DATES = (
    f"SELECT customer_id, signup_date, _loaded_at FROM raw_customers WHERE signup_date IS NOT NULL AND {ts('signup_date')} IS NULL"
)
DOMAIN_VIOLATIONS = _union(
    *(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM raw_{t} "
        f"WHERE {c} IS NOT NULL AND NOT {_in(c, vals)} GROUP BY {c}"
        for t, c, vals in (
            ("customers", "country", COUNTRIES),
            ("products", "category", CATEGORIES),
            ("transactions", "payment_method", PAYMENTS),
            ("transactions", "status", STATUSES),
        )
    )
)
_REQUIRED = {
    "customers": ("customer_id", "name", "signup_date", "country"),
    "products": ("product_id", "product_name", "price"),
    "transactions": ("transaction_id", "customer_id", "product_id", "unit_price", "transaction_ts", "status"),
}
REQUIRED_FIELD_NULLS = _union(
    *(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, count_if({c} IS NULL) AS null_rows FROM raw_{t}"
        for t, cols in _REQUIRED.items()
        for c in cols
    )
)


def _gating_violation(table: str) -> str:
    flags = [r[6] for r in _RULES[table] if r[4] == "row"]
    return "(" + " OR ".join(f"coalesce({f}, false)" for f in flags) + ")"


VALID_TRANSACTIONS = f"SELECT * FROM raw_transactions WHERE NOT {_gating_violation('transactions')}"


def _failure_cases(table: str) -> str:
    key = _KEYS[table]
    parts = []
    for col, name, _, _, kind, _, flag in _RULES[table]:
        if kind == "row":
            value = "NULL" if name == "not_nullable" else col
            parts.append(
                f"SELECT '{table}' AS table_name, {key} AS row_key, '{col}' AS column_name, '{name}' AS check_name, "
                f"CAST({value} AS VARCHAR) AS failure_value FROM raw_{table} WHERE {flag}"
            )
    parts.append(
        f"SELECT '{table}', {key}, '{key}', 'field_uniqueness', {key} FROM raw_{table} WHERE {key} IN "
        f"(SELECT {key} FROM raw_{table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
    )
    return " UNION ALL ".join(parts)


FAILURE_CASES = _union(*(_failure_cases(t) for t in ("customers", "products", "transactions")))

_CONTENT = {
    "customers": ("customer_id", "name", "email", "signup_date", "country"),
    "products": ("product_id", "product_name", "category", "price"),
    "transactions": (
        "transaction_id", "customer_id", "product_id", "quantity", "unit_price",
        "total_amount", "transaction_ts", "payment_method", "status",
    ),
}
REPEATED_KEYS = _union(
    *(
        f"SELECT '{t}' AS table_name, {k} AS key_value, count(*) AS copies, "
        f"count(DISTINCT ({', '.join(_CONTENT[t])})) AS versions, min(_loaded_at) AS first_loaded_at, "
        f"max(_loaded_at) AS last_loaded_at FROM raw_{t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"
        for t, k in _KEYS.items()
    )
)
WHOLE_ROW_DUPLICATES = _union(
    *(
        f"SELECT '{t}' AS table_name, count(*) AS rows, count(DISTINCT ({', '.join(_CONTENT[t])})) AS distinct_content, "
        f"count(*) - count(DISTINCT ({', '.join(_CONTENT[t])})) AS redelivered_rows, "
        f"count(*) - count(DISTINCT ({', '.join(_CONTENT[t])}, _loaded_at)) AS exact_copies FROM raw_{t}"
        for t in _CONTENT
    )
)
COLUMN_PROFILE = _union(
    *(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count_if({c} IS NULL) AS nulls, "
        f"CASE WHEN count(*) > 0 THEN 100.0 * count_if({c} IS NULL) / count(*) ELSE 0.0 END AS null_pct, "
        f"count(DISTINCT {c}) AS distinct_values, "
        f"CASE WHEN count({c}) > 0 THEN 100.0 * (count({c}) - count(DISTINCT {c})) / count({c}) ELSE 0.0 END AS duplicate_pct "
        f"FROM raw_{t}"
        for t, cols in _CONTENT.items()
        for c in cols
    )
)
TYPED_RAW_TRANSACTIONS = (
    f"SELECT transaction_id, customer_id, product_id, {to_int('quantity')} AS quantity, "
    f"{dec('unit_price', 10, 2)} AS unit_price, {dec('total_amount', 12, 2)} AS total_amount, "
    f"{_TX_TS} AS transaction_ts, payment_method, status, _loaded_at FROM raw_transactions"
)
LOAD_LAG_BY_BATCH = (
    f"WITH t AS (SELECT _loaded_at, {_TX_TS} AS ts FROM raw_transactions) "
    "SELECT _loaded_at, count(*) AS rows, count(ts) AS valid_ts_rows, "
    "count_if(date_diff('microsecond', ts, _loaded_at) / 3.6e9 > 48) AS late_rows, "
    "max(date_diff('microsecond', ts, _loaded_at) / 3.6e9) AS max_lag_hours FROM t GROUP BY _loaded_at"
)
QUALITY_BY_LOAD_BATCH = (
    f"SELECT _loaded_at, count(*) AS rows, count_if({_gating_violation('transactions')}) AS invalid_rows, "
    "count_if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)) AS orphan_customer_rows, "
    "count_if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)) AS orphan_product_rows "
    "FROM raw_transactions GROUP BY _loaded_at"
)
HOT_FOREIGN_KEYS = _union(
    *(
        f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, count(*) / (SELECT count(*) FROM raw_transactions) AS share "
        f"FROM raw_transactions WHERE {c} IS NOT NULL GROUP BY {c} "
        f"HAVING count(*) >= 0.001 * (SELECT count(*) FROM raw_transactions)"
        for c in ("customer_id", "product_id")
    )
)
KEY_VERSION_CHANGES = _union(
    *(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS repeated_keys, count_if(d > 1) AS changed_keys "
        f"FROM (SELECT {k}, count(DISTINCT ({c},)) AS d FROM raw_{t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"
        for t, k in _KEYS.items()
        for c in _CONTENT[t]
        if c != k
    )
)
APPROX_DISTINCT_KEYS = None  # estimates: checked against exact counts with a tolerance instead

# ------------------------------------------------------------- history reports

_LATEST = (
    "SELECT run_id, dataset, status, started_at, finished_at FROM validation_runs "
    "QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY started_at DESC, run_id DESC) = 1"
)
LATEST_RUNS = _LATEST
RUN_HISTORY = "SELECT run_id, dataset, upper(status) AS status, started_at, finished_at FROM validation_runs"
TABLE_METRICS = (
    "SELECT run_id, table_name, 'row_count' AS metric_name, coalesce(CAST(max(total_rows) AS DOUBLE), 0.0) AS metric_value "
    "FROM check_results GROUP BY ALL UNION ALL "
    "SELECT run_id, table_name, 'check_failure_rate', count_if(NOT passed) / count(*) FROM check_results GROUP BY ALL"
)
RUN_STATUS = (
    "SELECT run_id, count(*) AS checks, count_if(NOT passed) AS failed, "
    "CASE WHEN count_if(NOT passed AND severity IN ('critical', 'high')) > 0 THEN 'failed' "
    "WHEN count_if(NOT passed) > 0 THEN 'warning' ELSE 'passed' END AS status FROM check_results GROUP BY run_id"
)
RUN_SUMMARY = (
    "SELECT r.run_id, r.dataset, r.status, "
    "(SELECT count(*) FROM check_results c WHERE c.run_id = r.run_id) AS checks, "
    "(SELECT count(*) FROM check_results c WHERE c.run_id = r.run_id AND NOT c.passed) AS failed, "
    "(SELECT count(*) FROM anomalies a WHERE a.run_id = r.run_id) AS anomalies FROM validation_runs r"
)
LATEST_CHECK_RESULTS = (
    f"SELECT l.dataset, c.* FROM check_results c JOIN ({_LATEST}) l USING (run_id)"
)
CHECK_DRILLDOWN = (
    "SELECT table_name, column_name, dimension, check_name, passed, total_rows, failed_rows, failure_rate, "
    f"threshold, severity, message FROM ({LATEST_CHECK_RESULTS}) WHERE dataset = 'raw' AND NOT passed "
    "AND dimension IN ('completeness', 'uniqueness', 'validity', 'consistency', 'timeliness')"
)
ROW_COUNT_TREND = (
    "SELECT m.run_id, m.table_name, r.dataset, m.captured_at, m.metric_value FROM metrics_timeseries m "
    "JOIN validation_runs r USING (run_id) WHERE m.metric_name = 'row_count'"
)
METRICS_HISTORY = (
    "SELECT m.run_id, m.table_name, m.metric_name, m.metric_value, m.captured_at, r.dataset "
    "FROM metrics_timeseries m JOIN validation_runs r USING (run_id)"
)
ANOMALY_LOG = "SELECT a.*, r.dataset FROM anomalies a JOIN validation_runs r USING (run_id)"
QUALITY_SCORECARD = (
    f"WITH l AS ({_LATEST}), c AS ({LATEST_CHECK_RESULTS}) SELECT "
    "coalesce((SELECT upper(status) FROM l WHERE dataset = 'raw'), 'N/A') AS raw_status, "
    "coalesce((SELECT upper(status) FROM l WHERE dataset = 'curated'), 'N/A') AS curated_status, "
    "(SELECT count_if(passed) FROM c) AS checks_passed, (SELECT count_if(NOT passed) FROM c) AS checks_failed, "
    "(SELECT count(*) FROM c) AS checks_total, "
    "(SELECT count(*) FROM anomalies WHERE run_id IN (SELECT run_id FROM validation_runs)) AS anomalies_total"
)
CHECKS_BY_DIMENSION = (
    "WITH d(ord, dimension) AS (VALUES (0, 'completeness'), (1, 'uniqueness'), (2, 'validity'), (3, 'consistency'), (4, 'timeliness')), "
    f"c AS (SELECT * FROM ({LATEST_CHECK_RESULTS}) WHERE dataset = 'raw') "
    "SELECT d.dimension, count_if(c.passed) AS passed, count_if(NOT c.passed) AS failed "
    "FROM d LEFT JOIN c ON c.dimension = d.dimension GROUP BY d.ord, d.dimension"
)
LATEST_ROW_COUNTS = (
    "SELECT table_name, metric_value AS row_count FROM metrics_timeseries "
    "WHERE metric_name = 'row_count' AND run_id IN (SELECT run_id FROM validation_runs WHERE dataset = 'raw') "
    "QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY captured_at DESC, metric_value DESC) = 1"
)
DAILY_SERIES_LATEST = (
    "SELECT m.captured_at, m.metric_value, m.run_id FROM metrics_timeseries m JOIN validation_runs r USING (run_id) "
    "WHERE m.metric_name = 'daily_transaction_count' QUALIFY row_number() OVER "
    "(PARTITION BY m.captured_at ORDER BY r.started_at DESC, m.run_id DESC, m.metric_value DESC) = 1"
)
EXPECTED_BAND = (
    f"WITH d AS (SELECT CAST(round(metric_value * 1000000.0) AS HUGEINT) AS x FROM ({DAILY_SERIES_LATEST})), "
    "s AS (SELECT count(*) AS points, CAST(sum(x) AS DOUBLE) / count(*) / 1000000.0 AS mean, "
    "sqrt(greatest(CAST(count(*) * sum(x * x) - sum(x) * sum(x) AS DOUBLE) / (CAST(count(*) AS DOUBLE) * CAST(count(*) AS DOUBLE)), 0)) "
    "/ 1000000.0 AS stddev FROM d) "
    "SELECT points, mean, stddev, mean - 3 * stddev AS low, mean + 3 * stddev AS high FROM s WHERE points > 0"
)
ANOMALY_MARKERS = (
    f"SELECT captured_at, metric_value FROM ({DAILY_SERIES_LATEST}) WHERE metric_value IN "
    "(SELECT observed_value FROM anomalies WHERE metric_name = 'daily_transaction_count')"
)
UNFINISHED_RUNS = (
    "SELECT r.run_id, r.dataset, r.started_at, (SELECT count(*) FROM check_results c WHERE c.run_id = r.run_id) AS verdicts, "
    "EXISTS (SELECT 1 FROM validation_runs o WHERE o.dataset = r.dataset AND o.started_at > r.started_at) AS superseded "
    "FROM validation_runs r WHERE r.finished_at IS NULL OR r.status = 'running'"
)
RUN_OUTCOMES_BY_DAY = (
    "SELECT CAST(started_at AS DATE) AS day, dataset, count(*) AS runs, count_if(status = 'passed') AS passed, "
    "count_if(status = 'warning') AS warning, count_if(status = 'failed') AS failed, count_if(status = 'running') AS running "
    "FROM validation_runs GROUP BY ALL"
)
VERDICT_CHANGES = (
    "WITH rv AS (SELECT run_id, dataset, row_number() OVER (PARTITION BY dataset ORDER BY started_at DESC, run_id DESC) AS k "
    "FROM validation_runs WHERE run_id IN (SELECT run_id FROM check_results)), "
    "l AS (SELECT rv.dataset, c.* FROM check_results c JOIN rv USING (run_id) WHERE k = 1 "
    "AND rv.dataset IN (SELECT dataset FROM rv WHERE k = 2)), "
    "p AS (SELECT rv.dataset, c.* FROM check_results c JOIN rv USING (run_id) WHERE k = 2) "
    "SELECT coalesce(l.dataset, p.dataset) AS dataset, coalesce(l.table_name, p.table_name) AS table_name, "
    "coalesce(l.column_name, p.column_name) AS column_name, coalesce(l.check_name, p.check_name) AS check_name, "
    "p.passed AS previous_passed, l.passed AS latest_passed, p.failed_rows AS previous_failed_rows, "
    "l.failed_rows AS latest_failed_rows FROM l FULL OUTER JOIN p ON l.dataset = p.dataset "
    "AND l.table_name = p.table_name AND l.column_name IS NOT DISTINCT FROM p.column_name AND l.check_name = p.check_name "
    "WHERE l.check_name IS NULL OR p.check_name IS NULL OR l.passed IS DISTINCT FROM p.passed "
    "OR l.failed_rows IS DISTINCT FROM p.failed_rows"
)
ROW_COUNT_CHANGES = (
    "WITH m AS (SELECT r.dataset, m.table_name, m.run_id, m.captured_at, m.metric_value, "
    "lag(m.metric_value) OVER (PARTITION BY r.dataset, m.table_name ORDER BY m.captured_at, m.run_id, m.metric_value) AS previous_value "
    "FROM metrics_timeseries m JOIN validation_runs r USING (run_id) WHERE m.metric_name = 'row_count') "
    "SELECT dataset, table_name, run_id, captured_at, previous_value, metric_value, metric_value - previous_value AS change, "
    "CASE WHEN previous_value <> 0 THEN 100.0 * (metric_value - previous_value) / previous_value END AS change_pct "
    "FROM m WHERE previous_value IS NOT NULL"
)
CHECK_FAILURE_TREND = (
    "SELECT r.dataset, c.table_name, c.column_name, c.check_name, count(*) AS verdicts, count_if(NOT c.passed) AS failures, "
    "count_if(NOT c.passed) / count(*) AS failure_share, max(c.failure_rate) AS max_failure_rate, "
    "max(CASE WHEN NOT c.passed THEN r.started_at END) AS last_failed_at "
    "FROM check_results c JOIN validation_runs r USING (run_id) GROUP BY ALL"
)
LATEST_VERDICT_PER_CHECK = (
    "SELECT r.dataset, c.table_name, c.column_name, c.check_name, c.run_id, r.started_at, c.passed, c.failed_rows, "
    "c.failure_rate, c.severity FROM check_results c JOIN validation_runs r USING (run_id) "
    "QUALIFY row_number() OVER (PARTITION BY r.dataset, c.table_name, c.column_name, c.check_name "
    "ORDER BY r.started_at DESC, c.id DESC) = 1"
)

NULL_RATE_TREND = (
    "SELECT r.dataset, c.table_name, c.column_name, c.run_id, r.started_at, "
    "CASE WHEN c.total_rows > 0 THEN c.failed_rows / c.total_rows END AS null_share, c.threshold, "
    "c.threshold - CASE WHEN c.total_rows > 0 THEN c.failed_rows / c.total_rows END AS headroom "
    "FROM check_results c JOIN validation_runs r USING (run_id) WHERE c.check_name = 'null_rate'"
)


THRESHOLD_HEADROOM = f"""
SELECT id, dataset, run_id, table_name, column_name, observed_rate, threshold,
       threshold - observed_rate AS headroom, passed
FROM (SELECT *, CASE WHEN total_rows = 0 AND failed_rows IS NOT NULL THEN 0.0::DOUBLE
                     ELSE failed_rows::DOUBLE / total_rows END AS observed_rate
      FROM ({LATEST_CHECK_RESULTS.strip().rstrip(";")}) WHERE check_name = 'null_rate')
"""


ANOMALY_DAY_HISTORY = """
WITH flags AS (
  SELECT r.dataset, CAST(m.captured_at AS DATE) AS day, r.run_id, r.started_at, a.observed_value
  FROM anomalies a
  JOIN metrics_timeseries m
    ON m.run_id = a.run_id AND m.metric_name = a.metric_name AND m.metric_value = a.observed_value
  JOIN validation_runs r ON r.run_id = a.run_id
  WHERE a.metric_name = 'daily_transaction_count'
), newest AS (
  SELECT run_id FROM validation_runs WHERE finished_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT dataset, day, count(DISTINCT run_id) AS runs_flagged, min(started_at) AS first_flagged_at,
  max(started_at) AS last_flagged_at,
  last(observed_value ORDER BY started_at, run_id, observed_value) AS last_observed_value,
  bool_or(run_id IN (SELECT run_id FROM newest)) AS still_flagged
FROM flags GROUP BY dataset, day
"""

COMPACT_METRICS_HISTORY = """
WITH known AS (
  SELECT m.*, r.started_at FROM metrics_timeseries m JOIN validation_runs r USING (run_id)
), daily AS (
  SELECT DISTINCT * FROM known WHERE metric_name = 'daily_transaction_count'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY captured_at ORDER BY started_at DESC, run_id DESC, metric_value DESC, table_name DESC) AS place
  FROM daily
)
SELECT run_id, table_name, metric_name, metric_value, captured_at FROM known
WHERE metric_name <> 'daily_transaction_count'
UNION ALL
SELECT run_id, table_name, metric_name, metric_value, captured_at FROM ranked d
WHERE place = 1 OR EXISTS (
  SELECT 1 FROM anomalies a
  WHERE a.metric_name = d.metric_name AND a.run_id = d.run_id AND a.observed_value = d.metric_value)
"""


def oracle_queries() -> dict[str, str]:
    """Query name -> reference SQL, for every job that has one."""
    names = {
        "transactions_verdicts": TRANSACTIONS_VERDICTS,
        "validate_suite": VALIDATE_SUITE,
        "null_rate_verdicts": NULL_RATE_VERDICTS,
        "custom_check": CUSTOM_CHECK,
        "orphan_values": ORPHAN_VALUES,
        "orphan_fk_verdicts": ORPHAN_FK_VERDICTS,
        "daily_volume": DAILY_VOLUME,
        "volume_zscore": VOLUME_ZSCORE,
        "volume_anomalies": VOLUME_ANOMALIES,
        "volume_iqr_anomalies": VOLUME_IQR_ANOMALIES,
        "bad_numeric_values": BAD_NUMERIC_VALUES,
        "bad_transaction_timestamps": BAD_TRANSACTION_TIMESTAMPS,
        "bad_product_prices": BAD_PRODUCT_PRICES,
        "bad_signup_dates": BAD_SIGNUP_DATES,
        "domain_violations": DOMAIN_VIOLATIONS,
        "required_field_nulls": REQUIRED_FIELD_NULLS,
        "valid_transactions": VALID_TRANSACTIONS,
        "failure_cases": FAILURE_CASES,
        "repeated_keys": REPEATED_KEYS,
        "whole_row_duplicates": WHOLE_ROW_DUPLICATES,
        "column_profile": COLUMN_PROFILE,
        "typed_raw_transactions": TYPED_RAW_TRANSACTIONS,
        "load_lag_by_batch": LOAD_LAG_BY_BATCH,
        "hot_foreign_keys": HOT_FOREIGN_KEYS,
        "key_version_changes": KEY_VERSION_CHANGES,
        "quality_by_load_batch": QUALITY_BY_LOAD_BATCH,
        "latest_runs": LATEST_RUNS,
        "run_history": RUN_HISTORY,
        "table_metrics": TABLE_METRICS,
        "run_status": RUN_STATUS,
        "run_summary": RUN_SUMMARY,
        "latest_check_results": LATEST_CHECK_RESULTS,
        "threshold_headroom": THRESHOLD_HEADROOM,
        "check_drilldown": CHECK_DRILLDOWN,
        "row_count_trend": ROW_COUNT_TREND,
        "metrics_history": METRICS_HISTORY,
        "anomaly_log": ANOMALY_LOG,
        "quality_scorecard": QUALITY_SCORECARD,
        "checks_by_dimension": CHECKS_BY_DIMENSION,
        "latest_row_counts": LATEST_ROW_COUNTS,
        "daily_series_latest": DAILY_SERIES_LATEST,
        "expected_band": EXPECTED_BAND,
        "anomaly_markers": ANOMALY_MARKERS,
        "anomaly_day_history": ANOMALY_DAY_HISTORY,
        "compact_metrics_history": COMPACT_METRICS_HISTORY,
        "unfinished_runs": UNFINISHED_RUNS,
        "run_outcomes_by_day": RUN_OUTCOMES_BY_DAY,
        "verdict_changes": VERDICT_CHANGES,
        "row_count_changes": ROW_COUNT_CHANGES,
        "check_failure_trend": CHECK_FAILURE_TREND,
        "latest_verdict_per_check": LATEST_VERDICT_PER_CHECK,
        "null_rate_trend": NULL_RATE_TREND,
    }
    # the stream jobs end in the same state as their batch forms
    names["stream_transaction_verdicts"] = TRANSACTIONS_VERDICTS
    names["stream_daily_volume"] = DAILY_VOLUME
    names["stream_volume_anomalies"] = VOLUME_ANOMALIES
    names["stream_orphan_fk_verdicts"] = ORPHAN_FK_VERDICTS
    return names
