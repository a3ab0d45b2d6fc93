"""Ready-made jobs over a folder of the shop's Parquet tables.

Each job takes ``(spark, base)`` where ``base`` holds ``raw_customers.parquet``,
``raw_products.parquet``, ``raw_transactions.parquet`` and the quality history
(``validation_runs``, ``check_results``, ``metrics_timeseries``, ``anomalies``), and
returns a DataFrame. Jobs that write (runs, curation) put their tables in a new
folder under the cluster's shared ``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetline.functions import parsing
from vetline.operators import anomalies as A
from vetline.operators import backfill, checks, curation, defects, discovery, drill, history, hotspots, key_repair, loads, profiling, repair, rules, suites, versions
from vetline.operators.joins import with_key_found
from vetline.plans import runs
from vetline.plans.merge import MergedCuration
from vetline.session import fresh_store_root, shared_dir
from vetline.sources import tables
from vetline.sources.store import QualityStore

# Run ids the ready-made run jobs log under (callers of the plans pass their own).
RAW_RUN_ID = "00000000-0000-4000-8000-00000000000a"
CURATED_RUN_ID = "00000000-0000-4000-8000-00000000000b"


def _raw(spark: SparkSession, base: str, ordered: bool = False) -> dict[str, DataFrame]:
    return tables.read_raw_all(spark, base, ordered)


def _hist(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


# ----------------------------------------------------------------- rule verdicts


def transactions_verdicts(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions")
    return checks.drop_order(checks.evaluate_suite(raw, suites.TRANSACTIONS))


def validate_suite(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [checks.drop_order(checks.evaluate_suite(raw[t], suites.SUITES[t])) for t in runs.TABLE_ORDER]
    return out[0].unionByName(out[1]).unionByName(out[2])


def null_rate_verdicts(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = []
    for t in runs.TABLE_ORDER:
        s = suites.SUITES[t]
        only = rules.Suite(s.table, s.key, tuple(r for r in s.rules if r.kind == "null_rate"))
        out.append(checks.drop_order(checks.evaluate_suite(raw[t], only)))
    return out[0].unionByName(out[1]).unionByName(out[2])


def orphan_fk_verdicts(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [
        checks.drop_order(
            checks.orphan_fk_verdict(raw[fk.child], fk.column, raw[fk.parent], fk.parent_column, fk.child, fk.parent)
        )
        for fk in suites.FOREIGN_KEYS
    ]
    return out[0].unionByName(out[1])


def orphan_values(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [
        checks.orphan_values(raw[fk.child], fk.column, raw[fk.parent], fk.parent_column).select(
            F.lit(fk.column).alias("column_name"), "value", F.col("rows").cast("bigint")
        )
        for fk in suites.FOREIGN_KEYS
    ]
    return out[0].unionByName(out[1])


def orphan_key_repair(spark: SparkSession, base: str) -> DataFrame:
    """For each orphan key of raw transactions, the parent key that it most likely misspells."""
    shared_dir(spark)
    raw, out = _raw(spark, base), None
    for fk in suites.FOREIGN_KEYS:
        orphans = checks.orphan_values(raw[fk.child], fk.column, raw[fk.parent], fk.parent_column)
        found = key_repair.likely_parents(orphans, raw[fk.parent].select(F.col(fk.parent_column).alias("parent")))
        found = found.select(F.lit(fk.column).alias("column_name"), "*")
        out = found if out is None else out.unionByName(found)
    return out


def discover_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    """Text columns whose values nearly all occur in another column of the raw and history tables."""
    names = (*tables.RAW_TABLES.values(), *tables.HISTORY_TABLES)
    return discovery.included_columns({n: tables.read_table(spark, base, n) for n in names})


def discover_column_rules(spark: SparkSession, base: str) -> DataFrame:
    """Columns of the raw tables whose value others fix, with the rows that break the rule."""
    out = []
    for t, columns in suites.RAW_COLUMNS.items():
        found = discovery.determined_columns(tables.read_raw(spark, base, t).select(*columns))
        out += [(t, *rule) for rule in found]
    return spark.createDataFrame(out, "table_name string, determinant array<string>, dependent string, shared_rows bigint, exceptions bigint")


def suggest_rules(spark: SparkSession, base: str) -> DataFrame:
    """Rules that the raw columns nearly keep, as if no suite existed, with the rows that would fail."""
    shared_dir(spark)
    return discovery.suggested_rules({t: df.select(*suites.RAW_COLUMNS[t]) for t, df in _raw(spark, base).items()})


def freshness_verdict(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions")
    return checks.drop_order(checks.freshness_verdict(raw, "transaction_ts", as_of))


def backfill_validation_history(spark: SparkSession, base: str) -> DataFrame:
    """All 34 checks as they would have come out after every past load of transactions."""
    raw = _raw(spark, base)
    return backfill.validation_history(raw, suites.SUITES, suites.FOREIGN_KEYS, "transactions", "transaction_ts", suites.MAX_STALENESS_DAYS)


# Example user rule: an e-mail holds exactly one '@' with text on both sides and no white space.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\z"


def email_shape_rule() -> rules.Rule:
    return rules.custom("email", "validity_email_shape", lambda c: c.rlike(EMAIL_SHAPE))


def custom_check(spark: SparkSession, base: str) -> DataFrame:
    """Curate customers with one more rule, and return its verdict on the raw rows."""
    raw = tables.read_raw(spark, base, "customers", ordered=True)
    _write_one(spark, "customers", curation.curated_customers(raw, customers_with_email_rule()))
    only = rules.Suite("customers", "customer_id", (email_shape_rule(),))
    return checks.drop_order(checks.evaluate_suite(tables.business(raw), only))


def trimmed_name_rule() -> rules.Rule:
    return rules.custom("name", "validity_name_trimmed", lambda c: (c != "") & ~c.startswith(" ") & ~c.endswith(" "))


def matching_total_rule() -> rules.Rule:
    """The total must equal quantity times unit price; it passes while one of them can't be read."""

    def matches(total: Column) -> Column:
        price = parsing.to_decimal(F.col("unit_price"), 10, 2)
        equal = parsing.to_int(F.col("quantity")) * price == parsing.to_decimal(total, 12, 2)
        return F.coalesce(equal, F.lit(True))

    return rules.custom("total_amount", "validity_total_matches", matches)


def customers_with_email_rule() -> rules.Suite:
    """The shipped customers suite plus the e-mail shape rule (its failures are not curated)."""
    return suites.CUSTOMERS.with_rules(email_shape_rule())


# ------------------------------------------------------------------- listings


def required_field_nulls(spark: SparkSession, base: str) -> DataFrame:
    return profiling.required_field_nulls(_raw(spark, base))


def domain_violations(spark: SparkSession, base: str) -> DataFrame:
    return profiling.domain_violations(_raw(spark, base))


def bad_signup_dates(spark: SparkSession, base: str) -> DataFrame:
    return profiling.bad_signup_dates(tables.read_raw(spark, base, "customers"))


def bad_transaction_timestamps(spark: SparkSession, base: str) -> DataFrame:
    return profiling.bad_transaction_timestamps(tables.read_raw(spark, base, "transactions"))


def bad_numeric_values(spark: SparkSession, base: str) -> DataFrame:
    return profiling.bad_numeric_values(tables.read_raw(spark, base, "transactions"))


def bad_product_prices(spark: SparkSession, base: str) -> DataFrame:
    return profiling.bad_product_prices(tables.read_raw(spark, base, "products"))


def failure_cases(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [checks.failure_cases(raw[t], suites.SUITES[t]) for t in runs.TABLE_ORDER]
    return out[0].unionByName(out[1]).unionByName(out[2])


def valid_transactions(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions")
    return tables.business(checks.valid_rows(raw, suites.TRANSACTIONS))


def repeated_keys(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [
        profiling.repeated_keys(raw[t], t, suites.SUITES[t].key, suites.RAW_COLUMNS[t]) for t in runs.TABLE_ORDER
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])


def whole_row_duplicates(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [profiling.whole_row_duplicates(raw[t], t, suites.RAW_COLUMNS[t]) for t in runs.TABLE_ORDER]
    return out[0].unionByName(out[1]).unionByName(out[2])


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [profiling.column_profile(raw[t], t, suites.RAW_COLUMNS[t]) for t in runs.TABLE_ORDER]
    return out[0].unionByName(out[1]).unionByName(out[2])


def approx_distinct_keys(spark: SparkSession, base: str) -> DataFrame:
    return profiling.approx_distinct_keys(_raw(spark, base))


def hot_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return profiling.hot_foreign_keys(tables.read_raw(spark, base, "transactions"))


def key_version_changes(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    out = [
        profiling.key_version_changes(raw[t], t, suites.SUITES[t].key, suites.RAW_COLUMNS[t]) for t in runs.TABLE_ORDER
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])


def load_lag_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return profiling.load_lag_by_batch(tables.read_raw(spark, base, "transactions"))


def key_overlap_by_load(spark: SparkSession, base: str) -> DataFrame:
    """New, returning and missing keys of each load of the three raw tables."""
    raw = _raw(spark, base)
    out = [loads.key_overlap(raw[t], suites.SUITES[t].key).select(F.lit(t).alias("table_name"), "*") for t in runs.TABLE_ORDER]
    return out[0].unionByName(out[1]).unionByName(out[2])


def amount_drift_by_load(spark: SparkSession, base: str) -> DataFrame:
    """How far the amounts of each transaction load stray from all earlier loads, from stored summaries."""
    summaries = loads.amount_summaries(tables.read_raw(spark, base, "transactions"), ("quantity", "unit_price", "total_amount"))
    path = fresh_store_root(spark, "amount-summaries")
    summaries.write.parquet(path)
    return loads.amount_drift(spark.read.schema(summaries.schema).parquet(path))


def failure_hotspots(spark: SparkSession, base: str) -> DataFrame:
    """Where the failures of each transaction check concentrate, by account, product, status and load day."""
    raw = _raw(spark, base)
    tx, suite = raw["transactions"], suites.TRANSACTIONS
    repeated = tx.where(F.col(suite.key).isNotNull()).groupBy(suite.key).count().where("count > 1")
    refs = [(fk.column, raw[fk.parent], fk.parent_column, f"_found_{fk.column}") for fk in suites.FOREIGN_KEYS]
    rows = with_key_found(tx, [*refs, (suite.key, repeated, suite.key, "_repeated")])
    rows = rows.withColumn("load_date", F.date_format(tables.LOADED_AT, "yyyy-MM-dd"))
    flags = {"unique": lambda r: F.col("_repeated"), "null_rate": lambda r: F.col(r.column).isNull(), "row": lambda r: r.flag(F.col(r.column))}
    judged = [(r.column, r.check_name, flags[r.kind](r)) for r in suite.rules]
    judged += [(c, "referential_integrity", F.col(c).isNotNull() & ~F.col(found)) for c, _, _, found in refs]
    return hotspots.failure_hotspots(rows, judged, ("customer_id", "product_id", "quantity", "payment_method", "status", "load_date"))


def quality_by_load_batch(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base)
    return profiling.quality_by_load_batch(raw["transactions"], raw["customers"], raw["products"])


def typed_raw_transactions(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions")
    return curation.type_transactions(raw, keep=(tables.LOADED_AT,))


def dedupe_keep_first(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions", ordered=True)
    return tables.business(curation.keep_first(raw, "transaction_id"))


def inject_defects(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "transactions")
    return defects.inject_transaction_defects(tables.business(raw))


def defect_drill(spark: SparkSession, base: str) -> DataFrame:
    """What the checks find in transactions that pass curation, before and after each kind of damage."""
    raw = _raw(spark, base, ordered=True)
    kept = {t: curation.chosen_copies(raw[t], t) for t in ("customers", "products")}
    clean = curation.gate(
        curation.chosen_copies(raw["transactions"], "transactions"), kept["customers"], kept["products"], curation.hot_parents(raw["transactions"])
    )
    store = QualityStore(spark, fresh_store_root(spark, "drill"))
    store.write_raw("customers", kept["customers"])
    store.write_raw("transactions", clean)
    return drill.defect_drill(tables.business(store.raw("transactions")), suites.TRANSACTIONS, store.raw("customers"))


# -------------------------------------------------------------------- volume


def daily_volume(spark: SparkSession, base: str) -> DataFrame:
    return A.daily_volume(tables.read_raw(spark, base, "transactions"))


def volume_zscore(spark: SparkSession, base: str) -> DataFrame:
    return A.volume_zscore(A.daily_volume(tables.read_raw(spark, base, "transactions")))


def volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return A.volume_anomalies(A.daily_volume(tables.read_raw(spark, base, "transactions")))


def volume_iqr_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return A.iqr_anomalies(A.daily_volume(tables.read_raw(spark, base, "transactions")))


# ------------------------------------------------------------------- curation


def _written_parents(spark: SparkSession, raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Curated customers and products, written once so that each later lookup reads the result."""
    store = QualityStore(spark, fresh_store_root(spark, "parents"))
    store.write_curated("customers", curation.curated_customers(raw["customers"]))
    store.write_curated("products", curation.curated_products(raw["products"]))
    return {t: store.curated(t) for t in ("customers", "products")}


def _curated_frames(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    raw = _raw(spark, base, ordered=True)
    out = _written_parents(spark, raw)
    return out | {"transactions": curation.curated_transactions(raw["transactions"], out["customers"], out["products"])}


def _write_one(spark: SparkSession, table: str, df: DataFrame) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, f"curated-{table}"))
    store.write_curated(table, df)
    return store.curated(table)


def curated_customers(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "customers", ordered=True)
    return _write_one(spark, "customers", curation.curated_customers(raw))


def curated_products(spark: SparkSession, base: str) -> DataFrame:
    raw = tables.read_raw(spark, base, "products", ordered=True)
    return _write_one(spark, "products", curation.curated_products(raw))


def curated_transactions(spark: SparkSession, base: str) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "curated"))
    runs.build_curated(store, _raw(spark, base, ordered=True))
    return store.curated("transactions")


def build_curated(spark: SparkSession, base: str) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "curated"))
    return runs.build_curated(store, _raw(spark, base, ordered=True))


def repair_and_curate(spark: SparkSession, base: str) -> DataFrame:
    """Curate the raw rows with their format slips repaired; per table the rows repaired and curated with and without."""
    raw = _raw(spark, base, ordered=True)
    mended = {t: repair.repaired(df, suites.RAW_COLUMNS[t]) for t, df in raw.items()}
    after = runs.build_curated(QualityStore(spark, fresh_store_root(spark, "repaired")), mended)
    changed = None
    for t, df in raw.items():
        part = repair.repaired_rows(df, suites.RAW_COLUMNS[t]).select(F.lit(t).alias("table_name"), "repaired_rows")
        changed = part if changed is None else changed.unionByName(part)
    before = curated_row_counts(spark, base).withColumnRenamed("row_count", "curated_before")
    return after.join(changed, "table_name").join(before, "table_name").select(
        "table_name", "raw_rows", "repaired_rows", "curated_before", F.col("curated_rows").alias("curated_after")
    )


def refresh_with_custom_rules(spark: SparkSession, base: str) -> DataFrame:
    """Refresh with two more rules; per table its verdicts, rows failing an added rule, and rows curated."""
    added = {"customers": trimmed_name_rule(), "transactions": matching_total_rule()}
    suite_map = suites.SUITES | {t: suites.SUITES[t].with_rules(r) for t, r in added.items()}
    store = QualityStore(spark, fresh_store_root(spark, "custom-rules"), history_base=base)
    raw = _raw(spark, base, ordered=True)
    runs.refresh_from_raw(store, RAW_RUN_ID, CURATED_RUN_ID, suite_map=suite_map, raw=raw)
    is_added = F.col("check_name").isin([r.check_name for r in added.values()])
    logged = store.run_rows("check_results", RAW_RUN_ID).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("checks"),
        F.coalesce(F.sum(F.when(is_added, F.col("failed_rows"))), F.lit(0)).alias("custom_failed_rows"),
    )
    counts = runs.curation_counts(raw, {t: store.curated(t) for t in runs.TABLE_ORDER})
    return logged.join(counts, "table_name")


#: Where merged batches of raw loads begin by default, after a first one with all before.
CUTS = (dt.datetime(2026, 7, 1), dt.datetime(2026, 7, 2), dt.datetime(2026, 7, 3), dt.datetime(2026, 8, 1))


def merge_new_loads(spark: SparkSession, base: str, cuts: tuple[dt.datetime, ...] = CUTS) -> DataFrame:
    """Merge raw loads into the curated tables in batches split at ``cuts``; what each batch added."""
    raw = _raw(spark, base, ordered=True)
    merged, out = MergedCuration(spark, fresh_store_root(spark, "merged")), []
    for i, (start, end) in enumerate(zip((None, *cuts), (*cuts, None), strict=True)):
        from_start = F.lit(True) if start is None else F.col(tables.LOADED_AT) >= F.lit(start)
        to_end = F.lit(True) if end is None else F.col(tables.LOADED_AT) < F.lit(end)
        batch = {t: df.where(from_start & to_end) for t, df in raw.items()}
        added, rows = merged.merge(batch), merged.tables.rows()
        out += [(i + 1, t, batch[t].count(), *added[t], rows[t]) for t in runs.TABLE_ORDER]
    return spark.createDataFrame(
        out, "batch int, table_name string, raw_rows bigint, inserted_rows bigint, waiting_rows bigint, curated_rows bigint"
    )


def point_in_time_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Curated transactions with the customer and product details in force when they happened."""
    raw = _raw(spark, base, ordered=True)
    store = QualityStore(spark, fresh_store_root(spark, "curated"))
    runs.build_curated(store, raw)
    return versions.point_in_time(store.curated("transactions"), raw["customers"], raw["products"])


def gate_root_causes(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base, ordered=True)
    return curation.gate_root_causes(raw, _written_parents(spark, raw))


def curated_row_counts(spark: SparkSession, base: str) -> DataFrame:
    frames = _curated_frames(spark, base)
    parts = [frames[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in runs.TABLE_ORDER]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def curation_drop_reasons(spark: SparkSession, base: str) -> DataFrame:
    raw = _raw(spark, base, ordered=True)
    return curation.drop_reasons(raw, _written_parents(spark, raw))


def curated_write_guard(spark: SparkSession, base: str) -> DataFrame:
    return curation.write_guard(curation.guard_input(_raw(spark, base)))


def curated_volume_anomalies(spark: SparkSession, base: str) -> DataFrame:
    tx = _curated_frames(spark, base)["transactions"]
    return A.volume_anomalies(A.daily_volume(tx, "transaction_ts"))


def daily_revenue_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return A.revenue_anomalies(_curated_frames(spark, base)["transactions"])


# ----------------------------------------------------------------- logged runs

LOGGED_VERDICT_COLUMNS = (
    "id",
    "run_id",
    "table_name",
    "column_name",
    "check_name",
    "dimension",
    "passed",
    "total_rows",
    "failed_rows",
    "failure_rate",
    "threshold",
    "severity",
    "message",
)


def raw_validation_run(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "raw-run"), history_base=base)
    runs.raw_validation_run(store, _raw(spark, base), RAW_RUN_ID, as_of)
    return store.run_rows("check_results", RAW_RUN_ID).select(*LOGGED_VERDICT_COLUMNS)


def curated_validation_run(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "curated-run"), history_base=base)
    runs.build_curated(store, _raw(spark, base, ordered=True))
    runs.curated_validation_run(store, CURATED_RUN_ID, as_of)
    return store.run_rows("check_results", CURATED_RUN_ID).select(*LOGGED_VERDICT_COLUMNS)


def run_metric_points(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "raw-run"), history_base=base)
    runs.raw_validation_run(store, _raw(spark, base), RAW_RUN_ID, as_of)
    return store.run_rows("metrics_timeseries", RAW_RUN_ID)


def run_anomaly_rows(spark: SparkSession, base: str, as_of: dt.datetime | None = None) -> DataFrame:
    store = QualityStore(spark, fresh_store_root(spark, "raw-run"), history_base=base)
    runs.raw_validation_run(store, _raw(spark, base), RAW_RUN_ID, as_of)
    return store.run_rows("anomalies", RAW_RUN_ID)


# ------------------------------------------------------------ history reports


def table_metrics(spark: SparkSession, base: str) -> DataFrame:
    return history.table_metrics(_hist(spark, base, "check_results"))


def run_status(spark: SparkSession, base: str) -> DataFrame:
    return history.run_status(_hist(spark, base, "check_results"))


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    return history.run_summary(
        _hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"), _hist(spark, base, "anomalies")
    )


def latest_runs(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_runs(_hist(spark, base, "validation_runs"))


def run_history(spark: SparkSession, base: str) -> DataFrame:
    return history.run_history(_hist(spark, base, "validation_runs"))


def latest_check_results(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_check_results(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def threshold_headroom(spark: SparkSession, base: str) -> DataFrame:
    return history.threshold_headroom(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def check_drilldown(spark: SparkSession, base: str) -> DataFrame:
    return history.check_drilldown(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def row_count_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.row_count_trend(_hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs"))


def metrics_history(spark: SparkSession, base: str) -> DataFrame:
    return history.metrics_history(_hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs"))


def anomaly_log(spark: SparkSession, base: str) -> DataFrame:
    return history.anomaly_log(_hist(spark, base, "anomalies"), _hist(spark, base, "validation_runs"))


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return history.quality_scorecard(
        _hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"), _hist(spark, base, "anomalies")
    )


def checks_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    return history.checks_by_dimension(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def latest_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_row_counts(_hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs"))


def gate_effectiveness(spark: SparkSession, base: str) -> DataFrame:
    return history.gate_effectiveness(curated_row_counts(spark, base), latest_row_counts(spark, base))


def daily_series_latest(spark: SparkSession, base: str) -> DataFrame:
    return history.daily_series_latest(_hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs"))


def expected_band(spark: SparkSession, base: str) -> DataFrame:
    return history.expected_band(daily_series_latest(spark, base))


def anomaly_markers(spark: SparkSession, base: str) -> DataFrame:
    return history.anomaly_markers(daily_series_latest(spark, base), _hist(spark, base, "anomalies"))


def anomaly_day_history(spark: SparkSession, base: str) -> DataFrame:
    return history.anomaly_day_history(
        _hist(spark, base, "anomalies"), _hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs")
    )


def compact_metrics_history(spark: SparkSession, base: str) -> DataFrame:
    """Replace the metrics history by the points that reports still need, and return it."""
    store = QualityStore(spark, fresh_store_root(spark, "compacted"), history_base=base)
    name = "metrics_timeseries"
    store.replace_history(name, history.needed_metrics(store.history(name), store.runs(), store.history("anomalies")))
    return store.history(name)


def unfinished_runs(spark: SparkSession, base: str) -> DataFrame:
    return history.unfinished_runs(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def run_outcomes_by_day(spark: SparkSession, base: str) -> DataFrame:
    return history.run_outcomes_by_day(_hist(spark, base, "validation_runs"))


def verdict_changes(spark: SparkSession, base: str) -> DataFrame:
    return history.verdict_changes(_hist(spark, base, "validation_runs"), _hist(spark, base, "check_results"))


def row_count_changes(spark: SparkSession, base: str) -> DataFrame:
    return history.row_count_changes(_hist(spark, base, "metrics_timeseries"), _hist(spark, base, "validation_runs"))


def check_failure_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.check_failure_trend(_hist(spark, base, "check_results"), _hist(spark, base, "validation_runs"))


def latest_verdict_per_check(spark: SparkSession, base: str) -> DataFrame:
    return history.latest_verdict_per_check(_hist(spark, base, "check_results"), _hist(spark, base, "validation_runs"))


def null_rate_trend(spark: SparkSession, base: str) -> DataFrame:
    return history.null_rate_trend(_hist(spark, base, "check_results"), _hist(spark, base, "validation_runs"))
