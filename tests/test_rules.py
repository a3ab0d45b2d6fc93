"""The reference's schema cases and the edge cases of the row rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import raw, verdicts_by_name
from vetline.functions import parsing
from vetline.operators import checks, rules, suites


def _verdicts(spark, table, *changes):
    df = raw(spark, table, *changes)
    return verdicts_by_name(checks.evaluate_suite(df, suites.SUITES[table])), df


def _valid_count(df, table):
    return checks.valid_rows(df, suites.SUITES[table]).count()


def test_one_valid_customer_passes_everything(spark):
    v, df = _verdicts(spark, "customers", {})
    assert all(x["passed"] for x in v.values()) and len(v) == 8
    assert _valid_count(df, "customers") == 1


def test_repeated_key_counts_every_copy_and_keeps_rows(spark):
    v, df = _verdicts(spark, "customers", {}, {"name": "Other"})
    u = v[("customer_id", "field_uniqueness")]
    assert (u["passed"], u["failed_rows"], u["severity"]) == (False, 2, "critical")
    assert _valid_count(df, "customers") == 2


def test_country_outside_domain_fails_and_drops(spark):
    v, df = _verdicts(spark, "customers", {"country": "XX"})
    assert not v[("country", "validity_country_isin")]["passed"]
    assert v[("country", "validity_country_isin")]["severity"] == "medium"
    assert _valid_count(df, "customers") == 0


def test_null_rate_boundary(spark):
    one = [{"customer_id": f"C{i}", "email": None if i == 0 else "x@y.z"} for i in range(20)]
    v, _ = _verdicts(spark, "customers", *one)
    r = v[("email", "null_rate")]
    assert r["passed"] and r["failed_rows"] == 1 and r["message"] == "1/20 null (5.00%), threshold 5%"
    two = [{"customer_id": f"C{i}", "email": None if i < 2 else "x@y.z"} for i in range(20)]
    v, df = _verdicts(spark, "customers", *two)
    r = v[("email", "null_rate")]
    assert not r["passed"] and r["failed_rows"] == 2 and r["severity"] == "high"
    assert _valid_count(df, "customers") == 20  # null rates never drop rows


@pytest.mark.parametrize("price,ok", [("not-a-price", False), ("$35.75", True), ("35.75$", True), ("n/a", False), ("0.00", False), ("-5.00", False), ("1,299.00", False)])
def test_price_rule(spark, price, ok):
    v, df = _verdicts(spark, "products", {"price": price})
    assert v[("price", "validity_price_castable")]["passed"] is ok
    assert _valid_count(df, "products") == (1 if ok else 0)


def test_null_category_is_not_a_domain_failure(spark):
    v, df = _verdicts(spark, "products", {"category": None})
    assert v[("category", "validity_category_isin")]["passed"]
    assert _valid_count(df, "products") == 1


def test_unknown_parents_do_not_fail_row_rules(spark):
    v, df = _verdicts(spark, "transactions", {"customer_id": "C9999", "product_id": "P999"})
    assert all(x["passed"] for x in v.values()) and len(v) == 16
    assert _valid_count(df, "transactions") == 1


def test_status_outside_domain(spark):
    v, df = _verdicts(spark, "transactions", {"status": "shipped"})
    assert not v[("status", "validity_status_isin")]["passed"]
    assert _valid_count(df, "transactions") == 0


def test_negative_quantity(spark):
    v, df = _verdicts(spark, "transactions", {"quantity": "-1"})
    assert not v[("quantity", "validity_numeric_castable")]["passed"]
    assert _valid_count(df, "transactions") == 0


def test_null_in_required_column_fails_only_not_nullable(spark):
    v, _ = _verdicts(spark, "transactions", {"transaction_ts": None})
    assert not v[("transaction_ts", "not_nullable")]["passed"]
    assert v[("transaction_ts", "validity_timestamp_castable")]["passed"]


def test_three_copies_and_two_null_keys(spark):
    rows = [{}, {}, {}, {"customer_id": None}, {"customer_id": None}]
    v, _ = _verdicts(spark, "customers", *rows)
    assert v[("customer_id", "field_uniqueness")]["failed_rows"] == 3
    assert v[("customer_id", "not_nullable")]["failed_rows"] == 2


def test_empty_table_gives_every_verdict(spark):
    df = raw(spark, "transactions").limit(0)
    v = verdicts_by_name(checks.evaluate_suite(df, suites.TRANSACTIONS))
    assert len(v) == 16 and all(x["passed"] and x["failure_rate"] == 0.0 for x in v.values())


def test_missing_column_raises_before_any_job(spark):
    df = raw(spark, "customers").drop("country")
    with pytest.raises(ValueError, match="country"):
        checks.evaluate_suite(df, suites.CUSTOMERS)


NUMBERS = [
    ("1", True), ("2.0", True), ("2.5", True), ("1e2", True), (" 7 ", True), ("1_000", True), ("inf", True),
    ("Infinity", True), (".5", True), ("1.", True), ("+3", True),
    ("0", False), ("0.00", False), ("-1", False), ("nan", False), ("NaN", False), ("two", False), ("1d", False),
    ("1f", False), ("0x1p3", False), ("$12.00", False), ("1__0", False), ("_1", False), ("", False), ("1 2", False),
    ("-inf", False), ("1e", False), (".", False),
]


@pytest.mark.parametrize("text,ok", NUMBERS)
def test_positive_number(spark, text, ok):
    got = spark.range(1).select(parsing.is_positive_number(F.lit(text))).first()[0]
    assert got is ok


DATES = [
    ("2026-01-01", True), ("2024/3/5", True), ("2024-03-05 10:00", True), ("2026-06-25T16:44:15", True),
    ("2026/06/02 01:06", True), (" 2026-01-01 ", True), ("2024-02-29 23:59:59.123456789", True), ("2030-01-01", True),
    ("2026", False), ("2026-08", False), ("2026-02-30", False), ("2026-06-31 10:00:00", False), ("15/03/2024", False),
    ("not-a-date", False), ("bad-ts", False), ("2026/01-01", False), ("2026-01-01 24:00", False), ("2026-01-01 9:05", False),
    ("2026-01-01 junk", False), ("2026-01-01T", False), ("+2026-01-01", False), ("2026-01-01 10:00:00Z", False),
]


@pytest.mark.parametrize("text,ok", DATES)
def test_valid_date(spark, text, ok):
    got = spark.range(1).select(parsing.is_valid_date(F.lit(text))).first()[0]
    assert got is ok


def test_typing_rounds_half_up_and_overflows_to_null(spark):
    r = spark.range(1).select(
        parsing.to_int(F.lit("2.5")).alias("q"),
        parsing.to_int(F.lit("-0.4")).alias("q0"),
        parsing.to_decimal(F.lit("123456789"), 10, 2).alias("big"),
        parsing.to_decimal(F.lit("1.005"), 10, 2).alias("half"),
        parsing.to_decimal(F.lit("inf"), 10, 2).alias("inf"),
        parsing.to_timestamp_ntz(F.lit("2026-01-01")).alias("midnight"),
        parsing.to_timestamp_ntz(F.lit("2026-01-01 10:00:00.1234567")).alias("frac"),
    ).first()
    assert r.q == 3 and r.q0 == 0 and r.big is None and str(r.half) == "1.01" and r.inf is None
    assert str(r.midnight) == "2026-01-01 00:00:00" and r.frac.microsecond == 123456


def test_custom_rule_counts_as_validity_and_gates(spark):
    from vetline.plans.jobs import customers_with_email_rule, email_shape_rule

    df = raw(spark, "customers", {}, {"customer_id": "C2", "email": "a b@c"}, {"customer_id": "C3", "email": None})
    v = verdicts_by_name(checks.evaluate_suite(df, rules.Suite("customers", "customer_id", (email_shape_rule(),))))
    r = v[("email", "validity_email_shape")]
    assert (r["passed"], r["failed_rows"], r["dimension"], r["severity"]) == (False, 1, "validity", "medium")
    assert checks.valid_rows(df, customers_with_email_rule()).count() == 2


def test_failure_cases_lists_each_failed_check(spark):
    df = raw(spark, "transactions", {"quantity": "two", "status": None}, {}, {})
    rows = {(r.row_key, r.column_name, r.check_name, r.failure_value) for r in checks.failure_cases(df, suites.TRANSACTIONS).collect()}
    assert ("T000001", "quantity", "validity_numeric_castable", "two") in rows
    assert ("T000001", "status", "not_nullable", None) in rows
    assert sum(1 for r in rows if r[2] == "field_uniqueness") == 1  # set of distinct tuples
    assert checks.failure_cases(df, suites.TRANSACTIONS).where("check_name = 'field_uniqueness'").count() == 3


def test_rates_round_half_up(spark):
    from vetline.functions.verdicts import half_up_ratio

    r = spark.range(1).select(
        half_up_ratio(F.lit(57), F.lit(800)).alias("a"),
        half_up_ratio(F.lit(1), F.lit(32)).alias("b"),
        half_up_ratio(F.lit(1), F.lit(160)).alias("c"),
        half_up_ratio(F.lit(0), F.lit(0)).alias("d"),
    ).first()
    assert (r.a, r.b, r.c, r.d) == (0.0713, 0.0313, 0.0063, 0.0)
