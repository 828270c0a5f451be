"""Cleaning, gold tables, profiling, contracts and checks against their SQL statements."""

import pytest

from martstar.operators import model_queries_sql as MS
from martstar.operators import validation_sql as VS
from martstar.plans import jobs
from table_oracle import assert_same_rows, oracle, table_set

CASES = [
    ("null_profile", jobs.null_profile, MS.NULL_PROFILE_SQL),
    ("null_explanation", jobs.null_explanation, MS.NULL_EXPLANATION_SQL),
    ("timeline_audit", jobs.timeline_audit, MS.TIMELINE_AUDIT_SQL),
    ("fact_quality_profile", jobs.fact_quality_profile, MS.FACT_QUALITY_PROFILE_SQL),
    ("join_preflight", jobs.join_preflight, MS.JOIN_PREFLIGHT_SQL),
    ("calendar_profile", jobs.calendar_profile, MS.CALENDAR_PROFILE_SQL),
    ("enforce_not_null", jobs.enforce_not_null, MS.ENFORCE_NOT_NULL_SQL),
    ("enforce_length", jobs.enforce_length, MS.ENFORCE_LENGTH_SQL),
    ("enforce_unique", jobs.enforce_unique, MS.ENFORCE_UNIQUE_SQL),
    ("enforce_domain", jobs.enforce_domain, MS.ENFORCE_DOMAIN_SQL),
    ("enforce_sequence", jobs.enforce_sequence, MS.ENFORCE_SEQUENCE_SQL),
    ("enforce_foreign_key", jobs.enforce_foreign_key, MS.ENFORCE_FOREIGN_KEY_SQL),
    ("surrogate_keys", jobs.surrogate_keys, MS.SURROGATE_KEYS_SQL),
    ("customer_classification", jobs.customer_classification, MS.CUSTOMER_CLASSIFICATION_SQL),
    ("calendar_bounds", jobs.calendar_bounds, MS.CALENDAR_BOUNDS_SQL),
    ("dim_customer", jobs.dim_customer, MS.DIM_CUSTOMER_SQL),
    ("dim_geolocation", jobs.dim_geolocation, MS.DIM_GEOLOCATION_SQL),
    ("dim_product", jobs.dim_product, MS.DIM_PRODUCT_SQL),
    ("dim_seller", jobs.dim_seller, MS.DIM_SELLER_SQL),
    ("dim_date", jobs.dim_date, MS.DIM_DATE_SQL),
    ("dim_order", jobs.dim_order, MS.DIM_ORDER_SQL),
    ("fact_orders", jobs.fact_orders, MS.FACT_ORDERS_SQL),
    ("fact_payments", jobs.fact_payments, MS.FACT_PAYMENTS_SQL),
    ("fact_sales", jobs.fact_sales, MS.FACT_SALES_SQL),
    ("fact_reviews", jobs.fact_reviews, MS.FACT_REVIEWS_SQL),
    ("check_row_counts", jobs.check_row_counts, VS.CHECK_ROW_COUNTS_SQL),
    ("check_grain", jobs.check_grain, VS.CHECK_GRAIN_SQL),
    ("check_orphans", jobs.check_orphans, VS.CHECK_ORPHANS_SQL),
    ("check_set_equality", jobs.check_set_equality, VS.CHECK_SET_EQUALITY_SQL),
    ("check_value_totals", jobs.check_value_totals, VS.CHECK_VALUE_TOTALS_SQL),
    ("rule_canceled_undelivered", jobs.rule_canceled_undelivered, VS.RULE_CANCELED_UNDELIVERED_SQL),
    ("rule_delivered_has_date", jobs.rule_delivered_has_date, VS.RULE_DELIVERED_HAS_DATE_SQL),
    ("rule_reviews_delivered", jobs.rule_reviews_delivered, VS.RULE_REVIEWS_DELIVERED_SQL),
    ("rule_payments_reconcile", jobs.rule_payments_reconcile, VS.RULE_PAYMENTS_RECONCILE_SQL),
    ("rule_purchase_date_agrees", jobs.rule_purchase_date_agrees, VS.RULE_PURCHASE_DATE_AGREES_SQL),
    ("rule_unknown_band_count", jobs.rule_unknown_band_count, VS.RULE_UNKNOWN_BAND_COUNT_SQL),
    ("check_calendar_coverage", jobs.check_calendar_coverage, VS.CHECK_CALENDAR_COVERAGE_SQL),
    ("check_key_consistency", jobs.check_key_consistency, VS.CHECK_KEY_CONSISTENCY_SQL),
]

CLEAN_CASES = [
    ("clean_customers", jobs.clean_customers, MS.CLEAN_CUSTOMERS_SQL),
    ("clean_geolocation", jobs.clean_geolocation, MS.CLEAN_GEOLOCATION_SQL),
    ("clean_order_items", jobs.clean_order_items, MS.CLEAN_ORDER_ITEMS_SQL),
    ("clean_order_payments", jobs.clean_order_payments, MS.CLEAN_ORDER_PAYMENTS_SQL),
    ("clean_order_reviews", jobs.clean_order_reviews, MS.CLEAN_ORDER_REVIEWS_SQL),
    ("clean_orders", jobs.clean_orders, MS.CLEAN_ORDERS_SQL),
    ("clean_products", jobs.clean_products, MS.CLEAN_PRODUCTS_SQL),
    ("clean_sellers", jobs.clean_sellers, MS.CLEAN_SELLERS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return table_set(request.param)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, folder, name, job, sql):
    cols, rows = oracle(folder, sql)
    assert_same_rows(job(spark, folder), cols, rows)


@pytest.mark.parametrize("name,job,sql", CLEAN_CASES, ids=[c[0] for c in CLEAN_CASES])
def test_cleaning_matches_sql(spark, folder, name, job, sql):
    cols, rows = oracle(folder, sql)
    df = job(spark, folder)
    assert df.columns[-1] == "dwh_create_date"
    assert df.select("dwh_create_date").distinct().count() == 1
    assert_same_rows(df.drop("dwh_create_date"), cols, rows)
