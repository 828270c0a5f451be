"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

Every job reads the eight raw tables (``<folder>/<table>.parquet``), derives
what it needs with Spark and returns a lazy DataFrame. Jobs that write
(refreshes and the validation gate) put their runs under the session's
shared folder (see :func:`martstar.session.shared_folder`).

Validation jobs need expected figures; when run on a folder of extracts
with no external baseline, they use the control figures the extracts
themselves imply (:func:`martstar.operators.validation.source_expectations`),
so that any record lost between the extracts and gold fails a check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martstar.operators import analytics as A
from martstar.operators import baskets
from martstar.operators import calendar as C
from martstar.operators import cleaning as CL
from martstar.operators import contracts as K
from martstar.operators import late_risk, parcels
from martstar.operators import profiling as P
from martstar.operators import reports as R
from martstar.operators import service
from martstar.operators import validation as V
from martstar.operators.keys import surrogate_keys as _surrogate_keys
from martstar.plans import refresh as RF
from martstar.plans.model import Warehouse
from martstar.session import new_run_folder
from martstar.sources.raw import read_raw, read_table
from martstar.sources.tables import RAW_TABLES


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def report_model(spark: SparkSession, folder: str) -> Warehouse:
    """The model for jobs that join on keys but don't return them."""
    return Warehouse.from_folder(spark, folder, dense_keys=False)


# ---- refresh pipelines ---------------------------------------------------------
def silver_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw tables, stage silver, and report the 28 constraint counts."""
    result = RF.silver_refresh(spark, read_raw(spark, folder), new_run_folder(spark, "silver"), discard_failed=True)
    return result.report


def quarantine_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver without the rows that break its rules; those rows' keys and reasons."""
    return RF.quarantine_refresh(spark, read_raw(spark, folder), new_run_folder(spark, "silver"))


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and publish the ten gold tables; rows per table."""
    silver = warehouse(spark, folder).silver
    return RF.gold_refresh(spark, silver, new_run_folder(spark, "gold")).counts


def validation_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Stage silver, write gold, run the 80 checks on the written gold, publish if clean."""
    raw = read_raw(spark, folder)
    root = new_run_folder(spark, "warehouse")
    silver = RF.silver_refresh(spark, raw, f"{root}/silver")
    store = RF.LayerStore(spark, f"{root}/gold")
    run = store.begin_run()
    gold = RF.build_gold(spark, silver.tables, store, run)
    expected, money, unknown = RF.source_baselines(spark, raw)
    gate = RF.validate_and_publish(spark, raw, silver.tables, gold, store, run, expected, money, unknown)
    return gate.summary


# ---- profiling -----------------------------------------------------------------
def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_profile(read_raw(spark, folder))


def null_explanation(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_explanation(read_table(spark, folder, "order_headers"))


def timeline_audit(spark: SparkSession, folder: str) -> DataFrame:
    return P.timeline_audit(read_table(spark, folder, "order_headers"))


def fact_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.fact_quality_profile(warehouse(spark, folder).fact_sales)


def join_preflight(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return P.join_preflight(
        w.silver["order_items"], w.order_lookup, w.silver["products"], w.silver["sellers"], w.bounds
    )


def calendar_profile(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return C.calendar_profile(w.bounds, w.dim_date)


# ---- cleaning ------------------------------------------------------------------
def _clean(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return CL.CLEANERS[table](read_table(spark, folder, table))

    job.__name__ = CL.CLEANERS[table].__name__
    job.__doc__ = f"Silver cleaning of the raw {table} table."
    return job


clean_customers = _clean("customers")
clean_geolocation = _clean("geolocation")
clean_order_items = _clean("order_items")
clean_order_payments = _clean("order_payments")
clean_order_reviews = _clean("order_reviews")
clean_orders = _clean("order_headers")
clean_products = _clean("products")
clean_sellers = _clean("sellers")


# ---- contracts -----------------------------------------------------------------
def enforce_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return K.enforce_not_null(warehouse(spark, folder).silver)


def enforce_length(spark: SparkSession, folder: str) -> DataFrame:
    return K.enforce_length(warehouse(spark, folder).silver)


def enforce_unique(spark: SparkSession, folder: str) -> DataFrame:
    return K.enforce_unique(warehouse(spark, folder).silver)


def enforce_domain(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return K.enforce_domain({**w.silver, "dim_order": w.dim_order})


def enforce_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return K.enforce_sequence(warehouse(spark, folder).silver["order_headers"])


def enforce_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    w = warehouse(spark, folder)
    return K.enforce_foreign_key(w.fact_orders, "fact_orders", "order_purchase_date_key", w.dim_date, "dim_date", "date_key")


# ---- model ---------------------------------------------------------------------
def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense keys for the distinct customer ids of the raw customers table."""
    return _surrogate_keys(read_table(spark, folder, "customers"), "customer_id", "customer_key")


def customer_classification(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).classification


def calendar_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).bounds


def _gold(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return warehouse(spark, folder).table(table)

    job.__name__ = table
    job.__doc__ = f"The gold {table} table derived from the raw extracts."
    return job


dim_customer = _gold("dim_customer")
dim_geolocation = _gold("dim_geolocation")
dim_product = _gold("dim_product")
dim_seller = _gold("dim_seller")
dim_date = _gold("dim_date")
dim_order = _gold("dim_order")
fact_orders = _gold("fact_orders")
fact_payments = _gold("fact_payments")
fact_sales = _gold("fact_sales")
fact_reviews = _gold("fact_reviews")


# ---- business questions and reports --------------------------------------------
def _on_model(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(report_model(spark, folder))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


monthly_revenue = _on_model(A.monthly_revenue)
category_profit = _on_model(A.category_profit)
top_products = _on_model(A.top_products)
monthly_aov = _on_model(A.monthly_aov)
discount_impact = _on_model(A.discount_impact)
repeat_purchase_share = _on_model(A.repeat_purchase_share)
segment_sales = _on_model(A.segment_sales)
seller_performance = _on_model(A.seller_performance)
delivery_vs_reviews = _on_model(A.delivery_vs_reviews)
monthly_review_score = _on_model(A.monthly_review_score)
delivered_customers = _on_model(A.delivered_customers)

kpi_summary = _on_model(R.kpi_summary)
category_margin_mix = _on_model(R.category_margin_mix)
customer_retention = _on_model(R.customer_retention)
seasonality = _on_model(R.seasonality)
delivery_by_month = _on_model(R.delivery_by_month)
on_time_rate = _on_model(R.on_time_rate)
cancellation_trend = _on_model(R.cancellation_trend)
discount_band_mix = _on_model(R.discount_band_mix)
payment_mix = _on_model(R.payment_mix)
age_segment_revenue = _on_model(R.age_segment_revenue)
state_revenue = _on_model(R.state_revenue)


def drill_across(spark: SparkSession, folder: str, date_role: str = "purchase", by: tuple[str, ...] = ("year_month", "order_status")) -> DataFrame:
    """Sales, payments, reviews and fulfilment by attributes of the order."""
    return R.drill_across(report_model(spark, folder), date_role, by)



seller_scorecard = _on_model(R.seller_scorecard)
person_purchase_history = _on_model(R.person_purchase_history)
category_review_delivery = _on_model(R.category_review_delivery)
cohort_retention = _on_model(R.cohort_retention)
state_delivery_performance = _on_model(R.state_delivery_performance)
shipping_distance = _on_model(parcels.shipping_distance)
product_affinity = _on_model(baskets.product_affinity)
late_delivery_risk = _on_model(late_risk.late_delivery_risk)
approx_delivered_customers = _on_model(R.approx_delivered_customers)
approx_delivery_days_quantiles = _on_model(R.approx_delivery_days_quantiles)


# ---- validation checks ----------------------------------------------------------
def _checks_input(spark: SparkSession, folder: str, columns: dict[str, set[str]]):
    """The model with its gold tables checkpointed: the checks read each
    gold table several times, so each is computed once and read back, with
    the ``columns`` that the check reads."""
    w = warehouse(spark, folder).materialized(columns)
    return w, w.silver, w.gold()


def check_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    w, silver, gold = _checks_input(spark, folder, V.GRAIN_COLUMNS)
    expected, _, _ = V.source_expectations(spark, w.raw)
    tables = {("bronze", t): w.raw[t] for t in RAW_TABLES}
    tables.update({("silver", t): silver[t] for t in RAW_TABLES})
    tables.update({("gold", t): df for t, df in gold.items()})
    return V.check_row_counts(spark, tables, expected)


def check_grain(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_grain(_checks_input(spark, folder, V.GRAIN_COLUMNS)[2])


def check_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_orphans(_checks_input(spark, folder, V.REFERENCE_COLUMNS)[2])


def check_set_equality(spark: SparkSession, folder: str) -> DataFrame:
    _, silver, gold = _checks_input(spark, folder, V.SET_COLUMNS)
    return V.check_set_equality(silver, gold)


def check_value_totals(spark: SparkSession, folder: str) -> DataFrame:
    w = report_model(spark, folder)
    _, money, _ = RF.source_baselines(spark, w.raw)
    return V.check_value_totals(spark, w.silver, w.gold(), money)


def rule_canceled_undelivered(spark: SparkSession, folder: str) -> DataFrame:
    return V.rule_canceled_undelivered(report_model(spark, folder).dim_order)


def rule_delivered_has_date(spark: SparkSession, folder: str) -> DataFrame:
    return V.rule_delivered_has_date(report_model(spark, folder).dim_order)


def rule_reviews_delivered(spark: SparkSession, folder: str) -> DataFrame:
    w = report_model(spark, folder)
    return V.rule_reviews_delivered(w.fact_reviews, w.dim_order)


def rule_payments_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    w = report_model(spark, folder)
    return V.rule_payments_reconcile(w.fact_sales, w.fact_payments)


def rule_purchase_date_agrees(spark: SparkSession, folder: str) -> DataFrame:
    w = report_model(spark, folder)
    return V.rule_purchase_date_agrees(w.fact_orders, w.dim_order)


def rule_unknown_band_count(spark: SparkSession, folder: str) -> DataFrame:
    w = report_model(spark, folder)
    _, _, unknown = RF.source_baselines(spark, w.raw)
    return V.rule_unknown_band_count(w.dim_order, unknown)


def check_calendar_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return V.check_calendar_coverage(_checks_input(spark, folder, V.CALENDAR_COLUMNS)[2])


def check_key_consistency(spark: SparkSession, folder: str) -> DataFrame:
    _, silver, gold = _checks_input(spark, folder, V.KEY_COLUMNS)
    return V.check_key_consistency(silver, gold)


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "SparkSession", "Warehouse"}]


# ---- service levels ----------------------------------------------------------
def review_response_time(spark: SparkSession, folder: str) -> DataFrame:
    """Hours from a review's creation to its answer, by month of creation."""
    return service.review_response_time(read_table(spark, folder, "order_reviews"))


def seller_delivery_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the share of lines handed to the carrier after their shipping limit date."""
    return service.seller_delivery_sla(read_table(spark, folder, "order_items"), read_table(spark, folder, "line_handovers"))
