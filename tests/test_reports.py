"""Report measures against their SQL statements; approximate jobs against exact answers."""

import pytest
from pyspark.sql import functions as F

from martstar.operators import analytics, reports, reports_sql
from martstar.plans.model import Warehouse
from minidata import D, base_rows, frames, payment, review
from table_oracle import assert_same_rows, oracle, table_set

CASES = [
    ("kpi_summary", reports.kpi_summary, reports_sql.KPI_SUMMARY_SQL, False),
    ("category_margin_mix", reports.category_margin_mix, reports_sql.CATEGORY_MARGIN_MIX_SQL, False),
    ("customer_retention", reports.customer_retention, reports_sql.CUSTOMER_RETENTION_SQL, False),
    ("seasonality", reports.seasonality, reports_sql.SEASONALITY_SQL, True),
    ("delivery_by_month", reports.delivery_by_month, reports_sql.DELIVERY_BY_MONTH_SQL, True),
    ("on_time_rate", reports.on_time_rate, reports_sql.ON_TIME_RATE_SQL, False),
    ("cancellation_trend", reports.cancellation_trend, reports_sql.CANCELLATION_TREND_SQL, True),
    ("discount_band_mix", reports.discount_band_mix, reports_sql.DISCOUNT_BAND_MIX_SQL, False),
    ("payment_mix", reports.payment_mix, reports_sql.PAYMENT_MIX_SQL, False),
    ("age_segment_revenue", reports.age_segment_revenue, reports_sql.AGE_SEGMENT_REVENUE_SQL, False),
    ("state_revenue", reports.state_revenue, reports_sql.STATE_REVENUE_SQL, False),
    ("drill_across", reports.drill_across, reports_sql.DRILL_ACROSS_SQL, False),
    ("seller_scorecard", reports.seller_scorecard, reports_sql.SELLER_SCORECARD_SQL, False),
    ("person_purchase_history", reports.person_purchase_history, reports_sql.PERSON_PURCHASE_HISTORY_SQL, False),
    ("category_review_delivery", reports.category_review_delivery, reports_sql.CATEGORY_REVIEW_DELIVERY_SQL, False),
    ("cohort_retention", reports.cohort_retention, reports_sql.COHORT_RETENTION_SQL, True),
    ("state_delivery_performance", reports.state_delivery_performance, reports_sql.STATE_DELIVERY_PERFORMANCE_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_model(request, spark):
    folder = table_set(request.param)
    return folder, Warehouse.from_folder(spark, folder, dense_keys=False)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(folder_and_model, name, job, sql, ordered):
    folder, w = folder_and_model
    cols, rows = oracle(folder, sql)
    assert_same_rows(job(w), cols, rows, ordered=ordered)


def test_approx_delivered_customers_within_five_percent(folder_and_model):
    _, w = folder_and_model
    exact = analytics.delivered_customers(w).first()["total_customers"]
    est = reports.approx_delivered_customers(w).first()["estimated_customers"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_quantiles_within_rank_bound(folder_and_model):
    _, w = folder_and_model
    got = {r["year_month"]: r for r in reports.approx_delivery_days_quantiles(w).collect()}
    from martstar.functions import date_key_year_month

    rows = (
        w.fact_orders.filter(F.col("delivery_days").isNotNull())
        .select(date_key_year_month("order_purchase_date_key").alias("ym"), "delivery_days")
        .collect()
    )
    by_month: dict[str, list[int]] = {}
    for r in rows:
        by_month.setdefault(r["ym"], []).append(r["delivery_days"])
    assert set(got) == set(by_month)
    for ym, values in by_month.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50_delivery_days"), (0.9, "p90_delivery_days")):
            v = got[ym][col]
            assert v in values
            exact_rank = next(i for i in range(1, n + 1) if i >= q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # some occurrence of v must lie within 0.01 * n of the exact rank
            assert lo - 0.01 * n <= exact_rank <= hi + 0.01 * n


def test_drill_across_by_hand(spark):
    """Two lines, two payments and two reviews of one order count once each, whatever the attributes."""
    rows = base_rows()
    rows["order_payments"] = [payment("o1", 1, "30.00"), payment("o1", 2, "5.00")]
    rows["order_reviews"] = [review("r1", "o1", 5), review("r2", "o1", 2)]
    w = Warehouse(frames(spark, rows))
    measures = (1, D("35.00"), D("35.00"), 2, 3.5, 0)
    assert [tuple(r) for r in reports.drill_across(w).collect()] == [("2020-03", "delivered", *measures)]
    assert [tuple(r)[1:] for r in reports.drill_across(w, by=("delivery_days_band",)).collect()] == [measures]
    assert [tuple(r) for r in reports.drill_across(w, by=("is_late",)).collect()] == [(False, *measures)]
