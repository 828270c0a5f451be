"""Business queries against their SQL statements, on a normal and an odd table set."""

import pytest

from martstar.operators import analytics, analytics_sql
from martstar.plans.model import Warehouse
from table_oracle import assert_same_rows, oracle

CASES = [
    ("monthly_revenue", analytics.monthly_revenue, analytics_sql.MONTHLY_REVENUE_SQL, True),
    ("category_profit", analytics.category_profit, analytics_sql.CATEGORY_PROFIT_SQL, False),
    ("top_products", analytics.top_products, analytics_sql.TOP_PRODUCTS_SQL, True),
    ("monthly_aov", analytics.monthly_aov, analytics_sql.MONTHLY_AOV_SQL, True),
    ("discount_impact", analytics.discount_impact, analytics_sql.DISCOUNT_IMPACT_SQL, True),
    ("repeat_purchase_share", analytics.repeat_purchase_share, analytics_sql.REPEAT_PURCHASE_SHARE_SQL, False),
    ("segment_sales", analytics.segment_sales, analytics_sql.SEGMENT_SALES_SQL, False),
    ("seller_performance", analytics.seller_performance, analytics_sql.SELLER_PERFORMANCE_SQL, False),
    ("delivery_vs_reviews", analytics.delivery_vs_reviews, analytics_sql.DELIVERY_VS_REVIEWS_SQL, True),
    ("monthly_review_score", analytics.monthly_review_score, analytics_sql.MONTHLY_REVIEW_SCORE_SQL, True),
    ("delivered_customers", analytics.delivered_customers, analytics_sql.DELIVERED_CUSTOMERS_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_model(request, spark):
    from table_oracle import table_set

    folder = table_set(request.param)
    return folder, Warehouse.from_folder(spark, folder, dense_keys=False)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(folder_and_model, name, job, sql, ordered):
    folder, w = folder_and_model
    cols, rows = oracle(folder, sql)
    assert_same_rows(job(w), cols, rows, ordered=ordered)
