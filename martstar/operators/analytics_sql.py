"""Business questions written as plain SQL over the raw tables (DuckDB dialect).

Independent statements of what each query in :mod:`martstar.operators.analytics`
returns, used by the tests as oracles. Each constant is a full statement built
on the model CTEs of :mod:`martstar.plans.model_sql`.
"""

from martstar.plans.model_sql import with_model

_YM = "printf('%04d-%02d', {k} // 10000, ({k} // 100) % 100)"

MONTHLY_REVENUE_SQL = with_model(f"""
SELECT {_YM.format(k='order_purchase_date_key')} AS year_month,
       CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS total_revenue
FROM delivered_lines
GROUP BY 1
ORDER BY 1
""")

CATEGORY_PROFIT_SQL = with_model("""
SELECT lower(p.product_category_name) AS product_category_name,
       CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue,
       CAST(sum(l.price - p.cost) AS DECIMAL(21,2)) AS gross_profit
FROM delivered_lines l JOIN g_product p USING (product_key)
GROUP BY 1
ORDER BY gross_profit DESC NULLS LAST
""")

TOP_PRODUCTS_SQL = with_model("""
SELECT p.product_id, p.product_name, CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue
FROM delivered_lines l JOIN g_product p USING (product_key)
GROUP BY 1, 2
ORDER BY net_revenue DESC NULLS LAST, product_id
LIMIT 10
""")

MONTHLY_AOV_SQL = with_model(f"""
SELECT {_YM.format(k='order_purchase_date_key')} AS year_month,
       CAST(sum(price + freight_value) AS DOUBLE) / count(DISTINCT order_key) AS aov
FROM delivered_lines
GROUP BY 1
ORDER BY 1
""")

DISCOUNT_IMPACT_SQL = with_model("""
SELECT discount_rate, CAST(count(*) AS BIGINT) AS units_sold, CAST(sum(price) AS DECIMAL(20,2)) AS net_revenue
FROM delivered_lines
GROUP BY 1
ORDER BY 1 NULLS FIRST
""")

REPEAT_PURCHASE_SHARE_SQL = with_model("""
, per_person AS (
    SELECT customer_unique_id, count(*) AS n FROM delivered_person_orders GROUP BY 1
), per_type AS (
    SELECT CASE WHEN n = 1 THEN 'One-time' ELSE 'Repeat' END AS customer_type, count(*) AS total_customers
    FROM per_person GROUP BY 1
)
SELECT customer_type, CAST(total_customers AS BIGINT) AS total_customers,
       CAST(round(CAST(CAST(total_customers AS DOUBLE) * 100.0
                       / CAST(sum(total_customers) OVER () AS DOUBLE) AS DECIMAL(38,10)), 2) AS DOUBLE)
           AS percentage
FROM per_type
""")

SEGMENT_SALES_SQL = with_model("""
SELECT lower(c.customer_segment) AS customer_segment,
       CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue,
       CAST(count(*) AS BIGINT) AS units_sold,
       CAST(sum(l.price + l.freight_value) AS DOUBLE) / count(DISTINCT l.order_key) AS aov
FROM delivered_lines l JOIN g_customer c USING (customer_key)
GROUP BY 1
ORDER BY net_revenue DESC NULLS LAST
""")

SELLER_PERFORMANCE_SQL = with_model("""
SELECT s.seller_id, s.seller_company_name,
       CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue,
       CAST(sum(l.price - p.cost) AS DECIMAL(21,2)) AS gross_profit
FROM delivered_lines l
JOIN g_product p USING (product_key)
JOIN g_seller s USING (seller_key)
GROUP BY 1, 2
ORDER BY net_revenue DESC NULLS LAST, gross_profit DESC NULLS LAST
""")

DELIVERY_VS_REVIEWS_SQL = with_model("""
SELECT o.delivery_days_band, CAST(count(*) AS BIGINT) AS review_count,
       CAST(round(CAST(avg(r.review_score) AS DECIMAL(38,10)), 2) AS DOUBLE) AS average_review_score
FROM g_fact_reviews r JOIN g_order o USING (order_key)
GROUP BY 1
ORDER BY 1
""")

MONTHLY_REVIEW_SCORE_SQL = with_model(f"""
SELECT {_YM.format(k='review_creation_date_key')} AS year_month,
       CAST(round(CAST(avg(review_score) AS DECIMAL(38,10)), 2) AS DOUBLE) AS average_review_score
FROM g_fact_reviews
GROUP BY 1
ORDER BY 1
""")

DELIVERED_CUSTOMERS_SQL = with_model("""
SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS total_customers FROM delivered_person_orders
""")
