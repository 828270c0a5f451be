"""Report measures written as plain SQL over the raw tables (DuckDB dialect).

Independent statements of what each job in :mod:`martstar.operators.reports`
returns, used by the tests as oracles. Approximate jobs have no statement
here; their tests bound the error against the exact answer instead.
"""

from martstar.plans.model_sql import with_model

_YM = "printf('%04d-%02d', {k} // 10000, ({k} // 100) % 100)"


def _ratio(num: str, den: str) -> str:
    return f"CASE WHEN CAST({den} AS DOUBLE) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


KPI_SUMMARY_SQL = with_model(f"""
, sales AS (
    SELECT CAST(count(DISTINCT l.order_key) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(l.price + l.freight_value) AS DECIMAL(21,2)) AS total_revenue,
           CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue,
           sum(l.price - p.cost) AS profit
    FROM delivered_lines l JOIN g_product p USING (product_key)
), persons AS (
    SELECT CAST(count(*) AS BIGINT) AS customers, count(*) FILTER (WHERE n >= 2) AS repeaters
    FROM (SELECT customer_unique_id, count(*) AS n FROM delivered_person_orders GROUP BY 1)
), lateness AS (
    SELECT count(*) FILTER (WHERE NOT is_late) AS on_time, count(is_late) AS known FROM g_order
)
SELECT orders, lines, total_revenue, net_revenue, {_ratio('profit', 'net_revenue')} AS margin,
       customers, {_ratio('repeaters', 'customers')} AS repeat_rate, {_ratio('on_time', 'known')} AS on_time_rate
FROM sales, persons, lateness
""")

CATEGORY_MARGIN_MIX_SQL = with_model(f"""
, cat AS (
    SELECT lower(p.product_category_name) AS product_category_name,
           CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue, sum(l.price - p.cost) AS gross_profit
    FROM delivered_lines l JOIN g_product p USING (product_key)
    GROUP BY 1
)
SELECT product_category_name, net_revenue,
       {_ratio('net_revenue', '(SELECT sum(net_revenue) FROM cat)')} AS revenue_share,
       {_ratio('gross_profit', 'net_revenue')} AS margin
FROM cat
""")

CUSTOMER_RETENTION_SQL = with_model(f"""
, per AS (SELECT customer_unique_id, count(*) AS n FROM delivered_person_orders GROUP BY 1)
SELECT CAST(count(*) AS BIGINT) AS delivered_persons,
       CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS one_time_persons,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_persons,
       {_ratio('sum(n)', 'count(*)')} AS avg_orders_per_person
FROM per
""")

SEASONALITY_SQL = with_model("""
, monthly AS (
    SELECT CAST(order_purchase_date_key // 10000 AS INTEGER) AS year,
           CAST((order_purchase_date_key // 100) % 100 AS INTEGER) AS month,
           CAST(sum(price + freight_value) AS DECIMAL(21,2)) AS revenue,
           CAST(count(DISTINCT order_key) AS BIGINT) AS orders
    FROM delivered_lines GROUP BY 1, 2
)
SELECT year, month, revenue, orders, CAST(orders AS DOUBLE) / avg(orders) OVER (PARTITION BY year) AS peak_ratio
FROM monthly ORDER BY year, month
""")

DELIVERY_BY_MONTH_SQL = with_model("""
SELECT CAST((order_purchase_date_key // 100) % 100 AS INTEGER) AS month,
       avg(delivery_days) AS avg_delivery_days
FROM g_fact_orders WHERE delivery_days IS NOT NULL
GROUP BY 1 ORDER BY 1
""")

ON_TIME_RATE_SQL = with_model(f"""
SELECT CAST(count(is_late) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE is_late) AS BIGINT) AS late,
       {_ratio('count(is_late) - count(*) FILTER (WHERE is_late)', 'count(is_late)')} AS on_time_rate
FROM g_order
""")

CANCELLATION_TREND_SQL = with_model(f"""
, yearly AS (
    SELECT CAST(s.order_purchase_date_key // 10000 AS INTEGER) AS year,
           CAST(sum(s.price + s.freight_value) AS DECIMAL(21,2)) AS total_value,
           CAST(coalesce(sum(s.price + s.freight_value) FILTER (WHERE lower(o.order_status) = 'canceled'), 0)
                AS DECIMAL(21,2)) AS canceled_value
    FROM g_fact_sales s JOIN g_order o USING (order_key)
    GROUP BY 1
), shared AS (
    SELECT *, {_ratio('canceled_value', 'total_value')} AS share FROM yearly
)
SELECT year, total_value, canceled_value, share, share - lag(share) OVER (ORDER BY year) AS share_change
FROM shared ORDER BY year
""")

DISCOUNT_BAND_MIX_SQL = with_model(f"""
, banded AS (
    SELECT CASE WHEN discount_rate <= 0 THEN 'none' WHEN discount_rate <= 0.10 THEN 'to_10'
                WHEN discount_rate <= 0.20 THEN 'to_20' WHEN discount_rate <= 0.30 THEN 'to_30'
                ELSE 'over_30' END AS band,
           CAST(count(*) AS BIGINT) AS units, CAST(sum(price) AS DECIMAL(20,2)) AS net_revenue
    FROM delivered_lines GROUP BY 1
)
SELECT band, units, net_revenue,
       {_ratio('units', '(SELECT sum(units) FROM banded)')} AS unit_share,
       {_ratio('net_revenue', '(SELECT sum(net_revenue) FROM banded)')} AS revenue_share
FROM banded
""")

PAYMENT_MIX_SQL = with_model(f"""
, typed AS (
    SELECT lower(payment_type) AS payment_type, CAST(sum(payment_value) AS DECIMAL(20,2)) AS value,
           avg(payment_installments) AS avg_installments
    FROM g_fact_payments GROUP BY 1
)
SELECT payment_type, value, {_ratio('value', '(SELECT sum(value) FROM typed)')} AS share, avg_installments
FROM typed
""")

AGE_SEGMENT_REVENUE_SQL = with_model(f"""
, cells AS (
    SELECT CASE WHEN c.customer_age IS NULL THEN 'unknown' WHEN c.customer_age < 25 THEN 'under_25'
                WHEN c.customer_age < 45 THEN '25_44' WHEN c.customer_age < 65 THEN '45_64'
                ELSE '65_plus' END AS age_group,
           lower(c.customer_segment) AS customer_segment,
           CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue
    FROM delivered_lines l JOIN g_customer c USING (customer_key)
    GROUP BY 1, 2
)
SELECT age_group, customer_segment, net_revenue,
       {_ratio('net_revenue', '(SELECT sum(net_revenue) FROM cells)')} AS share
FROM cells
""")

_CUSTOMER_STATES = """
, customer_states AS (
    SELECT c.customer_key, c.customer_unique_id, lower(g.geolocation_state) AS state
    FROM g_customer c LEFT JOIN g_geolocation g ON g.zip_code_prefix = c.customer_zip_code_prefix
)
"""

STATE_REVENUE_SQL = with_model(_CUSTOMER_STATES + """
SELECT cs.state, CAST(sum(l.price) AS DECIMAL(20,2)) AS net_revenue,
       CAST(count(DISTINCT cs.customer_unique_id) AS BIGINT) AS customers
FROM delivered_lines l JOIN customer_states cs USING (customer_key)
GROUP BY 1 ORDER BY net_revenue DESC NULLS LAST
""")

DRILL_ACROSS_SQL = with_model(f"""
, s AS (SELECT order_key, sum(price + freight_value) AS v FROM g_fact_sales GROUP BY 1),
  p AS (SELECT order_key, sum(payment_value) AS v FROM g_fact_payments GROUP BY 1),
  r AS (SELECT order_key, count(*) AS n, sum(review_score) AS score_sum, count(review_score) AS scored
        FROM g_fact_reviews GROUP BY 1)
SELECT CASE WHEN o.order_purchase_date_key IS NOT NULL THEN {_YM.format(k='o.order_purchase_date_key')} END
           AS year_month,
       lower(o.order_status) AS order_status,
       CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(s.v) AS DECIMAL(21,2)) AS sales_value,
       CAST(sum(p.v) AS DECIMAL(20,2)) AS paid_value,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS review_count,
       CAST(sum(r.score_sum) AS DOUBLE) / sum(r.scored) AS avg_review_score,
       CAST(count(*) FILTER (WHERE o.is_late) AS BIGINT) AS late_orders
FROM g_order o LEFT JOIN s USING (order_key) LEFT JOIN p USING (order_key) LEFT JOIN r USING (order_key)
GROUP BY 1, 2
""")

SELLER_SCORECARD_SQL = with_model("""
, so AS (SELECT seller_key, order_key, sum(price) AS net FROM delivered_lines GROUP BY 1, 2),
  r AS (SELECT order_key, count(*) AS n, sum(review_score) AS score_sum, count(review_score) AS scored
        FROM g_fact_reviews GROUP BY 1)
SELECT se.seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(so.net) AS DECIMAL(20,2)) AS net_revenue,
       CAST(count(*) FILTER (WHERE o.is_late) AS BIGINT) AS late_orders,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS review_count,
       CAST(sum(r.score_sum) AS DOUBLE) / sum(r.scored) AS avg_review_score
FROM so JOIN g_order o USING (order_key) LEFT JOIN r USING (order_key) JOIN g_seller se USING (seller_key)
GROUP BY 1
""")

PERSON_PURCHASE_HISTORY_SQL = with_model("""
, v AS (SELECT order_key, sum(price + freight_value) AS value FROM delivered_lines GROUP BY 1)
SELECT d.customer_unique_id, CAST(count(*) AS BIGINT) AS delivered_orders,
       min(d.order_purchase_timestamp) AS first_purchase, max(d.order_purchase_timestamp) AS last_purchase,
       CAST(sum(v.value) AS DECIMAL(21,2)) AS revenue, max(c.customer_type) AS customer_type
FROM delivered_person_orders d
LEFT JOIN v USING (order_key)
JOIN g_customer c ON c.customer_key = d.customer_key
GROUP BY 1
""")

COHORT_RETENTION_SQL = with_model(f"""
, per AS (
    SELECT customer_unique_id, min({_YM.format(k='order_purchase_date_key')}) AS cohort_month,
           max({_YM.format(k='order_purchase_date_key')}) AS last_month
    FROM delivered_person_orders GROUP BY 1
)
SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_size,
       CAST(count(*) FILTER (WHERE last_month > cohort_month) AS BIGINT) AS retained,
       {_ratio('count(*) FILTER (WHERE last_month > cohort_month)', 'count(*)')} AS retention_rate
FROM per GROUP BY 1 ORDER BY 1
""")

STATE_DELIVERY_PERFORMANCE_SQL = with_model(_CUSTOMER_STATES + f"""
SELECT cs.state, CAST(count(*) AS BIGINT) AS delivered_orders, avg(d.delivery_days) AS avg_delivery_days,
       {_ratio('count(*) FILTER (WHERE o.is_late)', 'count(o.is_late)')} AS late_share
FROM delivered_person_orders d
JOIN g_order o USING (order_key)
JOIN customer_states cs ON cs.customer_key = d.customer_key
GROUP BY 1
""")

CATEGORY_REVIEW_DELIVERY_SQL = with_model(f"""
, co AS (
    SELECT DISTINCT lower(p.product_category_name) AS product_category_name, l.order_key
    FROM delivered_lines l JOIN g_product p USING (product_key)
), r AS (
    SELECT order_key, count(*) AS n, sum(review_score) AS score_sum, count(review_score) AS scored
    FROM g_fact_reviews GROUP BY 1
)
SELECT co.product_category_name, CAST(count(*) AS BIGINT) AS orders,
       {_ratio('count(*) FILTER (WHERE o.is_late)', 'count(o.is_late)')} AS late_share,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS review_count,
       CAST(sum(r.score_sum) AS DOUBLE) / sum(r.scored) AS avg_review_score
FROM co JOIN g_order o USING (order_key) LEFT JOIN r USING (order_key)
GROUP BY 1
""")
