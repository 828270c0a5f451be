"""The warehouse model written as plain SQL over the raw tables.

An independent statement of the silver and gold rules, used by the tests as
an oracle for the DataFrame jobs (DuckDB dialect; the raw tables are views
under their own names). Surrogate keys follow the same documented rule as
:mod:`martstar.operators.keys`: position in the order (first 16 bits of the
key's MD5, key), NULL keys first.

``WAREHOUSE_CTES`` is a ``WITH`` prefix; a query appends its own SELECT.
"""

WAREHOUSE_CTES = r"""
WITH
s_orders AS (
    SELECT order_id, customer_id, trim(order_status, ' ') AS order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date
    FROM order_headers
),
s_customers AS (
    SELECT customer_id, customer_unique_id, trim(customer_name, ' ') AS customer_name,
           CASE lower(trim(customer_gender, ' ')) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'n/a' END
               AS customer_gender,
           customer_age, trim(customer_zip_code_prefix, ' ') AS customer_zip_code_prefix,
           trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state,
           trim(customer_segment, ' ') AS customer_segment
    FROM customers
),
s_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, discount_rate
    FROM order_items
),
s_payments AS (
    SELECT order_id, payment_sequential, trim(payment_type, ' ') AS payment_type, payment_installments, payment_value
    FROM order_payments
),
s_reviews AS (
    SELECT review_id, order_id, review_score, trim(review_comment_title, ' ') AS review_comment_title,
           trim(review_comment_message, ' ') AS review_comment_message, review_creation_date, review_answer_timestamp
    FROM order_reviews
),
s_products AS (
    SELECT product_id, trim(product_category_name, ' ') AS product_category_name, trim(product_name, ' ') AS product_name,
           trim(product_brand, ' ') AS product_brand, product_weight_g, product_length_cm, product_height_cm,
           product_width_cm, cost, price
    FROM products
),
s_sellers AS (
    SELECT seller_id, trim(seller_company_name, ' ') AS seller_company_name,
           trim(seller_contact_name, ' ') AS seller_contact_name,
           CASE lower(trim(seller_contact_gender, ' ')) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'n/a' END
               AS seller_contact_gender,
           seller_contact_age, trim(seller_zip_code_prefix, ' ') AS seller_zip_code_prefix,
           trim(seller_city, ' ') AS seller_city, trim(seller_state, ' ') AS seller_state
    FROM sellers
),
s_geolocation AS (
    SELECT rtrim(zip_code_prefix, ' ') AS zip_code_prefix,
           avg(geolocation_lat) AS geolocation_lat,
           avg(geolocation_lng) AS geolocation_lng,
           max(CASE WHEN geolocation_city IS NOT NULL
                    THEN [lower(trim(geolocation_city, ' ')), trim(geolocation_city, ' ')] END)[2] AS geolocation_city,
           max(CASE WHEN geolocation_state IS NOT NULL
                    THEN [lower(trim(geolocation_state, ' ')), trim(geolocation_state, ' ')] END)[2] AS geolocation_state
    FROM geolocation
    GROUP BY 1
),
bounds AS (
    SELECT
        (SELECT min(CAST(order_purchase_timestamp AS DATE)) FROM s_orders) AS start_date,
        CAST(greatest(
            (SELECT greatest(max(CAST(order_purchase_timestamp AS DATE)), max(CAST(order_approved_at AS DATE)),
                             max(CAST(order_delivered_carrier_date AS DATE)),
                             max(CAST(order_delivered_customer_date AS DATE)),
                             max(CAST(order_estimated_delivery_date AS DATE))) FROM s_orders),
            (SELECT max(CAST(shipping_limit_date AS DATE)) FROM s_items),
            (SELECT max(CAST(review_answer_timestamp AS DATE)) FROM s_reviews)
        ) + INTERVAL 12 MONTH AS DATE) AS end_date
),
classification AS (
    SELECT p.customer_unique_id,
           CAST(coalesce(c.n, 0) AS BIGINT) AS delivered_orders,
           CASE WHEN coalesce(c.n, 0) = 1 THEN 'One-time' WHEN coalesce(c.n, 0) >= 2 THEN 'Repeat' ELSE 'Unknown' END
               AS customer_type
    FROM (SELECT DISTINCT customer_unique_id FROM s_customers) p
    LEFT JOIN (
        SELECT l.customer_unique_id, count(DISTINCT o.order_id) AS n
        FROM (SELECT DISTINCT customer_id, customer_unique_id FROM s_customers) l
        JOIN s_orders o ON o.customer_id = l.customer_id
        WHERE lower(o.order_status) = 'delivered'
        GROUP BY 1
    ) c ON c.customer_unique_id = p.customer_unique_id
),
g_customer AS (
    SELECT row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(r.customer_id), 1, 4))::INTEGER, -1),
                                       r.customer_id NULLS FIRST) AS customer_key,
           r.*, k.customer_type
    FROM (SELECT DISTINCT customer_id, customer_unique_id, customer_name, customer_gender, customer_age,
                          customer_zip_code_prefix, customer_segment FROM s_customers) r
    LEFT JOIN classification k ON k.customer_unique_id = r.customer_unique_id
),
g_geolocation AS (
    SELECT row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(zip_code_prefix), 1, 4))::INTEGER, -1),
                                       zip_code_prefix NULLS FIRST) AS zip_code_key,
           zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
    FROM s_geolocation
),
g_product AS (
    SELECT row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(product_id), 1, 4))::INTEGER, -1),
                                       product_id NULLS FIRST) AS product_key, *
    FROM (SELECT DISTINCT * FROM s_products) p
),
g_seller AS (
    SELECT row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(seller_id), 1, 4))::INTEGER, -1),
                                       seller_id NULLS FIRST) AS seller_key, *
    FROM (SELECT DISTINCT seller_id, seller_company_name, seller_contact_name, seller_contact_gender,
                          seller_contact_age, seller_zip_code_prefix FROM s_sellers) s
),
g_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
           d AS full_date,
           CAST(day(d) AS INTEGER) AS day,
           strftime(d, '%A') AS day_name,
           CAST(isodow(d) AS INTEGER) AS day_of_week,
           CAST(dayofyear(d) AS INTEGER) AS day_of_year,
           CAST(week(d) AS INTEGER) AS week_of_year,
           CAST(isoyear(d) AS INTEGER) AS iso_year,
           CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS week_start_date,
           CAST(d + CAST(7 - isodow(d) AS INTEGER) AS DATE) AS week_end_date,
           CAST(month(d) AS INTEGER) AS month,
           strftime(d, '%B') AS month_name,
           strftime(d, '%b') AS month_short_name,
           CAST(quarter(d) AS INTEGER) AS quarter,
           'Q' || CAST(quarter(d) AS VARCHAR) AS quarter_name,
           CAST(year(d) AS INTEGER) AS year,
           strftime(d, '%Y-%m') AS year_month,
           isodow(d) >= 6 AS is_weekend,
           day(d) = 1 AS is_month_start,
           d = last_day(d) AS is_month_end
    FROM (SELECT CAST(unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS d FROM bounds)
),
m_orders AS (
    SELECT o.*,
           CAST(o.order_purchase_timestamp AS DATE) AS p_d,
           CAST(o.order_approved_at AS DATE) AS a_d,
           CAST(o.order_delivered_carrier_date AS DATE) AS c_d,
           CAST(o.order_delivered_customer_date AS DATE) AS d_d,
           CAST(o.order_estimated_delivery_date AS DATE) AS e_d,
           b.start_date, b.end_date
    FROM (SELECT DISTINCT * FROM s_orders) o CROSS JOIN bounds b
    WHERE CAST(o.order_purchase_timestamp AS DATE) BETWEEN b.start_date AND b.end_date
      AND CAST(o.order_approved_at AS DATE) BETWEEN b.start_date AND b.end_date
      AND CAST(o.order_estimated_delivery_date AS DATE) BETWEEN b.start_date AND b.end_date
),
m_orders_keyed AS (
    SELECT row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(order_id), 1, 4))::INTEGER, -1),
                                       order_id NULLS FIRST) AS order_key,
           m.*,
           CAST(year(p_d) * 10000 + month(p_d) * 100 + day(p_d) AS INTEGER) AS order_purchase_date_key,
           CAST(year(a_d) * 10000 + month(a_d) * 100 + day(a_d) AS INTEGER) AS order_approved_date_key,
           CASE WHEN c_d BETWEEN start_date AND end_date
                THEN CAST(year(c_d) * 10000 + month(c_d) * 100 + day(c_d) AS INTEGER) END
               AS order_delivered_carrier_date_key,
           CASE WHEN d_d BETWEEN start_date AND end_date
                THEN CAST(year(d_d) * 10000 + month(d_d) * 100 + day(d_d) AS INTEGER) END
               AS order_delivered_customer_date_key,
           CAST(year(e_d) * 10000 + month(e_d) * 100 + day(e_d) AS INTEGER) AS order_estimated_delivery_date_key,
           CASE WHEN d_d IS NULL THEN 'Unknown'
                WHEN date_diff('day', p_d, d_d) <= 3 THEN 'Fast'
                WHEN date_diff('day', p_d, d_d) <= 7 THEN 'Normal'
                WHEN date_diff('day', p_d, d_d) <= 14 THEN 'Slow'
                ELSE 'Very Slow' END AS delivery_days_band,
           CASE WHEN d_d IS NULL THEN NULL ELSE d_d > e_d END AS is_late
    FROM m_orders m
),
g_order AS (
    SELECT order_key, order_id, order_status, order_purchase_date_key, order_approved_date_key,
           order_delivered_carrier_date_key, order_delivered_customer_date_key, order_estimated_delivery_date_key,
           delivery_days_band, is_late
    FROM m_orders_keyed
),
g_fact_orders AS (
    SELECT m.order_key, m.order_id, c.customer_key, m.order_purchase_date_key,
           CAST(date_diff('day', m.p_d, m.d_d) AS INTEGER) AS delivery_days,
           CAST(date_diff('day', m.p_d, m.a_d) AS INTEGER) AS days_to_approve,
           CAST(date_diff('day', m.p_d, m.a_d) * 24 + hour(m.order_approved_at) - hour(m.order_purchase_timestamp)
                AS INTEGER) AS hours_to_approve,
           CAST(date_diff('day', m.p_d, m.c_d) AS INTEGER) AS days_to_carrier,
           m.customer_id, m.order_status, m.order_purchase_timestamp
    FROM m_orders_keyed m JOIN g_customer c ON c.customer_id = m.customer_id
),
g_fact_payments AS (
    SELECT f.order_key, p.order_id, p.payment_sequential, f.customer_key, p.payment_type, p.payment_installments,
           p.payment_value, f.order_purchase_date_key
    FROM (SELECT DISTINCT * FROM s_payments) p JOIN g_fact_orders f ON f.order_id = p.order_id
),
g_fact_sales AS (
    SELECT f.order_key, i.order_id, i.order_item_id, f.customer_key, pr.product_key, se.seller_key,
           CAST(year(CAST(i.shipping_limit_date AS DATE)) * 10000 + month(CAST(i.shipping_limit_date AS DATE)) * 100
                + day(CAST(i.shipping_limit_date AS DATE)) AS INTEGER) AS shipping_limit_date_key,
           f.order_purchase_date_key, i.price, i.freight_value, i.discount_rate
    FROM (SELECT DISTINCT * FROM s_items) i
    JOIN g_fact_orders f ON f.order_id = i.order_id
    JOIN g_product pr ON pr.product_id = i.product_id
    JOIN g_seller se ON se.seller_id = i.seller_id
    CROSS JOIN bounds b
    WHERE CAST(i.shipping_limit_date AS DATE) BETWEEN b.start_date AND b.end_date
),
g_fact_reviews AS (
    SELECT r.review_id, f.order_key, f.customer_key, r.review_score,
           CAST(year(CAST(r.review_creation_date AS DATE)) * 10000 + month(CAST(r.review_creation_date AS DATE)) * 100
                + day(CAST(r.review_creation_date AS DATE)) AS INTEGER) AS review_creation_date_key
    FROM (SELECT DISTINCT review_id, order_id, review_score, review_creation_date FROM s_reviews) r
    JOIN g_fact_orders f ON f.order_id = r.order_id
    CROSS JOIN bounds b
    WHERE CAST(r.review_creation_date AS DATE) BETWEEN b.start_date AND b.end_date
),
delivered_keys AS (
    SELECT order_key FROM g_order WHERE lower(order_status) = 'delivered'
),
delivered_lines AS (
    SELECT s.* FROM g_fact_sales s WHERE s.order_key IN (SELECT order_key FROM delivered_keys)
),
delivered_person_orders AS (
    SELECT f.*, c.customer_unique_id
    FROM g_fact_orders f JOIN g_customer c ON c.customer_key = f.customer_key
    WHERE f.order_key IN (SELECT order_key FROM delivered_keys)
)
"""


def with_model(select_sql: str) -> str:
    """A full statement: the model CTEs followed by ``select_sql``."""
    return WAREHOUSE_CTES + select_sql
