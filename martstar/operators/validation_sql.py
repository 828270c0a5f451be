"""The validation checks written as plain SQL over the raw tables (DuckDB dialect).

Independent statements of what the checks in
:mod:`martstar.operators.validation` return when the expected figures are
the control figures implied by the extracts themselves, used by the tests
as oracles.
"""

from martstar.plans.model_sql import with_model
from martstar.operators.validation import DATE_KEY_COLUMNS, RELATIONSHIPS, SET_PAIRS

_GOLD_VIEWS = {
    "dim_customer": "g_customer",
    "dim_geolocation": "g_geolocation",
    "dim_product": "g_product",
    "dim_seller": "g_seller",
    "dim_date": "g_date",
    "dim_order": "g_order",
    "fact_orders": "g_fact_orders",
    "fact_payments": "g_fact_payments",
    "fact_sales": "g_fact_sales",
    "fact_reviews": "g_fact_reviews",
}
_GOLD_KEYS = {
    "dim_customer": "customer_id",
    "dim_geolocation": "zip_code_prefix",
    "dim_product": "product_id",
    "dim_seller": "seller_id",
    "dim_date": "date_key",
    "dim_order": "order_id",
    "fact_orders": "order_id",
    "fact_sales": "order_id, order_item_id",
    "fact_payments": "order_id, payment_sequential",
    "fact_reviews": "review_id",
}
_SILVER_VIEWS = {
    "order_headers": "s_orders",
    "customers": "s_customers",
    "order_items": "s_items",
    "order_payments": "s_payments",
    "order_reviews": "s_reviews",
    "products": "s_products",
    "sellers": "s_sellers",
    "geolocation": "s_geolocation",
}
_RAW = ("order_headers", "customers", "order_items", "order_payments", "order_reviews", "products", "sellers",
        "geolocation")
_GOLD_EXPECTED = {
    "dim_customer": "SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers)",
    "dim_geolocation": "SELECT count(*) FROM (SELECT DISTINCT rtrim(zip_code_prefix, ' ') FROM geolocation)",
    "dim_product": "SELECT count(*) FROM (SELECT DISTINCT product_id FROM products)",
    "dim_seller": "SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers)",
    "dim_date": "SELECT count(*) FROM g_date",
    "dim_order": "SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers)",
    "fact_orders": "SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers)",
    "fact_payments": "SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM order_payments)",
    "fact_sales": "SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items)",
    "fact_reviews": "SELECT count(*) FROM (SELECT DISTINCT review_id FROM order_reviews)",
}


def _row_count_rows() -> list[str]:
    rows = []
    for t in _RAW:
        exp_silver = (
            "SELECT count(*) FROM (SELECT DISTINCT rtrim(zip_code_prefix, ' ') FROM geolocation)"
            if t == "geolocation"
            else f"SELECT count(*) FROM {t}"
        )
        rows.append(("bronze", t, f"SELECT count(*) FROM {t}", f"SELECT count(*) FROM {t}"))
        rows.append(("silver", t, f"SELECT count(*) FROM {_SILVER_VIEWS[t]}", exp_silver))
    for g, view in _GOLD_VIEWS.items():
        rows.append(("gold", g, f"SELECT count(*) FROM {view}", _GOLD_EXPECTED[g]))
    return [
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, CAST(({actual}) AS BIGINT) AS actual_rows,"
        f" CAST(({expected}) AS BIGINT) AS expected_rows,"
        f" CASE WHEN ({actual}) = ({expected}) THEN 'PASS' ELSE 'FAIL' END AS status"
        for layer, name, actual, expected in rows
    ]


CHECK_ROW_COUNTS_SQL = with_model("\nUNION ALL\n".join(_row_count_rows()))

CHECK_GRAIN_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {v}) AS BIGINT) AS total_rows,"
    f" CAST((SELECT count(*) FROM (SELECT DISTINCT {_GOLD_KEYS[t]} FROM {v})) AS BIGINT) AS distinct_keys,"
    f" CASE WHEN (SELECT count(*) FROM {v}) = (SELECT count(*) FROM (SELECT DISTINCT {_GOLD_KEYS[t]} FROM {v}))"
    f" THEN 'PASS' ELSE 'FAIL' END AS status"
    for t, v in _GOLD_VIEWS.items()
))


def _orphan_row(child: str, col: str, parent: str, pcol: str, only_present: bool) -> str:
    zip_ = col.endswith("zip_code_prefix")
    c = f"trim(c.{col}, ' ')" if zip_ else f"c.{col}"
    p = f"trim(p.{pcol}, ' ')" if zip_ else f"p.{pcol}"
    where = f"WHERE c.{col} IS NOT NULL AND" if only_present else "WHERE"
    n = (
        f"(SELECT count(*) FROM {_GOLD_VIEWS[child]} c {where} NOT EXISTS"
        f" (SELECT 1 FROM {_GOLD_VIEWS[parent]} p WHERE {p} = {c}))"
    )
    return (
        f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table,"
        f" CAST({n} AS BIGINT) AS orphans, CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END AS status"
    )


CHECK_ORPHANS_SQL = with_model("\nUNION ALL\n".join(_orphan_row(*r) for r in RELATIONSHIPS))


def _missing_row(src: str, src_view: str, tgt: str, tgt_view: str, keys: tuple[str, ...]) -> str:
    k = ", ".join(keys)
    on = " AND ".join(f"t.{c} = s.{c}" for c in keys)
    n = f"(SELECT count(*) FROM (SELECT DISTINCT {k} FROM {src_view}) s WHERE NOT EXISTS (SELECT 1 FROM {tgt_view} t WHERE {on}))"
    return (
        f"SELECT '{src}' AS source_table, '{tgt}' AS target_table, CAST({n} AS BIGINT) AS missing_keys,"
        f" CASE WHEN {n} = 0 THEN 'PASS' ELSE 'FAIL' END AS status"
    )


def _set_rows() -> list[str]:
    rows = []
    for s, g, keys, both in SET_PAIRS:
        rows.append(_missing_row(s, _SILVER_VIEWS[s], g, _GOLD_VIEWS[g], keys))
        if both:
            rows.append(_missing_row(g, _GOLD_VIEWS[g], s, _SILVER_VIEWS[s], keys))
    return rows


CHECK_SET_EQUALITY_SQL = with_model("\nUNION ALL\n".join(_set_rows()))

_MONEY = (("price", "order_items", "g_fact_sales"), ("freight_value", "order_items", "g_fact_sales"),
          ("payment_value", "order_payments", "g_fact_payments"))

CHECK_VALUE_TOTALS_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, CAST((SELECT sum({m}) FROM {s}) AS DECIMAL(20,2)) AS silver_value,"
    f" CAST((SELECT sum({m}) FROM {g}) AS DECIMAL(20,2)) AS gold_value,"
    f" CASE WHEN abs((SELECT sum({m}) FROM {s}) - (SELECT sum({m}) FROM {g})) <= 0.01"
    f" AND abs((SELECT sum({m}) FROM {g}) - (SELECT sum({m}) FROM {s})) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS status"
    for m, s, g in _MONEY
))


def _rule(count_sql: str) -> str:
    return (
        f"SELECT CAST(({count_sql}) AS BIGINT) AS violations,"
        f" CASE WHEN ({count_sql}) = 0 THEN 'PASS' ELSE 'FAIL' END AS status"
    )


RULE_CANCELED_UNDELIVERED_SQL = with_model(_rule(
    "SELECT count(*) FROM g_order WHERE lower(order_status) = 'canceled'"
    " AND (order_delivered_carrier_date_key IS NOT NULL OR order_delivered_customer_date_key IS NOT NULL)"
))

RULE_DELIVERED_HAS_DATE_SQL = with_model(_rule(
    "SELECT count(*) FROM g_order WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date_key IS NULL"
))

RULE_REVIEWS_DELIVERED_SQL = with_model(_rule(
    "SELECT count(*) FROM g_fact_reviews r JOIN g_order o USING (order_key)"
    " WHERE NOT coalesce(lower(o.order_status) = 'delivered', FALSE)"
))

RULE_PURCHASE_DATE_AGREES_SQL = with_model(_rule(
    "SELECT count(*) FROM g_fact_orders f JOIN g_order o USING (order_key)"
    " WHERE NOT coalesce(f.order_purchase_date_key = o.order_purchase_date_key, FALSE)"
))

RULE_PAYMENTS_RECONCILE_SQL = with_model("""
, s AS (SELECT order_key, sum(price + freight_value) AS total FROM g_fact_sales GROUP BY 1),
  p AS (SELECT order_key, sum(payment_value) AS total FROM g_fact_payments GROUP BY 1),
  j AS (SELECT s.order_key AS sk, p.order_key AS pk, s.total AS st, p.total AS pt
        FROM s FULL OUTER JOIN p ON s.order_key = p.order_key)
SELECT CAST(count(*) FILTER (WHERE sk IS NOT NULL AND pk IS NOT NULL) AS BIGINT) AS orders_compared,
       CAST(count(*) FILTER (WHERE sk IS NOT NULL AND pk IS NOT NULL AND abs(st - pt) > 0.01) AS BIGINT) AS mismatches,
       CAST(count(*) FILTER (WHERE sk IS NULL OR pk IS NULL) AS BIGINT) AS one_sided,
       CASE WHEN count(*) FILTER (WHERE sk IS NOT NULL AND pk IS NOT NULL AND abs(st - pt) > 0.01) = 0
            THEN 'PASS' ELSE 'FAIL' END AS status
FROM j
""")

RULE_UNKNOWN_BAND_COUNT_SQL = with_model("""
, c AS (
    SELECT count(*) FILTER (WHERE delivery_days_band = 'Unknown') AS u,
           count(*) FILTER (WHERE lower(order_status) = 'canceled') AS k,
           (SELECT count(*) FROM (SELECT DISTINCT order_id FROM order_headers
                                  WHERE lower(trim(order_status, ' ')) = 'canceled')) AS e
    FROM g_order
)
SELECT CAST(u AS BIGINT) AS unknown_orders, CAST(k AS BIGINT) AS canceled_orders, CAST(abs(u - k) AS BIGINT) AS gap,
       CASE WHEN u = e AND k = e THEN 'PASS' ELSE 'FAIL' END AS status
FROM c
""")

_KEYS_UNION = "\nUNION ALL\n".join(f"SELECT {c} AS k FROM {_GOLD_VIEWS[t]}" for t, c in DATE_KEY_COLUMNS)

CHECK_CALENDAR_COVERAGE_SQL = with_model(f"""
, keys AS ({_KEYS_UNION}),
  r AS (SELECT CAST(min(k) AS INTEGER) AS min_date_key, CAST(max(k) AS INTEGER) AS max_date_key FROM keys),
  cal AS (SELECT CAST(min(date_key) AS INTEGER) AS calendar_min, CAST(max(date_key) AS INTEGER) AS calendar_max
          FROM g_date)
SELECT min_date_key, max_date_key, calendar_min, calendar_max,
       CASE WHEN min_date_key IS NULL THEN 'PASS'
            WHEN min_date_key >= calendar_min AND max_date_key <= calendar_max THEN 'PASS' ELSE 'FAIL' END AS status
FROM r, cal
""")

CHECK_KEY_CONSISTENCY_SQL = with_model("""
, src_lines AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id FROM s_items),
  src_orders AS (SELECT DISTINCT order_id, customer_id FROM s_orders),
  x AS (
    SELECT c.customer_id AS rc, so.customer_id AS sc, p.product_id AS rp, sl.product_id AS sp,
           se.seller_id AS rs, sl.seller_id AS ss
    FROM g_fact_sales f
    LEFT JOIN src_lines sl ON sl.order_id = f.order_id AND sl.order_item_id = f.order_item_id
    LEFT JOIN src_orders so ON so.order_id = f.order_id
    LEFT JOIN g_customer c ON c.customer_key = f.customer_key
    LEFT JOIN g_product p ON p.product_key = f.product_key
    LEFT JOIN g_seller se ON se.seller_key = f.seller_key
  ), m AS (
    SELECT 'customer' AS dimension, count(*) FILTER (WHERE NOT coalesce(rc = sc, FALSE)) AS n FROM x
    UNION ALL SELECT 'product', count(*) FILTER (WHERE NOT coalesce(rp = sp, FALSE)) FROM x
    UNION ALL SELECT 'seller', count(*) FILTER (WHERE NOT coalesce(rs = ss, FALSE)) FROM x
  )
SELECT dimension, CAST(n AS BIGINT) AS mismatches, CASE WHEN n = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM m
""")
