"""Cleaning, gold tables, profiling, contracts and checks written as plain SQL
over the raw tables (DuckDB dialect).

Independent statements of what the corresponding DataFrame jobs return,
used by the tests as oracles. Cleaning outputs carry a load time that is
only fixed at run time, so their statements leave that column out and the
tests compare the remaining columns.
"""

from martstar.plans.model_sql import with_model
from martstar.sources.tables import RAW_SCHEMAS, SILVER_WIDTHS, DEFAULT_WIDTH

# ---- cleaning (without the load time) -------------------------------------------
CLEAN_CUSTOMERS_SQL = with_model("SELECT * FROM s_customers")
CLEAN_GEOLOCATION_SQL = with_model("SELECT * FROM s_geolocation")
CLEAN_ORDER_ITEMS_SQL = with_model("SELECT * FROM s_items")
CLEAN_ORDER_PAYMENTS_SQL = with_model("SELECT * FROM s_payments")
CLEAN_ORDER_REVIEWS_SQL = with_model("SELECT * FROM s_reviews")
CLEAN_ORDERS_SQL = with_model("SELECT * FROM s_orders")
CLEAN_PRODUCTS_SQL = with_model("SELECT * FROM s_products")
CLEAN_SELLERS_SQL = with_model("SELECT * FROM s_sellers")

# ---- model ---------------------------------------------------------------------
SURROGATE_KEYS_SQL = with_model("""
SELECT customer_id,
       CAST(row_number() OVER (ORDER BY coalesce(('0x' || substr(md5(customer_id), 1, 4))::INTEGER, -1),
                                        customer_id NULLS FIRST) AS BIGINT) AS customer_key
FROM (SELECT DISTINCT customer_id FROM customers)
""")

CUSTOMER_CLASSIFICATION_SQL = with_model("SELECT * FROM classification")

CALENDAR_BOUNDS_SQL = with_model("SELECT start_date, end_date FROM bounds")

DIM_CUSTOMER_SQL = with_model("""
SELECT CAST(customer_key AS BIGINT) AS customer_key, customer_id, customer_unique_id, customer_name, customer_gender,
       customer_age, customer_zip_code_prefix, customer_segment, customer_type
FROM g_customer
""")

DIM_GEOLOCATION_SQL = with_model("""
SELECT CAST(zip_code_key AS BIGINT) AS zip_code_key, zip_code_prefix, geolocation_lat, geolocation_lng,
       geolocation_city, geolocation_state
FROM g_geolocation
""")

DIM_PRODUCT_SQL = with_model("""
SELECT CAST(product_key AS BIGINT) AS product_key, product_id, product_category_name, product_name, product_brand,
       product_weight_g, product_length_cm, product_height_cm, product_width_cm, cost, price
FROM g_product
""")

DIM_SELLER_SQL = with_model("""
SELECT CAST(seller_key AS BIGINT) AS seller_key, seller_id, seller_company_name, seller_contact_name,
       seller_contact_gender, seller_contact_age, seller_zip_code_prefix
FROM g_seller
""")

DIM_DATE_SQL = with_model("SELECT * FROM g_date")

DIM_ORDER_SQL = with_model("""
SELECT CAST(order_key AS BIGINT) AS order_key, order_id, order_status, order_purchase_date_key,
       order_approved_date_key, order_delivered_carrier_date_key, order_delivered_customer_date_key,
       order_estimated_delivery_date_key, delivery_days_band, is_late
FROM g_order
""")

FACT_ORDERS_SQL = with_model("""
SELECT CAST(order_key AS BIGINT) AS order_key, order_id, CAST(customer_key AS BIGINT) AS customer_key,
       order_purchase_date_key, delivery_days, days_to_approve, hours_to_approve, days_to_carrier
FROM g_fact_orders
""")

FACT_PAYMENTS_SQL = with_model("""
SELECT CAST(order_key AS BIGINT) AS order_key, order_id, payment_sequential, CAST(customer_key AS BIGINT) AS customer_key,
       payment_type, payment_installments, payment_value, order_purchase_date_key
FROM g_fact_payments
""")

FACT_SALES_SQL = with_model("""
SELECT CAST(order_key AS BIGINT) AS order_key, order_id, order_item_id, CAST(customer_key AS BIGINT) AS customer_key,
       CAST(product_key AS BIGINT) AS product_key, CAST(seller_key AS BIGINT) AS seller_key,
       shipping_limit_date_key, order_purchase_date_key, price, freight_value, discount_rate
FROM g_fact_sales
""")

FACT_REVIEWS_SQL = with_model("""
SELECT review_id, CAST(order_key AS BIGINT) AS order_key, CAST(customer_key AS BIGINT) AS customer_key, review_score,
       review_creation_date_key
FROM g_fact_reviews
""")

_GOLD = (
    ("dim_customer", "g_customer"),
    ("dim_geolocation", "g_geolocation"),
    ("dim_product", "g_product"),
    ("dim_seller", "g_seller"),
    ("dim_date", "g_date"),
    ("dim_order", "g_order"),
    ("fact_orders", "g_fact_orders"),
    ("fact_payments", "g_fact_payments"),
    ("fact_sales", "g_fact_sales"),
    ("fact_reviews", "g_fact_reviews"),
)

GOLD_REFRESH_SQL = with_model(
    "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {c}" for t, c in _GOLD)
)

# ---- profiling -------------------------------------------------------------------


def _pct(n: str, rows: str) -> str:
    return f"CASE WHEN {rows} > 0 THEN CAST((({n}) * 20000 + {rows}) // (2 * {rows}) AS DECIMAL(20,0)) / 100 END"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c.name}' AS column_name, '{t}' AS table_name, CAST(count(*) FILTER (WHERE \"{c.name}\" IS NULL) AS BIGINT)"
    f" AS null_count, CAST({_pct(f'count(*) FILTER (WHERE \"{c.name}\" IS NULL)', 'count(*)')} AS DECIMAL(5,2))"
    f" AS null_percentage FROM {t}"
    for t, schema in RAW_SCHEMAS.items()
    for c in schema.fields
)

NULL_EXPLANATION_SQL = """
SELECT CAST(count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'canceled'
                             AND order_delivered_carrier_date IS NULL AND order_delivered_customer_date IS NULL)
            AS BIGINT) AS canceled_without_dates,
       CAST(count(*) FILTER (WHERE lower(trim(order_status, ' ')) = 'canceled') AS BIGINT) AS canceled_orders
FROM order_headers
"""

TIMELINE_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp > order_approved_at) AS BIGINT) AS approval_before_purchase,
       CAST(count(*) FILTER (WHERE order_approved_at > order_delivered_carrier_date) AS BIGINT) AS carrier_before_approval,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date > order_delivered_customer_date) AS BIGINT)
           AS delivery_before_carrier,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp > order_delivered_customer_date) AS BIGINT)
           AS delivery_before_purchase
FROM order_headers
"""

FACT_QUALITY_PROFILE_SQL = with_model("""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM g_fact_sales)) AS BIGINT) AS distinct_lines,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_orders,
       CAST(count(*) FILTER (WHERE customer_key IS NULL) AS BIGINT) AS null_customer_keys,
       CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS null_product_keys,
       CAST(count(*) FILTER (WHERE seller_key IS NULL) AS BIGINT) AS null_seller_keys,
       CAST(count(*) FILTER (WHERE shipping_limit_date_key IS NULL) AS BIGINT) AS null_shipping_date_keys,
       CAST(count(*) FILTER (WHERE order_purchase_date_key IS NULL) AS BIGINT) AS null_purchase_date_keys
FROM g_fact_sales
""")

JOIN_PREFLIGHT_SQL = with_model("""
SELECT CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM s_items)) AS BIGINT) AS source_lines,
       CAST((SELECT count(*) FROM g_fact_sales) AS BIGINT) AS surviving_lines,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM s_items)) - (SELECT count(*) FROM g_fact_sales) AS BIGINT)
           AS lost_lines
""")

CALENDAR_PROFILE_SQL = with_model("""
SELECT b.start_date AS first_date, b.end_date AS last_date,
       CAST((SELECT count(*) FROM g_date) AS BIGINT) AS days,
       CAST((SELECT count(*) FROM g_date WHERE iso_year <> year) AS BIGINT) AS iso_year_mismatch_days
FROM bounds b
""")

# ---- contracts -------------------------------------------------------------------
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
_SILVER_REQUIRED = {
    "customers": [f.name for f in RAW_SCHEMAS["customers"].fields],
    "geolocation": [f.name for f in RAW_SCHEMAS["geolocation"].fields],
    "order_items": [f.name for f in RAW_SCHEMAS["order_items"].fields],
    "order_payments": [f.name for f in RAW_SCHEMAS["order_payments"].fields],
    "order_reviews": ["review_id", "order_id", "review_score"],
    "order_headers": ["order_id", "customer_id", "order_status"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
}
_GOLD_REQUIRED = {
    "products": ["product_category_name", "product_name", "product_brand", "product_weight_g", "product_length_cm",
                 "product_height_cm", "product_width_cm", "cost", "price"],
    "sellers": ["seller_company_name", "seller_contact_name", "seller_contact_gender", "seller_contact_age",
                "seller_zip_code_prefix"],
}

ENFORCE_NOT_NULL_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{t}' AS table_name, '{c}' AS column_name,"
    f" CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS violations FROM {_SILVER_VIEWS[t]}"
    for layer, rules in (("silver", _SILVER_REQUIRED), ("gold", _GOLD_REQUIRED))
    for t, cols in rules.items()
    for c in cols
))


def _string_columns(t: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[t].fields if f.dataType.typeName() == "string"]


def _width(t: str, c: str) -> int:
    return SILVER_WIDTHS.get(t, {}).get(c, DEFAULT_WIDTH)


ENFORCE_LENGTH_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({_width(t, c)} AS INTEGER) AS max_length,"
    f" CAST(count(*) FILTER (WHERE length({c}) > {_width(t, c)}) AS BIGINT) AS violations FROM {_SILVER_VIEWS[t]}"
    for t in RAW_SCHEMAS
    for c in _string_columns(t)
))

_KEYS = {
    "customers": "customer_id",
    "geolocation": "zip_code_prefix",
    "order_items": "order_id,order_item_id",
    "order_payments": "order_id,payment_sequential",
    "order_reviews": "review_id",
    "order_headers": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}

ENFORCE_UNIQUE_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT 'silver' AS layer, '{t}' AS table_name, '{k}' AS key_columns,"
    f" CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {_SILVER_VIEWS[t]} GROUP BY {k}) WHERE n > 1), 0)"
    f" AS BIGINT) AS violations"
    for t, k in _KEYS.items()
))

_DOMAIN = {
    "order_items": [
        ("price_positive", "price > 0"),
        ("freight_non_negative", "freight_value >= 0"),
        ("discount_in_range", "discount_rate >= 0 AND discount_rate <= 1"),
    ],
    "products": [
        ("weight_positive", "product_weight_g > 0"),
        ("length_positive", "product_length_cm > 0"),
        ("height_positive", "product_height_cm > 0"),
        ("width_positive", "product_width_cm > 0"),
        ("cost_positive", "cost > 0"),
        ("price_positive", "price > 0"),
    ],
    "sellers": [("age_in_range", "seller_contact_age >= 18 AND seller_contact_age <= 100")],
    "dim_order": [("band_known", "delivery_days_band IN ('Unknown', 'Fast', 'Normal', 'Slow', 'Very Slow')")],
}
_DOMAIN_VIEWS = {**_SILVER_VIEWS, "dim_order": "g_order"}

ENFORCE_DOMAIN_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{r}' AS rule_name,"
    f" CAST(count(*) FILTER (WHERE NOT ({rule})) AS BIGINT) AS violations FROM {_DOMAIN_VIEWS[t]}"
    for t, rules in _DOMAIN.items()
    for r, rule in rules
))

_SEQUENCE = [
    ("approved_after_purchase", "order_approved_at >= order_purchase_timestamp"),
    ("carrier_after_approval", "order_approved_at <= order_delivered_carrier_date"),
    ("delivery_after_carrier", "order_delivered_carrier_date <= order_delivered_customer_date"),
    ("delivery_after_purchase", "order_purchase_timestamp <= order_delivered_customer_date"),
]

ENFORCE_SEQUENCE_SQL = with_model("\nUNION ALL\n".join(
    f"SELECT 'order_headers' AS table_name, '{r}' AS rule_name,"
    f" CAST(count(*) FILTER (WHERE NOT ({rule})) AS BIGINT) AS violations FROM s_orders"
    for r, rule in _SEQUENCE
))

ENFORCE_FOREIGN_KEY_SQL = with_model("""
SELECT 'fact_orders' AS child_table, 'order_purchase_date_key' AS child_column, 'dim_date' AS parent_table,
       'date_key' AS parent_column,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM g_date d WHERE d.date_key = f.order_purchase_date_key))
            AS BIGINT) AS violations
FROM g_fact_orders f
""")


def _any(conds: list[str]) -> str:
    return " OR ".join(f"({c})" for c in conds) if conds else "FALSE"


def _silver_report_rows() -> list[str]:
    rows = []
    for t, view in _SILVER_VIEWS.items():
        rows.append(
            f"SELECT '{t}' AS table_name, 'not_null' AS constraint_kind, CAST(count(*) FILTER (WHERE "
            f"{_any([f'{c} IS NULL' for c in _SILVER_REQUIRED[t]])}) AS BIGINT) AS violations FROM {view}"
        )
        rows.append(
            f"SELECT '{t}', 'length', CAST(count(*) FILTER (WHERE "
            f"{_any([f'length({c}) > {_width(t, c)}' for c in _string_columns(t)])}) AS BIGINT) FROM {view}"
        )
        rows.append(
            f"SELECT '{t}', 'unique', CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {view} "
            f"GROUP BY {_KEYS[t]}) WHERE n > 1), 0) AS BIGINT)"
        )
        if t in ("order_items", "products", "sellers"):
            rows.append(
                f"SELECT '{t}', 'domain', CAST(count(*) FILTER (WHERE "
                f"{_any([f'coalesce(NOT ({r}), FALSE)' for _, r in _DOMAIN[t]])}) AS BIGINT) FROM {view}"
            )
        if t == "order_headers":
            rows.append(
                f"SELECT '{t}', 'sequence', CAST(count(*) FILTER (WHERE "
                f"{_any([f'coalesce(NOT ({r}), FALSE)' for _, r in _SEQUENCE])}) AS BIGINT) FROM {view}"
            )
    return rows


SILVER_REFRESH_SQL = with_model("\nUNION ALL\n".join(_silver_report_rows()))


def _quarantined(t: str, view: str) -> str:
    kinds = {
        "domain": [f"coalesce(NOT ({r}), FALSE)" for _, r in _DOMAIN[t]] if t in ("order_items", "products", "sellers") else [],
        "length": [f"coalesce(length({c}) > {_width(t, c)}, FALSE)" for c in _string_columns(t)],
        "not_null": [f"{c} IS NULL" for c in _SILVER_REQUIRED[t]],
        "sequence": [f"coalesce(NOT ({r}), FALSE)" for _, r in _SEQUENCE] if t == "order_headers" else [],
    }
    reasons = ", ".join(f"CASE WHEN {_any(rules)} THEN '{kind}' END" for kind, rules in kinds.items())
    key = " || ',' || ".join(f"coalesce(CAST({c.strip()} AS VARCHAR), '')" for c in _KEYS[t].split(","))
    return f"SELECT '{t}' AS table_name, {key} AS row_key, concat_ws(',', {reasons}) AS reasons FROM (SELECT DISTINCT * FROM {view})"


QUARANTINE_REFRESH_SQL = with_model("SELECT * FROM (" + "\nUNION ALL\n".join(_quarantined(t, view) for t, view in _SILVER_VIEWS.items()) + ") WHERE reasons <> ''")
