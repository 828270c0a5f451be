"""Declared schemas of the eight raw extracts, in file order.

Bronze binds CSV fields to these columns by position, so the order here is
the order of the fields in each extract.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
DBL = T.DoubleType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "order_headers": _schema(
        ("order_id", STR),
        ("customer_id", STR),
        ("order_status", STR),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "customers": _schema(
        ("customer_id", STR),
        ("customer_unique_id", STR),
        ("customer_name", STR),
        ("customer_gender", STR),
        ("customer_age", INT),
        ("customer_zip_code_prefix", STR),
        ("customer_city", STR),
        ("customer_state", STR),
        ("customer_segment", STR),
    ),
    "order_items": _schema(
        ("order_id", STR),
        ("order_item_id", INT),
        ("product_id", STR),
        ("seller_id", STR),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
        ("discount_rate", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", STR),
        ("payment_sequential", INT),
        ("payment_type", STR),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", STR),
        ("order_id", STR),
        ("review_score", INT),
        ("review_comment_title", STR),
        ("review_comment_message", STR),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", STR),
        ("product_category_name", STR),
        ("product_name", STR),
        ("product_brand", STR),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
        ("cost", MONEY),
        ("price", MONEY),
    ),
    "sellers": _schema(
        ("seller_id", STR),
        ("seller_company_name", STR),
        ("seller_contact_name", STR),
        ("seller_contact_gender", STR),
        ("seller_contact_age", INT),
        ("seller_zip_code_prefix", STR),
        ("seller_city", STR),
        ("seller_state", STR),
    ),
    "geolocation": _schema(
        ("zip_code_prefix", STR),
        ("geolocation_lat", DBL),
        ("geolocation_lng", DBL),
        ("geolocation_city", STR),
        ("geolocation_state", STR),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Silver primary keys, one per cleaned table.
SILVER_KEYS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "geolocation": ("zip_code_prefix",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "order_headers": ("order_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Declared silver string widths that differ from the default of 100 characters.
SILVER_WIDTHS: dict[str, dict[str, int]] = {
    "customers": {
        "customer_id": 50,
        "customer_unique_id": 50,
        "customer_name": 100,
        "customer_gender": 10,
        "customer_zip_code_prefix": 10,
        "customer_city": 50,
        "customer_state": 20,
        "customer_segment": 50,
    },
    "geolocation": {
        "zip_code_prefix": 10,
        "geolocation_city": 20,
        "geolocation_state": 20,
    },
    "order_payments": {"payment_type": 50},
    "order_reviews": {"review_comment_title": 50, "review_comment_message": 200},
    "order_headers": {"order_status": 50},
    "sellers": {
        "seller_contact_gender": 20,
        "seller_zip_code_prefix": 10,
        "seller_city": 50,
        "seller_state": 50,
    },
}
DEFAULT_WIDTH = 100

# Columns silver requires (NOT NULL); load time excluded.
SILVER_REQUIRED: dict[str, tuple[str, ...]] = {
    "customers": tuple(f.name for f in RAW_SCHEMAS["customers"].fields),
    "geolocation": tuple(f.name for f in RAW_SCHEMAS["geolocation"].fields),
    "order_items": tuple(f.name for f in RAW_SCHEMAS["order_items"].fields),
    "order_payments": tuple(f.name for f in RAW_SCHEMAS["order_payments"].fields),
    "order_reviews": ("review_id", "order_id", "review_score"),
    "order_headers": ("order_id", "customer_id", "order_status"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
}

# Columns gold requires on top of silver, for the two stricter dimensions.
GOLD_REQUIRED: dict[str, tuple[str, ...]] = {
    "products": (
        "product_category_name",
        "product_name",
        "product_brand",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "cost",
        "price",
    ),
    "sellers": (
        "seller_company_name",
        "seller_contact_name",
        "seller_contact_gender",
        "seller_contact_age",
        "seller_zip_code_prefix",
    ),
}

GOLD_TABLES: tuple[str, ...] = (
    "dim_customer",
    "dim_geolocation",
    "dim_product",
    "dim_seller",
    "dim_date",
    "dim_order",
    "fact_orders",
    "fact_payments",
    "fact_sales",
    "fact_reviews",
)

# Business key of every gold table, for the grain checks.
GOLD_KEYS: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_id",),
    "dim_geolocation": ("zip_code_prefix",),
    "dim_product": ("product_id",),
    "dim_seller": ("seller_id",),
    "dim_date": ("date_key",),
    "dim_order": ("order_id",),
    "fact_orders": ("order_id",),
    "fact_sales": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_sequential"),
    "fact_reviews": ("review_id",),
}
