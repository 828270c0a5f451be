"""Bronze to silver cleaning, one narrow transformation per raw table.

Every job keeps one output row per input row (repeats kept) except
:func:`clean_geolocation`, which reduces points to one row per zip prefix.
Each adds ``dwh_create_date``, the run's load time, one value for the run.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import decode_gender, rtrim_spaces, trim_spaces

LOAD_TIME = "dwh_create_date"


def load_time_column(load_ts: _dt.datetime | None = None) -> Column:
    """The run's load time as a zoneless timestamp literal.

    Tests pin ``load_ts``; otherwise the wall clock at planning time is used,
    which is one constant for every row of the run.
    """
    ts = load_ts or _dt.datetime.now().replace(microsecond=0)
    return F.lit(ts).cast("timestamp_ntz")


def audit_stamp(df: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    """Add ``dwh_create_date`` to every row."""
    return df.withColumn(LOAD_TIME, load_time_column(load_ts))


def clean_customers(customers: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        customers.select(
            "customer_id",
            "customer_unique_id",
            trim_spaces("customer_name").alias("customer_name"),
            decode_gender("customer_gender").alias("customer_gender"),
            "customer_age",
            trim_spaces("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
            trim_spaces("customer_city").alias("customer_city"),
            trim_spaces("customer_state").alias("customer_state"),
            trim_spaces("customer_segment").alias("customer_segment"),
        ),
        load_ts,
    )


def _greatest_label(c: str) -> Column:
    """Greatest trimmed text of a group, compared lower-cased first, then as is.

    NULL texts are ignored; the result is NULL only when all are NULL.
    """
    t = trim_spaces(c)
    ranked = F.when(t.isNotNull(), F.struct(F.lower(t).alias("folded"), t.alias("value")))
    return F.max(ranked)["value"]


def clean_geolocation(geolocation: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    """One row per zip prefix (trailing spaces removed; NULL zips form a group).

    The aggregation is partial on the map side, so a zip holding a large
    share of all points is pre-reduced before the shuffle.
    """
    reduced = (
        geolocation.groupBy(rtrim_spaces("zip_code_prefix").alias("zip_code_prefix"))
        .agg(
            F.avg("geolocation_lat").alias("geolocation_lat"),
            F.avg("geolocation_lng").alias("geolocation_lng"),
            _greatest_label("geolocation_city").alias("geolocation_city"),
            _greatest_label("geolocation_state").alias("geolocation_state"),
        )
    )
    return audit_stamp(reduced, load_ts)


def clean_order_items(order_items: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        order_items.select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "shipping_limit_date",
            "price",
            "freight_value",
            "discount_rate",
        ),
        load_ts,
    )


def clean_order_payments(order_payments: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        order_payments.select(
            "order_id",
            "payment_sequential",
            trim_spaces("payment_type").alias("payment_type"),
            "payment_installments",
            "payment_value",
        ),
        load_ts,
    )


def clean_order_reviews(order_reviews: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        order_reviews.select(
            "review_id",
            "order_id",
            "review_score",
            trim_spaces("review_comment_title").alias("review_comment_title"),
            trim_spaces("review_comment_message").alias("review_comment_message"),
            "review_creation_date",
            "review_answer_timestamp",
        ),
        load_ts,
    )


def clean_orders(order_headers: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        order_headers.select(
            "order_id",
            "customer_id",
            trim_spaces("order_status").alias("order_status"),
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        load_ts,
    )


def clean_products(products: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        products.select(
            "product_id",
            trim_spaces("product_category_name").alias("product_category_name"),
            trim_spaces("product_name").alias("product_name"),
            trim_spaces("product_brand").alias("product_brand"),
            "product_weight_g",
            "product_length_cm",
            "product_height_cm",
            "product_width_cm",
            "cost",
            "price",
        ),
        load_ts,
    )


def clean_sellers(sellers: DataFrame, load_ts: _dt.datetime | None = None) -> DataFrame:
    return audit_stamp(
        sellers.select(
            "seller_id",
            trim_spaces("seller_company_name").alias("seller_company_name"),
            trim_spaces("seller_contact_name").alias("seller_contact_name"),
            decode_gender("seller_contact_gender").alias("seller_contact_gender"),
            "seller_contact_age",
            trim_spaces("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
            trim_spaces("seller_city").alias("seller_city"),
            trim_spaces("seller_state").alias("seller_state"),
        ),
        load_ts,
    )


CLEANERS = {
    "order_headers": clean_orders,
    "customers": clean_customers,
    "order_items": clean_order_items,
    "order_payments": clean_order_payments,
    "order_reviews": clean_order_reviews,
    "products": clean_products,
    "sellers": clean_sellers,
    "geolocation": clean_geolocation,
}


def clean_all(raw: dict[str, DataFrame], load_ts: _dt.datetime | None = None) -> dict[str, DataFrame]:
    """Clean every raw table present in ``raw`` with one shared load time."""
    ts = load_ts or _dt.datetime.now().replace(microsecond=0)
    return {name: CLEANERS[name](df, ts) for name, df in raw.items() if name in CLEANERS}
