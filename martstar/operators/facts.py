"""Gold facts built from silver tables and the same run's dimensions.

The payment, sales and review facts resolve orders through one order lookup
(order_id to order_key, customer_key and purchase date key) taken from the
order fact, which is the modelled orders joined to the customer dimension. Each fact reduces its source to distinct
rows first (exact repeats count once), then joins on equality of natural
keys. Date keys are computed from timestamps, so no calendar lookup runs per
row; calendar membership is a range test against the one-row bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import date_key, days_between, hours_between
from martstar.operators.calendar import in_calendar
from martstar.operators.keys import distinct_by


def rows_by_order(rows: DataFrame) -> DataFrame:
    """The distinct rows that name an order, lying together by it: a join on order_id needs no further shuffle."""
    return distinct_by(rows.where("order_id is not null"), "order_id")


ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def keyed_orders(orders: DataFrame, dim_order: DataFrame) -> DataFrame:
    """Cleaned orders with the keys of a written order dimension."""
    times = orders.select("order_id", "customer_id", *ORDER_TIMES)
    return rows_by_order(times).join(dim_order.select("order_key", "order_id", "order_purchase_date_key"), "order_id")


def fact_orders(keyed: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per dim_order order whose customer record exists, with durations.

    ``keyed`` holds the modelled orders with their keys, customer_id and
    times: the rows that dim_order is made of, or :func:`keyed_orders` where
    that table is written already. Durations come from the cleaned order
    timestamps (even outside the calendar), before the join, so that it moves
    no timestamps.
    """
    purchase = "order_purchase_timestamp"
    timed = keyed.select(
        "order_key",
        "order_id",
        "customer_id",
        "order_purchase_date_key",
        days_between(purchase, "order_delivered_customer_date").alias("delivery_days"),
        days_between(purchase, "order_approved_at").alias("days_to_approve"),
        hours_between(purchase, "order_approved_at").alias("hours_to_approve"),
        days_between(purchase, "order_delivered_carrier_date").alias("days_to_carrier"),
    )
    return timed.join(dim_customer.select("customer_id", "customer_key"), "customer_id").select(
        "order_key",
        "order_id",
        "customer_key",
        "order_purchase_date_key",
        "delivery_days",
        "days_to_approve",
        "hours_to_approve",
        "days_to_carrier",
    )


def order_lookup(fact_orders_df: DataFrame) -> DataFrame:
    """order_id to (order_key, customer_key, order_purchase_date_key)."""
    return fact_orders_df.select("order_id", "order_key", "customer_key", "order_purchase_date_key")


def fact_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per distinct payment of a modelled order with a customer."""
    rows = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    return rows_by_order(rows).join(orders, "order_id").select(
        "order_key",
        "order_id",
        "payment_sequential",
        "customer_key",
        "payment_type",
        "payment_installments",
        "payment_value",
        "order_purchase_date_key",
    )


def fact_sales(
    items: DataFrame,
    orders: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    bounds: DataFrame,
) -> DataFrame:
    """One row per distinct order line whose order, product, seller and
    shipping-limit date all resolve.

    Lines are moved twice: to lie together by order, where repeats are removed
    and the order is looked up (lines per order are few), and for the product
    lookup. They carry no more than needed: the seller's key takes the place of
    its id beforehand, and the shipping date's key that of its time in between.
    Product and seller lookups are left to adaptive execution: they are
    broadcast when their measured size is under the threshold and otherwise
    sort-merged with skew splitting for the hot seller.
    """
    rows = items.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
        "discount_rate",
    )
    shipping = F.to_date("shipping_limit_date")
    dated = rows.crossJoin(F.broadcast(bounds)).filter(F.coalesce(in_calendar(shipping), F.lit(False)))
    sold = dated.join(dim_seller.select("seller_id", "seller_key"), "seller_id").select(*(c for c in rows.columns if c != "seller_id"), "seller_key")
    of_orders = rows_by_order(sold).join(orders, "order_id")
    joined = of_orders.withColumn("shipping_limit_date_key", date_key(shipping)).drop("shipping_limit_date").join(
        dim_product.select("product_id", "product_key"), "product_id"
    )
    return joined.select(
        "order_key",
        "order_id",
        "order_item_id",
        "customer_key",
        "product_key",
        "seller_key",
        "shipping_limit_date_key",
        "order_purchase_date_key",
        "price",
        "freight_value",
        "discount_rate",
    )


def fact_reviews(reviews: DataFrame, orders: DataFrame, bounds: DataFrame) -> DataFrame:
    """One row per distinct review of a modelled order, dated inside the calendar."""
    rows = reviews.select("review_id", "order_id", "review_score", "review_creation_date")
    created = F.to_date("review_creation_date")
    rows = rows_by_order(rows).crossJoin(F.broadcast(bounds)).filter(F.coalesce(in_calendar(created), F.lit(False)))
    return rows.join(orders, "order_id").select(
        "review_id",
        "order_key",
        "customer_key",
        "review_score",
        date_key(created).alias("review_creation_date_key"),
    )
