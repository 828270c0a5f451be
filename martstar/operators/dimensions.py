"""Gold dimensions built from silver tables.

Each builder reduces its input to one row per natural key (exact repeats
count once), then adds its key: a dense surrogate key, or with
``add_key=with_natural_key`` the natural key itself (see
:mod:`martstar.operators.keys`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import date_key, days_between, status_is
from martstar.operators.calendar import in_calendar
from martstar.operators.keys import BUCKET, distinct_by, one_row_per_key, with_surrogate_key


def customer_classification(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyer type of every person by distinct delivered orders.

    A person's orders are those placed under any of their per-order customer
    records. The distinct count is planned by Spark as an aggregate on
    (person, order) followed by a partial count, so a business buyer holding
    a large share of all orders is pre-reduced on the map side.
    """
    links = distinct_by(customers.select("customer_id", "customer_unique_id").where("customer_id is not null"), "customer_id")
    delivered = orders.filter(status_is("order_status", "delivered")).select("order_id", "customer_id")
    counts = (
        delivered.join(links, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").alias("delivered_orders"))
    )
    persons = customers.select("customer_unique_id").distinct()
    n = F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("long")
    return persons.join(counts, "customer_unique_id", "left").select(
        "customer_unique_id",
        n.alias("delivered_orders"),
        F.when(n == 1, "One-time").when(n >= 2, "Repeat").otherwise("Unknown").alias("customer_type"),
    )


def dim_customer(customers: DataFrame, classification: DataFrame, add_key=with_surrogate_key) -> DataFrame:
    """One keyed row per customer record, with the person's buyer type.

    Records are de-duplicated first (map-side partial aggregation collapses
    copies however many there are), then keyed; the join to the person-grain classification follows as a
    shuffle join, where adaptive execution splits the partition of a person
    holding many records.
    """
    cols = [
        "customer_id",
        "customer_unique_id",
        "customer_name",
        "customer_gender",
        "customer_age",
        "customer_zip_code_prefix",
        "customer_segment",
    ]
    keyed = add_key(one_row_per_key(customers.select(*cols), "customer_id", add_key), "customer_id", "customer_key")
    typed = keyed.join(classification.select("customer_unique_id", "customer_type"), "customer_unique_id", "left")
    return typed.select("customer_key", *cols, "customer_type")


def dim_geolocation(geolocation: DataFrame, add_key=with_surrogate_key) -> DataFrame:
    """Keyed zip centroids from the cleaned (one row per zip) geolocation."""
    zips = geolocation.select(
        "zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"
    )
    return add_key(zips, "zip_code_prefix", "zip_code_key")


def dim_product(products: DataFrame, add_key=with_surrogate_key) -> DataFrame:
    rows = products.select(
        "product_id",
        "product_category_name",
        "product_name",
        "product_brand",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "cost",
        "price",
    )
    return add_key(one_row_per_key(rows, "product_id", add_key), "product_id", "product_key")


def dim_seller(sellers: DataFrame, add_key=with_surrogate_key) -> DataFrame:
    rows = sellers.select(
        "seller_id",
        "seller_company_name",
        "seller_contact_name",
        "seller_contact_gender",
        "seller_contact_age",
        "seller_zip_code_prefix",
    )
    return add_key(one_row_per_key(rows, "seller_id", add_key), "seller_id", "seller_key")


def delivery_band(days: str | F.Column) -> F.Column:
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d.isNull(), "Unknown")
        .when(d <= 3, "Fast")
        .when(d <= 7, "Normal")
        .when(d <= 14, "Slow")
        .otherwise("Very Slow")
    )


DELIVERY_BANDS = ("Unknown", "Fast", "Normal", "Slow", "Very Slow")


def modelled_orders(orders: DataFrame, bounds: DataFrame, add_key=with_surrogate_key) -> DataFrame:
    """Orders that enter the star schema, with keys, band and lateness.

    An order is modelled when its purchase, approval and estimate times are
    set and their dates lie inside the calendar. The calendar bounds are a
    one-row table, joined by a broadcast nested-loop join. Carries
    ``customer_id`` and the timestamps for the facts. Exact repeats are
    removed first, with map-side partial aggregation, so even a row copied
    into a third of the table costs one row per task in the shuffle; only
    orders that pass the calendar test are keyed.
    """
    selected = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    distinct_orders = one_row_per_key(selected, "order_id", add_key)
    purchase = F.to_date("order_purchase_timestamp")
    approved = F.to_date("order_approved_at")
    estimate = F.to_date("order_estimated_delivery_date")
    carrier = F.to_date("order_delivered_carrier_date")
    delivered = F.to_date("order_delivered_customer_date")
    inside = in_calendar(purchase) & in_calendar(approved) & in_calendar(estimate)
    kept = distinct_orders.crossJoin(F.broadcast(bounds)).filter(F.coalesce(inside, F.lit(False)))
    days = days_between("order_purchase_timestamp", "order_delivered_customer_date")
    shaped = kept.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        date_key(purchase).alias("order_purchase_date_key"),
        date_key(approved).alias("order_approved_date_key"),
        F.when(in_calendar(carrier), date_key(carrier)).alias("order_delivered_carrier_date_key"),
        F.when(in_calendar(delivered), date_key(delivered)).alias("order_delivered_customer_date_key"),
        date_key(estimate).alias("order_estimated_delivery_date_key"),
        delivery_band(days).alias("delivery_days_band"),
        F.when(delivered.isNotNull(), delivered > estimate).alias("is_late"),
        *(c for c in distinct_orders.columns if c == BUCKET),
    )
    return add_key(shaped, "order_id", "order_key")


DIM_ORDER_COLUMNS = (
    "order_key",
    "order_id",
    "order_status",
    "order_purchase_date_key",
    "order_approved_date_key",
    "order_delivered_carrier_date_key",
    "order_delivered_customer_date_key",
    "order_estimated_delivery_date_key",
    "delivery_days_band",
    "is_late",
)


def dim_order(modelled: DataFrame) -> DataFrame:
    """The order hub dimension: status, five date keys, band and lateness."""
    return modelled.select(*DIM_ORDER_COLUMNS)
