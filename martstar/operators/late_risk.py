"""The risk that a new order arrives late, from what is known when it is placed.

The promised number of days sets a base rate. Each trait of an order (its
sellers, categories, route and month) then scales it by the late orders
with that trait in the past over those that the base rates led to expect.
Traits seen in few orders hardly move the estimate. Everything that is
learned is a sum over past orders, taken by Spark in grouped aggregates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions.dates import date_key_to_date

# Sums of decimals don't depend on the order of rows: a repeated run gives the same scores.
EXACT = "decimal(18,12)"


def order_traits(w) -> DataFrame:
    """Distinct (order_id, trait, value) of what is known of an order at purchase, apart from its dates."""
    s = w.silver
    orders = s["order_headers"].select("order_id", "customer_id", F.month("order_purchase_timestamp").alias("month"))
    customers = s["customers"].select("customer_id", "customer_state").distinct()
    lines = s["order_items"].select("order_id", "seller_id", "product_id").distinct()
    sellers = s["sellers"].select("seller_id", "seller_state")
    products = s["products"].select("product_id", F.lower("product_category_name").alias("category"))
    known = (
        orders.distinct()
        .join(customers, "customer_id", "left")
        .join(lines, "order_id", "left")
        .join(sellers, "seller_id", "left")
        .join(products, "product_id", "left")
    )
    traits = {
        "month": F.col("month").cast("string"),
        "seller": F.col("seller_id"),
        "category": F.col("category"),
        "route": F.concat_ws(" ", F.coalesce("seller_state", F.lit("?")), F.coalesce("customer_state", F.lit("?"))),
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("trait"), value.alias("value")) for name, value in traits.items()))
    return known.select("order_id", F.inline(pairs)).where("value is not null").distinct()


def late_delivery_risk(w, cutoff: dt.date = dt.date(2025, 1, 1), prior_orders: float = 2, prior_late: float = 25) -> DataFrame:
    """order_id and late_probability of every modelled order purchased from ``cutoff`` on.

    Learns from earlier orders of which it is known whether they were late.
    ``prior_orders`` is the weight, in orders, of the overall late share in each
    base rate, ``prior_late`` that of the base rates, in late orders, in each
    trait's factor. An order without lines or customer gets by with the traits
    it has. With nothing to learn from, every order gets 0.5.
    """
    purchase, estimate = date_key_to_date("order_purchase_date_key"), date_key_to_date("order_estimated_delivery_date_key")
    orders = w.dim_order.select("order_id", F.datediff(estimate, purchase).alias("days"), (purchase >= F.lit(cutoff)).alias("new"), F.col("is_late").cast("int").alias("late"))
    past = orders.where("not new and late is not null").select("order_id", "days", "late")
    overall = past.agg(F.avg("late").alias("overall"))
    by_days = past.groupBy("days").agg(F.sum("late").alias("late_orders"), F.count("*").alias("orders"))
    # At most one row per number of days in the calendar.
    rates = by_days.crossJoin(F.broadcast(overall)).select(
        "days", ((F.col("late_orders") + prior_orders * F.col("overall")) / (F.col("orders") + prior_orders)).cast(EXACT).alias("rate")
    )
    traits = order_traits(w)
    expected = past.join(F.broadcast(rates), "days").join(traits, "order_id")
    factor = F.log((F.sum("late") + prior_late) / (F.sum("rate").cast("double") + prior_late))
    factors = expected.groupBy("trait", "value").agg(factor.cast(EXACT).alias("factor"))
    new = orders.where("new").select("order_id", "days")
    # Where an order has several sellers, categories or routes, their mean counts.
    scaled = (
        traits.join(new, "order_id", "left_semi")
        .join(factors, ["trait", "value"])
        .groupBy("order_id", "trait")
        .agg(F.avg("factor").cast(EXACT).alias("factor"))
        .groupBy("order_id")
        .agg(F.sum("factor").alias("factor"))
    )
    base = F.coalesce(F.col("rate").cast("double"), F.col("overall"), F.lit(0.5))
    scale = F.exp(F.coalesce(F.col("factor").cast("double"), F.lit(0.0)))
    return (
        new.join(F.broadcast(rates), "days", "left")
        .join(scaled, "order_id", "left")
        .crossJoin(F.broadcast(overall))
        .select("order_id", F.least(base * scale, F.lit(1.0)).alias("late_probability"))
    )
