"""Report measures: headline figures, mixes, retention, seasonality and
cross-fact scorecards over the gold star schema.

Shares are taken against a window total over the (small) grouped result,
never over fact rows. Measures that combine
facts reduce each fact to one row per order first, so an order with three
lines and two payments counts each once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martstar.functions import date_key_year_month, label_key, ratio, status_is
from martstar.operators.analytics import (
    _category_totals,
    delivered_fact_orders,
    delivered_lines,
    person_delivered_orders,
)


def _with_share(df: DataFrame, value: str, share: str) -> DataFrame:
    """Add ``share`` = value / total over all rows (NULL when the total is 0)."""
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn("_total", total).withColumn(share, ratio(value, "_total")).drop("_total")


def _line_value() -> Column:
    return F.col("price") + F.col("freight_value")


def kpi_summary(w) -> DataFrame:
    """One row of headline figures for delivered sales."""
    products = w.dim_product.select("product_key", "cost")
    per_order = (
        delivered_lines(w)
        .join(products, "product_key")
        .groupBy("order_key")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum(_line_value()).alias("_value"),
            F.sum("price").alias("_net"),
            F.sum(F.col("price") - F.col("cost")).alias("_profit"),
        )
    )
    sales = per_order.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("_value").cast("decimal(21,2)").alias("total_revenue"),
        F.sum("_net").cast("decimal(20,2)").alias("net_revenue"),
        F.sum("_profit").alias("_profit"),
    )
    persons = person_delivered_orders(w).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("_repeat"),
    )
    late = w.dim_order.agg(
        F.count_if(~F.col("is_late")).alias("_on_time"), F.count(F.col("is_late")).alias("_known")
    )
    return sales.crossJoin(F.broadcast(persons)).crossJoin(F.broadcast(late)).select(
        "orders",
        "lines",
        "total_revenue",
        "net_revenue",
        ratio("_profit", "net_revenue").alias("margin"),
        "customers",
        ratio("_repeat", "customers").alias("repeat_rate"),
        ratio("_on_time", "_known").alias("on_time_rate"),
    )


def category_margin_mix(w) -> DataFrame:
    """Each category's share of delivered net revenue and its margin."""
    totals = _with_share(_category_totals(w), "net_revenue", "revenue_share")
    return totals.select(
        "product_category_name",
        "net_revenue",
        "revenue_share",
        ratio("gross_profit", "net_revenue").alias("margin"),
    )


def customer_retention(w) -> DataFrame:
    """Persons with a delivered order, one-time vs repeat, mean orders each."""
    per = person_delivered_orders(w)
    return per.agg(
        F.count(F.lit(1)).cast("long").alias("delivered_persons"),
        F.count_if(F.col("orders") == 1).cast("long").alias("one_time_persons"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_persons"),
        F.sum("orders").alias("_orders"),
    ).select(
        "delivered_persons",
        "one_time_persons",
        "repeat_persons",
        ratio("_orders", "delivered_persons").alias("avg_orders_per_person"),
    )


def seasonality(w) -> DataFrame:
    """Monthly delivered revenue and orders, with orders against the year's mean.

    The yearly mean is a window over the monthly rows (at most twelve per
    year), not over sales lines.
    """
    k = F.col("order_purchase_date_key")
    per_order = (
        delivered_lines(w)
        .groupBy(
            "order_key",
            F.floor(k / 10000).cast("int").alias("year"),
            (F.floor(k / 100) % 100).cast("int").alias("month"),
        )
        .agg(F.sum(_line_value()).alias("_value"))
    )
    monthly = per_order.groupBy("year", "month").agg(
        F.sum("_value").cast("decimal(21,2)").alias("revenue"), F.count(F.lit(1)).cast("long").alias("orders")
    )
    yearly_mean = F.avg("orders").over(Window.partitionBy("year"))
    return monthly.withColumn("peak_ratio", F.col("orders") / yearly_mean).orderBy("year", "month")


def delivery_by_month(w) -> DataFrame:
    """Mean delivery days by month of the year of purchase, all years pooled."""
    k = F.col("order_purchase_date_key")
    return (
        w.fact_orders.filter(F.col("delivery_days").isNotNull())
        .groupBy((F.floor(k / 100) % 100).cast("int").alias("month"))
        .agg(F.avg("delivery_days").alias("avg_delivery_days"))
        .orderBy("month")
    )


def on_time_rate(w) -> DataFrame:
    """Orders with a delivery date, late ones, and the on-time share."""
    return w.dim_order.agg(
        F.count(F.col("is_late")).cast("long").alias("delivered"),
        F.count_if(F.col("is_late")).cast("long").alias("late"),
    ).select("delivered", "late", ratio(F.col("delivered") - F.col("late"), "delivered").alias("on_time_rate"))


def cancellation_trend(w) -> DataFrame:
    """Yearly canceled value as a share of all order value, and its change."""
    statuses = w.dim_order.select("order_key", status_is("order_status", "canceled").alias("_canceled"))
    k = F.col("order_purchase_date_key")
    per_order = (
        w.fact_sales.groupBy("order_key", F.floor(k / 10000).cast("int").alias("year"))
        .agg(F.sum(_line_value()).alias("_value"))
        .join(statuses, "order_key")
    )
    yearly = per_order.groupBy("year").agg(
        F.sum("_value").cast("decimal(21,2)").alias("total_value"),
        F.coalesce(F.sum(F.when(F.col("_canceled"), F.col("_value"))), F.lit(0)).cast("decimal(21,2)").alias(
            "canceled_value"
        ),
    )
    shared = yearly.withColumn("share", ratio("canceled_value", "total_value"))
    # The window runs over one row per year.
    previous = F.lag("share").over(Window.orderBy("year"))
    return shared.withColumn("share_change", F.col("share") - previous).orderBy("year")


def discount_band(rate: str | Column, edges: tuple[float, float, float]) -> Column:
    r = F.col(rate) if isinstance(rate, str) else rate
    e1, e2, e3 = edges

    def name(e: float) -> str:
        return f"{round(e * 100):d}"

    return (
        F.when(r <= 0, "none")
        .when(r <= e1, f"to_{name(e1)}")
        .when(r <= e2, f"to_{name(e2)}")
        .when(r <= e3, f"to_{name(e3)}")
        .otherwise(f"over_{name(e3)}")
    )


def discount_band_mix(w, edges: tuple[float, float, float] = (0.10, 0.20, 0.30)) -> DataFrame:
    """Delivered lines and revenue per discount band, with their shares."""
    per_band = (
        delivered_lines(w)
        .groupBy(discount_band("discount_rate", edges).alias("band"))
        .agg(F.count(F.lit(1)).cast("long").alias("units"), F.sum("price").alias("net_revenue"))
    )
    return _with_share(_with_share(per_band, "units", "unit_share"), "net_revenue", "revenue_share")


def payment_mix(w) -> DataFrame:
    """Payment value, share and mean installments per payment type, all statuses."""
    per_type = w.fact_payments.groupBy(label_key("payment_type").alias("payment_type")).agg(
        F.sum("payment_value").alias("value"), F.avg("payment_installments").alias("avg_installments")
    )
    return _with_share(per_type, "value", "share").select("payment_type", "value", "share", "avg_installments")


def age_group(age: str | Column, edges: tuple[int, int, int]) -> Column:
    a = F.col(age) if isinstance(age, str) else age
    e1, e2, e3 = edges
    return (
        F.when(a.isNull(), "unknown")
        .when(a < e1, f"under_{e1}")
        .when(a < e2, f"{e1}_{e2 - 1}")
        .when(a < e3, f"{e2}_{e3 - 1}")
        .otherwise(f"{e3}_plus")
    )


def age_segment_revenue(w, edges: tuple[int, int, int] = (25, 45, 65)) -> DataFrame:
    """Delivered net revenue by customer age group and segment, with shares."""
    customers = w.dim_customer.select(
        "customer_key",
        age_group("customer_age", edges).alias("age_group"),
        label_key("customer_segment").alias("customer_segment"),
    )
    cells = (
        delivered_lines(w)
        .join(customers, "customer_key")
        .groupBy("age_group", "customer_segment")
        .agg(F.sum("price").alias("net_revenue"))
    )
    return _with_share(cells, "net_revenue", "share")


def _customer_states(w) -> DataFrame:
    """customer_key to (person, state of the customer's zip; NULL if unknown)."""
    geo = w.dim_geolocation.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"), label_key("geolocation_state").alias("state")
    )
    customers = w.dim_customer.select("customer_key", "customer_unique_id", "customer_zip_code_prefix")
    return customers.join(geo, "customer_zip_code_prefix", "left").select("customer_key", "customer_unique_id", "state")


def state_revenue(w) -> DataFrame:
    """Delivered net revenue and buying persons by the state of the customer's zip."""
    lines = delivered_lines(w).select("customer_key", "price").join(_customer_states(w), "customer_key")
    return (
        lines.groupBy("state")
        .agg(F.sum("price").alias("net_revenue"), F.count_distinct("customer_unique_id").alias("customers"))
        .select("state", "net_revenue", F.col("customers").cast("long"))
        .orderBy(F.col("net_revenue").desc_nulls_last())
    )


DATE_ROLES = {
    "purchase": "order_purchase_date_key",
    "approved": "order_approved_date_key",
    "carrier": "order_delivered_carrier_date_key",
    "delivery": "order_delivered_customer_date_key",
    "estimated": "order_estimated_delivery_date_key",
}


def _order_reviews(w) -> DataFrame:
    return w.fact_reviews.groupBy("order_key").agg(
        F.count(F.lit(1)).alias("_reviews"),
        F.sum("review_score").alias("_score_sum"),
        F.count("review_score").alias("_scored"),
    )


def drill_across(w, date_role: str = "purchase", by: tuple[str, ...] = ("year_month", "order_status")) -> DataFrame:
    """Sales, payments, reviews and fulfilment by attributes of the order.

    ``by`` names any of year_month (of the date role), order_status,
    delivery_days_band and is_late.
    """
    key = DATE_ROLES[date_role]
    sales = w.fact_sales.groupBy("order_key").agg(F.sum(_line_value()).alias("_sales"))
    paid = w.fact_payments.groupBy("order_key").agg(F.sum("payment_value").alias("_paid"))
    hub = w.dim_order.select(
        "order_key",
        F.when(F.col(key).isNotNull(), date_key_year_month(key)).alias("year_month"),
        label_key("order_status").alias("order_status"),
        "delivery_days_band",
        "is_late",
    )
    joined = hub.join(sales, "order_key", "left").join(paid, "order_key", "left").join(_order_reviews(w), "order_key", "left")
    return joined.groupBy(*by).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_sales").cast("decimal(21,2)").alias("sales_value"),
        F.sum("_paid").cast("decimal(20,2)").alias("paid_value"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("review_count"),
        (F.sum("_score_sum") / F.sum("_scored")).cast("double").alias("avg_review_score"),
        F.count_if(F.col("is_late")).cast("long").alias("late_orders"),
    )


def seller_scorecard(w) -> DataFrame:
    """Per seller: delivered orders, net revenue, late orders and review score.

    Lines are reduced to one row per (seller, order) before the order's
    lateness and review totals are joined, so each order counts once per
    seller however many lines it holds.
    """
    per_seller_order = delivered_lines(w).groupBy("seller_key", "order_key").agg(F.sum("price").alias("_net"))
    late = w.dim_order.select("order_key", "is_late")
    joined = per_seller_order.join(late, "order_key").join(_order_reviews(w), "order_key", "left")
    per_seller = joined.groupBy("seller_key").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("_net").cast("decimal(20,2)").alias("net_revenue"),
        F.count_if(F.col("is_late")).cast("long").alias("late_orders"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("review_count"),
        (F.sum("_score_sum") / F.sum("_scored")).cast("double").alias("avg_review_score"),
    )
    sellers = w.dim_seller.select("seller_key", "seller_id")
    return per_seller.join(sellers, "seller_key").select(
        "seller_id", "orders", "net_revenue", "late_orders", "review_count", "avg_review_score"
    )


def category_review_delivery(w) -> DataFrame:
    """Per product category: delivered orders, late share and review score.

    An order counts once for each category among its delivered lines, so
    a category's lateness and reviews are those of the orders that bought
    from it. Lines are reduced to (category, order) before the order's
    lateness and review totals join, so no order's reviews multiply by its
    line count.
    """
    products = w.dim_product.select("product_key", label_key("product_category_name").alias("product_category_name"))
    per_order = (
        delivered_lines(w)
        .join(products, "product_key")
        .select("product_category_name", "order_key")
        .distinct()
    )
    late = w.dim_order.select("order_key", "is_late")
    joined = per_order.join(late, "order_key").join(_order_reviews(w), "order_key", "left")
    return joined.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        ratio(F.count_if(F.col("is_late")), F.count("is_late")).alias("late_share"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("review_count"),
        (F.sum("_score_sum") / F.sum("_scored")).cast("double").alias("avg_review_score"),
    )


def person_purchase_history(w) -> DataFrame:
    """Per buying person: delivered orders, first and last purchase, revenue, type."""
    orders = delivered_fact_orders(w).select("order_key", "order_id", "customer_key", "customer_unique_id")
    times = w.silver["order_headers"].select("order_id", "order_purchase_timestamp").distinct()
    sales = delivered_lines(w).groupBy("order_key").agg(F.sum(_line_value()).alias("_value"))
    types = w.dim_customer.select("customer_key", "customer_type")
    per_order = orders.join(times, "order_id").join(sales, "order_key", "left").join(types, "customer_key")
    return per_order.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_orders"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.sum("_value").cast("decimal(21,2)").alias("revenue"),
        F.max("customer_type").alias("customer_type"),
    )


def cohort_retention(w) -> DataFrame:
    """Monthly acquisition cohorts and the share returning in a later month."""
    ym = date_key_year_month("order_purchase_date_key")
    per_person = (
        delivered_fact_orders(w)
        .groupBy("customer_unique_id")
        .agg(F.min(ym).alias("cohort_month"), F.max(ym).alias("_last"))
    )
    return (
        per_person.groupBy("cohort_month")
        .agg(
            F.count(F.lit(1)).cast("long").alias("cohort_size"),
            F.count_if(F.col("_last") > F.col("cohort_month")).cast("long").alias("retained"),
        )
        .withColumn("retention_rate", ratio("retained", "cohort_size"))
        .orderBy("cohort_month")
    )


def state_delivery_performance(w) -> DataFrame:
    """Delivered orders, mean delivery days and late share by customer state."""
    late = w.dim_order.select("order_key", "is_late")
    orders = (
        delivered_fact_orders(w)
        .select("order_key", "customer_key", "delivery_days")
        .join(late, "order_key")
        .join(_customer_states(w).select("customer_key", "state"), "customer_key")
    )
    return orders.groupBy("state").agg(
        F.count(F.lit(1)).cast("long").alias("delivered_orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        ratio(F.count_if(F.col("is_late")), F.count("is_late")).alias("late_share"),
    )


def approx_delivered_customers(w, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct delivered persons in one small-memory pass."""
    return delivered_fact_orders(w).agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("estimated_customers")
    )


def approx_delivery_days_quantiles(w, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per purchase month.

    ``percentile_approx`` keeps a bounded sketch per month group, merged
    across tasks; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        w.fact_orders.filter(F.col("delivery_days").isNotNull())
        .groupBy(date_key_year_month("order_purchase_date_key").alias("year_month"))
        .agg(q.alias("_q"))
        .select(
            "year_month",
            F.col("_q")[0].cast("double").alias("p50_delivery_days"),
            F.col("_q")[1].cast("double").alias("p90_delivery_days"),
        )
        .orderBy("year_month")
    )


__all__ = [
    "category_review_delivery",
    "kpi_summary",
    "category_margin_mix",
    "customer_retention",
    "seasonality",
    "delivery_by_month",
    "on_time_rate",
    "cancellation_trend",
    "discount_band_mix",
    "payment_mix",
    "age_segment_revenue",
    "state_revenue",
    "drill_across",
    "seller_scorecard",
    "person_purchase_history",
    "cohort_retention",
    "state_delivery_performance",
    "approx_delivered_customers",
    "approx_delivery_days_quantiles",
]
