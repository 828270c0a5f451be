"""Business questions over the gold star schema.

Every query takes a :class:`martstar.plans.model.Warehouse` (built from raw
extracts or from published gold) and returns a lazy DataFrame.

Shared rules: a sales line counts as delivered when its order's status,
trimmed and compared ignoring case, is 'delivered'; money is summed as
decimals; a line with a NULL price adds nothing; ratios divide exact totals
once. Lines are filtered with a semi join on order_key against the delivered
orders, so the filter never duplicates lines. Where a query needs distinct
orders, lines are first reduced to one row per order (a map-side partial
aggregate), and the month or group totals are taken over those order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions import date_key_year_month, label_key, ratio, round_half_away, status_is


def delivered_order_keys(w) -> DataFrame:
    """order_key of every dim_order row whose status means delivered."""
    return w.dim_order.filter(status_is("order_status", "delivered")).select("order_key")


def delivered_lines(w) -> DataFrame:
    """fact_sales rows of delivered orders."""
    return w.fact_sales.join(delivered_order_keys(w), "order_key", "left_semi")


def delivered_fact_orders(w) -> DataFrame:
    """fact_orders rows of delivered orders, with the person of each order."""
    persons = w.dim_customer.select("customer_key", "customer_unique_id")
    return w.fact_orders.join(delivered_order_keys(w), "order_key", "left_semi").join(persons, "customer_key")


def _line_value() -> F.Column:
    return F.col("price") + F.col("freight_value")


def monthly_revenue(w) -> DataFrame:
    """Total revenue (price + freight) of delivered lines by purchase month."""
    lines = delivered_lines(w)
    return (
        lines.groupBy(date_key_year_month("order_purchase_date_key").alias("year_month"))
        .agg(F.sum(_line_value()).alias("total_revenue"))
        .orderBy("year_month")
    )


def _category_totals(w) -> DataFrame:
    products = w.dim_product.select("product_key", "product_category_name", "cost")
    lines = delivered_lines(w).join(products, "product_key")
    return lines.groupBy(label_key("product_category_name").alias("product_category_name")).agg(
        F.sum("price").alias("net_revenue"),
        F.sum(F.col("price") - F.col("cost")).alias("gross_profit"),
    )


def category_profit(w) -> DataFrame:
    """Net revenue and gross profit (price minus unit cost) per category."""
    return _category_totals(w).orderBy(F.col("gross_profit").desc_nulls_last())


def top_products(w, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest delivered net revenue.

    Lines are reduced per product before the product attributes are joined,
    and the final top-n is a bounded ordered take.
    """
    per_product = delivered_lines(w).groupBy("product_key").agg(F.sum("price").alias("net_revenue"))
    products = w.dim_product.select("product_key", "product_id", "product_name")
    return (
        per_product.join(products, "product_key")
        .select("product_id", "product_name", "net_revenue")
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("product_id").asc())
        .limit(n)
    )


def _order_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """One row per order (and grouping keys): line value sum, price sum, line count."""
    return lines.groupBy("order_key", *keys).agg(
        F.sum(_line_value()).alias("order_value"),
        F.sum("price").alias("order_price"),
        F.count(F.lit(1)).alias("order_lines"),
    )


def monthly_aov(w) -> DataFrame:
    """Average order value (price + freight per distinct order) by purchase month."""
    per_order = _order_totals(
        delivered_lines(w).withColumn("year_month", date_key_year_month("order_purchase_date_key")), "year_month"
    )
    return (
        per_order.groupBy("year_month")
        .agg(F.sum("order_value").alias("_value"), F.count(F.lit(1)).alias("_orders"))
        .select("year_month", ratio("_value", "_orders").alias("aov"))
        .orderBy("year_month")
    )


def discount_impact(w) -> DataFrame:
    """Lines (units) and net revenue per exact discount rate."""
    return (
        delivered_lines(w)
        .groupBy("discount_rate")
        .agg(F.count(F.lit(1)).alias("units_sold"), F.sum("price").alias("net_revenue"))
        .orderBy(F.col("discount_rate").asc_nulls_first())
    )


def person_delivered_orders(w) -> DataFrame:
    """Delivered orders per person with at least one (customer_unique_id, n)."""
    return delivered_fact_orders(w).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))


def repeat_purchase_share(w) -> DataFrame:
    """One-time and repeat persons (delivered orders only) as a 0-100 share."""
    per_type = (
        person_delivered_orders(w)
        .select(F.when(F.col("orders") == 1, "One-time").otherwise("Repeat").alias("customer_type"))
        .groupBy("customer_type")
        .agg(F.count(F.lit(1)).alias("total_customers"))
    )
    total = per_type.agg(F.sum("total_customers").alias("_all"))
    return per_type.crossJoin(F.broadcast(total)).select(
        "customer_type",
        "total_customers",
        round_half_away(F.col("total_customers") * 100.0 / F.col("_all"), 2).alias("percentage"),
    )


def segment_sales(w) -> DataFrame:
    """Net revenue, units and AOV (with freight) per customer segment."""
    customers = w.dim_customer.select("customer_key", label_key("customer_segment").alias("customer_segment"))
    lines = delivered_lines(w).join(customers, "customer_key")
    per_order = _order_totals(lines, "customer_segment")
    return (
        per_order.groupBy("customer_segment")
        .agg(
            F.sum("order_price").cast("decimal(20,2)").alias("net_revenue"),
            F.sum("order_lines").alias("units_sold"),
            F.sum("order_value").alias("_value"),
            F.count(F.lit(1)).alias("_orders"),
        )
        .select(
            "customer_segment",
            "net_revenue",
            F.col("units_sold").cast("long"),
            ratio("_value", "_orders").alias("aov"),
        )
        .orderBy(F.col("net_revenue").desc_nulls_last())
    )


def seller_performance(w) -> DataFrame:
    """Net revenue and gross profit of every seller with a delivered line.

    Lines are aggregated per seller key before the seller's attributes are
    joined, so the marketplace's own store is pre-reduced map-side.
    """
    products = w.dim_product.select("product_key", "cost")
    per_seller = (
        delivered_lines(w)
        .join(products, "product_key")
        .groupBy("seller_key")
        .agg(F.sum("price").alias("net_revenue"), F.sum(F.col("price") - F.col("cost")).alias("gross_profit"))
    )
    sellers = w.dim_seller.select("seller_key", "seller_id", "seller_company_name")
    return (
        per_seller.join(sellers, "seller_key")
        .select("seller_id", "seller_company_name", "net_revenue", "gross_profit")
        .orderBy(F.col("net_revenue").desc_nulls_last(), F.col("gross_profit").desc_nulls_last())
    )


def delivery_vs_reviews(w) -> DataFrame:
    """Review count and mean score per delivery band (all statuses)."""
    bands = w.dim_order.select("order_key", "delivery_days_band")
    return (
        w.fact_reviews.join(bands, "order_key")
        .groupBy("delivery_days_band")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            round_half_away(F.avg("review_score"), 2).alias("average_review_score"),
        )
        .orderBy("delivery_days_band")
    )


def monthly_review_score(w) -> DataFrame:
    """Mean review score by month of review creation."""
    return (
        w.fact_reviews.groupBy(date_key_year_month("review_creation_date_key").alias("year_month"))
        .agg(round_half_away(F.avg("review_score"), 2).alias("average_review_score"))
        .orderBy("year_month")
    )


def delivered_customers(w) -> DataFrame:
    """Exact number of distinct persons with a delivered order."""
    persons = delivered_fact_orders(w).select("customer_unique_id").distinct()
    return persons.agg(F.count(F.lit(1)).cast("long").alias("total_customers"))
