"""Profiling jobs: null shares, structural NULLs, timeline inversions and
fact-grain checks. Each is one aggregate pass per table, partial per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import status_is


def percent_2dp(part: str | Column, whole: str | Column) -> Column:
    """100 * part / whole rounded half away from zero to 2 decimals, exactly.

    Integer arithmetic only (hundredths of a percent), returned as
    decimal(5,2); NULL when whole is 0.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    num = p.cast("long") * 20000 + w
    den = w.cast("long") * 2
    # Exact integer quotient: num - (num mod den) is a multiple of den.
    hundredths = F.when(w > 0, ((num - F.pmod(num, den)) / den).cast("long"))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count and percentage for every column of every table.

    One aggregate per table over all of its columns, unpivoted into rows;
    columns added to a table later appear without change.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        stats = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in cols],
        )
        long_form = stats.unpivot("_rows", cols, "column_name", "null_count")
        parts.append(
            long_form.select(
                "column_name",
                F.lit(name).alias("table_name"),
                F.col("null_count").cast("long"),
                percent_2dp("null_count", "_rows").alias("null_percentage"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def null_explanation(orders: DataFrame) -> DataFrame:
    """Canceled orders lacking both delivery dates, against all canceled orders."""
    canceled = status_is("order_status", "canceled")
    no_dates = F.col("order_delivered_carrier_date").isNull() & F.col("order_delivered_customer_date").isNull()
    return orders.agg(
        F.count_if(canceled & no_dates).cast("long").alias("canceled_without_dates"),
        F.count_if(canceled).cast("long").alias("canceled_orders"),
    )


def timeline_audit(orders: DataFrame) -> DataFrame:
    """Total orders and the four lifecycle inversions (NULL comparisons don't count)."""
    p, a = F.col("order_purchase_timestamp"), F.col("order_approved_at")
    c, d = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    return orders.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count_if(p > a).cast("long").alias("approval_before_purchase"),
        F.count_if(a > c).cast("long").alias("carrier_before_approval"),
        F.count_if(c > d).cast("long").alias("delivery_before_carrier"),
        F.count_if(p > d).cast("long").alias("delivery_before_purchase"),
    )


def fact_quality_profile(fact_sales: DataFrame) -> DataFrame:
    """Rows, distinct lines and orders, and NULL key counts of the sales fact.

    Rows are first reduced per order (one shuffle on order_id, partial on the
    map side); distinct lines are distinct item numbers within each order.
    """
    null_keys = {
        "null_customer_keys": "customer_key",
        "null_product_keys": "product_key",
        "null_seller_keys": "seller_key",
        "null_shipping_date_keys": "shipping_limit_date_key",
        "null_purchase_date_keys": "order_purchase_date_key",
    }
    per_order = fact_sales.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct(F.struct("order_item_id")).alias("_lines"),
        *[F.count_if(F.col(c).isNull()).alias(n) for n, c in null_keys.items()],
    )
    return per_order.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("distinct_lines"),
        F.count("order_id").cast("long").alias("distinct_orders"),
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in null_keys],
    )


def join_preflight(items: DataFrame, order_lookup: DataFrame, products: DataFrame, sellers: DataFrame,
                   bounds: DataFrame) -> DataFrame:
    """Distinct order lines, and how many survive the sales fact's lookups.

    Each lookup is a semi join (existence only), so no key columns are
    carried and no line is duplicated.
    """
    from martstar.operators.calendar import in_calendar

    lines = items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
        "discount_rate",
    ).distinct()
    inside = F.coalesce(in_calendar(F.to_date("shipping_limit_date")), F.lit(False))
    surviving = (
        lines.crossJoin(F.broadcast(bounds))
        .filter(inside)
        .join(order_lookup.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id"), "product_id", "left_semi")
        .join(sellers.select("seller_id"), "seller_id", "left_semi")
    )
    source = lines.agg(F.count(F.lit(1)).cast("long").alias("source_lines"))
    kept = surviving.agg(F.count(F.lit(1)).cast("long").alias("surviving_lines"))
    return source.crossJoin(F.broadcast(kept)).select(
        "source_lines", "surviving_lines", (F.col("source_lines") - F.col("surviving_lines")).alias("lost_lines")
    )
