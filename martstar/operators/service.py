"""Service levels: how fast reviews are answered and order lines handed to the carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martstar.functions.dates import hours_between, year_month
from martstar.functions.numbers import ratio


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Hours from a review's creation to its answer, by month of creation.

    Exact repeats count once. The percentiles are hours that occur, the smallest
    that the given share of answered reviews does not exceed.
    """
    created = reviews.distinct().where("review_creation_date is not null")
    hours = created.select(
        year_month("review_creation_date").alias("year_month"),
        hours_between("review_creation_date", "review_answer_timestamp").cast("int").alias("hours"),
    )
    share = lambda p: F.expr(f"percentile_disc({p}) within group (order by hours)").cast("int")
    return hours.groupBy("year_month").agg(
        F.count("*").alias("reviews"),
        F.count("hours").alias("answered_reviews"),
        F.avg("hours").alias("avg_hours"),
        share(0.5).alias("p50_hours"),
        share(0.9).alias("p90_hours"),
        share(0.99).alias("p99_hours"),
        F.max("hours").alias("max_hours"),
    ).orderBy("year_month")


REVIEW_RESPONSE_TIME_SQL = """
WITH hours AS (
  SELECT strftime(review_creation_date, '%Y-%m') AS year_month,
         date_diff('hour', review_creation_date, review_answer_timestamp) AS h
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_creation_date IS NOT NULL)
SELECT year_month, count(*) AS reviews, count(h) AS answered_reviews, avg(h) AS avg_hours,
       CAST(quantile_disc(h, 0.5) AS INTEGER) AS p50_hours, CAST(quantile_disc(h, 0.9) AS INTEGER) AS p90_hours,
       CAST(quantile_disc(h, 0.99) AS INTEGER) AS p99_hours, CAST(max(h) AS INTEGER) AS max_hours
FROM hours GROUP BY 1 ORDER BY 1
"""


def seller_delivery_sla(lines: DataFrame, handovers: DataFrame) -> DataFrame:
    """Per seller, the shipped lines, those handed over after the day of their shipping limit, and their share.

    Exact repeats count once, and lines without a handover time not at all. Both
    tables meet on the order line, which no seller makes uneven.
    """
    when = handovers.select("order_id", F.col("order_item_id").cast("long").alias("order_item_id"), "carrier_handover_timestamp").distinct()
    shipped = lines.distinct().withColumn("order_item_id", F.col("order_item_id").cast("long")).join(when, ["order_id", "order_item_id"], "left")
    late = F.to_date("carrier_handover_timestamp") > F.to_date("shipping_limit_date")
    counts = shipped.groupBy("seller_id").agg(F.count("carrier_handover_timestamp").alias("shipped_lines"), F.count_if(late).alias("late_lines"))
    return counts.withColumn("late_share", ratio(F.col("late_lines"), F.col("shipped_lines")))


SELLER_DELIVERY_SLA_SQL = """
SELECT seller_id, count(carrier_handover_timestamp) AS shipped_lines,
       count(*) FILTER (CAST(carrier_handover_timestamp AS DATE) > CAST(shipping_limit_date AS DATE)) AS late_lines,
       count(*) FILTER (CAST(carrier_handover_timestamp AS DATE) > CAST(shipping_limit_date AS DATE))
         / nullif(CAST(count(carrier_handover_timestamp) AS DOUBLE), 0) AS late_share
FROM (SELECT DISTINCT * FROM order_items)
LEFT JOIN (SELECT DISTINCT * FROM line_handovers) USING (order_id, order_item_id)
GROUP BY seller_id
"""
