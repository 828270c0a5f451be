"""Role-playing calendar: bounds from the data, one row per day between them.

The calendar's size is set by the span of dates (about 365 rows a year),
never by the number of orders, so it is safe to broadcast and to generate in
a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martstar.functions import date_key

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def calendar_bounds(orders: DataFrame, order_items: DataFrame, order_reviews: DataFrame) -> DataFrame:
    """One row ``(start_date, end_date)``.

    start_date is the first purchase date; end_date is one calendar year after
    the latest order timestamp, shipping limit or review answer (Feb 29 + 1
    year is Feb 28). The three column-pruned scans are unioned into one
    global aggregate: one map stage, partial per task, one tiny shuffle.
    """
    no_date = F.lit(None).cast("date")
    candidates = (
        orders.select(
            F.to_date("order_purchase_timestamp").alias("_first"),
            F.greatest(*[F.to_date(c) for c in ORDER_TIMESTAMPS]).alias("_last"),
        )
        .unionByName(order_items.select(no_date.alias("_first"), F.to_date("shipping_limit_date").alias("_last")))
        .unionByName(order_reviews.select(no_date.alias("_first"), F.to_date("review_answer_timestamp").alias("_last")))
    )
    return candidates.agg(F.min("_first").alias("start_date"), F.add_months(F.max("_last"), 12).alias("end_date"))


def known_bounds(bounds: DataFrame) -> DataFrame:
    """The bounds as constants: computed now, instead of in every plan that tests a date."""
    start, end = bounds.first()
    constants = [F.lit(day).cast("date").alias(name) for name, day in (("start_date", start), ("end_date", end))]
    return bounds.sparkSession.range(1).select(*constants)


def in_calendar(d: Column, start: str = "start_date", end: str = "end_date") -> Column:
    """True when the date ``d`` lies within the bounds columns (NULL when d is NULL)."""
    return (d >= F.col(start)) & (d <= F.col(end))


def calendar_attributes(full_date: Column) -> list[Column]:
    """The 20 calendar columns of one day, Monday = 1 and ISO weeks."""
    d = full_date
    weekday = F.weekday(d)  # Monday 0 .. Sunday 6
    week_start = F.date_sub(d, weekday)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_name"),
        (weekday + 1).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        # ISO week-based year: the year of the week's Thursday.
        F.year(F.date_add(week_start, 3)).alias("iso_year"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (weekday >= 5).alias("is_weekend"),
        (F.dayofmonth(d) == 1).alias("is_month_start"),
        (d == F.last_day(d)).alias("is_month_end"),
    ]


def dim_date(bounds: DataFrame) -> DataFrame:
    """One row per day from start_date to end_date, both included."""
    days = bounds.select(F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("full_date"))
    return days.select(*calendar_attributes(F.col("full_date")))


def calendar_profile(bounds: DataFrame, calendar: DataFrame) -> DataFrame:
    """Range, day count and days whose ISO week-year differs from the year."""
    stats = calendar.agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("iso_year") != F.col("year")).alias("iso_year_mismatch_days"),
    )
    return bounds.crossJoin(F.broadcast(stats)).select(
        F.col("start_date").alias("first_date"),
        F.col("end_date").alias("last_date"),
        F.col("days").cast("long"),
        F.col("iso_year_mismatch_days").cast("long"),
    )
