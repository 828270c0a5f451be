"""Delivered revenue by purchase month, maintained while orders and lines stream in.

Order headers and order lines arrive as two file streams in any order: a
line may come before or long after its order, and late rows come last.
Both streams are merged into one (a ``kind`` column plus the union of their
columns) so one checkpoint tracks progress over both.

Each micro-batch is first appended to the landed tables, one folder per
batch id (overwritten if the batch is replayed after a failure). The month
totals are then maintained incrementally: a line is counted exactly once,
in the batch where both it and its order have arrived. So each batch joins
only its new lines with the orders landed so far, and its new orders with
the lines landed before; exact repeats of earlier rows are removed with a
null-safe anti join. The batch's delta is added to the previous totals.

Whether a line counts depends on the calendar bounds (first purchase date,
one year after the latest date). The end only grows past every date seen,
so it never changes an earlier decision; an order purchased before the
current first date moves the start, and only then are the totals
recomputed from all landed rows. Results and bounds are published per
batch; a replayed batch starts again from the publication of the batch
before it, so totals are never added twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martstar.functions import status_is, trim_spaces, year_month
from martstar.operators.calendar import ORDER_TIMESTAMPS, calendar_bounds, in_calendar
from martstar.sources.publish import LayerStore
from martstar.sources.tables import RAW_SCHEMAS
from martstar.streaming.landing import read_extract_stream

STREAMED = ("order_headers", "order_items")


def merged_stream(spark: SparkSession, folders: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Both extract streams as one, tagged with their table name."""
    parts = [
        read_extract_stream(spark, folders[t], RAW_SCHEMAS[t], "parquet", max_files_per_trigger).withColumn(
            "kind", F.lit(t)
        )
        for t in STREAMED
    ]
    return parts[0].unionByName(parts[1], allowMissingColumns=True)


def _columns(table: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[table].fields]


def _landed(spark: SparkSession, state_root: str, table: str, before: int | None = None) -> DataFrame:
    """Landed rows of ``table``; with ``before``, only batches with a smaller id."""
    df = spark.read.parquet(f"{state_root}/landed/{table}")
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.select(*_columns(table))


def _same_row(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def _not_seen(rows: DataFrame, seen: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows of ``rows`` that are not exact copies of a row in ``seen``."""
    fresh = rows.distinct()
    return fresh.join(seen, _same_row(fresh, seen, cols), "left_anti")


def countable_revenue(orders: DataFrame, items: DataFrame, static: dict[str, DataFrame], bounds: DataFrame) -> DataFrame:
    """(year_month, total_revenue) of the delivered sales lines among the given rows.

    The rules are those of the sales fact and the monthly revenue report:
    orders with purchase, approval and estimate dates inside the calendar,
    status delivered, and a customer record; lines with a product, a seller
    and a shipping date inside the calendar; exact repeats counted once.
    """
    def inside(c: str) -> Column:
        return F.coalesce(in_calendar(F.to_date(c)), F.lit(False))

    o = (
        orders.select(*_columns("order_headers"))
        .withColumn("order_status", trim_spaces("order_status"))
        .distinct()
        .crossJoin(F.broadcast(bounds))
        .filter(inside("order_purchase_timestamp") & inside("order_approved_at") & inside("order_estimated_delivery_date"))
        .filter(status_is("order_status", "delivered"))
        .join(static["customers"].select("customer_id"), "customer_id", "left_semi")
        .select("order_id", year_month("order_purchase_timestamp").alias("year_month"))
    )
    lines = (
        items.select(*_columns("order_items"))
        .distinct()
        .crossJoin(F.broadcast(bounds))
        .filter(inside("shipping_limit_date"))
        .join(static["products"].select("product_id"), "product_id", "left_semi")
        .join(static["sellers"].select("seller_id"), "seller_id", "left_semi")
    )
    return (
        lines.join(o, "order_id")
        .groupBy("year_month")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("total_revenue"))
    )


def _batch_bounds(orders: DataFrame, items: DataFrame) -> DataFrame:
    """First purchase date and one year after the latest date of one batch."""
    no_date = F.lit(None).cast("date")
    dates = orders.select(
        F.to_date("order_purchase_timestamp").alias("_first"),
        F.greatest(*[F.to_date(c) for c in ORDER_TIMESTAMPS]).alias("_last"),
    ).unionByName(items.select(no_date.alias("_first"), F.to_date("shipping_limit_date").alias("_last")))
    return dates.agg(F.min("_first").alias("start_date"), F.add_months(F.max("_last"), 12).alias("end_date"))


def start_monthly_revenue(
    spark: SparkSession,
    folders: dict[str, str],
    static: dict[str, DataFrame],
    state_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the maintained monthly revenue; results publish under ``state_root/result``.

    ``static`` holds the customers, products, sellers and order_reviews
    tables (reviews only move the calendar's end).
    """
    store = LayerStore(spark, f"{state_root}/result", track_progress=False)

    def full(batch_id: int) -> tuple[DataFrame, DataFrame]:
        orders, items = (_landed(spark, state_root, t, batch_id + 1) for t in STREAMED)
        bounds = calendar_bounds(orders, items, static["order_reviews"])
        return countable_revenue(orders, items, static, bounds), bounds

    def process(batch: DataFrame, batch_id: int) -> None:
        for t in STREAMED:
            rows = batch.filter(F.col("kind") == t).select(*_columns(t))
            rows.write.mode("overwrite").parquet(f"{state_root}/landed/{t}/batch={batch_id}")
        orders_b, items_b = (
            spark.read.parquet(f"{state_root}/landed/{t}/batch={batch_id}").select(*_columns(t)) for t in STREAMED
        )
        run = f"batch-{batch_id:012d}"
        previous = store.latest_run_before(run)
        new_bounds = None
        if previous is not None:
            prev = store.read_run(previous, ["monthly_revenue", "bounds"])
            old = prev["bounds"].first()
            # The static reviews' answer dates are already in the previous end.
            seen = _batch_bounds(orders_b, items_b).first()
            starts = [d for d in (old["start_date"], seen["start_date"]) if d is not None]
            start = min(starts) if starts else None
            ends = [d for d in (old["end_date"], seen["end_date"]) if d is not None]
            if start == old["start_date"]:
                new_bounds = spark.createDataFrame([(start, max(ends) if ends else None)], "start_date date, end_date date")
        if new_bounds is None:
            totals, bounds = full(batch_id)
        else:
            cols_o, cols_i = _columns("order_headers"), _columns("order_items")
            orders_prev = _landed(spark, state_root, "order_headers", batch_id)
            items_prev = _landed(spark, state_root, "order_items", batch_id)
            new_orders = _not_seen(orders_b, orders_prev, cols_o)
            new_items = _not_seen(items_b, items_prev, cols_i)
            orders_of_new_items = orders_prev.unionByName(orders_b).join(
                new_items.select("order_id").distinct(), "order_id", "left_semi"
            )
            items_of_new_orders = items_prev.join(new_orders.select("order_id").distinct(), "order_id", "left_semi")
            delta = countable_revenue(
                orders_of_new_items.unionByName(new_orders),
                new_items.unionByName(items_of_new_orders),
                static,
                new_bounds,
            )
            totals = (
                prev["monthly_revenue"].unionByName(delta)
                .groupBy("year_month")
                .agg(F.sum("total_revenue").alias("total_revenue"))
            )
            bounds = new_bounds
        totals = totals.select("year_month", F.col("total_revenue").cast("decimal(21,2)").alias("total_revenue"))
        store.write_table(run, "monthly_revenue", totals.coalesce(1))
        store.write_table(run, "bounds", bounds.coalesce(1))
        store.publish(run, ["monthly_revenue", "bounds"])

    writer = (
        merged_stream(spark, folders, max_files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_monthly_revenue(spark: SparkSession, state_root: str) -> DataFrame | None:
    """The latest published revenue, or None before the first batch."""
    tables = LayerStore(spark, f"{state_root}/result").read_current(["monthly_revenue"])
    return None if tables is None else tables["monthly_revenue"].orderBy("year_month")
