"""Continuous landing and the maintained monthly revenue, stopped and restarted."""

import tempfile

from martstar.operators.analytics import monthly_revenue
from martstar.plans.model import Warehouse
from martstar.sources.tables import RAW_SCHEMAS
from martstar.streaming.landing import land_stream, read_landed
from martstar.streaming.revenue import current_monthly_revenue, start_monthly_revenue
from minidata import base_rows, frames, item, order


def drop(spark, table, rows, folder, name):
    spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def test_landing_survives_restart_without_loss_or_doubling(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    incoming, target, ckpt = f"{root}/in", f"{root}/landed", f"{root}/ckpt"
    first = [order("o1", "c1"), order("o1", "c1"), order("o2", "c2", " Canceled ")]
    drop(spark, "order_headers", first[:2], incoming, "f1")
    drop(spark, "order_headers", first[2:], incoming, "f2")
    land_stream(spark, incoming, "order_headers", target, ckpt, max_files_per_trigger=1).awaitTermination()
    assert read_landed(spark, target, "order_headers").count() == 3
    drop(spark, "order_headers", [order("o3", "c3")], incoming, "f3")
    land_stream(spark, incoming, "order_headers", target, ckpt).awaitTermination()
    land_stream(spark, incoming, "order_headers", target, ckpt).awaitTermination()
    landed = read_landed(spark, target, "order_headers")
    assert sorted(r["order_id"] for r in landed.collect()) == ["o1", "o1", "o2", "o3"]
    assert landed.filter("order_id = 'o2'").first()["order_status"] == " Canceled "


def test_revenue_stream_equals_batch_whatever_the_arrival_order(spark):
    rows = base_rows()
    rows["order_headers"] += [order("o2", "c1", purchase="2020-04-02 10:00:00", approved="2020-04-02 11:00:00")]
    rows["order_items"] += [item("o2", 1, price="7.50"), item("o2", 1, price="7.50")]
    static = {k: v for k, v in frames(spark, rows).items() if k not in ("order_headers", "order_items")}
    root = tempfile.mkdtemp(prefix="stream-")
    folders = {"order_headers": f"{root}/in/orders", "order_items": f"{root}/in/items"}
    drop(spark, "order_items", rows["order_items"][2:], folders["order_items"], "late-lines-first")
    drop(spark, "order_headers", [], folders["order_headers"], "empty")
    start_monthly_revenue(spark, folders, static, f"{root}/state", f"{root}/ckpt").awaitTermination()
    early = current_monthly_revenue(spark, f"{root}/state")
    assert early.count() == 0  # lines without their orders add nothing yet
    drop(spark, "order_headers", rows["order_headers"], folders["order_headers"], "orders")
    drop(spark, "order_items", rows["order_items"][:2], folders["order_items"], "lines")
    start_monthly_revenue(spark, folders, static, f"{root}/state", f"{root}/ckpt").awaitTermination()
    got = [tuple(r) for r in current_monthly_revenue(spark, f"{root}/state").collect()]
    expected = [tuple(r) for r in monthly_revenue(Warehouse(frames(spark, rows))).collect()]
    assert got == expected
    assert [g[0] for g in got] == ["2020-03", "2020-04"]
    # Later batches leave the calendar start alone, so totals are updated by
    # deltas: a new order whose line came first, a line for an old order,
    # and copies of rows already counted.
    later = [order("o3", "c1", purchase="2020-05-02 10:00:00", approved="2020-05-02 11:00:00")]
    late_lines = [item("o3", 1, price="4.00"), item("o2", 2, price="1.00")]
    drop(spark, "order_items", late_lines + rows["order_items"][:1], folders["order_items"], "more-lines")
    start_monthly_revenue(spark, folders, static, f"{root}/state", f"{root}/ckpt").awaitTermination()
    drop(spark, "order_headers", later + rows["order_headers"][:1], folders["order_headers"], "more-orders")
    start_monthly_revenue(spark, folders, static, f"{root}/state", f"{root}/ckpt").awaitTermination()
    rows["order_headers"] += later + rows["order_headers"][:1]
    rows["order_items"] += late_lines + rows["order_items"][:1]
    got = [tuple(r) for r in current_monthly_revenue(spark, f"{root}/state").collect()]
    expected = [tuple(r) for r in monthly_revenue(Warehouse(frames(spark, rows))).collect()]
    assert got == expected
    assert [g[0] for g in got] == ["2020-03", "2020-04", "2020-05"]
