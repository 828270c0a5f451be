"""Edge cases of the cleaning and modelling rules on small hand-built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martstar.operators import analytics, reports
from martstar.operators.keys import surrogate_keys
from martstar.operators.profiling import null_profile
from martstar.plans.model import Warehouse
from minidata import base_rows, customer, frames, geo, item, order, payment, product, review


def model(spark, rows):
    return Warehouse(frames(spark, rows), load_ts=dt.datetime(2024, 1, 1))


def test_gender_codes_decode_after_trimming(spark):
    rows = base_rows()
    rows["customers"] = [
        customer("c1", "u1", gender=" M "),
        customer("c2", "u2", gender="f"),
        customer("c3", "u3", gender="X"),
        customer("c4", "u4", gender=None),
        customer("c5", "u5", gender="Male"),
    ]
    got = {r["customer_id"]: r["customer_gender"] for r in model(spark, rows).silver["customers"].collect()}
    assert got == {"c1": "Male", "c2": "Female", "c3": "n/a", "c4": "n/a", "c5": "n/a"}


def test_trimming_removes_spaces_only(spark):
    rows = base_rows()
    rows["customers"] = [customer("c1", "u1", name="  Ana\tB  ", segment=" Corporate\r ")]
    r = model(spark, rows).silver["customers"].first()
    assert r["customer_name"] == "Ana\tB"
    assert r["customer_segment"] == "Corporate\r"


def test_geolocation_reduces_per_trimmed_zip_with_greatest_label(spark):
    rows = base_rows()
    rows["geolocation"] = [
        geo("01001", lat=1.0, lng=4.0, city="austin", state="tx"),
        geo("01001 ", lat=3.0, lng=None, city="Boston", state=" TX "),
        geo("01001", lat=None, lng=6.0, city=None, state="tx"),
    ]
    got = model(spark, rows).silver["geolocation"].collect()
    assert len(got) == 1
    r = got[0]
    assert (r["zip_code_prefix"], r["geolocation_lat"], r["geolocation_lng"]) == ("01001", 2.0, 5.0)
    assert r["geolocation_city"] == "Boston"
    assert r["geolocation_state"] == "tx"


def test_status_spellings_all_mean_delivered(spark):
    rows = base_rows()
    rows["order_headers"] = [order("o1", "c1", "Delivered"), order("o2", "c1", "delivered"), order("o3", "c1", " DELIVERED ")]
    rows["order_items"] = [item("o1", 1), item("o2", 1), item("o3", 1)]
    w = model(spark, rows)
    assert w.classification.first()["delivered_orders"] == 3
    assert analytics.delivered_customers(w).first()["total_customers"] == 1


def test_durations_count_boundaries(spark):
    rows = base_rows()
    rows["order_headers"] = [order("o1", "c1", purchase="2020-03-10 23:59:00", approved="2020-03-11 00:01:00")]
    r = model(spark, rows).fact_orders.first()
    assert (r["days_to_approve"], r["hours_to_approve"]) == (1, 1)


def test_delivery_bands_and_lateness(spark):
    rows = base_rows()
    days = [3, 4, 7, 8, 14, 15, None, 16]
    rows["order_headers"] = [
        order(f"o{i}", "c1", purchase="2020-03-01 10:00:00", approved="2020-03-01 11:00:00", carrier=None,
              delivered=None if d is None else (dt.datetime(2020, 3, 1, 23, 0) + dt.timedelta(days=d)),
              estimate="2020-03-16 00:00:00")
        for i, d in enumerate(days)
    ]
    rows["order_items"] = []
    got = {r["order_id"]: (r["delivery_days_band"], r["is_late"]) for r in model(spark, rows).dim_order.collect()}
    bands = [got[f"o{i}"][0] for i in range(len(days))]
    assert bands == ["Fast", "Normal", "Normal", "Slow", "Slow", "Very Slow", "Unknown", "Very Slow"]
    # delivered at 23:00 on the estimated date is on time; one day later is late; no date is NULL
    assert got["o5"][1] is False and got["o7"][1] is True and got["o6"][1] is None


def test_buyer_types_and_repeat_share(spark):
    rows = base_rows()
    rows["customers"] = [customer("c0", "u0"), customer("c1", "u1"), customer("c2a", "u2"), customer("c2b", "u2")]
    rows["order_headers"] = [
        order("o0", "c0", "canceled", carrier=None, delivered=None),
        order("o1", "c1"),
        order("o2", "c2a"),
        order("o3", "c2b"),
    ]
    rows["order_items"] = [item(o, 1) for o in ("o0", "o1", "o2", "o3")]
    w = model(spark, rows)
    types = {r["customer_unique_id"]: r["customer_type"] for r in w.classification.collect()}
    assert types == {"u0": "Unknown", "u1": "One-time", "u2": "Repeat"}
    share = {r["customer_type"]: (r["total_customers"], r["percentage"]) for r in analytics.repeat_purchase_share(w).collect()}
    assert share == {"One-time": (1, 50.0), "Repeat": (1, 50.0)}


def test_calendar_days(spark):
    rows = base_rows()
    rows["order_headers"] = [order("o1", "c1", purchase="2019-01-01 08:00:00", approved="2019-01-01 09:00:00")]
    cal = {r["full_date"]: r for r in model(spark, rows).dim_date.collect()}
    first = cal[dt.date(2019, 1, 1)]
    assert (first["day_name"], first["day_of_week"], first["is_weekend"], first["year_month"]) == ("Tuesday", 2, False, "2019-01")
    d = cal[dt.date(2019, 12, 30)]
    assert (d["iso_year"], d["week_of_year"], d["week_start_date"]) == (2020, 1, dt.date(2019, 12, 30))
    assert cal[dt.date(2019, 2, 28)]["is_month_end"] is True
    assert min(cal) == dt.date(2019, 1, 1)


def test_calendar_end_is_one_year_after_latest_date(spark):
    rows = base_rows()
    rows["order_reviews"] = [review("r1", "o1", answered="2024-02-29 10:00:00")]
    b = model(spark, rows).bounds.first()
    assert b["end_date"] == dt.date(2025, 2, 28)


def test_top_products_break_ties_by_product_id(spark):
    rows = base_rows()
    rows["products"] = [product(f"p{i:02d}") for i in range(12)]
    rows["order_items"] = [item("o1", i + 1, product=f"p{i:02d}", price="10.00") for i in range(12)]
    got = [r["product_id"] for r in analytics.top_products(model(spark, rows)).collect()]
    assert got == [f"p{i:02d}" for i in range(10)]


def test_payments_reconcile_at_order_grain(spark):
    from martstar.operators.validation import rule_payments_reconcile

    rows = base_rows()
    rows["order_headers"] = [order("o1", "c1"), order("o2", "c1"), order("o3", "c1")]
    rows["order_items"] = [
        item("o1", 1, price="10.00", freight="1.00"),
        item("o1", 2, price="10.00", freight="1.00"),
        item("o1", 3, price="10.00", freight="1.00"),
        item("o2", 1, price="10.00", freight="0.00"),
        item("o3", 1, price="10.00", freight="0.00"),
    ]
    rows["order_payments"] = [
        payment("o1", 1, "20.00"),
        payment("o1", 2, "13.00"),
        payment("o2", 1, "10.01"),
        payment("o3", 1, "10.02"),
    ]
    w = model(spark, rows)
    r = rule_payments_reconcile(w.fact_sales, w.fact_payments).first()
    assert (r["orders_compared"], r["mismatches"], r["one_sided"], r["status"]) == (3, 1, 0, "FAIL")


def test_null_price_adds_nothing_but_order_counts(spark):
    rows = base_rows()
    rows["order_items"] = [item("o1", 1, price=None, freight="2.00"), item("o1", 2, price="20.00", freight="3.00")]
    w = model(spark, rows)
    assert analytics.monthly_revenue(w).first()["total_revenue"] == Decimal("23.00")
    assert analytics.monthly_aov(w).first()["aov"] == 23.0
    assert reports.kpi_summary(w).first()["orders"] == 1


def test_surrogate_keys_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 5000).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("k"))
    a = {r["k"]: r["key"] for r in surrogate_keys(df.repartition(1), "k", "key").collect()}
    b = {r["k"]: r["key"] for r in surrogate_keys(df.repartition(13), "k", "key").collect()}
    c = {r["k"]: r["key"] for r in surrogate_keys(df.union(df).repartition(7), "k", "key").collect()}
    assert a == b == c
    assert sorted(a.values()) == list(range(1, 5001))


def test_null_profile_percentages(spark):
    rows = {"order_headers": [order("o1", "c1", carrier=None), order("o2", "c1", carrier=None), order("o3", "c1")]}
    tables = frames(spark, rows)
    profile = null_profile({"order_headers": tables["order_headers"], "customers": tables["customers"]})
    got = {(r["table_name"], r["column_name"]): (r["null_count"], r["null_percentage"]) for r in profile.collect()}
    assert got[("order_headers", "order_delivered_carrier_date")] == (2, Decimal("66.67"))
    assert got[("order_headers", "order_id")] == (0, Decimal("0.00"))
    assert got[("customers", "customer_id")] == (0, None)


def test_fact_rows_resolve_only_when_every_lookup_succeeds(spark):
    rows = base_rows()
    rows["order_headers"] = [order("o1", "c1"), order("o2", "c1", approved=None), order("o3", "c9")]
    rows["order_items"] = [item("o1", 1), item("o1", 2, product="p-missing"), item("o2", 1), item("o3", 1)]
    rows["order_items"].append(item("o1", 1))  # an exact repeat counts once
    w = model(spark, rows)
    assert [r["order_id"] for r in w.dim_order.collect()] in (["o1", "o3"], ["o3", "o1"])
    assert [r["order_id"] for r in w.fact_orders.collect()] == ["o1"]
    assert [(r["order_id"], r["order_item_id"]) for r in w.fact_sales.collect()] == [("o1", 1)]
